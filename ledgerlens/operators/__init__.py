"""The analyses, each a function of DataFrames returning DataFrames."""
