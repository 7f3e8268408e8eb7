"""End-to-end jobs that read a folder of tables and compose the operators."""
