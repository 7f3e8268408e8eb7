"""Preparation of text corpora for training language models.

Each module holds one operator on tables of documents or web pages, and the job
that applies it to a folder of tables.
"""
