"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages;
`jobs` holds the named jobs that read a folder of tables and apply them.
"""
