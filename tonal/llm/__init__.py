"""Preparation of text corpora for training language models.

The operators take DataFrames of documents (or web pages) and run as Spark
jobs over whole tables. Nothing outside this package imports it.
"""
