"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, web pages or
conversations: formatting, tokenising, packing, deduplication, quality
scoring and filtering, archives and sharding. Functions take and return
DataFrames; ``jobs`` applies them to the tables of a data folder.
"""
