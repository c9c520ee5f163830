"""Preparing text corpora for language-model training.

Each module holds one operation on a documents table (doc_id, text and any other
columns) and a function of (spark, data_dir) that applies it to a whole table.
"""
