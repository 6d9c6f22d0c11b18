"""Preparing text corpora for language-model training, as Spark jobs over tables of documents.

Each module holds one operator with its own interface; ``jobs`` applies the
operators to the tables of an input folder.
"""
