"""Preparation of documents for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to the
tables ``documents``, ``labels`` and ``embeddings`` of a folder.
"""
