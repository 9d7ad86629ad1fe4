"""Operators that turn a raw text corpus into training data for language models.

Unless noted otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. Multi-pass
operators run eagerly and store their intermediate tables under ``spark.checkpoint.dir``.
"""
