"""Operators for preparing language-model training corpora, each with its job.

Tables are read from a data folder: ``documents`` (doc_id, text, lang, source),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).  Operators
take DataFrames and return DataFrames; a job reads the tables and applies one operator.
"""
