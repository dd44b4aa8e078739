"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
stored tables.  Documents are rows of (doc_id, text, lang, source, ...), and
every operator works on whole texts and on all rows.
"""
