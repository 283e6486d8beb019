"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. Documents have an integer ``doc_id`` and a ``text``
column. Added columns overwrite existing columns of the same name; all other columns pass through.
"""
