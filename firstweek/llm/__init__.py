"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames with ``doc_id`` and ``text`` columns, ignores or passes on any other
column, and returns a DataFrame. ``queries`` applies them to a folder of tables.
"""
