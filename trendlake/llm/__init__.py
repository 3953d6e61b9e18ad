"""Preparing text for training language models: filters, deduplication, mixing, tokens and search.

Every operator takes and returns DataFrames. All of them read ``doc_id`` and
``text`` (some also ``source``) and carry any other columns along. A result
column replaces an input column of the same name.
"""
