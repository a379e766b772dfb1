"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, sharding.

Every function takes DataFrames with the columns of ``documents`` (``doc_id``, ``text``,
``source``) and leaves other columns alone.  A null text counts as an empty one.
"""
