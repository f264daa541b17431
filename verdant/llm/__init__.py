"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents (``doc_id``,
``text`` and any further columns); :mod:`verdant.llm.jobs` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
