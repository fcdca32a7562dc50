"""Operators for preparing text corpora for language-model training.

Every operator takes and returns DataFrames.  :mod:`chemsift.llm.queries` applies each of them to the
``documents``, ``pages`` and ``embeddings`` tables of a data folder.
"""
