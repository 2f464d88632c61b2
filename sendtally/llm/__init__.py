"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as an empty string. Text is always read in full.
- IDs may be null or duplicated. A document is identified by its ID and text together, which is
  why per-document results include a ``text_hash``.
- Extra columns are ignored, regardless of their names. Functions that filter or repeat documents
  pass them through unchanged.
- Empty input produces an empty DataFrame with the usual output schema.
- Intermediate tables are written to the cluster's shared folder, so losing an executor only
  requires rerunning its tasks.

Nothing else in the library imports this package.
"""
