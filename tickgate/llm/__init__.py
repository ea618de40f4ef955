"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

Operators read ``doc_id`` and ``text`` from a DataFrame of documents. Other columns are ignored,
regardless of name, unless listed in ``keep``. Null text is treated as empty, and an empty input
produces an empty result. Nothing else in the library imports this package.
"""
