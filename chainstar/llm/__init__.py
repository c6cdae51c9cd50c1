"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns, which it ignores) and works on whole texts. Common rules:

- a NULL text counts as an empty text;
- rows with a NULL or repeated ``doc_id`` are kept, one result row per row;
- an empty table gives an empty result with the same columns.

Where an operator differs, its docstring says so.
"""
