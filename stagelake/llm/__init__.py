"""Operators for preparing language model training data from a large text corpus.

They take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and any other columns. All
operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
- Documents are ordered by ``doc_id``, nulls first. Rows with the same id but different text are
  distinct documents, ordered by text hash. Rows with the same id and text are one document.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read by accident. An operator that adds columns to its input overwrites
  existing columns with the same names and passes the rest through.
"""
