"""Operators that turn a table of documents into training data for language models.

A document table has the columns ``doc_id`` (bigint) and ``text`` (string), and may have others. Unless an
operator's docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- rows are processed independently, so duplicates are preserved and ``doc_id`` may be null;
- other columns pass through, except that an output column replaces an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
