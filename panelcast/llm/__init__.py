"""Operators that transform a table of raw documents into training data for language models.

All operators process texts without truncation and follow the same conventions:

* A null text is treated as an empty string, and an empty input produces an empty output.
* An output column overwrites an input column of the same name. All other columns pass through
  unchanged, regardless of their names.
* When documents are compared, they are ordered by id. Rows that share an id are treated as one
  document, and rows with a null id are excluded from comparisons.
"""
