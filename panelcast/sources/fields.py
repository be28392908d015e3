"""Regex patterns and column expressions for parsing CSV fields.

A field that starts with a double quote extends to its closing quote and may contain delimiters and
line breaks. Inside it, a doubled quote is an escaped quote. Quotes anywhere else are literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import when

# Strings that spreadsheets and pandas use for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Delimiter detection picks the first of these found in a file's first line, defaulting to the last.
DELIMITERS = (";", ",")

# Possessive quantifiers never backtrack, so matching is linear and long fields use no stack.
_QUOTED_PART = r'(?:"[^"]*+")*+'


def field_pattern(delimiter: str) -> str:
    """Build a regex for one field: an optional quoted part, then text up to a delimiter or EOL."""
    return rf"{_QUOTED_PART}(?:[^{re.escape(delimiter)}\r\n]++|\r(?!\n))*+"


def has_unclosed_quote(line: Column, delimiter: str) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    sep = re.escape(delimiter)
    closed_fields = rf'(?:{_QUOTED_PART}(?!")[^{sep}]*+{sep})*+'
    return line.contains('"') & line.rlike(rf'\A{closed_fields}{_QUOTED_PART}"')


def null_if_token(text: Column) -> Column:
    """Replace empty strings and null tokens such as ``NA`` with null."""
    return when(~text.isin(*NULL_TOKENS), text)
