"""Trimming, key normalization and keyword classification."""

from __future__ import annotations

import unicodedata
from functools import cache, reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    upper,
    when,
)

from panelcast.config import Keywords

# This code point range covers all precomposed Latin, Greek and Cyrillic letters.
_ACCENTED_RANGE = range(0x00C0, 0x2200)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and no-break spaces."""
    # Fast path: most text starts and ends with a visible ASCII character and can skip the regex.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(
        regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
    )


def normalize_key(text: Column) -> Column:
    """Trim and uppercase a key; a blank key becomes null."""
    return nullif(upper(strip(text)), lit(""))


def _strip_combining_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


@cache
def _accent_table() -> tuple[str, str]:
    folded = {chr(code): _strip_combining_marks(chr(code)) for code in _ACCENTED_RANGE}
    replacements = {
        letter: base
        for letter, base in folded.items()
        if len(base) == 1 and base != letter
    }
    return "".join(replacements), "".join(replacements.values())


def fold_accents(text: Column) -> Column:
    """Replace accented letters with their base letters and drop combining marks."""
    return regexp_replace(translate(text, *_accent_table()), r"\p{M}", "")


def classify(
    label: Column,
    keywords: Keywords,
    *,
    match: Literal["first", "last"] = "last",
    ignore_accents: bool = False,
) -> Column:
    """Categorize ``label`` by case-insensitive substring match; null if no keyword matches.

    If several categories match, ``match`` selects whether the first or last rule takes precedence.
    """
    if match not in ("first", "last"):
        raise ValueError(f"match must be 'first' or 'last', not {match!r}")
    text = upper(fold_accents(label) if ignore_accents else label)
    categories = list(keywords) if match == "first" else list(keywords)[::-1]

    def matches_category(category: str) -> Column:
        terms = (
            map(_strip_combining_marks, keywords[category])
            if ignore_accents
            else keywords[category]
        )
        return reduce(or_, (text.contains(term.upper()) for term in terms))

    result = when(matches_category(categories[0]), categories[0])
    for category in categories[1:]:
        result = result.when(matches_category(category), category)
    return result


def series_key(*keys: str | Column) -> Column:
    """Build the series label used in reports by joining the non-null key values with ``_``."""
    return concat_ws("_", *keys)
