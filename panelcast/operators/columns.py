"""Utilities for resolving, renaming and validating columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panelcast.errors import MissingColumnsError

log = logging.getLogger(__name__)


def verbatim(name: str) -> Column:
    """Return a column by its literal name, quoting it so that dots and backticks are safe."""
    return col("`" + name.replace("`", "``") + "`")


def match_aliases(
    headers: Iterable[str], aliases: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each canonical name to the header of its first matching alias.

    Matching ignores case and surrounding whitespace. If headers collide, the rightmost is used.
    """
    header_lookup = {header.strip().upper(): header for header in headers}
    matches = {}
    for name, candidates in aliases.items():
        keys = [alias.strip().upper() for alias in candidates]
        if matched_headers := [
            header_lookup[key] for key in keys if key in header_lookup
        ]:
            matches[name] = matched_headers[0]
    return matches


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename aliased columns to their canonical names, leaving other columns unchanged."""
    matches = match_aliases(df.columns, aliases)
    for name in aliases.keys() - matches.keys():
        log.warning(
            "No column found for %s among its aliases %s", name, list(aliases[name])
        )
    renames = {header: name for name, header in matches.items()}
    return df.toDF(*(renames.get(header, header) for header in df.columns))


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Trim all headers, then rename those that exactly match a key of ``renames``."""
    return df.toDF(
        *(renames.get(header.strip(), header.strip()) for header in df.columns)
    )


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "The table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing any missing ``names``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )
    return df


def require_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], table: str
) -> DataFrame:
    """Resolve required columns, raising an error that lists the aliases of any missing ones."""
    matches = match_aliases(df.columns, aliases)
    missing = [
        f"{name} ({' or '.join(aliases[name])})"
        for name in aliases
        if name not in matches
    ]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )
    return resolve_columns(df, aliases)
