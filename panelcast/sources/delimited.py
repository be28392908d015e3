"""Read large CSV files with a known dialect in parallel, using Spark's built-in CSV parser."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    from_csv,
    inline,
    length,
    lit,
    raise_error,
    when,
)

from panelcast.errors import BadRecordError, MissingInputError
from panelcast.runtime import collect_bounded, ship_package
from panelcast.sources import splits
from panelcast.sources.fields import field_pattern, null_if_token

OVERLONG_COLUMN = "_overlong"

Header = tuple[str, ...]


def scan_csv(
    spark: SparkSession,
    path: str,
    *,
    delimiter: str = ";",
    encoding: str = "ISO-8859-1",
    on_overlong: Literal["skip", "flag", "fail"] = "skip",
) -> DataFrame:
    """Read a plain or gzip CSV file, or a directory of them, from any storage Spark supports.

    Files with the same header are scanned together as string columns, and the groups are unioned
    by trimmed column name, with nulls for missing columns. Uncompressed files are first checked in
    parallel for quoted line breaks, and are read in splits either way. A gzip file is fully
    decompressed once, by a single task, after its header has been read.

    Short records are padded with nulls. Records with too many fields are skipped, flagged in an
    ``_overlong`` column, or fail the job. A corrupt gzip file or an unclosed quote fails the read.
    In gzip files, an unclosed quote is detected when a record's last value ends with another
    complete record.
    """
    if on_overlong not in ("skip", "flag", "fail"):
        raise ValueError(
            f"on_overlong must be 'skip', 'flag' or 'fail', not {on_overlong!r}"
        )
    options = {"sep": delimiter, "encoding": encoding, "escape": '"'}
    options |= {"columnNameOfCorruptRecord": "_malformed", "columnPruning": "false"}
    uris = splits.list_files(spark, path)
    groups = [
        *_scan_plain(spark, [uri for uri in uris if not uri.endswith(".gz")], options),
        *_scan_compressed(spark, [uri for uri in uris if uri.endswith(".gz")], options),
    ]
    if not groups:
        raise MissingInputError(f"CSV input {path} has no header")
    dfs = (
        _apply_header(records, header, delimiter, on_overlong)
        for header, records in groups
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _parse_header(lines: Iterable[str], delimiter: str) -> Header:
    """Return trimmed column names, suffixing empty or duplicate names with their position."""
    names: list[str] = []
    for name in map(
        str.strip, next(filter(None, csv.reader(lines, delimiter=delimiter)), [])
    ):
        needs_suffix = name.lower() in ("", *map(str.lower, names))
        names.append(f"{name}_{len(names) + 1}" if needs_suffix else name)
    return tuple(names)


def _schema(header: Header) -> str:
    """Build a DDL schema with one string column per field, plus the corrupt record column."""
    return "".join(f"_{i} string, " for i in range(len(header))) + "_malformed string"


def _read_csv(
    spark: SparkSession, uris: Sequence[str], header: Header, options: dict
) -> DataFrame:
    reader = spark.read.options(**options, header=True).schema(_schema(header))
    return reader.csv(splits.to_reader_paths(uris)).withColumn(
        "path", col("_metadata.file_path")
    )


def _scan_plain(
    spark: SparkSession, uris: Sequence[str], options: dict
) -> Iterator[tuple[Header, DataFrame]]:
    if not uris:
        return
    files = splits.describe_files(spark, uris, [options["sep"]])
    groups = defaultdict(list)
    metadata_df = files.select(
        "path", "header_line", "has_quoted_breaks", "has_open_quote"
    )
    metadata_table = collect_bounded(metadata_df, splits.MAX_FILES, "The list of files")
    for file in metadata_table.sort_by("path").to_pylist():
        if file["has_open_quote"]:
            raise BadRecordError(f"{file['path']} has a quote that is never closed")
        groups[file["header_line"], file["has_quoted_breaks"]].append(file["path"])
    for (line, has_quoted_breaks), paths in groups.items():
        header = _parse_header(
            io.StringIO(line.decode(options["encoding"]), ""), options["sep"]
        )
        if not has_quoted_breaks:
            yield header, _read_csv(spark, paths, header, options)
            continue
        group_files = files.filter(
            col("has_quoted_breaks") & (col("header_line") == line)
        )
        records = splits.read_records(group_files).filter(col("record_no") > 1)
        fields = from_csv(
            decode("record", options["encoding"]), _schema(header), options
        )
        yield header, records.select(inline(array(fields)), "path")


def _scan_compressed(
    spark: SparkSession, uris: Sequence[str], options: dict
) -> Iterator[tuple[Header, DataFrame]]:
    def read_header(rows: Iterator[Row]) -> Iterator[tuple[str, Header]]:
        if first_row := next(rows, None):
            lines = (row.line + "\n" for row in chain([first_row], rows))
            yield first_row.path, _parse_header(lines, options["sep"])

    if not uris:
        return
    ship_package(spark)
    line = decode(col("line").cast("binary"), options["encoding"])
    groups = defaultdict(list)
    lines = splits.read_splits(spark, uris).select("path", line.alias("line"))
    for path, header in sorted(lines.rdd.mapPartitions(read_header).collect()):
        groups[header].append(path)
    groups.pop((), None)
    for header, paths in groups.items():
        records = _read_csv(spark, paths, header, {**options, "multiLine": True})
        last_value = coalesce(*(f"_{i}" for i in reversed(range(len(header)))))
        sep = re.escape(options["sep"])
        trailing_record_pattern = (
            rf"\n(?:[^{sep}\n]*+{sep}){{{len(header) - 1}}}[^\n]*+\n\z"
        )
        is_unclosed = last_value.endswith("\n") & last_value.rlike(
            trailing_record_pattern
        )
        yield header, records.filter(
            ~_raise_if(is_unclosed, "A quote is never closed in ")
        )


def _raise_if(condition: Column, message: str) -> Column:
    return when(condition, raise_error(concat(lit(message), "path"))).otherwise(False)


def _apply_header(
    records: DataFrame, header: Header, delimiter: str, on_overlong: str
) -> DataFrame:
    columns = [null_if_token(records[i]).alias(name) for i, name in enumerate(header)]
    # Count the fields, because dropping every malformed record would also drop the short ones.
    overlong_pattern = (
        rf"\A(?:{field_pattern(delimiter)}{re.escape(delimiter)}){{{len(header)}}}"
    )
    # Spark rejects scans of only the corrupt record column (e.g. a count), so use a data column too.
    never_true = length("_0") < 0
    is_overlong = coalesce(
        col("_malformed").rlike(overlong_pattern), never_true, lit(False)
    )
    if on_overlong == "flag":
        return records.select(*columns, is_overlong.alias(OVERLONG_COLUMN))
    if on_overlong == "fail":
        is_overlong = _raise_if(is_overlong, "Too many fields in a record of ")
    return records.filter(~is_overlong).select(columns)
