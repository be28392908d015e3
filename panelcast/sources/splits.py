"""Profile uncompressed CSV files of any size and parse their records using Spark's text source.

The text source returns raw bytes from any storage that Spark supports, so lines can be inspected
before their encoding is known. Each split is aggregated into a summary, and a file's summaries are
merged to get its encoding, its delimiter and each split's record offset. No Python UDFs are used.

In most files every line is a record, and only the summaries are shuffled. If a line has an unclosed
quote, a split alone cannot tell whether it starts inside a quoted field. It is then summarized for
both starting states, and a window over the file's splits picks the correct one (Ge et al., 2019).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    decode,
    encode,
    inline,
    is_valid_utf8,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from panelcast.errors import MissingInputError
from panelcast.runtime import (
    broadcast_by_size,
    collect_bounded,
    materialize,
    create_local_df,
    get_target_parallelism,
)
from panelcast.sources import filesystem
from panelcast.sources.fields import DELIMITERS, has_unclosed_quote

# Spark needs the full file listing to plan a scan, so the file count is already limited in practice.
MAX_FILES = 2_000_000

# Text costs more per byte to process than Parquet, which ``spark.sql.files.maxPartitionBytes`` targets.
_SPLITS_PER_PARTITION = 4
# Size threshold for reading a file whole, and the number of such files that may share a task.
_SMALL_FILE_BYTES = 1 << 20
_SMALL_FILES_PER_TASK = 512
# monotonically_increasing_id stores the row number within its partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1
_SPLIT_KEYS = ["path", "split"]

# File URIs, or a mapping from URI to size in bytes if an earlier pass has found the sizes.
Files = Sequence[str] | Mapping[str, int]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the URI of a single file, or the URIs of all non-hidden files under a directory."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"CSV input {path} does not exist")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    # Use inputFiles() because a scan would skip zero-byte files.
    uris = reader.load(filesystem.escape_globs(path)).inputFiles()
    return sorted(uri.replace(":///", ":/") for uri in uris)


def to_reader_paths(uris: Iterable[str]) -> list[str]:
    """Convert file URIs to URL-decoded, glob-escaped paths for Spark's readers."""
    return [filesystem.escape_globs(unquote(uri)) for uri in uris]


def read_splits(
    spark: SparkSession, uris: Sequence[str], options: dict | None = None
) -> DataFrame:
    """Read ``path``, ``n_bytes``, ``split`` and the undecoded ``line``, one partition per split.

    By default, Spark sizes and packs splits based on the cores currently available. Here they
    depend only on the session config, so that repeated passes over a file see the same splits.
    """
    empty_df = create_local_df(
        spark, [], "path string, n_bytes long, split long, line string"
    )
    if not uris:
        return empty_df
    lines = (
        _create_reader(spark, n_files=1)
        .options(**options or {})
        .text(to_reader_paths(uris), lineSep="\n")
    )
    # A union inherits the session of its left side, so the result stays in the caller's session.
    return empty_df.union(
        lines.select(
            _file_uri(), "_metadata.file_size", "_metadata.file_block_start", "value"
        )
    )


def read_by_size(
    spark: SparkSession, uris: Files, options: dict | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read small files whole and large files with :func:`read_splits`, returning both DataFrames.

    Small files are returned as ``path``, ``n_bytes`` and ``content``. They share partitions, since
    the result a task sends to the driver can be larger than such a file. If file sizes are not
    provided, an extra scan is needed to separate small files from large ones.
    """
    empty_df = create_local_df(spark, [], "path string, n_bytes long, content binary")
    if not uris:
        return empty_df, read_splits(spark, [])
    size_threshold = min(_get_split_size(spark), _SMALL_FILE_BYTES)
    is_small = col("length") <= size_threshold
    files = _create_reader(spark, _SMALL_FILES_PER_TASK).load(
        to_reader_paths(uris), "binaryFile"
    )
    if isinstance(uris, Mapping):
        large_uris = [uri for uri, n_bytes in uris.items() if n_bytes > size_threshold]
    else:
        large_uris_df = files.filter(~is_small).select(_file_uri())
        large_uris = collect_bounded(large_uris_df, MAX_FILES, "The list of files")[
            0
        ].to_pylist()
    small_df = empty_df.union(
        files.filter(is_small).select(_file_uri(), "length", "content")
    )
    return small_df, read_splits(spark, large_uris, options)


def _file_uri() -> Column:
    return replace("_metadata.file_path", lit(":///"), lit(":/"))


def _get_split_size(spark: SparkSession) -> int:
    return spark._jconf.filesMaxPartitionBytes() // _SPLITS_PER_PARTITION + 1


def _create_reader(spark: SparkSession, n_files: int) -> DataFrameReader:
    """Create a reader that caps each partition at the split size and about ``n_files`` files."""
    session = spark.newSession()
    split_size = _get_split_size(spark)
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    session.conf.set("spark.sql.files.openCostInBytes", split_size // n_files)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    # By default, file listing launches one task per input path.
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_target_parallelism(spark),
    )
    return session.read


def read_lines(
    spark: SparkSession, uris: Files, only_filled: bool = False
) -> DataFrame:
    """Read ``path``, ``n_bytes``, ``split``, the undecoded ``line`` and its split index ``place``."""
    small_df, large_df = read_by_size(spark, uris)
    # Latin-1 round-trips any bytes. Strip the BOM and trailing newline to match the text source.
    text = regexp_replace(decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF|\n\z", "")
    lines = split(text, "\n")
    if only_filled:
        lines = F.filter(lines, lambda line: _is_non_empty(line))
        large_df = large_df.filter(_is_non_empty())
    line = encode("col", "ISO-8859-1").cast("string")
    exploded_df = small_df.select("path", "n_bytes", posexplode(lines))
    return _with_line_numbers(large_df).union(
        exploded_df.select("path", "n_bytes", lit(0), line, "pos")
    )


def describe_files(
    spark: SparkSession, uris: Sequence[str], delimiters: Sequence[str] = DELIMITERS
) -> DataFrame:
    """Return one row of metadata per file, skipping files that contain nothing but line endings.

    The columns are ``path``, ``n_bytes``, ``encoding``, ``delimiter``, the undecoded
    ``header_line``, ``has_quoted_breaks``, ``has_open_quote`` (a quote is never closed), and the
    ``splits`` required by :func:`read_records`. UTF-8 is tried first because any byte sequence is
    valid Latin-1.
    """
    summaries = materialize(
        _summarize_splits(read_lines(spark, uris, only_filled=True), delimiters)
    )
    metadata_df = summaries.drop("split", "n_lines").dropna(subset="header_line")
    multiline_groups = _group_files_for_scan(metadata_df.filter("has_quoted_breaks"))
    counts_df = summaries.filter("NOT has_quoted_breaks").select(
        *_SPLIT_KEYS,
        col("n_lines").alias("n_records"),
        lit(False).alias("starts_inside"),
        lit(None).cast("long").alias("loose_from"),
    )
    for delimiter, sizes in multiline_groups.items():
        counts_df = counts_df.union(
            _summarize_quoted_splits(
                _read_lines_with_quote_state(spark, sizes, delimiter)
            )
        )
    record_offset = F.sum("n_records").over(
        _cumulative_window("path", order="split")
    ) - col("n_records")
    split_info = struct("split", "records_before", "starts_inside", "loose_from")
    has_open_quote = (count("loose_from") > 0).alias("has_open_quote")
    by_file = counts_df.withColumn("records_before", record_offset).groupBy("path")
    file_splits = by_file.agg(has_open_quote, collect_list(split_info).alias("splits"))
    files = materialize(metadata_df.join(file_splits, "path"))
    if (
        not multiline_groups
        or (multiline_header_files := files.filter("header_goes_on")).isEmpty()
    ):
        return files.drop("header_goes_on")
    headers = (
        read_records(multiline_header_files)
        .filter(col("record_no") == 1)
        .select("path", "record")
    )
    header_line = coalesce("record", "header_line")
    with_full_headers = files.join(headers, "path", "left").withColumn(
        "header_line", header_line
    )
    return materialize(with_full_headers.drop("record", "header_goes_on"))


def read_records(files: DataFrame) -> DataFrame:
    """Read each undecoded ``record`` with its 1-based ``record_no`` and its file's metadata.

    ``files`` is the output of :func:`describe_files`. A quote that is never closed is terminated at
    the end of its line, and each subsequent line is treated as a separate record.
    """
    spark = files.sparkSession
    split_metadata = broadcast_by_size(
        files.select("*", inline("splits")).drop("splits")
    )
    offsets = split_metadata.select(
        *_SPLIT_KEYS, "records_before", "starts_inside", "loose_from"
    )
    dfs = [
        create_local_df(
            spark, [], "path string, split long, record_no long, record string"
        )
    ]
    for delimiter, sizes in _group_files_for_scan(files).items():
        if delimiter is not None:
            dfs.append(
                _assemble_records(
                    _read_lines_with_quote_state(spark, sizes, delimiter).join(
                        offsets, _SPLIT_KEYS
                    )
                )
            )
        else:
            lines = read_lines(spark, sizes, only_filled=True).join(
                offsets, _SPLIT_KEYS
            )
            record_no = col("records_before") + col("place") + 1
            dfs.append(lines.select(*_SPLIT_KEYS, record_no, "line"))
    return (
        reduce(DataFrame.union, dfs)
        .withColumn("record", _strip_line_ending(col("record")))
        .join(split_metadata, _SPLIT_KEYS)
        .select(*files.drop("splits").columns, "record_no", "record")
    )


def _cumulative_window(
    *keys: str, order: str, until: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, until)
    )


def _is_non_empty(line: Column | None = None) -> Column:
    return ~(col("line") if line is None else line).isin("", "\r")


def _strip_line_ending(line: Column) -> Column:
    n_bytes = octet_length(line) - line.endswith("\r").cast("int")
    return substring(line.cast("binary"), 1, n_bytes)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "place", monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    )


def _group_files_for_scan(files: DataFrame) -> dict[str | None, dict[str, int]]:
    """Group files that can share a scan, mapping each path to its size in bytes.

    Files with quoted line breaks are keyed by their delimiter, and all others by None.
    """
    group_key = when(col("has_quoted_breaks"), col("delimiter")).alias("kind")
    metadata_df = files.select("path", "n_bytes", group_key)
    groups = defaultdict(dict)
    for file in collect_bounded(
        metadata_df, MAX_FILES, "The list of files"
    ).to_pylist():
        groups[file["kind"]][file["path"]] = file["n_bytes"]
    return groups


def _summarize_splits(lines: DataFrame, delimiters: Sequence[str]) -> DataFrame:
    """Return ``n_lines`` and file metadata per split. Only a file's first has ``header_line``."""
    line = col("line")
    first_line = col("first_line")
    open_quote_cols = {sep: f"opens_{i}" for i, sep in enumerate(delimiters)}
    flags = {
        "is_latin": ~is_valid_utf8(line),
        "has_content": ~line.startswith("\r") | line.rlike("[^\r]"),
        **{
            name: has_unclosed_quote(line, sep) for sep, name in open_quote_cols.items()
        },
    }
    # Use the first line as a grouping key, because aggregating it would make Spark sort the split.
    splits = (
        lines.groupBy(
            *_SPLIT_KEYS, "n_bytes", when(col("place") == 0, line).alias("first_line")
        )
        .agg(
            count("*").alias("n_lines"),
            *(bool_or(flag).alias(name) for name, flag in flags.items()),
        )
        .groupBy(*_SPLIT_KEYS, "n_bytes")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(F.max(name).alias(name) for name in ("first_line", *flags)),
        )
    )
    file_window = Window.partitionBy("path")
    header = when(col("split") == F.min("split").over(file_window), first_line)
    file_flags = {name: F.max(name).over(file_window) for name in flags}
    splits = splits.withColumns({"first_line": header, **file_flags})
    candidates = [when(first_line.contains(sep), sep) for sep in delimiters[:-1]]
    delimiter = when(first_line.isNotNull(), coalesce(*candidates, lit(delimiters[-1])))

    def select_by_delimiter(exprs: dict[str, Column]) -> Column:
        return coalesce(
            *(when(col("delimiter") == sep, expr) for sep, expr in exprs.items())
        )

    splits = splits.filter("has_content").withColumn(
        "delimiter", F.max(delimiter).over(file_window)
    )
    return splits.select(
        *_SPLIT_KEYS,
        "n_lines",
        "n_bytes",
        when(col("is_latin"), "ISO-8859-1").otherwise("UTF-8").alias("encoding"),
        "delimiter",
        _strip_line_ending(first_line).alias("header_line"),
        select_by_delimiter(
            {sep: has_unclosed_quote(first_line, sep) for sep in delimiters}
        ).alias("header_goes_on"),
        select_by_delimiter(
            {sep: col(name) for sep, name in open_quote_cols.items()}
        ).alias("has_quoted_breaks"),
    )


def _with_quote_state(df: DataFrame, *keys: str, order: str) -> DataFrame:
    """Add the state columns that :func:`_starts_in_quotes` needs to consecutive lines or splits.

    Each row records whether it ends inside quotes when it starts outside them (``opens``) and when
    it starts inside them (``stays``). A row therefore preserves, toggles or resets the quote state,
    and its starting state is determined by the last reset and the number of toggles since then.
    """
    opens = col("opens")
    stays = col("stays")
    preceding = _cumulative_window(*keys, order=order, until=-1)
    with_parity = df.withColumn(
        "is_swapped", count_if(opens & ~stays).over(preceding) % 2 == 1
    )
    reset_state = when(opens == stays, opens != col("is_swapped"))
    return with_parity.withColumn(
        "setting", last(reset_state, ignorenulls=True).over(preceding)
    )


def _starts_in_quotes(initial_state: Column | bool) -> Column:
    """Check whether a line or split starts inside quotes, given whether the first one does."""
    return coalesce("setting", lit(initial_state)) != col("is_swapped")


def _ends_in_quotes(initial_state: Column | bool) -> Column:
    return when(_starts_in_quotes(initial_state), col("stays")).otherwise(col("opens"))


def _read_lines_with_quote_state(
    spark: SparkSession, uris: Files, delimiter: str
) -> DataFrame:
    line_variants = {"opens": col("line"), "stays": concat(lit('"'), "line")}
    end_states = {
        name: has_unclosed_quote(line, delimiter)
        for name, line in line_variants.items()
    }
    return _with_quote_state(
        read_lines(spark, uris).withColumns(end_states), *_SPLIT_KEYS, order="place"
    )


def _summarize_quoted_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's ``n_records``, whether it ``starts_inside`` quotes, and ``loose_from``.

    ``loose_from`` is the index of the line whose quote is never closed, or -1 in subsequent splits.
    """
    line_index = col("place")
    file_window = Window.partitionBy("path")
    transition_index = when(col("opens") | ~col("stays"), line_index)
    rank = count_if(_is_non_empty()).over(
        _cumulative_window(*_SPLIT_KEYS, order="place")
    )
    ranked = lines.withColumn("rank", rank)
    splits = ranked.groupBy(*_SPLIT_KEYS).agg(
        max_by(_ends_in_quotes(False), line_index).alias("opens"),
        max_by(_ends_in_quotes(True), line_index).alias("stays"),
        count_if(_is_non_empty() & ~_starts_in_quotes(False)).alias("n_from_outside"),
        count_if(_is_non_empty() & ~_starts_in_quotes(True)).alias("n_from_inside"),
        F.max(transition_index).alias("last_turn"),
        (F.max("rank") - coalesce(max_by("rank", transition_index), lit(0))).alias(
            "n_after_turn"
        ),
    )
    file_ends_in_quotes = max_by(_ends_in_quotes(False), "split").over(file_window)
    last_transition_split = F.max(
        when(col("last_turn").isNotNull(), col("split"))
    ).over(file_window)
    in_unclosed_quote = file_ends_in_quotes & (col("split") >= last_transition_split)
    n_records = when(_starts_in_quotes(False), col("n_from_inside")).otherwise(
        col("n_from_outside")
    )
    return _with_quote_state(splits, "path", order="split").select(
        *_SPLIT_KEYS,
        (n_records + when(in_unclosed_quote, col("n_after_turn")).otherwise(0)).alias(
            "n_records"
        ),
        _starts_in_quotes(False).alias("starts_inside"),
        when(in_unclosed_quote, coalesce("last_turn", lit(-1))).alias("loose_from"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Build records from lines with quote state. Only multiline records need another shuffle."""
    lines_past_unclosed_quote = coalesce(col("place") - col("loose_from"), lit(-1))
    starts_quoted = _starts_in_quotes(col("starts_inside")) & (
        lines_past_unclosed_quote <= 0
    )
    ends_quoted = _ends_in_quotes(col("starts_inside")) & (
        lines_past_unclosed_quote < 0
    )
    n_started = count_if(_is_non_empty() & ~starts_quoted).over(
        _cumulative_window(*_SPLIT_KEYS, order="place")
    )
    record_cols = {
        "record_no": col("records_before") + n_started,
        "is_part": starts_quoted | ends_quoted,
    }
    numbered_df = lines.withColumns(record_cols)
    sorted_lines = sort_array(collect_list(struct("split", "place", "line")))["line"]
    multiline_df = (
        numbered_df.filter("is_part")
        .groupBy("path", "record_no")
        .agg(F.min("split").alias("split"), concat_ws("\n", sorted_lines).alias("line"))
    )
    single_line_df = numbered_df.filter(~col("is_part") & _is_non_empty()).select(
        *_SPLIT_KEYS, "record_no", "line"
    )
    return single_line_df.unionByName(multiline_df)
