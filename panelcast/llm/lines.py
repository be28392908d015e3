"""Corpus-wide removal of exact and near-duplicate lines with MinHash LSH, in pure Spark SQL.

Lines are compared as sets of character shingles. Each line is keyed by a 64-bit hash, so the first
aggregation collapses all exact copies into one node, no matter how many documents contain them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    encode,
    explode,
    first,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.columns import bind_once, text_or_empty, with_lookup_fields
from panelcast.llm.components import with_root
from panelcast.llm.linking import hub_pairs, paired_nodes, similar_classes
from panelcast.llm.scratch import ScratchDir, broadcast_if_small
from panelcast.runtime import materialize

# The LSH false negative rate for a pair with similarity s is about (1 - s ** ROWS) ** BANDS.
BANDS, ROWS = 20, 4

_PADDING = " \t\r"
_CHARACTER_BYTES = 4
_RANKS_PER_COORDINATE = 3
_REPEAT_PROBES = 4
# Shingle key layout, from high to low bits: the band's slot within its group, the row, the round
# and the rank within the round.
_RANK_BITS, _ROW_SHIFT = 24, 40
# An extra aggregation group costs far more than an extra min(), so four bands share each group.
_PLACE_BITS = 2


def duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 10,
    bands: int = BANDS,
    rows: int = ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``removed_lines`` for each document with lines to remove.

    Two lines are linked if they collide in one of the ``bands`` bands of ``rows`` MinHash values and
    their ``width``-character shingles have a Jaccard similarity of at least ``threshold``. With the
    defaults, over 99.99% of pairs at similarity 0.8 collide; a lower ``threshold`` needs more
    ``bands`` for the same recall. Each connected component keeps its first line, ordered by document
    id and line number. Lines are compared verbatim after trimming spaces, tabs and carriage returns.

    Blank lines are always kept, and lines shorter than a shingle match only exact copies. Null texts
    have no lines, and rows with a null id are ignored. Rows that share an id count as one document,
    so duplicate rows cause no removals. Lines are never truncated, other columns are ignored
    regardless of name, and empty input gives empty output.
    """
    if min(width, bands, rows) < 1:
        raise ValueError("width, bands and rows must be positive")
    lines = (
        docs.select(col(id_col), posexplode(split(text_or_empty(text_col), "\n")))
        .toDF("doc_id", "number", "line")
        .dropna(subset="doc_id")
        .withColumn("line", _strip_padding(col("line")))
        .filter(octet_length("line") > 0)
        .withColumn("node", xxhash64("line"))
    )
    with ScratchDir(docs.sparkSession) as scratch:
        signatures = scratch.save(_minhash_signatures(lines, width, bands, rows))
        pairs = hub_pairs(_explode_bands(signatures), scratch)
        scratch.release(signatures)
        candidate_nodes = paired_nodes(pairs, scratch).withColumn(
            "is_paired", lit(True)
        )
        content = when(col("is_paired"), col("line")).alias("content")
        occurrences = scratch.save(
            lines.join(candidate_nodes, "node", "left").select(
                "doc_id", "number", "node", content
            )
        )
        contents = scratch.save(
            occurrences.select("node", "content").dropna().distinct()
        )
        roots = similar_classes(
            pairs,
            contents,
            lambda line: _shingle_hashes(line, width),
            threshold,
            scratch,
        )

        clustered = with_root(occurrences.drop("content"), scratch.lookup(roots))
        duplicate_roots = (
            clustered.groupBy("root").count().filter(col("count") > 1).select("root")
        )
        duplicate_roots = scratch.save(duplicate_roots)
        duplicates = clustered.join(scratch.lookup(duplicate_roots), "root")
        position = struct("doc_id", "number")
        first_positions = scratch.lookup(
            duplicates.groupBy("root").agg(F.min(position).alias("first")),
            duplicate_roots,
        )
        removed = clustered.join(first_positions, "root").filter(
            position != col("first")
        )
        line_numbers = sort_array(collect_set("number")).alias("removed_lines")
        return materialize(removed.groupBy("doc_id").agg(line_numbers))


def remove_lines(
    docs: DataFrame,
    duplicates: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``removed_lines`` and ``kept_text``, the remaining lines in their original order.

    No rows are dropped: a null text stays null, and a text with all lines removed becomes empty.
    """
    text = col(text_col).cast("string")

    def build_fields(match: Column) -> Column:
        def join_kept_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), match["removed_lines"]
            )
            return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

        deduped_text = when(
            match.isNotNull() & text.isNotNull(),
            bind_once(split(text, "\n"), join_kept_lines),
        )
        return struct(
            coalesce(match["removed_lines"], array()).alias("removed_lines"),
            deduped_text.otherwise(text).alias("kept_text"),
        )

    n_values = 4 + size("removed_lines")
    lookup = broadcast_if_small(duplicates.select("doc_id", "removed_lines"), n_values)
    return with_lookup_fields(docs, col(id_col), lookup, build_fields)


def band_buckets(lines: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Return a (``node``, ``bucket``) row for each MinHash band of each distinct line."""
    return _explode_bands(_minhash_signatures(lines, width, bands, rows))


def _explode_bands(signatures: DataFrame) -> DataFrame:
    buckets = explode(array(*signatures.drop("node").columns)).alias("bucket")
    return signatures.select("node", buckets).dropna(subset="bucket")


def _minhash_signatures(
    lines: DataFrame, width: int, bands: int, rows: int
) -> DataFrame:
    """Return one row per distinct line, with ``node`` and one bucket column per band.

    Implements fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017). Each round hashes
    every shingle to a band, a row and a rank; a signature coordinate is the minimum rank in its band
    and row. A few ranks per coordinate determine nearly all of them, so short lines need several
    rounds and long lines only part of the first. An empty row takes its value from a neighbor.

    Shingles exist only inside a single codegen loop, which uses bitwise operations because they are
    much cheaper than overflow-checked arithmetic. Single-shingle lines can only match exactly, so
    they produce no rows. Deduplication partitions the lines by node, so no later step shuffles.
    """
    row_bits = (rows - 1).bit_length()
    characters = col("characters")
    round_number = col("round")
    n_shingles = F.length(characters) / _CHARACTER_BYTES - (width - 1)
    n_rounds = (_RANKS_PER_COORDINATE * bands << row_bits) / greatest(
        n_shingles, lit(1)
    )
    # A repetitive line has fewer distinct shingles than its length suggests.
    n_rounds = greatest(
        n_rounds, _has_repeated_substring(col("line"), 2 * width).cast("int")
    )
    rank_limit = when(n_shingles > 1, n_rounds * (1 << _RANK_BITS)).cast("long")
    rank = shiftleft(round_number, _RANK_BITS).bitwiseOR(
        col("hash").bitwiseAND((1 << _RANK_BITS) - 1)
    )
    row = col("hash").bitwiseAND((1 << row_bits) - 1 << _ROW_SHIFT)
    band = shiftrightunsigned("hash", _ROW_SHIFT + row_bits) % bands
    n_slots = 1 << _PLACE_BITS
    slot_shift = _ROW_SHIFT + row_bits
    slot = shiftleft(col("band").bitwiseAND(n_slots - 1), slot_shift)
    key = slot.bitwiseOR(row).bitwiseOR(rank).alias("key")
    last_round = shiftright("rank_limit", _RANK_BITS)
    keys = (
        lines.groupBy("node")
        .agg(first("line").alias("line"))
        .withColumn("characters", encode("line", "UTF-32"))
        .select("node", "characters", explode(array(rank_limit)).alias("rank_limit"))
        .withColumn("round", explode(sequence(lit(0), last_round)))
        .withColumn("start", explode(_shingle_offsets(characters, width)))
        .withColumn(
            "hash", xxhash64(_shingle(characters, col("start"), width), round_number)
        )
        .filter(rank <= col("rank_limit"))
        .withColumn("band", band)
        .select("node", shiftright("band", _PLACE_BITS).alias("group"), key)
    )

    def bucket_for_slot(slot: int) -> Column:
        coordinates = (
            slot << slot_shift | row_index << _ROW_SHIFT for row_index in range(rows)
        )
        minima = [
            F.min(col("key").bitwiseXOR(coordinate)) for coordinate in coordinates
        ]
        band_id = shiftleft("group", _PLACE_BITS).bitwiseOR(slot)
        return when(minima[0] < 1 << slot_shift, xxhash64(band_id, *minima))

    def bucket_for_band(band_index: int) -> Column:
        group, slot = divmod(band_index, n_slots)
        return F.max(when(col("group") == group, col(f"bucket_{slot}")))

    bucket_cols = [
        bucket_for_slot(slot).alias(f"bucket_{slot}") for slot in range(n_slots)
    ]
    band_cols = [
        bucket_for_band(band_index).alias(f"band_{band_index}")
        for band_index in range(bands)
    ]
    return (
        keys.groupBy("node", "group").agg(*bucket_cols).groupBy("node").agg(*band_cols)
    )


def _strip_padding(line: Column) -> Column:
    # Trimming a character set scans the whole line and is rarely needed, so check the ends first.
    padding_checks = [
        check(char) for char in _PADDING for check in (line.startswith, line.endswith)
    ]
    return when(greatest(*padding_checks), btrim(line, lit(_PADDING))).otherwise(line)


def _has_repeated_substring(line: Column, length: int) -> Column:
    """Check whether the bytes at any of a few evenly spaced offsets occur earlier in the line."""
    line_bytes = line.cast("binary")

    def is_repeat(probe: int) -> Column:
        start = ((F.length(line_bytes) - length) * (probe / _REPEAT_PROBES)).cast("int")
        prefix = substring(line_bytes, 1, start + length - 1)
        # Spark's substring search is much faster on strings than on binary.
        return prefix.cast("string").contains(
            substring(line_bytes, start + 1, length).cast("string")
        )

    return greatest(*map(is_repeat, range(1, _REPEAT_PROBES + 1)))


def _shingle_offsets(characters: Column, width: int) -> Column:
    # A fixed-width encoding gives O(1) access to a shingle; a string must be scanned from the start.
    last_offset = greatest(F.length(characters) - _CHARACTER_BYTES * width + 1, lit(1))
    return sequence(lit(1), last_offset, lit(_CHARACTER_BYTES))


def _shingle(characters: Column, start: Column, width: int) -> Column:
    return substring(characters, start, _CHARACTER_BYTES * width)


def _shingle_hashes(line: Column, width: int) -> Column:
    def hash_shingles(characters: Column) -> Column:
        offsets = _shingle_offsets(characters, width)
        return transform(
            offsets, lambda start: xxhash64(_shingle(characters, start, width))
        )

    return bind_once(encode(line, "UTF-32"), hash_shingles)
