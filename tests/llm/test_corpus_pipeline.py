"""Test the pipeline on a synthetic corpus in which each stage has something to filter out."""

import hashlib

import pyarrow as pa

import corpus_pipeline
from panelcast.sources.workspace import Workspace
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, replace_random_words, prose
from tests.support import rows, write_inputs

LEAKED_TEXT = " ".join(prose("leak", 30))
FOOTER = " ".join(prose("footer", 30))


def _make_text(seed, n_words=60):
    return " ".join(prose(seed, n_words))


def _write_test_inputs(directory, records):
    texts = pa.array([text for _, text in records], pa.string())
    nulls = pa.nulls(len(records), pa.string())
    doc_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
        "text": texts,
        "lang": nulls,
        "source": nulls,
        "n_chars": pa.array(
            [text and len(text) or None for _, text in records], pa.int64()
        ),
        **dict.fromkeys(
            [*CONFLICTING_COLUMNS, "row", "kept_text", "n_words", "text_hash"], texts
        ),
    }
    return write_inputs(
        directory,
        documents=pa.table(doc_columns),
        labels=pa.table({"doc_id": [1, None], "quality": [None, 1]}),
        benchmark=pa.table({"item_id": [0, 1], "text": [LEAKED_TEXT, None]}),
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, workspace):
    records = [
        (1, f"{_make_text(1)}\n{FOOTER}"),
        (2, f"{_make_text(2)}\n{FOOTER}!"),
        (3, "too short"),
        (4, None),
        (5, "spam " * 100),
        (6, _make_text(1)),
        (7, _make_text(2).upper()),
        (8, f"{_make_text(8)} {LEAKED_TEXT}"),
        (9, _make_text(9, 20_000)),
        (9, _make_text(9, 20_000)),
        (9, ""),
        (None, _make_text(10)),
        (None, ""),
    ]
    input_dir = _write_test_inputs(tmp_path / "in", records)
    encoded_df = corpus_pipeline.run_pipeline(spark, input_dir, workspace)
    *filtered_dfs, _ = (
        Workspace(spark, workspace).load(name) for name, _ in corpus_pipeline.STAGES
    )
    assert [[doc_id for (doc_id,) in rows(df, "doc_id")] for df in filtered_dfs] == [
        [None, 1, 2, 6, 7, 8, 9, 9],
        [None, 1, 2, 7, 8, 9, 9],
        [None, 1, 2, 8, 9],
        [None, 1, 2, 9],
    ]
    input_dtypes = spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in filtered_dfs)
    trimmed_df = filtered_dfs[-1].filter("doc_id = 2")
    assert rows(trimmed_df, "text", "n_chars", "row") == [
        (_make_text(2), len(_make_text(2)), records[1][1])
    ]
    texts = rows(filtered_dfs[-1], "doc_id", "text")
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert rows(encoded_df, "doc_id", "decoded_sha256") == digests


def test_dedup_lines_keeps_one_of_multiline_near_duplicates(spark):
    original = prose("original", 720)
    versions = [
        original,
        *(replace_random_words(original, seed, 4) for seed in range(10)),
    ]
    texts = [
        "\n".join(" ".join(words[i : i + 12]) for i in range(0, 720, 12))
        for words in versions
    ]
    assert rows(corpus_pipeline.dedup_lines(spark, documents(spark, texts), "")) == [
        (0, texts[0])
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run_pipeline(spark, _write_test_inputs(tmp_path, [])))
        == []
    )
