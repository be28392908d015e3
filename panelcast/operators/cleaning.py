"""Clean raw report text into typed, classified fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    trunc,
    when,
)

from panelcast.config import TaskConfig
from panelcast.functions.dates import parse_period
from panelcast.functions.numbers import parse_number
from panelcast.functions.text import classify, normalize_key
from panelcast.operators.columns import match_aliases, require_aliases, require_columns
from panelcast.operators.rows import prevent_filter_pushdown, drop_incomplete


def get_required_columns(task: TaskConfig) -> tuple[str, ...]:
    """Return the columns that must be valid for a report to be kept as a fact row."""
    return "period", *task.required_keys, "quantity"


def classify_and_normalize(reports: DataFrame, task: TaskConfig) -> DataFrame:
    """Standard cleaning hook: assign the last matching category, and trim and uppercase ``geo``."""
    category = classify(col("label"), task.keywords)
    return reports.withColumns({"geo": normalize_key(col("geo")), "category": category})


def parse_columns(df: DataFrame, task: TaskConfig) -> DataFrame:
    """Run the task's hook and parse ``period`` and ``quantity``; invalid values become null."""
    keys = [
        key
        for key in task.series_keys
        if key not in (*task.id_columns, *task.optional_keys)
    ]
    preprocessed_df = task.hook(df, task) if task.hook else df
    require_columns(preprocessed_df, ("period", *keys, "quantity"), task.table)
    if dict(preprocessed_df.dtypes)["period"].startswith(("date", "timestamp")):
        period = trunc("period", "month")
    else:
        period = parse_period(col("period").cast("string"), task.date_format)
    quantity = parse_number(col("quantity").cast("string"))
    return preprocessed_df.withColumns({"period": period, "quantity": quantity})


def _resolve_report_columns(raw: DataFrame, task: TaskConfig) -> DataFrame:
    renamed_df = require_aliases(raw, task.aliases, task.table)
    existing_cols = {name.lower() for name in renamed_df.columns}
    id_exprs = {
        name: col(name) if name in existing_cols else lit(None)
        for name in task.id_columns
    }
    return renamed_df.withColumns(
        {name: expr.try_cast("bigint") for name, expr in id_exprs.items()}
    )


def type_reports(raw: DataFrame, task: TaskConfig) -> DataFrame:
    """Convert raw rows to the canonical column names and types, keeping invalid rows."""
    return parse_columns(_resolve_report_columns(raw, task), task)


def clean_reports(raw: DataFrame, task: TaskConfig) -> DataFrame:
    """Return the valid reports as fact rows with the task's id columns, without deduplicating."""
    typed_df = type_reports(raw, task)
    keys = [
        key
        for key in task.series_keys
        if key in typed_df.columns and key not in task.id_columns
    ]
    facts_df = typed_df.select(*task.id_columns, "period", *keys, "quantity")
    return drop_incomplete(facts_df, get_required_columns(task))


def get_rejected_reports(raw: DataFrame, task: TaskConfig) -> DataFrame:
    """Return the rows that fail validation, with the raw checked fields and a flag per check."""
    headers = match_aliases(raw.columns, task.aliases)
    raw_cols = [
        col(name).alias(headers[name]) for name in ("period", "label", "quantity")
    ]
    df = _resolve_report_columns(raw, task).withColumn(
        "report", struct(*task.id_columns[:1], *raw_cols)
    )
    error_flags = {
        f"bad_{name}": col(name).isNull() for name in get_required_columns(task)
    }
    flagged_df = (
        parse_columns(df, task).withColumns(error_flags).select("report", *error_flags)
    )
    rejected_df = prevent_filter_pushdown(flagged_df, list(error_flags)).filter(
        greatest(*error_flags)
    )
    return rejected_df.select("report.*", *error_flags)


def audit_labels(raw: DataFrame, task: TaskConfig) -> DataFrame:
    """Return each raw label's category under three matching rules, with total and kept row counts.

    The two alternative rules run after the aggregation, once per label instead of once per row.
    """
    label = col("raw_category")
    is_valid = col("period").isNotNull() & col("quantity").isNotNull()
    return (
        type_reports(raw, task)
        .groupBy(col("label").alias("raw_category"), "category")
        .agg(count("*").alias("n_rows"), count_if(is_valid).alias("n_valid"))
        .select(
            label,
            "category",
            classify(label, task.keywords, match="first").alias("first_category"),
            classify(label, task.keywords, ignore_accents=True).alias(
                "folded_category"
            ),
            "n_rows",
            when(col("category").isNull(), 0).otherwise(col("n_valid")).alias("n_kept"),
        )
    )
