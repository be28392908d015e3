"""Jobs that update stored tables with incremental upserts instead of full rebuilds.

New rows arrive as new Parquet files in the input table. When rerun on the same workspace, a job
reads only unprocessed files, regardless of their rows' timestamps, so it is safe to restart after
an interruption. A run writes only its own loads. The table compacts them into the affected
partitions once enough have accumulated, or immediately if ``compact`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    flatten,
    format_string,
    lit,
    size,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from panelcast.catalog import job
from panelcast.functions.dates import quarter_number
from panelcast.functions.numbers import total
from panelcast.livestock import PLANT_KEYS, SLAUGHTER
from panelcast.operators.cleaning import type_reports
from panelcast.operators.panel import aggregate_monthly
from panelcast.operators.rows import deduplicate_by_key, union_batches
from panelcast.operators.splits import parse_cutoff
from panelcast.plans.inputs import clean_issued_forecasts, latest_forecasts
from panelcast.sources.merged import MergedTable
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace
from panelcast.streaming.deliveries import process_new_files

PANEL_SCHEMA = (
    "geo string, plant_id bigint, category string, period date, quantity double, n_reports bigint,"
    " initial_quantity double, deliveries array<int>"
)

# Content columns of a report version, in tie-breaking order.
_REPORT_CONTENT = ("mes_ano", "uf_procedencia", "plant_id", "categoria", "qtd")
_FIRST_DELIVERY = 0


def _delivery_id(arrival_col: str, first_load_before: str) -> Column:
    """Return the arrival quarter number, or 0 for arrivals before ``first_load_before``."""
    is_incremental = to_date(arrival_col) >= lit(parse_cutoff(first_load_before))
    return when(is_incremental, quarter_number(arrival_col)).otherwise(_FIRST_DELIVERY)


def _split_into_loads(rows: DataFrame, batch_id: str, delivery_id: Column) -> DataFrame:
    """Add a ``load_id`` column that splits a batch of files into one load per delivery."""
    return rows.withColumn("load_id", format_string(f"{batch_id}_%05d", delivery_id))


def _report_schema(spark: SparkSession, data_dir: str) -> StructType:
    reports = read_table(spark, data_dir, SLAUGHTER.table)
    return reports.select("report_id", *_REPORT_CONTENT, "received_at").schema


def fold_panel(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple deliveries into one row per series and month."""
    return parts.groupBy(*PLANT_KEYS, "period").agg(
        total(col("quantity")).alias("quantity"),
        F.sum("n_reports").alias("n_reports"),
        F.sum("initial_quantity").alias("initial_quantity"),
        array_distinct(flatten(collect_list("deliveries"))).alias("deliveries"),
    )


@job
def incremental_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    first_load_before: str = "2024-01-01",
    compact: bool = False,
) -> DataFrame:
    """Incrementally refresh the stored plant panel from quarterly deliveries of reports.

    Late-arriving reports are added to the month they cover, however old. ``initial_quantity`` is a
    month's total after the initial load, and ``n_deliveries`` counts the later quarters that
    delivered reports for it. Reports are not deduplicated, so a file that was modified after being
    processed is rejected.
    """
    store = Workspace(spark, workspace)
    delivery_id = _delivery_id("received_at", first_load_before)
    table_name = "refreshed_panel"
    schema = _report_schema(spark, data_dir)
    panel = MergedTable(
        store, table_name, PANEL_SCHEMA, fold_panel, part=F.year("period")
    )
    provenance_cols = {
        "initial_quantity": when(col("delivery") == _FIRST_DELIVERY, col("quantity")),
        "deliveries": array_remove(array("delivery"), _FIRST_DELIVERY),
    }

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        reports = type_reports(batch_df, SLAUGHTER).withColumn("delivery", delivery_id)
        totals = aggregate_monthly(reports, ["delivery", *PLANT_KEYS]).withColumns(
            provenance_cols
        )
        panel.upsert_each(
            _split_into_loads(totals, batch_id, col("delivery")).drop("delivery")
        )

    process_new_files(
        store,
        table_name,
        data_dir,
        SLAUGHTER.table,
        schema,
        upsert_batch,
        reread_changed=False,
    )
    if compact:
        panel.compact()
    return (
        panel.read().withColumn("n_deliveries", size("deliveries")).drop("deliveries")
    )


def fold_versions(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by report ID and arrival time."""
    return deduplicate_by_key(reports, ["report_id", "received_at"], _REPORT_CONTENT)


def get_latest_versions(versions: DataFrame, raw_versions: DataFrame) -> DataFrame:
    """Return the latest version of each report, with its version count.

    Counting ``versions`` shuffles only the keys. The latest version is selected from
    ``raw_versions``, the rows before deduplication, so the content columns are shuffled only once.
    Each count is unioned in as a row with null content, which never outranks a real version; a
    null-safe join would shuffle the content columns again.
    """
    version_counts = versions.groupBy("report_id").count().filter(col("count") > 1)
    combined = union_batches([raw_versions, version_counts])
    order_by = ["received_at", *_REPORT_CONTENT, "count"]
    n_versions = coalesce(F.max("count"), lit(1))
    return deduplicate_by_key(
        combined, ["report_id"], order_by, n_versions=n_versions
    ).drop("count")


@job
def upsert_report_corrections(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    first_load_before: str = "2024-01-01",
    compact: bool = False,
) -> DataFrame:
    """Upsert quarterly loads with duplicates and corrections; return each report's latest version.

    The stored table has one row per version, which distinguishes a late duplicate from a new
    version without a per-report list that could grow without bound.
    """
    store = Workspace(spark, workspace)
    delivery_id = _delivery_id("received_at", first_load_before)
    table_name = "report_versions"
    schema = _report_schema(spark, data_dir)
    versions = MergedTable(
        store, table_name, schema, fold_versions, part=F.year("received_at")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        versions.upsert_each(
            _split_into_loads(batch_df, batch_id, delivery_id), rebalance=False
        )

    process_new_files(
        store,
        table_name,
        data_dir,
        SLAUGHTER.table,
        schema,
        upsert_batch,
        reread_changed=True,
    )
    if compact:
        versions.compact()
    return get_latest_versions(versions.read(), versions.read_unfolded())


@job
def current_forecasts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    first_load_before: str = "2024-01-01",
    compact: bool = False,
) -> DataFrame:
    """Upsert newly issued runs, keeping the latest forecast for each model, series and month.

    A newer run overwrites an older one only for the months it covers, regardless of load order.
    """
    store = Workspace(spark, workspace)
    delivery_id = _delivery_id("issued_at", first_load_before)
    table_name = "current_forecasts"
    archive = read_table(spark, data_dir, "issued_forecasts")
    schema = clean_issued_forecasts(archive).schema
    year = F.year("period")
    forecasts = MergedTable(store, table_name, schema, latest_forecasts, part=year)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        forecasts.upsert_each(
            _split_into_loads(clean_issued_forecasts(batch_df), batch_id, delivery_id)
        )

    process_new_files(
        store,
        table_name,
        data_dir,
        "issued_forecasts",
        archive.schema,
        upsert_batch,
        reread_changed=True,
    )
    if compact:
        forecasts.compact()
    return forecasts.read().drop("issued_at")
