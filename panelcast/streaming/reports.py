"""Streaming jobs over slaughter reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, size, year

from panelcast.catalog import job
from panelcast.functions.dates import quarter_number
from panelcast.livestock import (
    FACT_COLUMNS,
    PLANT_KEYS,
    POINT_FEATURES,
    SLAUGHTER,
    STATE_KEYS,
)
from panelcast.models.recursion import forecast_series
from panelcast.operators.cleaning import clean_reports, type_reports
from panelcast.operators.evaluation import join_actuals, summarize_errors
from panelcast.operators.panel import aggregate_monthly
from panelcast.plans.forecasting import POINT_MODEL, read_forests
from panelcast.plans.inputs import read_current_forecasts
from panelcast.plans.panels import read_registries, with_registry_counts
from panelcast.sources.merged import MergedTable
from panelcast.sources.tables import stream_table
from panelcast.sources.workspace import Workspace
from panelcast.streaming.histories import stream_updated_series
from panelcast.streaming.runner import (
    IdempotentSink,
    process_available_batches,
    deduplicate_stream,
)

REPORT_SCHEMA = (
    "report_id bigint, mes_ano string, uf_procedencia string, plant_id bigint, categoria string,"
    " qtd string"
)
_PANEL_SCHEMA = (
    "geo string, plant_id bigint, category string, period date, quantity double"
)
_MASTER_SCHEMA = (
    "period date, year int, geo string, category string, quantity double, n_sites bigint,"
    " n_active_sites bigint, n_reports bigint"
)
_NEXT_MONTH_SCHEMA = (
    "geo string, plant_id bigint, category string, n_months int, last_quantity double,"
    " period date, forecast double"
)
_MONTHLY_ERRORS_SCHEMA = (
    "model_name string, category string, period date, n_pairs bigint, mae double, rmse double,"
    " mape double"
)


def _stream_reports(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(
        spark, data_dir, SLAUGHTER.table, REPORT_SCHEMA, files_per_batch
    )


@job
def stream_clean_facts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming reports and store deduplicated facts, however late a duplicate arrives."""
    store = Workspace(spark, workspace)
    reports = _stream_reports(spark, data_dir, files_per_batch)
    facts = clean_reports(reports, SLAUGHTER).select(*FACT_COLUMNS)
    sink = IdempotentSink(store, "distinct_facts", facts.schema)
    process_available_batches(
        deduplicate_stream(facts), store, "distinct_facts", sink.write
    )
    return sink.read()


@job
def stream_master_table(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the master table up to date, upserting the months that each batch of reports changes."""
    store = Workspace(spark, workspace)
    reports = type_reports(_stream_reports(spark, data_dir, files_per_batch), SLAUGHTER)
    registries = read_registries(store, data_dir)
    sink = IdempotentSink(
        store, "live_master_table", _MASTER_SCHEMA, [*STATE_KEYS, "period"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_registry_counts(
            batch_df.withColumn("year", year("period")), registries
        )
        sink.write(enriched_df, batch_id)

    process_available_batches(
        aggregate_monthly(reports, STATE_KEYS), store, "live_master_table", upsert_batch
    )
    return sink.read()


@job
def stream_next_month_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each plant series' next-month forecast as new and late reports arrive.

    Histories are kept in streaming state, so a batch's cost depends only on the plants it updates.
    """
    store = Workspace(spark, workspace)
    table_name = "next_month_forecasts"
    models = {
        "forecast": read_forests(spark, data_dir, workspace, POINT_MODEL)[POINT_MODEL]
    }
    registries = read_registries(store, data_dir)
    summary_columns = {
        "n_months": size("values"),
        "last_quantity": element_at("values", -1),
    }
    sink = IdempotentSink(store, table_name, _NEXT_MONTH_SCHEMA, PLANT_KEYS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        series_df = with_registry_counts(batch_df, registries).withColumns(
            summary_columns
        )
        forecasts_df = forecast_series(
            series_df,
            [*PLANT_KEYS, *summary_columns],
            models,
            POINT_FEATURES,
            horizon=1,
        )
        sink.write(forecasts_df, batch_id)

    reports = type_reports(_stream_reports(spark, data_dir, files_per_batch), SLAUGHTER)
    process_available_batches(
        stream_updated_series(reports, PLANT_KEYS, across="category"),
        store,
        table_name,
        upsert_batch,
    )
    return sink.read()


@job
def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Evaluate the published forecasts per model, species and month as actuals arrive.

    Each additional report revises its month's total and error metrics. A batch reads only the
    affected quarter partitions of both the panel and the forecasts.
    """
    store = Workspace(spark, workspace)
    table_name = "monthly_forecast_errors"
    group_keys = ["model_name", "category", "period"]
    quarter = quarter_number("period")
    current_df = read_current_forecasts(spark, data_dir).withColumn("quarter", quarter)
    current_df = current_df.select(
        "model_name", *PLANT_KEYS, "period", "forecast", "quarter"
    )
    rebalanced_df = current_df.hint("rebalance", "quarter")
    forecasts_df = store.save(
        "monitored_forecasts", rebalanced_df, partition_by=("quarter",)
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return aggregate_monthly(df, PLANT_KEYS).drop("n_reports")

    panel = MergedTable(
        store, f"{table_name}_panel", _PANEL_SCHEMA, aggregate_totals, part=quarter
    )
    sink = IdempotentSink(store, table_name, _MONTHLY_ERRORS_SCHEMA, group_keys)

    def update_errors(batch_df: DataFrame, batch_id: int) -> None:
        panel.upsert(
            load_id := f"batch_{batch_id}",
            aggregate_totals(type_reports(batch_df, SLAUGHTER)),
        )
        quarters = panel.parts_of(load_id)
        months_df = panel.read_load(load_id).select(group_keys[1:])
        affected_df = forecasts_df.filter(col("quarter").isin(list(map(int, quarters))))
        pairs_df = join_actuals(
            affected_df, panel.read(quarters, months_df.distinct()), PLANT_KEYS
        )
        sink.write(summarize_errors(pairs_df, group_keys), batch_id)

    process_available_batches(
        _stream_reports(spark, data_dir, files_per_batch),
        store,
        table_name,
        update_errors,
    )
    return sink.read()
