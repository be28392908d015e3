"""Streaming job that serves incoming forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.catalog import job
from panelcast.config import QUANTILES
from panelcast.livestock import INTERVAL_FEATURES
from panelcast.models.recursion import forecast_series
from panelcast.operators.features import can_forecast
from panelcast.operators.panel import collect_series
from panelcast.operators.rows import union_batches
from panelcast.operators.scenarios import SCENARIO_KEYS, join_scenarios, scenario_panel
from panelcast.plans.forecasting import read_forests
from panelcast.plans.inputs import normalize_requests, read_facts
from panelcast.plans.panels import read_registries, with_registry_counts
from panelcast.runtime import materialize, repartition_across_cores
from panelcast.sources.tables import stream_table
from panelcast.sources.workspace import Workspace
from panelcast.streaming.runner import IdempotentSink, process_available_batches

REQUEST_SCHEMA = "request_id bigint, uf string, plant_id bigint, especie string"
_ANSWER_SCHEMA = "request_id bigint, step int, status string, period date, q05 double, q50 double, q95 double"


@job
def stream_request_forecasts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    horizon: int = 36,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Forecast each new request exactly once, with intervals from the saved quantile models.

    A request that cannot be forecast gets a single row with step 0 and the status ``no_data`` or
    ``short``. Reports are aggregated once per run; each micro-batch only looks up its scenarios.
    """
    store = Workspace(spark, workspace)
    forests = read_forests(spark, data_dir, workspace, *QUANTILES)
    series = collect_series(scenario_panel(read_facts(spark, data_dir)), SCENARIO_KEYS)
    series = materialize(with_registry_counts(series, read_registries(store, data_dir)))
    sink = IdempotentSink(store, "request_answers", _ANSWER_SCHEMA)

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        requested_series = join_scenarios(
            series, requests.select(*SCENARIO_KEYS).distinct(), "left_semi"
        )
        forecasts = forecast_series(
            repartition_across_cores(requested_series, *SCENARIO_KEYS),
            SCENARIO_KEYS,
            forests,
            INTERVAL_FEATURES,
            horizon,
        )
        short_series = requested_series.filter(~can_forecast(INTERVAL_FEATURES)).select(
            *SCENARIO_KEYS
        )
        results = union_batches(
            [
                forecasts.withColumn("status", lit("ok")),
                short_series.withColumn("status", lit("short")),
            ]
        )
        responses = join_scenarios(requests, results, "left")
        sink.write(responses.fillna({"step": 0, "status": "no_data"}), batch_id)

    request_stream = stream_table(
        spark, data_dir, "forecast_requests", REQUEST_SCHEMA, files_per_batch
    )
    process_available_batches(
        normalize_requests(request_stream), store, "request_answers", process_batch
    )
    return sink.read()
