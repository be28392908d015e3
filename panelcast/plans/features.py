"""Jobs that split the plant panel and build model features from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, concat, trunc

from panelcast.catalog import job
from panelcast.functions.dates import CALENDAR_PARTS, year_start
from panelcast.functions.numbers import finite_or_null
from panelcast.functions.text import classify, normalize_key
from panelcast.livestock import (
    ANNUAL_FEATURES,
    BASIC_FEATURES,
    INTERVAL_FEATURES,
    PLANT_KEYS,
    POINT_FEATURES,
    SITE_COUNTS,
    SLAUGHTER,
    STATE_KEYS,
)
from panelcast.operators import encoding, features, splits
from panelcast.operators.encoding import MinMaxScaling
from panelcast.operators.panel import (
    annual_totals,
    collect_series,
    aggregate_monthly,
    build_future_periods,
)
from panelcast.operators.vocabulary import fit_vocabulary, with_sparse_features
from panelcast.plans.inputs import read_typed_reports
from panelcast.plans.panels import read_enriched_panel, read_panel
from panelcast.runtime import materialize, create_local_df
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace

# Inputs of the recurrent model at each time step; the target comes first.
SEQUENCE_COLUMNS = ("quantity", *SITE_COUNTS, "month", "quarter")
SCALED_COLUMNS = tuple(f"{name}_scaled" for name in SEQUENCE_COLUMNS)
SEQUENCE_LENGTH = 12

# Maps each product group in the shipment tables to the part-type keywords that identify it.
PRODUCT_KEYWORDS = {
    "BUDGET": ("ECONOMY", "PROMO"),
    "COMPACT": ("SMALL", "MEDIUM"),
    "BULK": ("LARGE",),
}


@job
def split_by_fraction(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    holdout: float = 0.2,
) -> DataFrame:
    """Split the pooled panel chronologically, with both rounding rules the training jobs use."""
    panel = read_panel(spark, data_dir, workspace).drop("quantity")
    return splits.split_by_fraction(panel, PLANT_KEYS, holdout)


@job
def split_last_n(
    spark: SparkSession, data_dir: str, workspace: str | None = None, *, n: int = 12
) -> DataFrame:
    """Hold out the last ``n`` rows of each series for testing."""
    return splits.split_last_n(read_panel(spark, data_dir, workspace), PLANT_KEYS, n)


@job
def series_tail(
    spark: SparkSession, data_dir: str, workspace: str | None = None, *, n: int = 3
) -> DataFrame:
    """Return the latest ``n`` rows of each series."""
    return splits.series_tail(read_panel(spark, data_dir, workspace), PLANT_KEYS, n)


@job
def future_periods(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    horizon: int = 36,
) -> DataFrame:
    """List the months in each series' forecast horizon, with their calendar features."""
    future_df = build_future_periods(
        read_panel(spark, data_dir, workspace), PLANT_KEYS, horizon
    )
    return features.with_calendar(future_df, list(CALENDAR_PARTS))


@job
def basic_features(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    cutoff: str = SLAUGHTER.validation_start,
) -> DataFrame:
    """Build year, month and lag features per series, then split the rows by date.

    Splitting after feature generation preserves the first validation year, whose lags come from
    training rows.
    """
    panel = read_panel(spark, data_dir, workspace)
    feature_df = features.build_feature_table(panel, PLANT_KEYS, BASIC_FEATURES)
    return splits.split_by_date(feature_df, cutoff)


@job
def annual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual feature table, whose only lag is the previous year with data."""
    annual = annual_totals(read_typed_reports(spark, data_dir), PLANT_KEYS)
    with_period = annual.withColumn("period", year_start(col("year")))
    feature_df = features.build_feature_table(with_period, PLANT_KEYS, ANNUAL_FEATURES)
    return feature_df.select(*PLANT_KEYS, "period", "year", "quantity", "lag_1")


@job
def point_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build pooled point model features: site counts, calendar, lags, rolling mean and stddev."""
    panel = read_enriched_panel(spark, data_dir, workspace)
    return features.build_feature_table(panel, PLANT_KEYS, POINT_FEATURES)


@job
def interval_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build pooled quantile model features: site counts, calendar, lags and two rolling means."""
    panel = read_enriched_panel(spark, data_dir, workspace)
    return features.build_feature_table(panel, PLANT_KEYS, INTERVAL_FEATURES)


@job
def calendar_lags(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute lags by calendar month, as point forecasts do, and count the missing months."""
    panel = read_panel(spark, data_dir, workspace)
    return features.with_calendar_lags(panel, PLANT_KEYS, POINT_FEATURES.lags)


@job
def next_step_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build each series' one-step-ahead feature row for the pooled point and quantile models."""
    panel = read_enriched_panel(spark, data_dir, workspace)
    series = collect_series(panel, PLANT_KEYS, SITE_COUNTS)
    next_step_df = series.withColumn("period", add_months("last_period", 1))
    row_based_features = features.build_next_step_features(INTERVAL_FEATURES)
    columns = {
        **features.build_next_step_features(POINT_FEATURES),
        "row_lag_3": row_based_features["lag_3"],
        "row_lag_12": row_based_features["lag_12"],
        "mean_6": row_based_features["mean_6"],
    }
    return (
        features.with_calendar(next_step_df, POINT_FEATURES.calendar)
        .withColumns(columns)
        .select(*PLANT_KEYS, "period", *POINT_FEATURES.calendar, *SITE_COUNTS, *columns)
    )


@job
def aligned_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    cutoff: str = SLAUGHTER.validation_start,
) -> DataFrame:
    """Build feature vectors with state and species one-hot encodings fit on training rows only.

    The feature order is saved as ``feature_names`` for later scoring.
    """
    feature_df = materialize(basic_features(spark, data_dir, workspace, cutoff=cutoff))
    levels = encoding.fit_category_levels(
        feature_df.filter(col("split") == "train"), STATE_KEYS
    )
    feature_names = [*BASIC_FEATURES.numeric, *encoding.get_one_hot_names(levels)]
    feature_order = create_local_df(
        spark, enumerate(feature_names, 1), "position int, feature string"
    )
    Workspace(spark, workspace).write("feature_names", feature_order)
    encoded = encoding.with_one_hot_vector(feature_df, levels, "flags")
    numeric_vector = encoding.feature_vector(BASIC_FEATURES.numeric, feature_df.columns)
    vector = concat(numeric_vector, "flags").alias("features")
    return encoded.select(
        *PLANT_KEYS, "period", "split", col("quantity").alias("label"), vector
    )


@job
def sparse_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    cutoff: str = SLAUGHTER.validation_start,
) -> DataFrame:
    """Build sparse feature vectors, one-hot encoding states, plants and species seen in training.

    Each row stores only its numeric features and active one-hot entries, so its size does not grow
    with the number of plants. The one-hot positions are saved as ``vocabulary``, and all rows are
    encoded from that saved table.
    """
    feature_df = materialize(basic_features(spark, data_dir, workspace, cutoff=cutoff))
    numeric_cols = BASIC_FEATURES.numeric
    fitted_vocabulary = fit_vocabulary(
        feature_df.filter(col("split") == "train"), PLANT_KEYS, len(numeric_cols)
    )
    vocabulary = Workspace(spark, workspace).save("vocabulary", fitted_vocabulary)
    label = col("quantity").alias("label")
    return with_sparse_features(
        feature_df, numeric_cols, PLANT_KEYS, vocabulary
    ).select(
        *PLANT_KEYS, "period", "split", label, "n_features", "positions", "entries"
    )


def scale_panel(
    panel: DataFrame, keys: Sequence[str], store: Workspace | None = None
) -> tuple[DataFrame, MinMaxScaling]:
    """Split a panel 80/20 and add min-max scaled columns, using the training ranges.

    If ``store`` is given, the ranges are saved to it as ``scaling``.
    """
    split_df = splits.split_by_fraction(panel.drop("year"), keys)
    df = features.with_calendar(split_df, ["month", "quarter"])
    df = df.withColumnRenamed("sequence_split", "split")
    ranges = encoding.fit_feature_ranges(
        df.filter(col("split") == "train"), SEQUENCE_COLUMNS
    )
    scaling = MinMaxScaling.from_table(
        store.save("scaling", ranges) if store else ranges
    )
    if not scaling.ranges:
        # Scaling requires training rows, so return an empty result with the same schema.
        df = df.filter("false")
        scaling = MinMaxScaling(dict.fromkeys(SEQUENCE_COLUMNS, (0.0, 1.0)))
    scaled = {
        output_col: scaling.scale(input_col)
        for output_col, input_col in zip(SCALED_COLUMNS, SEQUENCE_COLUMNS)
    }
    return (
        df.withColumns(scaled).select(*keys, "period", "split", "quantity", *scaled),
        scaling,
    )


@job
def minmax_scaled_panel(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Min-max scale the panel and add the inverse-transformed target.

    The training ranges used for scaling are saved as ``scaling``.
    """
    panel = read_enriched_panel(spark, data_dir, workspace)
    scaled, scaling = scale_panel(panel, PLANT_KEYS, Workspace(spark, workspace))
    restored = scaling.restore("quantity", col("quantity_scaled"))
    return scaled.drop("quantity").withColumn("quantity_restored", F.round(restored, 6))


@job
def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Build sliding windows of scaled rows per series, each labelled with the next value."""
    panel = read_enriched_panel(spark, data_dir, workspace)
    scaled, _ = scale_panel(panel, PLANT_KEYS, Workspace(spark, workspace))
    samples = features.build_sequence_windows(
        scaled, PLANT_KEYS, SCALED_COLUMNS, length
    )
    return samples.select(
        *PLANT_KEYS, "period", "split", "first_period", "inputs", "label"
    )


@job
def shipment_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling features from monthly shipment totals per nation and product group."""
    line_items, suppliers, nations, parts = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "supplier", "nation", "part")
    )
    supplier_nations = suppliers.join(
        nations, col("s_nationkey") == col("n_nationkey")
    ).select(
        col("s_suppkey").alias("l_suppkey"), normalize_key(col("n_name")).alias("geo")
    )
    part_categories = parts.select(
        col("p_partkey").alias("l_partkey"),
        classify(col("p_type"), PRODUCT_KEYWORDS).alias("category"),
    )
    facts = (
        line_items.join(part_categories.dropna(), "l_partkey")
        .join(supplier_nations, "l_suppkey")
        .withColumn("period", trunc(col("l_shipdate").cast("date"), "month"))
        .withColumn("quantity", finite_or_null(col("l_quantity").cast("double")))
    )
    history_features = replace(POINT_FEATURES, statics=(), calendar=())
    return features.build_feature_table(
        aggregate_monthly(facts, STATE_KEYS), STATE_KEYS, history_features
    )
