"""Yearly champion/challenger evaluation and promotion of the production point forecast model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, sqrt

from panelcast.catalog import job
from panelcast.config import PooledTreeParams
from panelcast.livestock import PLANT_KEYS, POINT_FEATURES
from panelcast.models.forest import Forest, load_forests, score
from panelcast.models.pooled_trees import fit_pooled_trees
from panelcast.operators.features import build_feature_table
from panelcast.operators.rows import union_batches
from panelcast.plans.forecasting import POINT_MODEL
from panelcast.plans.panels import read_enriched_panel
from panelcast.runtime import (
    run_concurrently,
    materialize,
    create_local_df,
    repartition_across_cores,
)
from panelcast.sources import filesystem
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace

_ROLES = ("incumbent", "challenger")
_PREDICTION_SCHEMA = (
    "geo string, plant_id bigint, category string, period date, quantity double,"
    " incumbent_prediction double, challenger_prediction double"
)
_REVIEW_SCHEMA = (
    "year int, n_train bigint, incumbent_year int, incumbent_rmse double, challenger_rmse double,"
    " promoted boolean, in_service int"
)


class ModelRegistry:
    """Store point model versions and their reviews under ``registry/`` in a workspace.

    A version is identified by its review year, or None for the initial version. The review record
    is written last, so an interrupted review leaves the production version unchanged.
    """

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self._store = Workspace(self._spark, workspace.path("registry"))

    def reviewed_years(self) -> list[int]:
        """Return the years with a completed review, in ascending order."""
        dir_names = filesystem.children(self._spark, self._store.path("reviews"))
        return sorted(
            int(name) for name in dir_names if self._store.has(f"reviews/{name}")
        )

    def reviews(self) -> DataFrame:
        """Return each review's RMSEs, promotion decision and resulting ``in_service`` version."""
        return self._of_all_reviews("reviews", _REVIEW_SCHEMA)

    def predictions(self) -> DataFrame:
        """Return the predictions and actuals used in all completed reviews."""
        return self._of_all_reviews("predictions", _PREDICTION_SCHEMA)

    def in_service(self) -> int | None:
        """Return the current production version."""
        years = self.reviewed_years()
        return (
            self._store.load(f"reviews/{years[-1]}").first().in_service
            if years
            else None
        )

    def has(self, version: int | None) -> bool:
        return self._store.has(_folder(version))

    def add(self, version: int | None, trees: DataFrame) -> None:
        self._store.write(_folder(version), trees)

    def load(self, version: int | None) -> Forest:
        trees = self._store.load(_folder(version))
        return load_forests(trees, [POINT_MODEL], required=False)[POINT_MODEL]

    def review(self, year: int, rows: DataFrame, n_train: int) -> None:
        """Promote the year's challenger if it strictly beats the incumbent's RMSE on ``rows``."""
        incumbent = self.in_service()
        prediction_cols = [f"{role}_prediction" for role in _ROLES]
        scored = score(
            rows,
            dict(zip(prediction_cols, map(self.load, (incumbent, year)))),
            POINT_FEATURES,
        )
        predictions = scored.select(*PLANT_KEYS, "period", "quantity", *prediction_cols)
        rmse_exprs = (
            sqrt(avg((col("quantity") - col(name)) ** 2)) for name in prediction_cols
        )
        old_rmse, new_rmse = (
            self._store.save(f"predictions/{year}", predictions)
            .agg(*rmse_exprs)
            .first()
        )
        record = (
            year,
            n_train,
            incumbent,
            old_rmse,
            new_rmse,
            new_rmse < old_rmse,
            year if new_rmse < old_rmse else incumbent,
        )
        self._store.write(
            f"reviews/{year}", create_local_df(self._spark, [record], _REVIEW_SCHEMA)
        )

    def _of_all_reviews(self, kind: str, schema: str) -> DataFrame:
        yearly_dfs = (
            self._store.load(f"{kind}/{year}") for year in self.reviewed_years()
        )
        return union_batches([create_local_df(self._spark, [], schema), *yearly_dfs])


def _folder(version: int | None) -> str:
    return f"versions/{version or 'initial'}"


@job
def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    first_year: int = 2023,
    params: PooledTreeParams = PooledTreeParams(),
) -> DataFrame:
    """Evaluate the point model year by year against a challenger trained on all earlier rows.

    The initial incumbent comes from the model store. A challenger is promoted only if it performs
    better on its holdout year. The result contains both predictions for each row of a reviewed
    year, joined with that year's review record. Completed reviews are final: a rerun on the same
    workspace resumes with later years, so run the job only once a year's reports are complete.
    """
    registry = ModelRegistry(Workspace(spark, workspace))
    panel = repartition_across_cores(
        read_enriched_panel(spark, data_dir, workspace), *PLANT_KEYS
    )
    features = materialize(build_feature_table(panel, PLANT_KEYS, POINT_FEATURES))
    period_year = F.year("period")
    counts_by_year = dict(features.groupBy(period_year).count().collect())
    cutoff_year = max(
        first_year - 1, min(counts_by_year, default=0), *registry.reviewed_years()
    )
    pending_years = sorted(year for year in counts_by_year if year > cutoff_year)

    def register_version(year: int | None) -> None:
        if year is None:
            trees = read_table(spark, data_dir, "stored_trees")
        else:
            train_df = features.filter(period_year < year)
            trees = fit_pooled_trees(
                train_df, POINT_FEATURES, {POINT_MODEL: None}, params
            )
        registry.add(year, trees.filter(col("model_name") == POINT_MODEL))

    # Challengers do not depend on promotion decisions, so train them concurrently.
    run_concurrently(
        spark,
        *(
            partial(register_version, version)
            for version in (None, *pending_years)
            if not registry.has(version)
        ),
    )
    for year in pending_years:
        n_train = sum(
            count for train_year, count in counts_by_year.items() if train_year < year
        )
        registry.review(year, features.filter(period_year == year), n_train)
    # Safe to broadcast: there is at most one review per calendar year.
    reviews = broadcast(registry.reviews().drop("in_service"))
    return registry.predictions().join(reviews, period_year == col("year")).drop("year")
