"""Keep each series' monthly totals in keyed streaming state, so a batch reads only its own keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, element_at, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from panelcast.functions.dates import month_index, month_start
from panelcast.operators.rows import drop_incomplete

_HISTORY_SCHEMA = "months array<int>, values array<double>"
_STATE_SCHEMA = "totals map<string, map<int, double>>"


def stream_updated_series(
    reports: DataFrame, keys: Sequence[str], across: str
) -> DataFrame:
    """Emit the full history of each series updated by a micro-batch of typed reports.

    Totals match ``aggregate_monthly``. State per series is bounded by the number of months.

    Spark builds several pandas DataFrames per state entry, which costs far more than the sums.
    Series that differ only in ``across``, a low-cardinality string key, therefore share an entry.
    """
    state_keys = [key for key in keys if key != across]
    month = month_index("period").cast("int")
    quantity = coalesce("quantity", lit(0.0))
    valid_df = drop_incomplete(reports, [*keys, "period"])
    points_df = valid_df.select(
        *state_keys, across, month.alias("month"), quantity.alias("quantity")
    )
    input_columns = points_df.columns

    # Stateful functions get no map-side aggregation, and one series may hold a third of the rows.
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(input_columns[:-1], use_threads=False)
            yield from groups.aggregate([("quantity", "sum")]).rename_columns(
                input_columns
            ).to_batches()

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        totals = defaultdict(dict, state.get[0] if state.exists else {})
        updated = set()
        for pdf in pdfs:
            for subkey, month_idx, value in zip(*pdf.to_numpy().T[len(state_keys) :]):
                totals[subkey][month_idx] = totals[subkey].get(month_idx, 0) + value
                updated.add(subkey)
        state.update((dict(totals),))
        histories = [
            (*key, subkey, *zip(*sorted(totals[subkey].items())))
            for subkey in sorted(updated)
        ]
        yield pd.DataFrame(
            np.array(histories, object), columns=output_columns, dtype=object
        )

    output_schema = StructType(
        [
            *points_df.select(*state_keys, across).schema,
            *StructType.fromDDL(_HISTORY_SCHEMA),
        ]
    )
    output_columns = pd.Index(output_schema.names)
    return (
        points_df.mapInArrow(pre_aggregate, points_df.schema.toNullable())
        .groupBy(*state_keys)
        .applyInPandasWithState(
            update_state,
            output_schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("last_period", month_start(element_at("months", -1)))
    )
