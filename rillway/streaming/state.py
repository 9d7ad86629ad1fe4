"""Per-key state for jobs that process each key's records in order.

``applyInPandasWithState`` would send all of a key's records in a batch to one task. These jobs
keep their state in a table instead and process each micro-batch with the batch operators, which
split hot keys. State is stored per batch, so a retried batch starts from the same state.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rillway.operators.running import (
    Total,
    aggregate_totals,
    with_contributions,
    add_running_totals,
)
from rillway.operators.skew import RangeSplits
from rillway.sources.stored import StoredTable
from rillway.sources.upserts import UpsertTable
from rillway.streaming.notes import BatchMetadataLog
from rillway.streaming.runner import CheckpointConfig, start_batches


class OutOfOrder(ValueError):
    """Raised when a record arrives out of order for its key, invalidating written totals."""


class RunningTotalsState:
    """Running totals carried across micro-batches. Keys must not be null.

    Rows within a batch are ordered by ``seq``. A batch with a ``seq`` below the highest seen for
    the same key is rejected, unless ``by_arrival`` is set to apply batches in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        totals: Mapping[str, Total],
        by_arrival: bool = False,
    ):
        seq = col("seq")
        seq_stats = {
            "rows": Total.count(),
            "first": Total.least(seq),
            "last": Total.greatest(seq),
        }
        self._keys = list(keys)
        self._totals = totals
        self._by_arrival = by_arrival
        self._kept = {**totals, **seq_stats}
        self._saved = UpsertTable(
            spark, path, lambda df: aggregate_totals(df, keys, self._kept)
        )
        self._highest_seq = BatchMetadataLog(spark, f"{path}/highest_seq")

    def advance(
        self, batch_df: DataFrame, batch_id: int, include_current: bool = True
    ) -> DataFrame:
        """Upsert the batch's contributions into state and return its rows with running totals."""
        self._saved.upsert(with_contributions(batch_df, self._kept), batch_id)
        delta_df = self._saved.read_batches([batch_id])
        row_count, min_seq, max_seq = delta_df.agg(
            F.sum("rows"), F.min("first"), F.max("last")
        ).first()
        previous_df = (
            self._saved.rows_changed_by(batch_id, self._keys) if batch_id else None
        )

        previous_max_seq = self._highest_seq.get(batch_id - 1, -math.inf)
        if row_count and min_seq <= previous_max_seq and not self._by_arrival:
            self._require_order(delta_df, previous_df)
        self._highest_seq.add(
            batch_id, max(previous_max_seq, max_seq) if row_count else previous_max_seq
        )
        return add_running_totals(
            batch_df,
            self._keys,
            ["seq"],
            self._totals,
            opening=previous_df,
            include_current=include_current,
            slices=RangeSplits.spaced(delta_df, row_count or 0, self._keys, "seq"),
        )

    def _require_order(self, delta_df: DataFrame, previous_df: DataFrame) -> None:
        previous_seq_df = previous_df.select(*self._keys, col("last").alias("earlier"))
        out_of_order_df = delta_df.join(previous_seq_df, self._keys).where(
            "first < earlier"
        )
        if violation := out_of_order_df.select("first", "earlier", *self._keys).first():
            raise OutOfOrder(
                f"seq {violation[0]} of {violation[2:]} came after its seq {violation[1]}; "
                "start anew with the files in order or in one batch, or run a backfill"
            )


def start_changelog(
    stream: DataFrame,
    key: str,
    totals: Mapping[str, Total],
    output_path: str,
    progress: CheckpointConfig,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Append one row per record to ``output_path``: its ``seq``, its key and the key's new totals.

    ``prepare`` transforms each micro-batch into the records to aggregate.
    """
    state = RunningTotalsState(
        stream.sparkSession, progress.path("totals"), [key], totals
    )
    changelog = StoredTable(stream.sparkSession, output_path)

    def append_updates(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(
            state.advance(prepare(batch_df), batch_id).select("seq", key, *totals),
            batch_id,
        )

    return start_batches(stream, append_updates, [changelog], progress)
