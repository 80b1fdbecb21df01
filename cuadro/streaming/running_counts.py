"""Running grouped counts kept in a table while rows stream in.

A Structured Streaming aggregation holds the running totals in its state
store; in update mode every micro-batch emits only the groups whose totals
changed.  ``foreachBatch`` upserts those rows into a table kept as numbered
snapshots, snapshot ``batch_id + 1`` being the previous snapshot with the
batch's groups replaced.  A micro-batch replayed after a failure rewrites the
same snapshot from the same inputs, and a restart from the checkpoint resumes
after the last committed batch, so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadro.operators.tables import read_current, write_snapshot


def upsert_batches(table_path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing the rows of ``keys`` (NULL matches NULL)."""
    keys = list(keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.persist()
        base = read_current(spark, table_path, before=batch_id + 1)
        if base is None:
            merged = updates
        else:
            cond = None
            for k in keys:
                c = base[k].eqNullSafe(updates[k])
                cond = c if cond is None else cond & c
            kept = base.join(updates, cond, "left_anti")
            merged = kept.unionByName(updates.select(*base.columns))
        write_snapshot(merged, table_path, batch_id + 1)
        updates.unpersist()

    return apply


def run_counts(spark: SparkSession, stream: DataFrame, keys: Sequence[str], aggs: Sequence,
               table_path: str, checkpoint: str) -> StreamingQuery:
    """Aggregate ``stream`` by ``keys`` and keep the totals in ``table_path``;
    processes everything available now, then stops."""
    totals = stream.groupBy(*keys).agg(*aggs)
    query = (totals.writeStream.outputMode("update")
             .foreachBatch(upsert_batches(table_path, keys))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def read_counts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current totals table."""
    return read_current(spark, table_path)

