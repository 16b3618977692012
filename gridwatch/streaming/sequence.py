"""Per-key message numbering on a stream.

Each micro-batch is numbered in ``(arrival, offset)`` order by the batch
operator, which spreads a key with many rows over many tasks, and goes on from
what each key has had so far. Those counts (one row per key) are written next
to the batch's rows under its number, so a replayed batch finds the counts
before it unchanged and replaces its own output. On a log read in offset order
(arrival increases with offset) the numbers equal the batch running count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwatch.operators.sequence import running_count
from gridwatch.sinks.files import write_batch


def _number_batch(target: str, counts: str, keys: Sequence[str], order: Sequence[str], out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            numbered = running_count(batch, keys, order, out)
            seen = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_seen"))
            if batch_id:
                before = batch.sparkSession.read.schema(seen.schema).parquet(f"{counts}/batch_id={batch_id - 1}")
                numbered = (numbered.join(before, list(keys), "left")
                            .withColumn(out, F.col(out) + F.coalesce("_seen", F.lit(0))).drop("_seen"))
                seen = seen.unionByName(before).groupBy(*keys).agg(F.sum("_seen").alias("_seen"))
            write_batch(numbered, target, batch_id)
            write_batch(seen, counts, batch_id)
        finally:
            batch.unpersist()
    return write


def number_stream(stream: DataFrame, target: str, counts: str, checkpoint: str, keys: Sequence[str],
                  order: Sequence[str], out: str = "seq", available_now: bool = False) -> StreamingQuery:
    """Write the rows of ``stream`` to ``target`` with ``out``: earlier rows of the same key.

    ``order`` must be a total order within each key. ``target``, ``counts``
    and ``checkpoint`` belong together: start all three anew or none. Keys
    must not be NULL. A long-running stream should have
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` on, since every batch
    is checkpointed once.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_number_batch(target, counts, keys, order, out)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
