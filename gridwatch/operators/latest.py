"""The latest earlier value per key, balanced when one key dominates.

A window function would send all rows of a key to one task. Here rows are
range-partitioned on the key and the order, so a hot key spans many
partitions. Values are carried forward within each partition, and a small
table with one row per key and partition carries them across.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.session import ensure_checkpoint_dir


def latest_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the same key up to and including the row.

    ``order`` must be total within each key. Keys must not be null. Rows that
    have no value at or before them get null.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # Written once: a second evaluation could draw other range bounds.
    placed = (df.withColumn(out, value).repartitionByRange(n, *keys, *order)
              .withColumn("_block", F.spark_partition_id())).checkpoint(eager=True)
    inside = Window.partitionBy("_block", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    position = F.when(F.col(out).isNotNull(), F.struct(*order))
    blocks = placed.groupBy("_block", *keys).agg(F.max_by(out, position).alias("_latest"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_latest", F.last("_latest", ignorenulls=True).over(before))
    carried = placed.withColumn(out, F.last(out, ignorenulls=True).over(inside))
    return (carried.join(blocks, ["_block", *keys])
            .withColumn(out, F.coalesce(out, "_latest")).drop("_block", "_latest"))
