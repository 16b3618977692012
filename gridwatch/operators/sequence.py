"""Per-key running counts that stay balanced when one key dominates.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every
row of a key to one task. Here the rows are range-partitioned on
``(key, order...)`` instead, so a hot key spans many partitions; each
partition numbers its rows locally, and a small table of per-partition
block sizes (one row per key and partition) supplies the offset of every
block. The result equals the window function's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.session import ensure_checkpoint_dir


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  out: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``out``: how many rows of the same key come earlier in ``order``.

    ``order`` must be a total order within each key (end it with a unique
    column); the first row of a key gets 0.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order]
    ensure_checkpoint_dir(spark)
    # The row numbers are read twice (block sizes, then the join back), so
    # they are materialised once: two separately planned evaluations could
    # draw different range bounds and number rows differently.
    tagged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())).checkpoint(eager=True)
    blocks = tagged.groupBy("_pid", *keys).agg(F.min("_row").alias("_first_row"),
                                               F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    joined = tagged.join(blocks.select("_pid", *keys, "_first_row", "_before"), on=["_pid", *keys])
    return (joined.withColumn(out, (F.col("_before") + F.col("_row") - F.col("_first_row")).cast("bigint"))
            .drop("_pid", "_row", "_first_row", "_before"))


def previous_value(df: DataFrame, keys: Sequence[str], order: str, out: str = "previous",
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``order`` value of the previous row of the same key.

    ``order`` must be unique within a key (de-duplicate first). The rows are
    range-partitioned on ``(keys, order)`` and checkpointed, so partition ids
    stay fixed; a lag inside each (partition, key) block handles all but a
    block's first row, which takes the last value of the key's previous
    block from a small per-block table. A hot key spreads over many blocks.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    tagged = (df.repartitionByRange(n, *keys, order)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    inside = Window.partitionBy("_pid", *keys).orderBy(order)
    lagged = tagged.withColumn(out, F.lag(order).over(inside))
    blocks = tagged.groupBy("_pid", *keys).agg(F.max(order).alias("_block_last"))
    earlier = Window.partitionBy(*keys).orderBy("_pid")
    blocks = blocks.withColumn("_before", F.lag("_block_last").over(earlier)).select("_pid", *keys, "_before")
    joined = lagged.join(blocks, on=["_pid", *keys])
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_before"))).drop("_pid", "_before")
