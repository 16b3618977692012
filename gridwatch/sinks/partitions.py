"""Writes into partition folders with few files each and no overloaded task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_ADAPTIVE = "spark.sql.adaptive.enabled"


def write_partitions(df: DataFrame, target: str, mode: str, partition_by: Sequence[str], fmt: str = "parquet",
                     **options: str) -> None:
    """Write ``df`` into a folder for each value of ``partition_by``.

    Rows are gathered by folder, and a folder with much data is written by as
    many tasks as its measured size needs. That takes adaptive execution,
    which Spark turns off in the session of a stateful stream; a micro-batch that
    has been computed can be written with it all the same.
    """
    conf = df.sparkSession.conf
    before = conf.get(_ADAPTIVE)
    conf.set(_ADAPTIVE, "true")
    try:
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        rows.write.format(fmt).mode(mode).options(**options).partitionBy(*partition_by).save(target)
    finally:
        conf.set(_ADAPTIVE, before)
