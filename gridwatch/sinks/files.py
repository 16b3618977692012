"""Append, day-partitioned and text writers, batch and streaming.

Streaming writers use Spark's file sink, whose commit log in the target
folder makes each micro-batch visible exactly once: a batch retried after a
failure replaces its own uncommitted files instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwatch.sinks.partitions import write_partitions

DAY_COLUMN = "day"


def _sharded(df: DataFrame, shards: int | None) -> DataFrame:
    return df.repartition(shards) if shards else df


def append_table(df: DataFrame, target: str, shards: int | None = None, fmt: str = "parquet",
                 partition_by: Sequence[str] = (), options: dict | None = None) -> None:
    """Append a batch to ``target``, creating the table when absent."""
    writer = _sharded(df, shards).write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


def append_stream(df: DataFrame, target: str, checkpoint: str, interval: str | None = None,
                  shards: int | None = None, fmt: str = "parquet", available_now: bool = False,
                  partition_by: Sequence[str] = (), query_name: str | None = None) -> StreamingQuery:
    """Append every micro-batch of a stream to ``target`` exactly once.

    ``interval`` (for example ``"5 minutes"``) loads in periodic batches and
    ``shards`` sets the number of files per batch. ``available_now`` drains
    what is available and stops, for scheduled runs. Read positions and
    committed batches live in ``checkpoint``, so a restart resumes.
    """
    writer = (_sharded(df, shards).writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start(target)


def append_batched(df: DataFrame, target: str, checkpoint: str | None = None,
                   interval: str = "5 minutes", shards: int = 10, fmt: str = "parquet",
                   available_now: bool = False) -> StreamingQuery | None:
    """Periodic sharded appends; a table input is appended as one batch."""
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming append needs a checkpoint location")
        return append_stream(df, target, checkpoint, interval=interval, shards=shards, fmt=fmt,
                             available_now=available_now)
    append_table(df, target, shards=shards, fmt=fmt)
    return None


def write_by_day(df: DataFrame, target: str, mode: str = "append", fmt: str = "parquet",
                 shards: int | None = None) -> None:
    """Write rows into ``day`` partitions of ``target``.

    ``append`` adds files and never touches existing rows. ``truncate``
    replaces exactly the day partitions present in ``df`` and leaves every
    other partition's files as they are (dynamic partition overwrite); it
    is for batch input only, since a micro-batch would erase the rest of
    the days it touches.
    """
    if mode not in ("append", "truncate"):
        raise ValueError(f"mode must be 'append' or 'truncate', not {mode!r}")
    if df.isStreaming:
        raise ValueError("write_by_day takes a batch DataFrame; use append_stream for streams")
    # Rebalancing gathers small days in few files and splits a large day over several tasks.
    data = df.repartition(shards, DAY_COLUMN) if shards else df.hint("rebalance", DAY_COLUMN)
    writer = data.write.format(fmt).partitionBy(DAY_COLUMN)
    if mode == "append":
        writer.mode("append").save(target)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(target)


#: What a line of a text file can't hold, with its escape; the escape sign itself comes first.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def windowed_text(lines: DataFrame, target: str) -> None:
    """One text output per ``day`` and ``window_label``, one line per row.

    Line breaks within a row are percent-encoded, as are percent signs; ``read_windowed_text`` undoes it.
    """
    line = F.col("line")
    for sign, escape in _ESCAPES:
        line = F.replace(line, F.lit(sign), F.lit(escape))
    (lines.select("day", "window_label", line.alias("value"))
     .hint("rebalance", "day", "window_label")
     .write.mode("append").partitionBy("day", "window_label").text(target))


def read_windowed_text(spark: SparkSession, target: str) -> DataFrame:
    """The rows that ``windowed_text`` wrote: ``day``, ``window_label`` and ``line``."""
    line = F.col("value")
    for sign, escape in reversed(_ESCAPES):
        line = F.replace(line, F.lit(escape), F.lit(sign))
    stored = spark.read.schema("value string, day string, window_label string").text(target)
    return stored.select("day", "window_label", line.alias("line"))


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch into its own ``batch_id=<n>`` folder of ``target``.

    Overwriting the batch's folder makes a replayed batch replace, not
    duplicate, its earlier attempt; readers see ``batch_id`` as a column.
    """
    write_partitions(df, f"{target}/batch_id={batch_id}", "overwrite", partition_by, fmt)


def tiered_stats(stats: DataFrame, full_target: str, hot_target: str, hot_names: Sequence[str],
                 column: str = "measurement", shards: int | None = None) -> None:
    """Every row to the batched full table, allow-listed rows also to the hot table."""
    stats.persist()
    try:
        append_table(stats, full_target, shards=shards)
        append_table(stats.where(F.col(column).isin(*hot_names)), hot_target)
    finally:
        stats.unpersist()
