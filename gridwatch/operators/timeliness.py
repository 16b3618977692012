"""Event-time windows and the late / on-time / future split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMELINESS_CLASSES = ("late", "on_time", "future")


def assign_window(readings: DataFrame, width: str, time: str = "event_time") -> DataFrame:
    """Add ``window_start`` / ``window_end`` of the tumbling window holding ``time``.

    A reading exactly on a boundary starts its window. Stateless: nothing is
    aggregated at this width.
    """
    w = F.window(time, width)
    return (readings.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def minute_windows(readings: DataFrame, time: str = "event_time") -> DataFrame:
    """One-minute tumbling windows (the ingest granularity)."""
    return assign_window(readings, "1 minute", time)


def rewindow(readings: DataFrame, width: str = "15 minutes", time: str = "event_time") -> DataFrame:
    """Move readings to wider tumbling windows (15 minutes by default)."""
    return assign_window(readings, width, time)


def split_by_timeliness(classified: DataFrame) -> dict[str, DataFrame]:
    """The three outputs keyed by class; together they hold every row once."""
    return {c: classified.where(F.col("timeliness") == c) for c in TIMELINESS_CLASSES}


def side_outputs(classified: DataFrame) -> DataFrame:
    """Late and future rows only, the ones routed away from aggregation."""
    return classified.where(F.col("timeliness") != "on_time")


def timeliness_counts(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: total, on_time, late, future and defaulted message counts."""
    def n(cond):
        return F.count(F.when(cond, 1))
    return messages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        n(F.col("timeliness") == "on_time").alias("on_time"),
        n(F.col("timeliness") == "late").alias("late"),
        n(F.col("timeliness") == "future").alias("future"),
        n(F.col("time_defaulted")).alias("defaulted"))


def drift_summary(messages: DataFrame, by: Sequence[str], drift: str = "drift",
                  count_name: str = "messages") -> DataFrame:
    """Mean drift (seconds) and the number of rows behind it, per group."""
    return messages.groupBy(*by).agg(F.avg(F.col(drift).cast("double")).alias("drift"),
                                     F.count(F.lit(1)).alias(count_name))
