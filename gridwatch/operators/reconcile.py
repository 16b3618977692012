"""Stored statistics windows checked against the log they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.functions import day_label

WINDOW = ("source_key", "stream_name", "ts")


def compare_windows(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Every window of either side: whether the log has it (``in_log``) and how many rows store it (``stored``).

    Both sides are reduced to their windows and meet in one shuffle.
    """
    valued = readings.where(F.col("timeliness").isin("on_time", "late") & F.col("value").isNotNull())
    log = valued.select("source_key", "stream_name", F.window("event_time", "15 minutes").start.alias("ts"),
                        F.lit(1).alias("in_log"), F.lit(0).alias("stored"))
    kept = history.where("count > 0").select(*WINDOW, F.lit(0).alias("in_log"), F.lit(1).alias("stored"))
    return (log.unionByName(kept).groupBy(*WINDOW)
            .agg((F.max("in_log") > 0).alias("in_log"), F.sum("stored").alias("stored"))
            .withColumn("day", day_label(F.col("ts") + F.expr("INTERVAL 15 MINUTES"))))


def missing_windows(windows: DataFrame) -> DataFrame:
    """The backfill list: windows of the log that the history lacks."""
    return windows.where("in_log and stored = 0").select(*WINDOW, "day")


def count_differences(windows: DataFrame) -> DataFrame:
    """Per tenant and end day, how the log's windows and the stored ones differ."""
    count = lambda condition, name: F.count_if(F.expr(condition)).alias(name)
    return windows.groupBy("source_key", "day").agg(
        count("in_log", "log_windows"), count("stored > 0", "stored_windows"), count("in_log and stored = 0", "missing"),
        count("stored > 0 and not in_log", "unsupported"), F.sum(F.greatest(F.col("stored") - 1, F.lit(0))).alias("extra_rows"))
