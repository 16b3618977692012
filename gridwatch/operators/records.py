"""Wide device records, keyed points and their export layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.functions import epoch_seconds_floor, millis_to_timestamp
from gridwatch.operators.sequence import previous_value
from gridwatch.operators.stats import summary_aggs
from gridwatch.schemas import MEASURES

#: Measure columns of a device record.
RECORD_MEASURES = ("volts", "amps", "power_w", "temp_c")
#: Parts of a hierarchy key ``client.plant.type.source.stream``.
HIERARCHY_PARTS = ("client_slug", "plant_slug", "device_type", "source_key", "stream_name")
#: Target key of the current-state table (the device type is an attribute).
CURRENT_STATE_KEY = ("client_slug", "plant_slug", "source_key", "stream_name")


def record_points(records: DataFrame, measures: Sequence[str] = RECORD_MEASURES) -> DataFrame:
    """One point ``(key, ts, value)`` per record and non-NULL measure.

    ``key`` is ``dev_id.measure``; ``ts`` stays epoch milliseconds.
    """
    long_form = records.select("dev_id", "time", *measures).unpivot(
        ["dev_id", "time"], list(measures), "measure", "value")
    return long_form.where(F.col("value").isNotNull()).select(
        F.concat(F.col("dev_id"), F.lit("."), F.col("measure")).alias("key"),
        F.col("time").alias("ts"), F.col("value").cast("double").alias("value"))


def point_order() -> Column:
    """First/last order of points: time, then value."""
    return F.struct("ts", "value")


def point_stats(points: DataFrame, keys: Sequence[str] = ("key",)) -> DataFrame:
    """One unwindowed summary per key; ``ts``/``ts_end`` are the time bounds (ms)."""
    out = points.groupBy(*keys).agg(F.min("ts").alias("ts"), F.max("ts").alias("ts_end"),
                                    *summary_aggs(F.col("value"), point_order()))
    return out.select(*keys, "ts", "ts_end", *MEASURES)


def point_window_stats(points: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Summaries per key and tumbling window of the point time."""
    timed = points.withColumn("_t", millis_to_timestamp(F.col("ts"))).where(F.col("_t").isNotNull())
    out = timed.groupBy("key", F.window("_t", width).alias("w")).agg(*summary_aggs(F.col("value"), point_order()))
    return out.select("key", F.col("w.start").alias("ts"), F.col("w.end").alias("ts_end"), *MEASURES)


def device_stat_rows(keyed_stats: DataFrame, now: Column | None = None) -> DataFrame:
    """Export layout: key split at its first dot, times in seconds, main measures."""
    key = F.col("key")
    dot = F.instr(key, ".")
    create_t = F.unix_seconds(F.current_timestamp() if now is None else now)
    return keyed_stats.select(
        F.substring_index(key, ".", 1).alias("dev_id"),
        F.when(dot > 0, F.expr("substring(key, instr(key, '.') + 1)")).otherwise(F.lit("")).alias("p_id"),
        epoch_seconds_floor(F.col("ts")).alias("rec_t"), create_t.alias("create_t"),
        "count", F.col("mean").alias("avg"), "sum", "min", "max", "stddev")


def with_hierarchy(keyed_stats: DataFrame) -> DataFrame:
    """Split dotted keys into the five hierarchy columns; adds ``key_parts``."""
    parts = F.split(F.col("key"), r"\.")
    out = keyed_stats.withColumn("key_parts", F.size(parts))
    for i, name in enumerate(HIERARCHY_PARTS):
        out = out.withColumn(name, F.get(parts, i))
    return out


def hierarchy_stat_rows(keyed_stats: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """Rows for the current-state table from keys with at least five parts.

    ``updated_at`` is the UTC date of ``ts_end`` (epoch ms). With
    ``keep_order_columns`` the source ``key`` and ``ts_end`` stay attached, to
    choose among rows that land on the same target key.
    """
    split = with_hierarchy(keyed_stats).where(F.col("key_parts") >= 5)
    cols = [*HIERARCHY_PARTS, *MEASURES,
            F.to_date(millis_to_timestamp(F.col("ts_end"))).alias("updated_at")]
    if keep_order_columns:
        cols += [F.col("key").alias("source_full_key"), F.col("ts_end").alias("source_ts_end")]
    return split.select(*cols)


def hierarchy_rejects(keyed_stats: DataFrame) -> DataFrame:
    """Keys with fewer than five parts, which cannot address the target table."""
    return (with_hierarchy(keyed_stats).where(F.col("key_parts") < 5)
            .select("key", "ts", "ts_end", F.lit("short_key").alias("reason")))


def latest_per_target(incoming: DataFrame, keys: Sequence[str] = CURRENT_STATE_KEY) -> DataFrame:
    """Keep one incoming row per target key: greatest source ``ts_end``, then key text."""
    cols = [c for c in incoming.columns if c not in keys]
    best = incoming.groupBy(*keys).agg(F.max_by(F.struct(*cols),
                                                F.struct("source_ts_end", "source_full_key")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def current_rows(batches: DataFrame, keys: Sequence[str] = CURRENT_STATE_KEY, batch: str = "batch_id") -> DataFrame:
    """The current-state table that upserting ``batches`` in order of their numbers gives.

    The last batch with a key decides its measures and ``updated_at``, and the
    first one its ``device_type``. Nothing is merged with earlier measures.
    """
    values = (*MEASURES, "updated_at")
    rows = batches.groupBy(*keys).agg(F.min_by("device_type", batch).alias("device_type"),
                                      F.max_by(F.struct(*values), batch).alias("_r"))
    return rows.select(*keys, "device_type", "_r.*").select(*HIERARCHY_PARTS, *values)


def reading_gaps(points: DataFrame, min_gap_ms: int) -> DataFrame:
    """Gaps longer than ``min_gap_ms`` between consecutive reading times per key.

    Repeated points at the same time count once. Rows: ``key, gap_start``
    (the last time before the gap), ``gap_end`` (the next time) and
    ``gap_ms``.
    """
    times = points.select("key", "ts").distinct()
    with_prev = previous_value(times, ["key"], "ts", out="gap_start")
    gap = F.col("ts") - F.col("gap_start")
    return (with_prev.where(F.col("gap_start").isNotNull() & (gap > F.lit(min_gap_ms)))
            .select("key", "gap_start", F.col("ts").alias("gap_end"), gap.alias("gap_ms")))
