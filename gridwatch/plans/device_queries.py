"""Jobs over device records and stored partial summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.functions import with_double_text
from gridwatch.operators import records as R
from gridwatch.operators import stats as S
from gridwatch.plans.common import tables
from gridwatch.session import ensure_checkpoint_dir
from gridwatch.schemas import MEASURES

#: Bounds that merge_stats_bounded stamps on its results (epoch ms):
#: 2024-03-01 00:00 to 2024-03-29 00:00 UTC.
BOUNDED_START_MS = 1709251200000
BOUNDED_END_MS = 1711670400000


def record_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide device records as keyed points, one per non-NULL measure."""
    return R.record_points(tables(spark, tables_dir, "device_records")[0])


def point_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per point key over all device records."""
    return R.point_stats(record_points(spark, tables_dir))


def device_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute summaries per point key."""
    return R.point_window_stats(record_points(spark, tables_dir))


def device_stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export layout of the per-point summaries."""
    return R.device_stat_rows(point_stats(spark, tables_dir))


def _partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "stat_partials")[0]


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial summaries merged to one summary per key."""
    return S.merge_summaries(_partials(spark, tables_dir), ("key",))


def merge_stats_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged summaries labelled with the fixed reporting bounds."""
    return S.merge_bounded(_partials(spark, tables_dir), ("key",),
                           F.lit(BOUNDED_START_MS).cast("bigint"), F.lit(BOUNDED_END_MS).cast("bigint"))


def union_merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partials plus fresh point summaries, merged per key.

    The merge reads its input twice (totals, then centred moments); the
    fresh summaries - one row per point key, far smaller than the records -
    are checkpointed once so the device records are aggregated only once.
    """
    ensure_checkpoint_dir(spark)
    fresh = point_stats(spark, tables_dir).checkpoint(eager=True)
    return S.union_merge(_partials(spark, tables_dir), fresh, ("key",))


def hierarchy_stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged summaries split into the current-state table's columns."""
    return R.hierarchy_stat_rows(merge_stats(spark, tables_dir))


def render_stat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged summaries as comma-separated text lines."""
    merged = merge_stats(spark, tables_dir)
    merged = with_double_text(merged, {m: f"{m}_text" for m in MEASURES[1:]})
    parts = [F.col("key"), F.col("ts").cast("string"), F.col("ts_end").cast("string"), F.col("count").cast("string")]
    parts += [F.col(f"{m}_text") for m in MEASURES[1:]]
    return merged.select("key", F.concat_ws(", ", *parts).alias("line"))


def stats_upsert_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert input from merged partials, with the columns that order it."""
    return R.hierarchy_stat_rows(merge_stats(spark, tables_dir), keep_order_columns=True)


def device_upsert_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert input from the per-point summaries of device records."""
    return R.hierarchy_stat_rows(point_stats(spark, tables_dir), keep_order_columns=True)


def device_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point keys of device records too short to address the current-state table.

    Keys need five dotted parts (client.plant.type.source.stream); shorter
    ones are quarantined here instead of being upserted.
    """
    return R.hierarchy_rejects(point_stats(spark, tables_dir))


#: A device point silent for longer than this (epoch ms) counts as a gap.
GAP_THRESHOLD_MS = 15 * 60 * 1000


def device_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than 15 minutes between consecutive readings of each device point."""
    return R.reading_gaps(record_points(spark, tables_dir), GAP_THRESHOLD_MS)
