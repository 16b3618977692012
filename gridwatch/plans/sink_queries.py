"""Batch jobs that write tables: quarantines, routed outputs, exports and
day-partitioned history maintenance. The ``*_into`` functions take their
target as an argument; the others write a new table under the shared
folder and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwatch import schemas
from gridwatch.functions import day_label, seconds_then_long
from gridwatch.operators import metrics as M
from gridwatch.operators import records as R
from gridwatch.operators import stats as S
from gridwatch.plans import device_queries as DQ
from gridwatch.plans import metric_queries as MQ
from gridwatch.plans import scada_queries as SQ
from gridwatch.plans.common import read_back, tables
from gridwatch.session import ensure_checkpoint_dir, ensure_utc, fresh_dir
from gridwatch.sinks.entities import entity_rows, write_entities
from gridwatch.sinks.files import append_table, read_windowed_text, tiered_stats, windowed_text, write_batch, write_by_day

HISTORY_COLUMNS = schemas.STATS_HISTORY.fieldNames()
#: Number of the batch that a current-state table starts with.
SEED_BATCH = -1


def _written(spark: SparkSession, df: DataFrame, label: str, partition_by=(), shards=None) -> DataFrame:
    run = fresh_dir(spark, label)
    append_table(df, f"{run}/table", shards=shards, partition_by=partition_by)
    return read_back(spark, df.schema, f"{run}/table", df.columns)


def metric_ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable log records written to a quarantine table."""
    return _written(spark, MQ.metric_rejects(spark, tables_dir), "metric-quarantine")


def metric_timeliness_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written to late / on_time / future outputs; returns the side outputs."""
    cols = ["msg_offset", "measurement", "source_key", "stream_name", "event_time", "drift", "timeliness"]
    routed = _written(spark, MQ.metric_readings(spark, tables_dir).select(*cols), "timeliness-routes",
                      partition_by=("timeliness",))
    return routed.where(F.col("timeliness") != "on_time")


def metric_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time readings appended to the all-text raw archive table."""
    log = tables(spark, tables_dir, "metric_messages")[0]
    readings = M.readings_from_messages(M.classified_messages(log)).where(F.col("timeliness") == "on_time")
    return _written(spark, M.raw_archive_rows(readings), "raw-archive")


def scada_ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SCADA messages and items that cannot be normalised, in a quarantine table."""
    return _written(spark, SQ.scada_ingest_rejects(spark, tables_dir), "scada-quarantine")


def scada_wind_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind rows appended to the wind destination table."""
    return _written(spark, SQ.scada_wind_rows(spark, tables_dir), "wind-table")


def scada_solar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar rows appended to the solar destination table."""
    return _written(spark, SQ.scada_solar_rows(spark, tables_dir), "solar-table")


def device_stats_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-point device statistics appended to an export table in batches."""
    return _written(spark, DQ.device_stat_rows(spark, tables_dir), "device-export", shards=4)


_ENTITY = T.StructType([T.StructField(n, T.StringType()) for n in
                        ("namespace", "parent_kind", "parent_name", "kind", "id", "content")])


def stats_entity_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history row exported as a keyed entity in JSON lines."""
    ensure_utc(spark)
    run = fresh_dir(spark, "entities")
    history = tables(spark, tables_dir, "stats_history")[0]
    write_entities(entity_rows(history, kind="spoint_stat", namespace="telemetry"), f"{run}/entities")
    return spark.read.schema(_ENTITY).json(f"{run}/entities")


def windowed_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines written as text, one output per day and window label."""
    ensure_utc(spark)
    run = fresh_dir(spark, "text-export")
    windowed_text(SQ.windowed_lines(spark, tables_dir), f"{run}/text")
    return read_windowed_text(spark, f"{run}/text")


def frequent_stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics to a batched full table, allow-listed ones to a hot table."""
    ensure_utc(spark)
    run = fresh_dir(spark, "tiered-sink")
    stats = MQ.series_window_stats(spark, tables_dir)
    tiered_stats(stats, f"{run}/full", f"{run}/hot", S.FREQUENT_STREAMS, shards=5)
    return read_back(spark, stats.schema, f"{run}/hot", stats.columns)


# --- history maintenance against a given target ---------------------------------
def history_rows(series_stats: DataFrame) -> DataFrame:
    """Series window statistics in history layout.

    The history keys a series by tenant and ``device.measurement``; ``day``
    is the window's end day.
    """
    return series_stats.select(
        "source_key", F.concat_ws(".", "stream_name", "measurement").alias("stream_name"),
        "ts", "ts_end", *schemas.MEASURES, day_label(F.col("ts_end")).alias("day"))


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return read_back(spark, schemas.STATS_HISTORY, target, HISTORY_COLUMNS)


def append_history_into(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Append measurement window statistics to the history at ``target``."""
    new = MQ.partition_by_end_day(spark, tables_dir).select(*HISTORY_COLUMNS)
    write_by_day(new, target, mode="append")
    return read_history(spark, target)


def replace_history_days_into(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Replace the end days the new window statistics touch; other days stay."""
    new = history_rows(MQ.series_window_stats(spark, tables_dir))
    write_by_day(new, target, mode="truncate")
    return read_history(spark, target)


def late_backfill_into(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Recompute every end day touched by late readings and replace those days.

    The affected days come from the late readings' window ends; the new rows
    are all windows ending on those days, from on-time and late readings
    together (future readings excluded).
    """
    log = tables(spark, tables_dir, "metric_messages")[0]
    readings = (M.metric_readings(log).where(F.col("value").isNotNull() & (F.col("timeliness") != "future"))
                .withColumn("_late", (F.col("timeliness") == "late").cast("int")))
    order = seconds_then_long(F.unix_seconds("event_time"), F.col("msg_offset"))
    keys = ("source_key", "stream_name", "measurement")
    # One aggregation over the log, flagging windows that hold late
    # readings. The aggregates (far smaller than the log) are checkpointed
    # once, so the log is read and parsed once for both uses below; the day
    # list is tiny and the semi-join runs on aggregates.
    ensure_checkpoint_dir(spark)
    windows = (readings.groupBy(*keys, F.window("event_time", S.WINDOW_WIDTH).alias("w"))
               .agg(*S.summary_aggs(F.col("value"), order), F.max("_late").alias("_late"))
               .select(*keys, F.col("w.start").alias("ts"), F.col("w.end").alias("ts_end"), *schemas.MEASURES,
                       "_late")).checkpoint(eager=True)
    days = (windows.where(F.col("_late") == 1).select(day_label(F.col("ts_end")).alias("day")).distinct())
    new = history_rows(windows).join(days, "day", "left_semi")
    write_by_day(new, target, mode="truncate")
    return read_history(spark, target)


def seed_history(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Create a history table at ``target`` holding ``rows`` as stored."""
    write_by_day(rows.select(*HISTORY_COLUMNS), target, mode="append")


def hierarchy_stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged summaries split for the current-state table; short keys to a reject table."""
    ensure_utc(spark)
    run = fresh_dir(spark, "hierarchy-rows")
    ensure_checkpoint_dir(spark)
    merged = DQ.merge_stats(spark, tables_dir).checkpoint()
    append_table(R.hierarchy_rejects(merged), f"{run}/rejects")
    rows = R.hierarchy_stat_rows(merged)
    append_table(rows, f"{run}/rows")
    return read_back(spark, rows.schema, f"{run}/rows", rows.columns)


def device_upsert_into(spark: SparkSession, tables_dir: str, table: str, batch_id: int) -> DataFrame:
    """Device-records job: point summaries upserted into the current-state table.

    Point keys with fewer than five parts cannot address the table; they go
    to ``<table>_rejects`` (replaced per batch) and are not written.
    """
    ensure_checkpoint_dir(spark)
    points = DQ.point_stats(spark, tables_dir).checkpoint()
    R.hierarchy_rejects(points).write.mode("overwrite").parquet(f"{table}_rejects/batch_id={batch_id}")
    return upsert_current_into(spark, R.hierarchy_stat_rows(points, keep_order_columns=True), table, batch_id)


def seed_current(rows: DataFrame, table: str) -> None:
    """Create a current-state table at ``table`` that holds ``rows``."""
    write_batch(rows, table, SEED_BATCH)


def upsert_current_into(spark: SparkSession, incoming: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Apply one upsert batch to the current-state table at ``table``; returns the table.

    Only the incoming rows are written, into a folder of the batch. A repeated
    batch replaces its own rows, and the largest number wins, so numbers grow
    over the table's life.
    """
    write_batch(R.latest_per_target(incoming).select(*schemas.STATS_CURRENT.fieldNames()), table, batch_id)
    stored = T.StructType([*schemas.STATS_CURRENT.fields, T.StructField("batch_id", T.LongType())])
    return R.current_rows(spark.read.schema(stored).parquet(table))
