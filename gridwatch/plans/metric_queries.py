"""Jobs over the metric log (``metric_messages``).

Every job decodes the log once with the declared message schema and works
on columns from there; only the log's own table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.functions import day_label
from gridwatch.operators import metrics as M
from gridwatch.operators import stats as S
from gridwatch.operators import timeliness as TL
from gridwatch.operators.sequence import running_count
from gridwatch.plans.common import reading_order, tables

SERIES = ("source_key", "stream_name", "measurement")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "metric_messages")[0]


def metric_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each log record into timestamp text, name and text maps."""
    return M.message_columns(M.accepted_messages(M.decode_metric_log(_log(spark, tables_dir))))


def metric_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records that are not a JSON object, with reason empty/malformed."""
    return M.metric_rejects(M.decode_metric_log(_log(spark, tables_dir)))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each message; arrival second when the text is not exact."""
    accepted = M.accepted_messages(M.decode_metric_log(_log(spark, tables_dir)))
    return M.with_event_time(accepted).select("msg_offset", "message.timestamp", "event_time", "time_defaulted")


def series_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenant and device of each message, 'NA' for a missing tag."""
    accepted = M.accepted_messages(M.decode_metric_log(_log(spark, tables_dir)))
    return M.with_series_key(accepted).select("msg_offset", "source_key", "stream_name")


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag entry of each message."""
    return M.explode_tags(M.accepted_messages(M.decode_metric_log(_log(spark, tables_dir))))


def classify_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift against the arrival second, and the late / on_time / future class."""
    msgs = M.classified_messages(_log(spark, tables_dir))
    return msgs.select("msg_offset", "event_time", "now", "drift", "timeliness")


def metric_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per measurement field, with key, event time, drift and class."""
    return M.metric_readings(_log(spark, tables_dir))


def _on_time_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.on_time_values(metric_readings(spark, tables_dir))


def series_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute statistics per tenant, device and measurement (batch form)."""
    return S.window_stats(_on_time_values(spark, tables_dir), SERIES, reading_order())


def measurement_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute statistics per tenant and measurement across its devices."""
    readings = _on_time_values(spark, tables_dir).drop("stream_name").withColumnRenamed("measurement", "stream_name")
    return S.window_stats(readings, ("source_key", "stream_name"), reading_order())


def frequent_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement window statistics of the allow-listed measurement names."""
    return S.frequent_streams(measurement_window_stats(spark, tables_dir), "stream_name")


def partition_by_end_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement window statistics labelled with the day of their window end."""
    return measurement_window_stats(spark, tables_dir).withColumn("day", day_label(F.col("ts_end")))


def partition_by_start_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement window statistics labelled with the day of their window start."""
    return measurement_window_stats(spark, tables_dir).withColumn("day", day_label(F.col("ts")))


def metric_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value (as text) and last event time per series and 15-minute window."""
    return S.last_values(_on_time_values(spark, tables_dir), SERIES, reading_order())


def series_current_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest on-time reading ever seen per series, value as text."""
    return S.last_values(_on_time_values(spark, tables_dir), SERIES, reading_order(), width=None)


def seed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-reading summaries of on-time readings."""
    return S.seed_stats(_on_time_values(spark, tables_dir), ("msg_offset", *SERIES))


def moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments of finite on-time readings per tenant and measurement."""
    readings = metric_readings(spark, tables_dir).where(F.col("timeliness") == "on_time")
    return S.moments(readings, ("source_key", "measurement"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classified_messages(_log(spark, tables_dir))


def drift_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean drift in seconds per tenant over messages with a real event time."""
    msgs = _messages(spark, tables_dir).where(~F.col("time_defaulted"))
    return TL.drift_summary(msgs, ("source_key",))


def series_timeliness_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and device: message counts by timeliness class and defaulted."""
    return TL.timeliness_counts(_messages(spark, tables_dir), ("source_key", "stream_name"))


def minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their one-minute event-time window."""
    return TL.minute_windows(metric_readings(spark, tables_dir)).select(
        "msg_offset", "measurement", "event_time", "window_start", "window_end")


def rewindow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their 15-minute event-time window."""
    return TL.rewindow(metric_readings(spark, tables_dir)).select(
        "msg_offset", "measurement", "event_time", "window_start", "window_end")


def source_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, how many accepted messages arrived before each one."""
    msgs = M.with_series_key(M.accepted_messages(M.decode_metric_log(_log(spark, tables_dir))))
    msgs = msgs.select("msg_offset", "source_key", "stream_name", "arrived_at")
    seq = running_count(msgs, ["source_key"], ["arrived_at", "msg_offset"])
    return seq.select("msg_offset", "source_key", "stream_name", "seq")


def metric_quarantine_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and quarantined log records per log partition and arrival hour.

    A producer that starts sending empty or malformed payloads shows up as a
    jump in its partition's quarantined share.
    """
    decoded = M.decode_metric_log(_log(spark, tables_dir))
    status = F.col("decode_status")
    return (decoded.groupBy("topic_part", F.date_trunc("hour", F.col("arrived_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(status == "ok", 1)).alias("accepted"),
                 F.count(F.when(status == "empty", 1)).alias("empty"),
                 F.count(F.when(status == "malformed", 1)).alias("malformed")))
