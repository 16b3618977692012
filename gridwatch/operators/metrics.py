"""Metric log decoding: messages, readings, keys, rejects and archives.

A metric log record carries one JSON message::

    {"timestamp": "dd/MM/yy-HH:mm:ss", "name": ...,
     "fields": {measure: value, ...}, "tags": {"tenant_id": ..., "device_id": ...}}

Decoding runs once per record with a declared schema; every later step
reads the decoded struct, so the payload is never parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.functions import (
    json_number, last_of_each_key, parse_day_first, parse_object, second_floor, unquote_json_specials)

#: Tags that name a series: tenant (source) and device (stream).
TENANT_TAG, DEVICE_TAG = "tenant_id", "device_id"
#: Stand-in for a missing key part.
MISSING_KEY = "NA"
#: Drift tolerance in seconds: beyond it a reading is late or future-dated.
DRIFT_TOLERANCE_SECONDS = 86400

_OK, _EMPTY, _MALFORMED = "ok", "empty", "malformed"


def decode_metric_log(log: DataFrame) -> DataFrame:
    """Attach the decoded message and a decode status to each log record.

    Adds ``message`` (struct of ``schemas.METRIC_MESSAGE``) and ``decode_status``:
    ``ok`` for a JSON object, ``empty`` for a NULL or blank payload,
    ``malformed`` for anything else (bad or truncated JSON, text behind the
    object, arrays, the ``null`` literal, scalars). Unknown properties are
    ignored, and ``fields`` or ``tags`` that are not objects count as missing.
    Field values are kept as text, with bare ``NaN`` / ``Infinity`` tokens
    unquoted. Of a repeated field or tag name the last one counts.
    """
    status = (F.when(F.col("message").isNotNull(), _OK)
              .when(F.col("payload").isNull() | F.col("payload").rlike(r"^\s*$"), _EMPTY)
              .otherwise(_MALFORMED))
    fields = F.transform_values(last_of_each_key(F.col("message.fields")), lambda _k, v: unquote_json_specials(v))
    tags = last_of_each_key(F.col("message.tags"))
    return (parse_object(log, "payload", schemas.METRIC_MESSAGE, "message")
            .withColumn("decode_status", status)
            .withColumn("message", F.col("message").withField("fields", fields).withField("tags", tags)))


def accepted_messages(decoded: DataFrame) -> DataFrame:
    """Records whose payload decoded to a message object."""
    return decoded.where(F.col("decode_status") == _OK)


def metric_rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: ``msg_offset, payload, reason`` (``empty``/``malformed``)."""
    return (decoded.where(F.col("decode_status") != _OK)
            .select("msg_offset", "payload", F.col("decode_status").alias("reason")))


def message_columns(accepted: DataFrame) -> DataFrame:
    """Flat message view: ``msg_offset, timestamp, name, fields, tags``."""
    return accepted.select("msg_offset", "message.timestamp", "message.name",
                           "message.fields", "message.tags")


def _tag(name: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("message.tags"), F.lit(name)), F.lit(MISSING_KEY))


def with_series_key(accepted: DataFrame) -> DataFrame:
    """Add ``source_key`` (tenant tag) and ``stream_name`` (device tag), 'NA' if absent."""
    return accepted.withColumn("source_key", _tag(TENANT_TAG)).withColumn("stream_name", _tag(DEVICE_TAG))


def with_event_time(accepted: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``now``, ``event_time`` and ``time_defaulted``.

    ``now`` defaults to the record's arrival time truncated to the second
    (the wall clock when the record was consumed). A timestamp that is not
    exact ``dd/MM/yy-HH:mm:ss`` text falls back to ``now`` and is flagged.
    """
    now_col = second_floor(F.col("arrived_at")) if now is None else now
    parsed = parse_day_first(F.col("message.timestamp"))
    return (accepted.withColumn("now", now_col)
            .withColumn("time_defaulted", parsed.isNull())
            .withColumn("event_time", F.coalesce(parsed, F.col("now"))))


def with_drift(df: DataFrame, tolerance_seconds: int = DRIFT_TOLERANCE_SECONDS) -> DataFrame:
    """Add ``drift`` (now minus event time, whole seconds) and ``timeliness``.

    ``late`` beyond +tolerance, ``future`` beyond -tolerance, else ``on_time``;
    both boundaries are on time.
    """
    drift = F.unix_seconds("now") - F.unix_seconds("event_time")
    timeliness = (F.when(F.col("drift") > tolerance_seconds, "late")
                  .when(F.col("drift") < -tolerance_seconds, "future")
                  .otherwise("on_time"))
    return df.withColumn("drift", drift).withColumn("timeliness", timeliness)


def classified_messages(log: DataFrame, now: Column | None = None,
                        tolerance_seconds: int = DRIFT_TOLERANCE_SECONDS) -> DataFrame:
    """Accepted messages with series key, event time, drift and timeliness."""
    accepted = accepted_messages(decode_metric_log(log))
    return with_drift(with_event_time(with_series_key(accepted), now), tolerance_seconds)


def readings_from_messages(messages: DataFrame) -> DataFrame:
    """One reading per entry of each message's ``fields`` object.

    Adds ``measurement`` (field name, case kept), ``value_text`` (the field
    as text) and ``value`` (double, NULL when the text is not a number).
    Messages without fields give no readings.
    """
    exploded = messages.select("*", F.explode("message.fields").alias("measurement", "value_text"))
    return exploded.withColumn("value", json_number(F.col("value_text")))


_READING_COLUMNS = ("msg_offset", "source_key", "stream_name", "measurement", "value",
                    "event_time", "time_defaulted", "arrived_at", "drift", "timeliness")


def metric_readings(log: DataFrame, now: Column | None = None,
                    tolerance_seconds: int = DRIFT_TOLERANCE_SECONDS) -> DataFrame:
    """Readings of the metric log with key, event time, drift and timeliness."""
    return readings_from_messages(classified_messages(log, now, tolerance_seconds)).select(*_READING_COLUMNS)


def on_time_values(readings: DataFrame) -> DataFrame:
    """On-time readings that carry a numeric value (the aggregation input)."""
    return readings.where((F.col("timeliness") == "on_time") & F.col("value").isNotNull())


def explode_tags(accepted: DataFrame) -> DataFrame:
    """Long form of the tags map: ``msg_offset, tag_key, tag_value``."""
    return accepted.select("msg_offset", F.explode("message.tags").alias("tag_key", "tag_value"))


def raw_archive_rows(readings_with_text: DataFrame) -> DataFrame:
    """All-text archive rows of readings for later replay.

    ``timestamp_data`` is the event time and ``insertion_time`` the arrival
    second, both ``yyyy-MM-dd HH:mm:ss``; ``stream_value`` is the field text.
    """
    fmt = "yyyy-MM-dd HH:mm:ss"
    return readings_with_text.select(
        "msg_offset", "measurement", "source_key", "stream_name",
        F.date_format("event_time", fmt).alias("timestamp_data"),
        F.date_format(second_floor(F.col("arrived_at")), fmt).alias("insertion_time"),
        F.col("value_text").alias("stream_value"))

