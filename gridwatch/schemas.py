"""Declared schemas: stored tables, decoded payloads and produced rows.

Nothing in the library infers a schema. Tables are read with these
``StructType`` constants, and JSON payloads are decoded against them, so a
stray property or a malformed record cannot change a job's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEASURES = ("count", "mean", "stddev", "sum", "min", "max", "first", "last")
_MEASURE_FIELDS = (("count", L), ("mean", D), ("stddev", D), ("sum", D),
                   ("min", D), ("max", D), ("first", D), ("last", D))

# --- stored tables -------------------------------------------------------
METRIC_LOG = _struct(("msg_offset", L), ("topic_part", I), ("msg_key", S),
                     ("payload", S), ("arrived_at", TS))
SCADA_BATCHES = _struct(("message_id", S), ("mqtt_topic", S), ("payload", S),
                        ("publish_time", TS))
TAG_RULES = _struct(("rule_id", L), ("match_prefix", S), ("strip_text", S))
DEVICE_RECORDS = _struct(("time", L), ("sku", S), ("dev_id", S), ("volts", D),
                         ("amps", D), ("power_w", D), ("temp_c", D))
#: Keyed partial summary; times are epoch milliseconds.
KEYED_STATS = _struct(("key", S), ("ts", L), ("ts_end", L), *_MEASURE_FIELDS)
STAT_PARTIALS = _struct(*[(f.name, f.dataType) for f in KEYED_STATS.fields], ("side", S))
HIERARCHY_STATS = _struct(("client_slug", S), ("plant_slug", S), ("device_type", S),
                          ("source_key", S), ("stream_name", S), *_MEASURE_FIELDS,
                          ("updated_at", DT))
STATS_CURRENT = HIERARCHY_STATS
#: Window statistics history row, partitioned by ``day`` (yyyyMMdd of ts_end).
STATS_HISTORY = _struct(("source_key", S), ("stream_name", S), ("ts", TS), ("ts_end", TS),
                        *_MEASURE_FIELDS, ("day", S))

TABLES = {
    "metric_messages": METRIC_LOG,
    "scada_batches": SCADA_BATCHES,
    "tag_rules": TAG_RULES,
    "device_records": DEVICE_RECORDS,
    "stat_partials": STAT_PARTIALS,
    "stats_current": STATS_CURRENT,
    "stats_history": STATS_HISTORY,
}

# --- decoded payloads ------------------------------------------------------
#: One metric message. Field and tag values stay text; numbers are read later.
METRIC_MESSAGE = _struct(("timestamp", S), ("name", S),
                         ("fields", T.MapType(S, S)), ("tags", T.MapType(S, S)))
SCADA_ITEM = _struct(("t", S), ("ta", S), ("q", S), ("v", S))
SCADA_PAYLOAD = _struct(("data", T.ArrayType(SCADA_ITEM)))
#: The same with items as JSON text, for payloads in which some item is not an object.
SCADA_LOOSE_PAYLOAD = _struct(("data", T.ArrayType(S)))

# --- produced rows -----------------------------------------------------------
SERIES_WINDOW_STATS = _struct(("source_key", S), ("stream_name", S), ("measurement", S),
                              ("ts", TS), ("ts_end", TS), *_MEASURE_FIELDS)
WINDOW_STATS = _struct(("source_key", S), ("stream_name", S), ("ts", TS), ("ts_end", TS),
                       *_MEASURE_FIELDS)
