"""SCADA batch normalisation.

A bus message is ``{"data": [{"t": ms, "ta": tag path, "q": quality, "v": value}, ...]}``
with an ``mqtt_topic`` attribute ``gateway/<site>/<table>``. Each item becomes a
reading with site, asset, tag name, text value and quality, routed to the
table the topic names. Nothing here shuffles except the optional
redelivery de-duplication and the large-rule-table path of tag resolution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.functions import decimal_text_value, millis_to_timestamp, parse_object, unquote_json_specials

#: Text removed from topics before splitting them into site and table.
GATEWAY_PREFIX = "gateway/"
#: Rule tables up to this size are inlined as one expression (no join).
MAX_INLINE_RULES = 512

_OK = "ok"


def drop_redeliveries(batches: DataFrame) -> DataFrame:
    """Each delivered message once; a redelivery repeats the whole row.

    Only the message ids are grouped to find the repeated ones. The payloads
    of all other messages stay where they are, as long as the repeated ids
    are few enough for adaptive execution to send them to every task.
    """
    repeated = (batches.groupBy(F.col("message_id").alias("_id")).agg(F.count(F.lit(1)).alias("_times"))
                .where("_times > 1").select("_id"))
    same = F.col("message_id").eqNullSafe(F.col("_id"))
    copies = batches.join(repeated, same, "left_semi").distinct()
    return batches.join(repeated, same, "left_anti").unionByName(copies)


def decode_batches(batches: DataFrame) -> DataFrame:
    """Attach ``items`` (array of t/ta/q/v structs) and a message ``status``.

    Status, first that applies: ``no_topic`` (topic NULL or empty),
    ``malformed`` (payload not a JSON object), ``no_data`` (``data``
    missing, not an array or empty), else ``ok``. Unknown properties of the
    message and of its items are ignored. An element that is not an object
    is an item without fields.
    """
    # One odd element makes Spark drop the whole array; only such payloads
    # are parsed again, element by element.
    loose = F.from_json("payload", schemas.SCADA_LOOSE_PAYLOAD)["data"]
    one_by_one = F.transform(loose, lambda item: F.from_json(item, schemas.SCADA_ITEM))
    items = F.when(F.col("_object").isNotNull(), F.coalesce(F.col("_object.data"), one_by_one))
    topic = F.col("mqtt_topic")
    status = (F.when(topic.isNull() | (topic == ""), "no_topic")
              .when(F.col("_object").isNull(), "malformed")
              .when(F.coalesce(F.size("items"), F.lit(0)) > 0, _OK)
              .otherwise("no_data"))
    return (parse_object(batches, "payload", schemas.SCADA_PAYLOAD, "_object")
            .withColumn("items", items).withColumn("status", status).drop("_object"))


def explode_items(decoded: DataFrame) -> DataFrame:
    """One row per item of each decodable message, fields as text.

    ``item_index`` is the 0-based array position; a missing or NULL item
    field becomes ''. Every delivered row is exploded, redeliveries too.
    """
    ok = decoded.where(F.col("status") == _OK)
    exploded = ok.select("message_id", "mqtt_topic", "publish_time",
                         F.posexplode("items").alias("item_index", "item"))
    return exploded.select(
        "message_id", F.col("item_index").cast("int").alias("item_index"), "mqtt_topic", "publish_time",
        *[F.coalesce(unquote_json_specials(F.col(f"item.{f}")), F.lit("")).alias(f) for f in ("t", "ta", "q", "v")])


def message_rejects(decoded: DataFrame) -> DataFrame:
    """Message-level rejects: ``message_id, item_index (NULL), reason``."""
    return decoded.where(F.col("status") != _OK).select(
        "message_id", F.lit(None).cast("int").alias("item_index"), F.col("status").alias("reason"))


def all_rejects(decoded: DataFrame, rules: DataFrame) -> DataFrame:
    """Message-level and item-level rejects in one pass over the messages.

    An undecodable message takes part as a single item without an index.
    """
    blank = F.array(F.struct(*(F.lit("").alias(f) for f in ("t", "ta", "q", "v"))))
    items = decoded.select("message_id", "mqtt_topic", "publish_time", "status", F.posexplode(
        F.when(F.col("status") == _OK, F.col("items")).otherwise(blank)).alias("item_index", "item"))
    fields = [F.coalesce(F.col(f"item.{f}"), F.lit("")).alias(f) for f in ("t", "ta", "q", "v")]
    checked = normalize_items(items.select("message_id", "mqtt_topic", "publish_time", "status", "item_index", *fields), rules)
    whole = F.col("status") != _OK
    return checked.where(whole | F.col("reject_reason").isNotNull()).select(
        "message_id", F.when(~whole, F.col("item_index")).cast("int").alias("item_index"),
        F.when(whole, F.col("status")).otherwise(F.col("reject_reason")).alias("reason"))


# --- topics ----------------------------------------------------------------
def topic_parts(topic: Column) -> tuple[Column, Column, Column]:
    """``(site_id, dest_table, part_count)`` of a topic.

    Every ``gateway/`` is removed, then the text is split on ``/``; the
    first part is the site and the second the destination table (NULL when
    there is none). Further parts are ignored, and empty ones at the end don't
    count.
    """
    parts = F.split(F.rtrim(F.replace(topic, F.lit(GATEWAY_PREFIX), F.lit("")), F.lit("/")), "/")
    count = F.size(parts)
    return F.get(parts, 0), F.when(count >= 2, F.get(parts, 1)), count


def route_topics(batches: DataFrame) -> DataFrame:
    """Distinct topics with site, destination table and delivered-message count."""
    counted = batches.where(F.col("mqtt_topic").isNotNull()).groupBy("mqtt_topic").agg(
        F.count(F.lit(1)).alias("messages"))
    site, table, _ = topic_parts(F.col("mqtt_topic"))
    return counted.select("mqtt_topic", site.alias("site_id"), table.alias("dest_table"), "messages")


# --- tag rules ---------------------------------------------------------------
def _apply_rule(df: DataFrame, ta: str) -> DataFrame:
    """Given ``_rule_id`` / ``_strip`` columns, add ``rule_id, asset, tag_name``."""
    stripped = F.replace(F.col(ta), F.col("_strip"), F.lit(""))
    trimmed = F.regexp_replace(stripped, r"\.+$", "")
    out = df.withColumn("_trimmed_tag", trimmed)
    dot = F.instr(F.col("_trimmed_tag"), ".")
    asset = F.substring_index(F.col("_trimmed_tag"), ".", 1)
    tag_name = F.when(dot > 0, F.expr("substring(_trimmed_tag, instr(_trimmed_tag, '.') + 1)")).otherwise(F.lit(""))
    matched = F.col("_rule_id").isNotNull()
    return (out.withColumn("rule_id", F.col("_rule_id"))
            .withColumn("asset", F.when(matched, asset))
            .withColumn("tag_name", F.when(matched, tag_name))
            .drop("_trimmed_tag", "_rule_id", "_strip"))


def _inline_rules(df: DataFrame, rules: list, ta: str) -> DataFrame:
    # Longest prefix first; equal prefixes resolve to the smallest rule id.
    ordered = sorted(rules, key=lambda r: (-len(r["match_prefix"]), r["rule_id"]))
    col = F.col(ta)
    rid = reduce(lambda acc, r: acc.when(col.startswith(F.lit(r["match_prefix"])), F.lit(r["rule_id"])),
                 ordered[1:], F.when(col.startswith(F.lit(ordered[0]["match_prefix"])), F.lit(ordered[0]["rule_id"])))
    strip = reduce(lambda acc, r: acc.when(col.startswith(F.lit(r["match_prefix"])), F.lit(r["strip_text"])),
                   ordered[1:], F.when(col.startswith(F.lit(ordered[0]["match_prefix"])), F.lit(ordered[0]["strip_text"])))
    return df.withColumn("_rule_id", rid.cast("bigint")).withColumn("_strip", strip)


def _joined_rules(df: DataFrame, rules: DataFrame, ta: str) -> DataFrame:
    """Longest-prefix match for large rule tables: one left join per prefix length.

    Each join is on equality with the tag's start and keeps every row once, so
    the plan holds no state and works on streams as well.
    """
    lengths = sorted((r[0] for r in rules.select(F.length("match_prefix")).distinct().collect()), reverse=True)
    first = rules.groupBy("match_prefix").agg(F.min_by(F.struct("rule_id", "strip_text"), "rule_id").alias("_r"))
    out = df
    for n in lengths:
        own = first.where(F.length("match_prefix") == n).select(F.col("match_prefix").alias(f"_p{n}"), F.col("_r").alias(f"_r{n}"))
        out = out.join(own, (F.substring(ta, 1, n) == F.col(f"_p{n}")), "left")
    best = F.coalesce(*(F.col(f"_r{n}") for n in lengths))
    return (out.withColumn("_rule_id", best["rule_id"]).withColumn("_strip", best["strip_text"])
            .drop(*(f"{c}{n}" for n in lengths for c in ("_p", "_r"))))


def attach_rules(df: DataFrame, rules: DataFrame, ta: str = "ta") -> DataFrame:
    """Add ``rule_id, asset, tag_name`` by the longest matching rule prefix.

    The matching rule's ``strip_text`` is removed everywhere from the tag,
    trailing dots are dropped and the rest is split at its first dot. With
    no matching rule all three are NULL.
    """
    n = rules.count()
    if n == 0:
        return _apply_rule(df.withColumn("_rule_id", F.lit(None).cast("bigint"))
                           .withColumn("_strip", F.lit(None).cast("string")), ta)
    if n <= MAX_INLINE_RULES:
        return _apply_rule(_inline_rules(df, rules.select("rule_id", "match_prefix", "strip_text").collect(), ta), ta)
    return _apply_rule(_joined_rules(df, rules, ta), ta)


def resolve_tags(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct tag path with its rule, asset and tag name, or unresolved."""
    tags = items.select("ta").distinct()
    out = attach_rules(tags, rules)
    resolved = F.col("rule_id").isNotNull() & (F.col("asset") != "")
    return out.select("ta", "rule_id",
                      F.when(resolved, F.col("asset")).alias("asset"),
                      F.when(resolved, F.col("tag_name")).alias("tag_name"),
                      resolved.alias("resolved"))


# --- normalisation -------------------------------------------------------------
_WHOLE_NUMBER = r"^[+-]?\d+\z"


def normalize_items(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Items with site, table, asset, tag, times and a ``reject_reason``.

    The reason is NULL for a kept item, else the first that applies:
    ``topic_segments``, ``unknown_tag``, ``empty_asset``, ``bad_time``.
    ``created_at`` is the publish (ingest) time in whole seconds.

    Time and reason come from a one-element generator. Spark would otherwise
    copy all tag rules into every filter on them, and such a filter grows too
    large for the JVM to compile.
    """
    site, table, n_parts = topic_parts(F.col("mqtt_topic"))
    with_rules = attach_rules(items, rules)
    rec = F.when(F.col("t").rlike(_WHOLE_NUMBER), F.col("t").try_cast("bigint"))
    reason = (F.when(n_parts < 2, "topic_segments")
              .when(F.col("rule_id").isNull(), "unknown_tag")
              .when(F.col("asset") == "", "empty_asset")
              .when(F.col("_rec").isNull(), "bad_time"))
    checked = F.struct(F.col("_rec").alias("rec_date_time"), reason.alias("reject_reason"))
    return (with_rules.withColumn("site_id", site).withColumn("dest_table", table)
            .withColumn("created_at", F.unix_seconds("publish_time"))
            .withColumn("_rec", rec).select("*", F.inline(F.array(checked))).drop("_rec"))


def _reading_columns() -> list:
    return ["message_id", "item_index", "dest_table", "site_id", "asset", "tag_name",
            F.col("v").alias("tag_value"), F.col("q").alias("quality"), "rec_date_time", "created_at"]


def kept_readings(normalized: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Normalised readings of the items that passed every check.

    ``extra`` names further columns to carry along (``publish_time``, say).
    """
    return normalized.where(F.col("reject_reason").isNull()).select(*_reading_columns(), *extra)


def item_rejects(normalized: DataFrame) -> DataFrame:
    """Item-level rejects: ``message_id, item_index, reason``."""
    return normalized.where(F.col("reject_reason").isNotNull()).select(
        "message_id", "item_index", F.col("reject_reason").alias("reason"))


def wind_rows(readings: DataFrame, table: str = "wind") -> DataFrame:
    """Wind layout: asset as turbine, event time in ms, ingest seconds."""
    return readings.where(F.col("dest_table") == table).select(
        F.col("asset").alias("turbine"), "tag_name", "tag_value", "quality", "rec_date_time", "created_at")


def solar_rows(readings: DataFrame, table: str = "solar") -> DataFrame:
    """Solar layout: asset as root; ``created_at`` is the event time in seconds."""
    rec = F.col("rec_date_time")
    return readings.where(F.col("dest_table") == table).select(
        F.col("asset").alias("root"), "tag_name", "tag_value", "quality",
        ((rec - F.pmod(rec, F.lit(1000))) / 1000).cast("bigint").alias("created_at"))


def with_numeric_value(readings: DataFrame, default: float | None = -9999.0) -> DataFrame:
    """Add ``value``: ``tag_value`` as a number, ``default`` when not numeric."""
    return readings.withColumn("value", decimal_text_value(F.col("tag_value"), default))


def composite_keys(readings: DataFrame) -> DataFrame:
    """Dotted keys at four levels; empty parts are kept."""
    def dotted(*cols):
        return F.concat_ws(".", *[F.col(c) for c in cols])
    return readings.select(
        "message_id", "item_index",
        dotted("site_id", "asset", "tag_name").alias("key_site_asset_tag"),
        dotted("site_id", "asset").alias("key_site_asset"),
        dotted("site_id", "tag_name").alias("key_site_tag"),
        dotted("asset", "tag_name").alias("key_asset_tag"))


def reading_lines(readings: DataFrame) -> DataFrame:
    """``tag_name / rec_date_time => tag_value`` text line per reading."""
    return readings.withColumn("line", F.concat(
        F.col("tag_name"), F.lit(" / "), F.col("rec_date_time").cast("string"), F.lit(" => "), F.col("tag_value")))


def reading_order() -> Column:
    """First/last order of SCADA readings: time, then message id text, then item."""
    return F.struct("rec_date_time", "message_id", "item_index")


def with_event_timestamp(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` (TIMESTAMP) from ``rec_date_time`` milliseconds."""
    return readings.withColumn("event_time", millis_to_timestamp(F.col("rec_date_time")))
