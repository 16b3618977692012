"""Jobs over SCADA batches (``scada_batches``) and the tag rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwatch.functions import day_label
from gridwatch.operators import scada as SC
from gridwatch.operators.stats import summary_aggs
from gridwatch.operators.timeliness import drift_summary
from gridwatch.plans.common import tables
from gridwatch.schemas import MEASURES


def _decoded(spark: SparkSession, tables_dir: str, once: bool = False) -> DataFrame:
    batches = tables(spark, tables_dir, "scada_batches")[0]
    if once:
        batches = SC.drop_redeliveries(batches)
    return SC.decode_batches(batches)


def scada_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of each decodable message, fields as text."""
    return SC.explode_items(_decoded(spark, tables_dir))


def _normalized(spark: SparkSession, tables_dir: str, once: bool = False) -> DataFrame:
    rules = tables(spark, tables_dir, "tag_rules")[0]
    return SC.normalize_items(SC.explode_items(_decoded(spark, tables_dir, once)), rules)


def scada_readings(spark: SparkSession, tables_dir: str, once: bool = False,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Normalised readings: site, table, asset, tag, value and quality text, times."""
    return SC.kept_readings(_normalized(spark, tables_dir, once), extra)


def scada_ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message or item that cannot be normalised, with one reason."""
    return SC.all_rejects(_decoded(spark, tables_dir), tables(spark, tables_dir, "tag_rules")[0])


def scada_wind_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind-farm layout of the normalised readings."""
    return SC.wind_rows(scada_readings(spark, tables_dir))


def scada_solar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar-plant layout of the normalised readings."""
    return SC.solar_rows(scada_readings(spark, tables_dir))


def resolve_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct tag path resolved to asset and tag name, or unresolved."""
    rules = tables(spark, tables_dir, "tag_rules")[0]
    return SC.resolve_tags(scada_explode(spark, tables_dir), rules)


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct topic with its site, destination table and message count."""
    return SC.route_topics(tables(spark, tables_dir, "scada_batches")[0])


def numeric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric value of every normalised reading, -9999.0 when not numeric."""
    return SC.with_numeric_value(scada_readings(spark, tables_dir)).select(
        "message_id", "item_index", "tag_value", "value")


def composite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted series keys at four levels for every normalised reading."""
    return SC.composite_keys(scada_readings(spark, tables_dir))


def render_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text line per normalised reading."""
    return SC.reading_lines(scada_readings(spark, tables_dir)).select("line")


def _numeric_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = SC.with_numeric_value(scada_readings(spark, tables_dir, once=True), default=None)
    return readings.where(F.col("value").isNotNull())


def scada_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute statistics per site, asset and tag of numeric readings."""
    readings = SC.with_event_timestamp(_numeric_once(spark, tables_dir)).where(F.col("event_time").isNotNull())
    keys = ("site_id", "asset", "tag_name")
    out = readings.groupBy(*keys, F.window("event_time", "15 minutes").alias("w")).agg(
        *summary_aggs(F.col("value"), SC.reading_order()))
    return out.select(*keys, F.col("w.start").alias("ts"), F.col("w.end").alias("ts_end"), *MEASURES)


def scada_tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unwindowed summary per site.asset.tag key, times in epoch ms."""
    readings = _numeric_once(spark, tables_dir).withColumn(
        "key", F.concat_ws(".", "site_id", "asset", "tag_name"))
    out = readings.groupBy("key").agg(F.min("rec_date_time").alias("ts"), F.max("rec_date_time").alias("ts_end"),
                                      *summary_aggs(F.col("value"), SC.reading_order()))
    return out.select("key", "ts", "ts_end", *MEASURES)


def scada_site_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay in seconds from reading time to publish time, per site."""
    readings = scada_readings(spark, tables_dir, once=True, extra=("publish_time",))
    delay = (F.unix_millis("publish_time") - F.col("rec_date_time")) / F.lit(1000.0)
    return drift_summary(readings.withColumn("delay", delay), ("site_id",), drift="delay", count_name="readings")


def windowed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines labelled with day and ``scada-HH:mm-HH:mm`` window."""
    rec = F.col("rec_date_time")
    readings = SC.reading_lines(scada_readings(spark, tables_dir)).where(
        (rec >= 0) & (rec < F.lit(253402300800000)))
    labelled = SC.with_event_timestamp(readings).withColumn("_w", F.window("event_time", "15 minutes"))
    label = F.concat(F.lit("scada-"), F.date_format("_w.start", "HH:mm"), F.lit("-"), F.date_format("_w.end", "HH:mm"))
    return labelled.select(day_label(F.col("_w.start")).alias("day"), label.alias("window_label"), "line")


def scada_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per site, destination table, reading day and quality code.

    Each delivered message item counts once; watching the share of each
    quality code per site and day shows plants whose sensors degrade.
    """
    readings = SC.with_event_timestamp(scada_readings(spark, tables_dir, once=True))
    counted = (readings.where(F.col("event_time").isNotNull())
               .groupBy("site_id", "dest_table", day_label(F.col("event_time")).alias("day"), "quality")
               .agg(F.count(F.lit(1)).alias("readings")))
    return counted.select("site_id", "dest_table", "day", "quality", "readings")


def scada_stale_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, asset and tag: last reading time and silence at the site's last publish.

    ``silent_seconds`` is the site's latest publish time minus the tag's
    latest reading time (milliseconds resolution, in seconds); large values
    point at dead sensors. The site's figure is taken from the rows per tag,
    so the readings are aggregated once.
    """
    readings = scada_readings(spark, tables_dir, once=True, extra=("publish_time",))
    tags = readings.groupBy("site_id", "asset", "tag_name").agg(
        F.max("rec_date_time").alias("last_reading"), F.count(F.lit(1)).alias("readings"),
        F.max(F.unix_millis("publish_time")).alias("_last_ms"))
    site_last = F.max("_last_ms").over(Window.partitionBy("site_id"))
    silent = (site_last - F.col("last_reading")) / F.lit(1000.0)
    return tags.select("site_id", "asset", "tag_name", "last_reading", "readings", silent.alias("silent_seconds"))
