"""Mergeable per-series statistics.

A summary row carries ``count, mean, stddev (population), sum, min, max,
first, last`` plus its time bounds ``ts`` / ``ts_end``. Summaries are built
from raw readings with Spark's built-in aggregates (one hash exchange, with
map-side partial aggregation absorbing hot keys) and merged with the pooled
formula of Chan, Golub and LeVeque::

    count = sum count_i            sum = sum sum_i          mean = sum / count
    stddev = sqrt( sum count_i * (stddev_i^2 + (mean_i - mean)^2) / count )
    first  = first_i of the least (ts_i, first_i)
    last   = last_i of the greatest (ts_end_i, last_i)

The centred form keeps large readings (cumulative meters near 1e9) exact,
where ``E[x^2] - mean^2`` would cancel to zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.functions import with_double_text
from gridwatch.schemas import MEASURES

#: Default aggregation window of the statistics job.
WINDOW_WIDTH = "15 minutes"

#: Measurement names served from the low-latency table: the frequently read
#: plant measurements (matching is exact and case-sensitive).
FREQUENT_STREAMS = (
    "IRRADIATION", "AMBIENT_TEMPERATURE", "MODULE_TEMPERATURE", "WINDSPEED",
    "HUMIDITY", "RAIN", "SOLAR_STATUS", "ACTIVE_POWER", "CURRENT", "AC_VOLTAGE",
    "APPARENT_POWER", "DAILY_YIELD", "TOTAL_YIELD", "DC_CURRENT", "DC_POWER",
    "DC_VOLTAGE", "WATT_TOTAL", "Wh_DELIVERED", "Wh_RECEIVED", "VOLTAGE", "POWER",
)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def summary_aggs(value: Column, order: Column) -> list[Column]:
    """The eight measures over raw values; ``order`` ranks first and last.

    NaN and infinities take part as IEEE values (Spark orders NaN above
    every number for min and max). A single value has stddev 0.
    """
    return [
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stddev"),
        F.sum(value).alias("sum"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.min_by(value, order).alias("first"),
        F.max_by(value, order).alias("last"),
    ]


def window_stats(readings: DataFrame, keys: Sequence[str], order: Column,
                 value: str = "value", time: str = "event_time",
                 width: str = WINDOW_WIDTH) -> DataFrame:
    """Statistics per key and tumbling event-time window ``[ts, ts_end)``.

    ``order`` decides first and last (for example the packed key of
    ``functions.seconds_then_long``). Rows with a NULL value must be removed
    beforehand; empty windows give no row.
    """
    window = F.window(time, width)
    grouped = readings.groupBy(*keys, window.alias("window")).agg(*summary_aggs(F.col(value), order))
    # An average of its own would shuffle a second sum and count.
    mean = (F.col("sum") / F.col("count")).alias("mean")
    return grouped.select(*keys, F.col("window.start").alias("ts"), F.col("window.end").alias("ts_end"),
                          *(mean if m == "mean" else m for m in MEASURES))


def seed_stats(readings: DataFrame, keys: Sequence[str], value: str = "value",
               time: str = "event_time") -> DataFrame:
    """A one-reading summary per row, so raw rows can enter merges."""
    v = F.col(value)
    return readings.select(
        *keys, F.col(time).alias("ts"), F.col(time).alias("ts_end"),
        F.lit(1).cast("bigint").alias("count"), v.alias("mean"), F.lit(0.0).alias("stddev"),
        v.alias("sum"), v.alias("min"), v.alias("max"), v.alias("first"), v.alias("last"))


def restamp_stats(stats: DataFrame, ts: Column | None = None, ts_end: Column | None = None) -> DataFrame:
    """Replace either time bound of summaries, keeping their measures."""
    out = stats
    if ts is not None:
        out = out.withColumn("ts", ts)
    if ts_end is not None:
        out = out.withColumn("ts_end", ts_end)
    return out


def restamp_to_day(stats: DataFrame) -> DataFrame:
    """Bounds become the UTC day containing the old ``ts``."""
    day_start = F.date_trunc("day", F.col("ts"))
    return restamp_stats(stats, day_start, day_start + F.expr("INTERVAL 1 DAY"))


def _merged_columns(n: Column, s: Column, ts: Column, ts_end: Column, m2: Column,
                    first: Column, last: Column) -> list[Column]:
    return [ts.alias("ts"), ts_end.alias("ts_end"), n.alias("count"), (s / n).alias("mean"),
            F.sqrt(m2 / n).alias("stddev"), s.alias("sum"),
            F.col("min"), F.col("max"), first.alias("first"), last.alias("last")]


def merge_summaries(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge any number of summaries per key into one (skew-safe, two passes).

    Pass one totals count, sum and the time bounds per key with a partial
    hash aggregate, so a key holding a large share of the rows is combined
    on the map side. Pass two joins those totals back (adaptive execution
    broadcasts them when their measured size allows, and otherwise splits
    skewed partitions of a shuffled join) and sums the centred second
    moments. Summaries with ``count`` 0 are the identity; a key with only
    empty summaries gives no row.
    """
    live = stats.where(F.col("count") > 0)
    tk = [f"_k{i}" for i in range(len(keys))]
    totals = (live.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tk)])
              .agg(F.sum("count").alias("_n"), F.sum("sum").alias("_s"),
                   F.min("ts").alias("_ts"), F.max("ts_end").alias("_te")))
    cond = [live[k].eqNullSafe(totals[t]) for k, t in zip(keys, tk)]
    joined = live.join(totals, cond, "inner").withColumn("_mean", F.col("_s") / F.col("_n"))
    centred = F.col("count") * (F.col("stddev") * F.col("stddev")
                                + (F.col("mean") - F.col("_mean")) * (F.col("mean") - F.col("_mean")))
    merged = joined.groupBy(*keys).agg(
        F.max("_n").alias("_n"), F.max("_s").alias("_s"), F.max("_ts").alias("_ts"),
        F.max("_te").alias("_te"), F.sum(centred).alias("_m2"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.min(F.when(F.col("ts") == F.col("_ts"), F.col("first"))).alias("_first"),
        F.max(F.when(F.col("ts_end") == F.col("_te"), F.col("last"))).alias("_last"))
    return merged.select(*keys, *_merged_columns(F.col("_n"), F.col("_s"), F.col("_ts"), F.col("_te"),
                                                 F.col("_m2"), F.col("_first"), F.col("_last")))


def merge_small_groups(stats: DataFrame, keys: Sequence[str], distinct_rows: bool = False) -> DataFrame:
    """Merge summaries whose groups are small by construction (one exchange).

    For roll-ups of window statistics - an hour holds at most four
    15-minute windows of a series - the group totals come from a window
    function over the same hash partitioning the final aggregate reuses.
    With ``distinct_rows`` identical rows count once; they share the keys,
    so the de-duplication runs inside the same partitioning.
    """
    live = stats.where(F.col("count") > 0).repartition(*keys)
    if distinct_rows:
        live = live.dropDuplicates()
    w = Window.partitionBy(*keys)
    with_totals = (live.withColumn("_n", F.sum("count").over(w)).withColumn("_s", F.sum("sum").over(w))
                   .withColumn("_ts", F.min("ts").over(w)).withColumn("_te", F.max("ts_end").over(w)))
    mean = F.col("_s") / F.col("_n")
    centred = F.col("count") * (F.col("stddev") * F.col("stddev") + (F.col("mean") - mean) * (F.col("mean") - mean))
    merged = with_totals.groupBy(*keys).agg(
        F.max("_n").alias("_n"), F.max("_s").alias("_s"), F.max("_ts").alias("_ts"),
        F.max("_te").alias("_te"), F.sum(centred).alias("_m2"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.min(F.when(F.col("ts") == F.col("_ts"), F.col("first"))).alias("_first"),
        F.max(F.when(F.col("ts_end") == F.col("_te"), F.col("last"))).alias("_last"))
    return merged.select(*keys, *_merged_columns(F.col("_n"), F.col("_s"), F.col("_ts"), F.col("_te"),
                                                 F.col("_m2"), F.col("_first"), F.col("_last")))


def merge_bounded(stats: DataFrame, keys: Sequence[str], start: Column, end: Column) -> DataFrame:
    """Merge per key, then label every result with the given bounds (no filtering)."""
    return restamp_stats(merge_summaries(stats, keys), start, end)


def union_merge(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bag union of two summary collections, merged to one row per key."""
    cols = [*keys, "ts", "ts_end", *MEASURES]
    return merge_summaries(a.select(*cols).unionByName(b.select(*cols)), keys)


def hourly_rollup(history: DataFrame, keys: Sequence[str] = ("source_key", "stream_name")) -> DataFrame:
    """Roll window statistics up to UTC hours ``[ts, ts + 1 hour)`` per series."""
    rows = history.withColumn("_hour", F.date_trunc("hour", F.col("ts")))
    merged = merge_small_groups(rows, [*keys, "_hour"], distinct_rows=True)
    return merged.select(*keys, F.col("_hour").alias("ts"),
                         (F.col("_hour") + F.expr("INTERVAL 1 HOUR")).alias("ts_end"), *MEASURES)


def daily_rollup(history: DataFrame, keys: Sequence[str] = ("source_key", "stream_name")) -> DataFrame:
    """Roll window statistics up to one summary per series and stored day."""
    merged = merge_small_groups(history, [*keys, "day"], distinct_rows=True)
    return merged.select(*keys, "day", "ts", "ts_end", *MEASURES)


def frequent_streams(stats: DataFrame, column: str = "stream_name",
                     names: Sequence[str] = FREQUENT_STREAMS) -> DataFrame:
    """Rows whose ``column`` is one of the allow-listed names (exact match)."""
    return stats.where(F.col(column).isin(*names))


def moments(readings: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean, population variance, skewness and excess kurtosis.

    Non-finite values are skipped. Skewness and kurtosis are NULL for one
    reading or zero variance.
    """
    v = F.col(value)
    finite = readings.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return finite.groupBy(*keys).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.var_pop(v).alias("variance"),
        F.skewness(v).alias("skewness"), F.kurtosis(v).alias("kurtosis"))


def last_values(readings: DataFrame, keys: Sequence[str], order: Column, text: bool = True,
                value: str = "value", time: str = "event_time",
                width: str | None = WINDOW_WIDTH) -> DataFrame:
    """Last value and last event time per key (and tumbling window).

    With ``width`` None the result is per key over all time (a current-value
    table). ``text`` renders the value in shortest round-trip form.
    """
    group = list(keys)
    if width is not None:
        group.append(F.window(time, width).alias("window"))
    out = readings.groupBy(*group).agg(F.max_by(F.col(value), order).alias("_last"),
                                       F.max(time).alias("last_seen"))
    cols = [*keys]
    if width is not None:
        cols.append(F.col("window.start").alias("ts"))
    out = out.select(*cols, "_last", "last_seen")
    if text:
        out = with_double_text(out, "_last", "last_value")
    else:
        out = out.withColumnRenamed("_last", "last_value")
    names = [*keys, *(["ts"] if width is not None else [])]
    return out.select(*names, "last_value", "last_seen")
