"""Distance of stored windows from what is usual for their series at that hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("source_key", "stream_name")


def history_deviations(history: DataFrame, days: int = 14) -> DataFrame:
    """Score each window by its distance from the same hour of the ``days`` dates before.

    ``usual_mean`` and ``usual_stddev`` come from all rows of the series in that hour of
    the day, merged; they are null, with ``usual_windows`` 0, where there are none. ``score``
    is the distance in standard deviations, null where these are null or 0. Identical rows count
    once; rows without readings or with measures that are not finite don't count. Later windows never change a score.
    """
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("mean", "stddev", "sum")]
    rows = history.where(F.col("count") > 0).where(finite[0] & finite[1] & finite[2]).distinct()
    rows = rows.select(*SERIES, "ts", "count", "mean", "stddev", "sum", F.hour("ts").alias("hour"),
                       F.unix_date(F.to_date("ts")).alias("date"))
    # One exchange serves all steps. They reduce each hour of each date to a single row before dates are compared.
    rows = rows.repartition(*SERIES, "hour")
    hour_of_date = Window.partitionBy(*SERIES, "hour", "date")
    rows = rows.withColumn("centre", F.sum(F.col("count") * F.col("mean")).over(hour_of_date) / F.sum("count").over(hour_of_date))
    spread = F.col("count") * (F.pow("stddev", F.lit(2)) + F.pow(F.col("mean") - F.col("centre"), F.lit(2)))
    windows = rows.groupBy(*SERIES, "hour", "date", "ts").agg(
        F.sum("count").alias("n"), F.sum("sum").alias("total"), F.max("centre").alias("centre"), F.sum(spread).alias("spread"))
    hours = windows.groupBy(*SERIES, "hour", "date").agg(
        F.collect_list(F.struct("ts", (F.col("total") / F.col("n")).alias("mean"))).alias("own"), F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("centre").alias("centre"), F.sum("spread").alias("spread"))
    before = Window.partitionBy(*SERIES, "hour").orderBy("date").rangeBetween(-days, -1)
    usual = hours.select(
        *SERIES, "own", F.coalesce(F.sum("windows").over(before), F.lit(0)).alias("usual_windows"), F.sum("n").over(before).alias("n"),
        (F.sum("total").over(before) / F.sum("n").over(before)).alias("usual_mean"),
        F.collect_list(F.struct("n", "centre", "spread")).over(before).alias("parts"))
    squares = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["spread"] + p["n"] * F.pow(p["centre"] - F.col("usual_mean"), F.lit(2)))
    deviation = F.sqrt(squares / F.col("n"))
    usual = usual.withColumn("usual_stddev", F.when(deviation <= 1e-9 * F.abs("usual_mean"), 0.0).otherwise(deviation))
    score = F.when(F.col("usual_stddev") > 0, (F.col("w.mean") - F.col("usual_mean")) / F.col("usual_stddev"))
    return usual.withColumn("w", F.explode("own")).select(
        *SERIES, "w.ts", "w.mean", "usual_mean", "usual_stddev", "usual_windows", score.alias("score"))
