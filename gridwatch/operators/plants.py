"""Power, energy and status of a plant's devices.

Jobs that need a device's readings in order first work within its days or
windows, and then on one row for each of these. So no task sorts all readings of a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.operators.latest import latest_value
from gridwatch.operators.metrics import MISSING_KEY

POWER, IRRADIATION = "ACTIVE_POWER", "IRRADIATION"
DAILY_YIELD, STATUS = "DAILY_YIELD", "SOLAR_STATUS"
#: Counters of energy that only ever grow, until they are reset.
ENERGY_COUNTERS = ("Wh_DELIVERED", "Wh_RECEIVED", "TOTAL_YIELD")
DEVICE = ("source_key", "stream_name")


def known_values(readings: DataFrame) -> DataFrame:
    """Readings that are on time or late and have a finite value."""
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    return readings.where(F.col("timeliness").isin("on_time", "late") & finite)


def device_values(readings: DataFrame, *measurements: str) -> DataFrame:
    """``known_values`` of these measurements from devices whose tenant and name are known."""
    return known_values(readings).where(F.col("measurement").isin(*measurements) & (F.col("source_key") != MISSING_KEY)
                                        & (F.col("stream_name") != MISSING_KEY))


def power_with_irradiation(readings: DataFrame) -> DataFrame:
    """Each power reading with the irradiation its tenant last reported until then, by event time.

    The irradiation may come from any device of the tenant. Of equal times the
    greatest offset counts. ``irradiation_age`` is in seconds; both columns are null where
    nothing was reported before, and for readings without a tenant.
    """
    of_plant = known_values(readings).where(F.col("measurement").isin(POWER, IRRADIATION))
    # At equal times irradiation comes first, so that a power reading finds it.
    placed = of_plant.select("msg_offset", "source_key", "stream_name", "event_time", "value",
                             (F.col("measurement") == POWER).alias("is_power"))
    reported = F.when(~F.col("is_power") & (F.col("source_key") != MISSING_KEY), F.struct("value", "event_time"))
    matched = latest_value(placed, ["source_key"], ["event_time", "is_power", "msg_offset"], reported, "sun")
    age = F.unix_seconds("event_time") - F.unix_seconds("sun.event_time")
    return matched.where("is_power").select(
        "msg_offset", "source_key", "stream_name", "event_time", F.col("value").alias("power"),
        F.col("sun.value").alias("irradiation"), age.alias("irradiation_age"))


def inverter_peer_comparison(readings: DataFrame) -> DataFrame:
    """Mean power of each inverter and day next to the middle power of its tenant's inverters.

    Both are means over the 15-minute windows in which the inverter and at least one
    other reported; the middle power of a window is the exact median of the
    inverters' means. ``ratio`` is null unless the middle power is above 0.
    """
    own = (device_values(readings, POWER).groupBy("source_key", "stream_name", F.window("event_time", "15 minutes").start.alias("ts"))
           .agg(F.avg("value").alias("power")))
    # One value per inverter, combined before the shuffle, so a group is as large as a tenant's fleet at most.
    middle = (own.groupBy("source_key", "ts").agg(F.median("power").alias("middle"), F.count(F.lit(1)).alias("devices"))
              .where("devices > 1").hint("rebalance"))
    days = (own.join(middle, ["source_key", "ts"]).groupBy("source_key", "stream_name", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"), F.avg("power").alias("mean_power"), F.avg("middle").alias("peer_power")))
    return days.withColumn("ratio", F.when(F.col("peer_power") > 0, F.col("mean_power") / F.col("peer_power")))


def daily_plant_report(readings: DataFrame) -> DataFrame:
    """Energy, reporting inverters and irradiation of each tenant and UTC day.

    An inverter's yield is the greatest value that its daily counter reached.
    ``known_devices`` counts the tenant's inverters that reported on any day.
    """
    values = device_values(readings, DAILY_YIELD, IRRADIATION)
    sun = F.when(F.col("measurement") == IRRADIATION, F.col("value"))
    devices = values.groupBy(*DEVICE, F.to_date("event_time").alias("day")).agg(
        F.max(F.when(F.col("measurement") == DAILY_YIELD, F.col("value"))).alias("yield"),
        F.sum(sun).alias("sun"), F.count(sun).alias("suns"), F.max(sun).alias("peak"))
    # Every inverter counts as new on the first day that it reports.
    first = F.min(F.when(F.col("yield").isNotNull(), F.col("day"))).over(Window.partitionBy(*DEVICE))
    days = devices.withColumn("new", (F.col("day") == first).cast("int")).groupBy("source_key", "day").agg(
        F.sum("yield").alias("energy_yield"), F.count("yield").alias("reporting_devices"), F.sum("new").alias("new"),
        (F.sum("sun") / F.nullif(F.sum("suns"), F.lit(0))).alias("mean_irradiation"), F.max("peak").alias("peak_irradiation"))
    known = F.coalesce(F.sum("new").over(Window.partitionBy("source_key")), F.lit(0))
    return days.select("source_key", "day", "energy_yield", "reporting_devices", known.alias("known_devices"),
                       "mean_irradiation", "peak_irradiation")


def _one_per_time(values: DataFrame, *keys: str) -> DataFrame:
    """Of readings with equal times the one with the greatest offset, with its UTC ``day``."""
    return (values.groupBy(*keys, "event_time").agg(F.max_by("value", "msg_offset").alias("value"))
            .withColumn("day", F.to_date("event_time")))


def _number_runs(rows: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Add ``run``, which grows whenever ``status`` changes."""
    in_order = Window.partitionBy(*keys).orderBy(time)
    changed = F.coalesce(F.col("status") != F.lag("status").over(in_order), F.lit(True)).cast("int")
    return rows.withColumn("_changed", changed).withColumn("run", F.sum("_changed").over(in_order))


def inverter_status_log(readings: DataFrame) -> DataFrame:
    """Periods of equal status for each inverter.

    ``started`` and ``last_seen`` are the times of a period's first and last reading. It
    has ``ended`` when the next one starts; the last period of an inverter has no end.
    """
    # Adding zero turns -0 into 0.
    codes = _one_per_time(device_values(readings, STATUS), *DEVICE).withColumn("status", F.col("value") + F.lit(0.0))
    within_days = (_number_runs(codes, [*DEVICE, "day"], "event_time").groupBy(*DEVICE, "day", "run", "status")
                   .agg(F.min("event_time").alias("started"), F.max("event_time").alias("last_seen"), F.count(F.lit(1)).alias("readings")))
    periods = (_number_runs(within_days.drop("run"), [*DEVICE], "started").groupBy(*DEVICE, "run", "status")
               .agg(F.min("started").alias("started"), F.max("last_seen").alias("last_seen"), F.sum("readings").alias("readings")))
    ended = F.lead("started").over(Window.partitionBy(*DEVICE).orderBy("started"))
    return periods.select(*DEVICE, "started", "status", "last_seen", ended.alias("ended"), "readings")


def meter_energy_by_day(readings: DataFrame) -> DataFrame:
    """Energy of each counter and UTC day, from its first day to its last.

    A rise between two readings is spread evenly over the time between them, so
    days without readings get their share. A fall is a reset on the day of the later reading
    and gives no energy.
    """
    counter = [*DEVICE, "measurement"]
    values = _one_per_time(device_values(readings, *ENERGY_COUNTERS), *counter)
    rise = F.col("value") - F.lag("value").over(Window.partitionBy(*counter, "day").orderBy("event_time"))
    days = values.withColumn("rise", rise).groupBy(*counter, "day").agg(
        F.sum(F.greatest("rise", F.lit(0.0))).alias("inside"), F.count_if(F.col("rise") < 0).alias("falls"), F.count(F.lit(1)).alias("readings"),
        F.min(F.struct("event_time", "value")).alias("head"), F.max(F.struct("event_time", "value")).alias("tail"))
    before = F.lag(F.struct("day", "tail")).over(Window.partitionBy(*counter).orderBy("day"))
    gaps = days.withColumn("before", before).withColumn("rise", F.col("head.value") - F.col("before.tail.value"))
    # Each row gives its own day and its share of the days since the reading before.
    spread = gaps.withColumn("at", F.explode(F.sequence(F.coalesce("before.day", "day"), "day")))
    start, end = F.unix_micros("before.tail.event_time"), F.unix_micros("head.event_time")
    midnight = F.unix_micros(F.col("at").cast("timestamp"))
    overlap = F.least(end, midnight + F.lit(86_400_000_000)) - F.greatest(start, midnight)
    share = F.when(F.col("rise") > 0, F.col("rise") * (overlap / (end - start))).otherwise(0.0)
    own = lambda value: F.sum(F.when(F.col("at") == F.col("day"), value).otherwise(0))
    return spread.groupBy(*counter, F.col("at").alias("day")).agg(
        (F.sum(share) + own(F.coalesce("inside", F.lit(0.0)))).alias("energy"), own(F.col("readings")).alias("readings"),
        own(F.col("falls") + F.coalesce(F.col("rise") < 0, F.lit(False)).cast("int")).alias("resets"))


def plant_power_profile(readings: DataFrame, carried_windows: int = 4) -> DataFrame:
    """Power of each tenant in every 15-minute window from its first to its last reading.

    It is the sum of its devices' mean powers. A device without readings keeps its last
    mean for up to ``carried_windows`` windows. ``power`` is null where no device's is known.
    """
    quarter = F.expr("INTERVAL 15 MINUTES")
    power = device_values(readings, POWER).where("timeliness = 'on_time'")
    own = (power.groupBy(*DEVICE, F.window("event_time", "15 minutes").start.alias("start"))
           .agg(F.avg("value").alias("power")))
    following = F.lead("start").over(Window.partitionBy(*DEVICE).orderBy("start"))
    last = F.least(F.col("start") + quarter * carried_windows, following - quarter)
    plants = own.withColumn("last", last).withColumn("ts", F.explode(F.sequence("start", "last", quarter))).groupBy("source_key", "ts").agg(
        F.sum("power").alias("power"), F.count_if(F.col("ts") == F.col("start")).alias("measured_devices"),
        F.count_if(F.col("ts") > F.col("start")).alias("carried_devices"))
    whole = Window.partitionBy("source_key")
    plants = (plants.withColumn("end", F.max(F.when(F.col("measured_devices") > 0, F.col("ts"))).over(whole)).where("ts <= end")
              .withColumn("next", F.coalesce(F.lead("ts").over(whole.orderBy("ts")) - quarter, "ts")))
    filled = plants.withColumn("at", F.explode(F.sequence("ts", "next", quarter)))
    known = F.col("at") == F.col("ts")
    return filled.select("source_key", F.col("at").alias("ts"), F.when(known, F.col("power")).alias("power"),
                         *[F.when(known, F.col(c)).otherwise(0).alias(c) for c in ("measured_devices", "carried_devices")])


def turbine_power_curve(windows: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Mean power of each turbine by wind speed, next to that of its site's turbines.

    ``windows`` are SCADA window statistics. Only windows with both wind speed and power
    count, and each weighs the same. ``wind_bin`` is the lower end of a bin.
    """
    finite = ~F.isnan("mean") & (F.abs("mean") < float("inf"))
    # A filter on tag names would be pushed below the statistics and repeat all rules that resolve them.
    value = lambda tag: F.max(F.when((F.col("tag_name") == tag) & finite, F.col("mean")))
    pairs = (windows.groupBy("site_id", "asset", "ts")
             .agg(value("WindSpeed").alias("wind"), value("ActivePower").alias("power")).where("wind is not null and power is not null"))
    wind_bin = F.floor(F.round("wind", 6) / bin_width) * F.lit(bin_width)
    curve = pairs.groupBy("site_id", "asset", wind_bin.alias("wind_bin")).agg(
        F.count(F.lit(1)).alias("windows"), F.avg("wind").alias("mean_wind"), F.avg("power").alias("mean_power"), F.sum("power").alias("total"))
    site = Window.partitionBy("site_id", "wind_bin")
    return curve.withColumn("site_power", F.sum("total").over(site) / F.sum("windows").over(site)).drop("total")
