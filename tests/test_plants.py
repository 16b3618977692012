"""Plant jobs on small logs made up for the tests."""

import os
import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.operators import metrics as M
from gridwatch.operators.deviations import history_deviations
from gridwatch.operators.latest import latest_value
from gridwatch.operators.plants import (daily_plant_report, inverter_peer_comparison, inverter_status_log, meter_energy_by_day,
                                        plant_power_profile, power_with_irradiation, turbine_power_curve)
from gridwatch.operators.records import point_stats
from gridwatch.operators.reconcile import compare_windows, count_differences, missing_windows
from helpers import message, metric_log, ts

NOON = ts("2024-03-05 12:00:00")
_READING = "msg_offset bigint, source_key string, stream_name string, measurement string, value double, event_time timestamp, timeliness string"


def _readings(spark, rows):
    """Rows of (tenant, device, measurement, value, minutes after noon), with offsets in order."""
    return spark.createDataFrame([(i, t, d, m, v, NOON + timedelta(minutes=at), "on_time")
                                  for i, (t, d, m, v, at) in enumerate(rows)], _READING)


def test_power_finds_the_latest_irradiation_with_one_tenant_holding_most_rows(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hub"] * 9 + ["b", "NA"]), rng.choice("xy"), rng.choice(["ACTIVE_POWER"] * 3 + ["IRRADIATION"]),
             rng.choice([1.0, 2.0, 3.5, float("nan"), None]), rng.randint(0, 300)) for _ in range(900)]
    got = {r.msg_offset: r for r in power_with_irradiation(_readings(spark, rows)).collect()}
    known = [(i, *r) for i, r in enumerate(rows) if r[3] is not None and r[3] == r[3]]
    power = [r for r in known if r[3] == "ACTIVE_POWER"]
    assert len(got) == len(power)
    for i, tenant, _, _, value, at in power:
        before = [(t, j, v) for j, k, _, m, v, t in known if (k, m) == (tenant, "IRRADIATION") and t <= at and k != "NA"]
        t, _, sun = max(before, default=(None, None, None))
        assert (got[i].power, got[i].irradiation, got[i].irradiation_age) == (value, sun, None if t is None else 60 * (at - t))


def test_latest_value_spreads_a_hot_key(spark):
    rows = spark.range(5000).selectExpr("if(id < 4900, 'hot', 'cold') k", "id", "if(id % 700 = 0, id, null) v")
    placed = latest_value(rows, ["k"], ["id"], F.col("v"), "seen", partitions=8)
    assert placed.where("not seen <=> if(id between 4900 and 4899, null, if(k = 'hot', id - id % 700, if(id >= 4900, 4900, null)))").count() == 0
    assert latest_value(rows.limit(0), ["k"], ["id"], F.col("v"), "seen").count() == 0


def test_peers_of_an_odd_even_and_single_number_of_inverters(spark):
    power = lambda device, value, at: ("t", device, "ACTIVE_POWER", value, at)
    rows = [power("a", 10.0, 0), power("a", 20.0, 1), power("b", 30.0, 2), power("c", 60.0, 3),  # means 15, 30, 60
            power("a", 10.0, 15), power("b", 30.0, 16),  # even: 20
            power("a", 99.0, 30), ("t", "NA", "ACTIVE_POWER", 5.0, 31), ("u", "d", "ACTIVE_POWER", -1.0, 0), ("u", "e", "ACTIVE_POWER", -3.0, 0)]
    got = {r.stream_name: r[3:] for r in inverter_peer_comparison(_readings(spark, rows)).collect()}
    assert got == {"a": (2, 12.5, 25.0, 0.5), "b": (2, 30.0, 25.0, 1.2), "c": (1, 60.0, 30.0, 2.0), "d": (1, -1.0, -2.0, None), "e": (1, -3.0, -2.0, None)}


DAY = 24 * 60


def test_daily_report_counts_inverters_that_are_silent_today(spark):
    rows = [("t", "a", "DAILY_YIELD", 5.0, 0), ("t", "a", "DAILY_YIELD", 9.0, 60), ("t", "b", "DAILY_YIELD", 2.0, 0),
            ("t", "a", "DAILY_YIELD", 1.0, DAY), ("t", "s", "IRRADIATION", 100.0, 0), ("t", "s", "IRRADIATION", 300.0, 1),
            ("t", "s", "IRRADIATION", 50.0, 2 * DAY), ("u", "s", "IRRADIATION", 7.0, 0), ("t", "NA", "DAILY_YIELD", 99.0, 0)]
    got = {(r.source_key, r.day.day): r[2:] for r in daily_plant_report(_readings(spark, rows)).collect()}
    assert got == {("t", 5): (11.0, 2, 2, 200.0, 300.0), ("t", 6): (1.0, 1, 2, None, None),
                   ("t", 7): (None, 0, 2, 50.0, 50.0), ("u", 5): (None, 0, 0, 7.0, 7.0)}


def test_status_periods_go_on_over_midnight(spark):
    codes = [(0, 1.0), (60, 1.0), (900, 1.0), (900, 2.0), (901, -0.0), (3 * DAY, 0.0), (3 * DAY + 1, 1.0)]
    got = inverter_status_log(_readings(spark, [("t", "a", "SOLAR_STATUS", v, at) for at, v in codes])).orderBy("started").collect()
    at = lambda minutes: NOON + timedelta(minutes=minutes)
    assert [r[2:] for r in got] == [(at(0), 1.0, at(60), at(900), 2), (at(900), 2.0, at(900), at(901), 1),
                                    (at(901), 0.0, at(3 * DAY), at(3 * DAY + 1), 2), (at(3 * DAY + 1), 1.0, at(3 * DAY + 1), None, 1)]


def test_energy_is_spread_over_days_without_readings(spark):
    counts = [(0, 100.0), (60, 110.0), (2 * DAY + 60, 158.0), (2 * DAY + 120, 3.0), (3 * DAY, 1.0), (3 * DAY + 1, 5.0)]
    got = meter_energy_by_day(_readings(spark, [("t", "m", "Wh_DELIVERED", v, at) for at, v in counts])).orderBy("day").collect()
    # The rise of 48 takes 48 hours: 11 on the first day, 24 on the next, 13 on the third.
    assert [(r.day.day, r.readings, r.resets) for r in got] == [(5, 2, 0), (6, 0, 0), (7, 2, 1), (8, 2, 1)]
    assert [r.energy for r in got] == pytest.approx([21, 24, 13, 4])


def test_power_profile_carries_a_device_for_an_hour(spark):
    power = lambda device, value, at: ("t", device, "ACTIVE_POWER", value, at)
    rows = [power("a", 1.0, 0), power("a", 3.0, 1), power("b", 10.0, 0), power("b", 20.0, 30), power("a", 4.0, 120)]
    got = plant_power_profile(_readings(spark, rows)).orderBy("ts").collect()
    assert [r.ts for r in got] == [NOON + timedelta(minutes=15 * i) for i in range(9)]
    assert [r[2:] for r in got] == [(12.0, 2, 0), (12.0, 0, 2), (22.0, 1, 1), (22.0, 0, 2), (22.0, 0, 2), (20.0, 0, 1),
                                    (20.0, 0, 1), (None, 0, 0), (4.0, 1, 0)]


def test_power_curve_compares_a_turbine_with_its_site(spark):
    pairs = [("a", 12.49, 10.0), ("a", 12.0, 20.0), ("b", 12.1, 60.0), ("a", 12.4999999, 5.0), ("a", -0.2, 0.0), ("b", 3.0, None)]
    rows = [("s", asset, NOON + timedelta(minutes=15 * i), tag, value) for i, (asset, wind, power) in enumerate(pairs)
            for tag, value in (("WindSpeed", wind), ("ActivePower", power), ("windspeed", 99.0)) if value is not None]
    curve = turbine_power_curve(spark.createDataFrame(rows, "site_id string, asset string, ts timestamp, tag_name string, mean double"))
    got = {(r.asset, r.wind_bin): (r.windows, round(r.mean_wind, 6), r.mean_power, r.site_power) for r in curve.collect()}
    assert got == {("a", 12.0): (2, 12.245, 15.0, 30.0), ("b", 12.0): (1, 12.1, 60.0, 30.0),
                   ("a", 12.5): (1, 12.5, 5.0, 5.0), ("a", -0.5): (1, -0.2, 0.0, 0.0)}


def test_deviation_from_the_same_hour_of_earlier_days(spark):
    window = lambda days, minutes, mean, n=1: ("t", "a", NOON + timedelta(days=days, minutes=minutes), NOON, n, mean, 0.0, n * mean, *[0.0] * 4, "x")
    rows = [window(0, 0, 1.0), window(0, 0, 1.0), window(0, 15, 3.0), window(1, 45, 6.0), window(1, 60, 50.0),
            window(15, 0, 9.0), window(16, 0, 9.0), window(16, 15, float("nan")), window(2, 0, 4.0, 0)]
    got = history_deviations(spark.createDataFrame(rows, schemas.STATS_HISTORY)).orderBy("ts").collect()
    assert [r[3:] for r in got] == [(1.0, None, None, 0, None), (3.0, None, None, 0, None), (6.0, 2.0, 1.0, 2, 4.0), (50.0, None, None, 0, None),
                                    (9.0, 6.0, 0.0, 1, None), (9.0, 9.0, 0.0, 1, None)]


def test_reconciliation_lists_missing_windows(spark):
    readings = _readings(spark, [("t", "a", "P", 1.0, 0), ("t", "a", "P", 2.0, 1), ("t", "a", "P", 1.0, 15), ("t", "b", "P", None, 0), ("u", "a", "P", 1.0, 705)])
    zeros = [0.0] * 7
    stored = [("t", "a", NOON, NOON, 2, *zeros, "x")] * 3 + [("t", "z", NOON, NOON, 1, *zeros, "x"), ("t", "y", NOON, NOON, 0, *zeros, "x")]
    windows = compare_windows(readings, spark.createDataFrame(stored, schemas.STATS_HISTORY))
    got = {(r.source_key, r.day): r[2:] for r in count_differences(windows).collect()}
    assert got == {("t", "20240305"): (2, 2, 1, 1, 2), ("u", "20240306"): (1, 0, 1, 0, 0)}
    assert {(r.source_key, r.ts) for r in missing_windows(windows).collect()} == {
        ("t", NOON + timedelta(minutes=15)), ("u", NOON + timedelta(minutes=705))}


def _retry_log(rng):
    """(payload, seconds after noon) with gaps on and around the limit, across slices of an hour."""
    rows = []
    for payload in ("{}", '{"a": 1}', '{"b": 2}'):
        at = rng.randint(0, 3000)
        for _ in range(120):
            at += rng.choice([0, 1, 60, 119, 120, 120.000001, 121, 400])
            rows.append((payload, at))
    rng.shuffle(rows)
    return rows


def _count_by_hand(rows):
    found, state = {}, {}
    for at, offset, payload in sorted((at, i, p) for i, (p, at) in enumerate(rows)):
        last, head = state.get(payload, (None, None))
        if last is None or round((at - last) * 10**6) > 120 * 10**6:
            head = offset
        found[head] = found.get(head, 0) + 1
        state[payload] = (at, head)
    return found


def test_a_line_break_makes_no_number(spark):
    log = metric_log(spark, [message(fields='{"a": "12\\n", "b": "12"}')])
    assert {r.measurement: r.value for r in M.metric_readings(log).collect()} == {"a": None, "b": 12.0}
