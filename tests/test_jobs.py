"""Whole jobs over tables of a few rows, with results worked out by hand.

All messages, records and tag rules are made up for the tests.
"""

import json
import math

import pytest

from gridwatch import schemas
from gridwatch.plans import scada_queries, sink_queries
from helpers import message, metric_log, ts


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """One device with two measurements over two windows; one reading is NaN."""
    folder = str(tmp_path_factory.mktemp("log"))
    payloads = [message("29/10/19-13:30:10", '{"ACTIVE_POWER": "4", "Fan": "1"}'),
                message("29/10/19-13:31:10", '{"ACTIVE_POWER": "10"}'),
                message("29/10/19-13:45:00", '{"ACTIVE_POWER": "6", "Fan": NaN}')]
    arrivals = ["2019-10-29 13:30:11", "2019-10-29 13:31:11", "2019-10-29 13:45:01"]
    metric_log(spark, payloads, arrivals).write.parquet(f"{folder}/metric_messages.parquet")
    return folder


def _by_series(rows, *fields):
    return {(r.measurement, r.ts.strftime("%H:%M")): tuple(r[f] for f in fields) for r in rows.collect()}


def test_hot_table_holds_the_listed_measurements_only(spark, log):
    got = _by_series(sink_queries.frequent_stream_sink(spark, log), "count", "sum", "min", "max", "first", "last", "stddev")
    assert got == {("ACTIVE_POWER", "13:30"): (2, 14.0, 4.0, 10.0, 4.0, 10.0, 3.0),
                   ("ACTIVE_POWER", "13:45"): (1, 6.0, 6.0, 6.0, 6.0, 6.0, 0.0)}


def test_device_export_splits_keys_and_folds_all_records(spark, scratch):
    rows = [(5_999, "s1", "d1", 230.0, None, None, None), (2_500, "s1", "d1", 226.0, None, None, 21.5)]
    spark.createDataFrame(rows, schemas.DEVICE_RECORDS).write.parquet(f"{scratch}/device_records.parquet")
    got = {(r.dev_id, r.p_id): (r.rec_t, r["count"], r.avg, r["sum"], r["min"], r["max"], r.stddev)
           for r in sink_queries.device_stats_export(spark, scratch).collect()}
    assert got == {("d1", "volts"): (2, 2, 228.0, 456.0, 226.0, 230.0, 2.0), ("d1", "temp_c"): (2, 1, 21.5, 21.5, 21.5, 21.5, 0.0)}


@pytest.fixture(scope="module")
def scada(spark, tmp_path_factory):
    """A wind message that is delivered twice and a solar one; readings at 13:30:00 and 13:31:00."""
    folder = str(tmp_path_factory.mktemp("scada"))
    first, second = 1572355800000, 1572355860000

    def batch(*items):
        return json.dumps({"data": [dict(zip(("t", "ta", "q", "v"), i, strict=True)) for i in items]})

    wind = ("m1", "gateway/west/wind", batch((str(first), "W.T1.Rpm", "192", "10"), (str(second), "W.T1.Rpm", "192", "14"),
                                             (str(second), "W.T1.State", "0", "stopped")), ts("2019-10-29 13:31:30"))
    solar = ("m2", "gateway/east/solar", batch((str(first), "W.I7.DC.Power", "192", "3")), ts("2019-10-29 13:30:02"))
    spark.createDataFrame([wind, wind, solar], schemas.SCADA_BATCHES).write.parquet(f"{folder}/scada_batches.parquet")
    spark.createDataFrame([(1, "W.", "W.")], schemas.TAG_RULES).write.parquet(f"{folder}/tag_rules.parquet")
    return folder


def test_scada_statistics_count_a_redelivered_message_once(spark, scada):
    got = {(r.site_id, r.asset, r.tag_name): (r.ts, r["count"], r["mean"], r.stddev, r["first"], r["last"])
           for r in scada_queries.scada_window_stats(spark, scada).collect()}
    start = ts("2019-10-29 13:30:00")
    assert got == {("west", "T1", "Rpm"): (start, 2, 12.0, 2.0, 10.0, 14.0), ("east", "I7", "DC.Power"): (start, 1, 3.0, 0.0, 3.0, 3.0)}
    keyed = {r.key: (r.ts, r.ts_end, r["sum"]) for r in scada_queries.scada_tag_stats(spark, scada).collect()}
    assert keyed == {"west.T1.Rpm": (1572355800000, 1572355860000, 24.0), "east.I7.DC.Power": (1572355800000, 1572355800000, 3.0)}


def test_scada_delays_and_silence(spark, scada):
    drift = {r.site_id: (r.drift, r.readings) for r in scada_queries.scada_site_drift(spark, scada).collect()}
    assert drift == {"west": (50.0, 3), "east": (2.0, 1)}
    silent = {(r.asset, r.tag_name): r.silent_seconds for r in scada_queries.scada_stale_tags(spark, scada).collect()}
    assert silent == {("T1", "Rpm"): 30.0, ("T1", "State"): 30.0, ("I7", "DC.Power"): 2.0}


def test_scada_layouts_keep_redeliveries(spark, scada):
    wind = sorted(map(tuple, scada_queries.scada_wind_rows(spark, scada).collect()))
    assert wind == [("T1", "Rpm", "10", "192", 1572355800000, 1572355890)] * 2 + \
        [("T1", "Rpm", "14", "192", 1572355860000, 1572355890)] * 2 + [("T1", "State", "stopped", "0", 1572355860000, 1572355890)] * 2
    keys = {tuple(r)[2:] for r in scada_queries.composite_keys(spark, scada).collect() if r.message_id == "m2"}
    assert keys == {("east.I7.DC.Power", "east.I7", "east.DC.Power", "I7.DC.Power")}


def test_text_export_leaves_out_what_has_no_tag_or_time(spark, scratch):
    def batch(*items):
        return json.dumps({"data": [dict(zip(("t", "ta", "v"), i, strict=True)) for i in items]})

    odd = batch(("1572355800000", "W.T1.Rpm", None), ("0", "W.T1", "1"), ("-1", "W.T1.Rpm", "2"), ("253402300800000", "W.T1.Rpm", "3"),
                ("253402300799999", "W.T1.Rpm", "4"), (None, "W.T1.Rpm", "5"), ("12.5", "W.T1.Rpm", "6"), ("0", None, "7"), ("0", "W.", "8"))
    rows = [("m1", "gateway/west/wind", odd), ("m1", "gateway/west/wind", odd), ("m2", None, odd), ("m3", "west", odd),
            ("m4", "gateway/west/wind", None), ("m5", "gateway/west/wind", "")]
    spark.createDataFrame([(*r, ts("2019-10-29 13:31:30")) for r in rows], schemas.SCADA_BATCHES).write.parquet(f"{scratch}/scada_batches.parquet")
    spark.createDataFrame([(1, "W.", "W.")], schemas.TAG_RULES).write.parquet(f"{scratch}/tag_rules.parquet")
    got = sorted(map(tuple, sink_queries.windowed_text_export(spark, scratch).collect()))
    assert got == [line for line in (("19700101", "scada-00:00-00:15", " / 0 => 1"), ("20191029", "scada-13:30-13:45", "Rpm / 1572355800000 => "),
                                     ("99991231", "scada-23:45-00:00", "Rpm / 253402300799999 => 4")) for _ in range(2)]
