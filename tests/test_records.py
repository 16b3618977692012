import math

from gridwatch import schemas
from gridwatch.operators import records as R
from gridwatch.operators import stats as S
from gridwatch.plans.sink_queries import read_history
from gridwatch.plans.sink_queries import seed_current, upsert_current_into
from gridwatch.sinks.files import write_by_day
from helpers import ts

# Keys, times and measures below are made up for the tests.
KEYED = schemas.KEYED_STATS


def test_record_points_skip_nulls(spark):
    df = spark.createDataFrame([(1000, "s1", "d1", 230.0, None, None, None), (2000, "s1", "d2", None, None, None, None)],
                               schemas.DEVICE_RECORDS)
    assert [tuple(r) for r in R.record_points(df).collect()] == [("d1.volts", 1000, 230.0)]


def test_point_stats_first_last_ties_by_value(spark):
    pts = spark.createDataFrame([("k", 5, 3.0), ("k", 5, 1.0), ("k", 9, 2.0), ("k", 9, 8.0)], "key string, ts long, value double")
    r = R.point_stats(pts).collect()[0]
    assert (r.ts, r.ts_end, r["first"], r["last"], r["count"]) == (5, 9, 1.0, 8.0, 4)


def test_device_stat_rows_split_key(spark):
    stats = spark.createDataFrame([("d1.phase.a", 1999, 3000, 1, 2.0, 0.0, 2.0, 2.0, 2.0, 2.0, 2.0),
                                   ("d1", 1000, 1000, 1, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)], KEYED)
    got = {(r.dev_id, r.p_id): r for r in R.device_stat_rows(stats).collect()}
    assert got[("d1", "phase.a")].rec_t == 1 and got[("d1", "")].avg == 1.0


def _keyed(key, count, ts_end=1572307200000):
    return (key, 0, ts_end, count, 1.0, 0.0, float(count), 1.0, 1.0, 1.0, 1.0)


def test_hierarchy_rows_and_rejects(spark):
    stats = spark.createDataFrame([_keyed("c.p.inv.s.POWER", 1), _keyed("c.p.inv.s.POWER.x", 1), _keyed("c.p.inv", 1)], KEYED)
    rows = R.hierarchy_stat_rows(stats).collect()
    assert len(rows) == 2 and {(r.client_slug, r.device_type, r.stream_name) for r in rows} == {("c", "inv", "POWER")}
    assert str(rows[0].updated_at) == "2019-10-29"
    assert [r.key for r in R.hierarchy_rejects(stats).collect()] == ["c.p.inv"]


def test_upsert_last_write_wins_and_keeps_device_type(spark, scratch):
    table = f"{scratch}/current"
    seed_current(spark.createDataFrame([], schemas.STATS_CURRENT), table)

    def apply(key, count, batch):
        incoming = R.hierarchy_stat_rows(spark.createDataFrame([_keyed(key, count)], KEYED), keep_order_columns=True)
        return sorted((r.device_type, r.stream_name, r["count"]) for r in upsert_current_into(spark, incoming, table, batch).collect())

    assert apply("c.p.inv.s.POWER", 2, 0) == [("inv", "POWER", 2)]
    assert apply("c.p.meter.s.POWER", 3, 1) == [("inv", "POWER", 3)]
    assert apply("c.p.meter.s.POWER", 3, 1) == [("inv", "POWER", 3)]  # a repeated batch changes nothing
    assert apply("c.p.meter.s.TEMP", 1, 2) == [("inv", "POWER", 3), ("meter", "TEMP", 1)]


def test_truncate_replaces_only_its_days(spark, scratch):
    cols = "source_key string, stream_name string, ts timestamp, ts_end timestamp, count long, mean double, stddev double, " \
           "sum double, min double, max double, first double, last double, day string"

    def rows(day, n):
        return spark.createDataFrame([("t", f"s{i}", ts("2019-10-29 10:00:00"), ts("2019-10-29 10:15:00"), 1, 1.0, 0.0,
                                       1.0, 1.0, 1.0, 1.0, 1.0, day) for i in range(n)], cols)

    target = f"{scratch}/history"
    write_by_day(rows("20191029", 2), target)
    write_by_day(rows("20191030", 3), target)
    write_by_day(rows("20191030", 1), target, mode="truncate")
    got = read_history(spark, target).groupBy("day").count().collect()
    assert {r.day: r["count"] for r in got} == {"20191029": 2, "20191030": 1}


def test_union_counts_duplicates(spark):
    a = spark.createDataFrame([_keyed("k", 2), _keyed("k", 2)], KEYED)
    b = spark.createDataFrame([_keyed("k", 1)], KEYED)
    r = S.union_merge(a, b, ("key",)).collect()[0]
    assert r["count"] == 5 and math.isclose(r.sum, 5.0)
