import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from gridwatch.operators import stats as S
from helpers import ts

# Readings made up for the test: out-of-order rows, a boundary row, a
# negative pair with tied times in the last window of the day.
READINGS = [
    (1, "t1", "d1", ts("2019-10-29 13:30:10"), 1.0),
    (2, "t1", "d1", ts("2019-10-29 13:30:50"), 5.0),
    (3, "t1", "d1", ts("2019-10-29 13:30:30"), 3.0),
    (4, "t1", "d1", ts("2019-10-29 13:45:00"), 7.0),
    (5, "t1", "d2", ts("2019-10-29 23:50:00"), -4.0),
    (6, "t1", "d2", ts("2019-10-29 23:50:00"), -2.0),
]
SCHEMA = "msg_offset long, source_key string, stream_name string, event_time timestamp, value double"


PARTIAL = "key string, ts long, ts_end long, count long, mean double, stddev double, sum double, " \
          "min double, max double, first double, last double"


def test_merge_formula(spark):
    # Readings 2 and 4, then 1, 7 and 10, and an empty summary.
    rows = [("k", 100, 200, 2, 3.0, 1.0, 6.0, 2.0, 4.0, 2.0, 4.0),
            ("k", 300, 500, 3, 6.0, math.sqrt(14.0), 18.0, 1.0, 10.0, 1.0, 10.0),
            ("k", 50, 900, 0, 0.0, 0.0, 0.0, None, None, None, None)]
    r = S.merge_summaries(spark.createDataFrame(rows, PARTIAL), ("key",)).collect()[0]
    assert (r.ts, r.ts_end, r["count"], r.sum, r["min"], r["max"], r["first"], r["last"]) == \
        (100, 500, 5, 24.0, 1.0, 10.0, 2.0, 10.0)
    assert math.isclose(r.mean, 4.8) and math.isclose(r.stddev, math.sqrt(10.96))


def test_merge_keeps_large_values_exact(spark):
    rows = [("m", 1, 1, 1, 1000000001.0, 0.0, 1000000001.0, 1000000001.0, 1000000001.0, 1000000001.0, 1000000001.0),
            ("m", 2, 2, 1, 1000000003.0, 0.0, 1000000003.0, 1000000003.0, 1000000003.0, 1000000003.0, 1000000003.0)]
    r = S.merge_summaries(spark.createDataFrame(rows, PARTIAL), ("key",)).collect()[0]
    assert r.stddev == 1.0 and r["first"] == 1000000001.0 and r["last"] == 1000000003.0


def test_only_empty_summaries_give_no_row(spark):
    rows = [("e", 5, 9, 0, 0.0, 0.0, 0.0, None, None, None, None)]
    assert S.merge_summaries(spark.createDataFrame(rows, PARTIAL), ("key",)).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50), st.floats(-1e9, 1e9, allow_nan=False),
                          st.integers(0, 3)), min_size=1, max_size=40))
def test_merging_any_split_equals_direct_aggregation(spark, rows):
    """Summaries of arbitrary parts, merged, equal the summary of all rows."""
    data = [(f"k{k}", t, v, part, i) for i, (k, t, v, part) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, t long, value double, part int, seq long")
    order = F.struct("t", "value")
    direct = df.groupBy("key").agg(F.min("t").alias("ts"), F.max("t").alias("ts_end"), *S.summary_aggs(F.col("value"), order))
    parts = df.groupBy("key", "part").agg(F.min("t").alias("ts"), F.max("t").alias("ts_end"),
                                          *S.summary_aggs(F.col("value"), order)).drop("part")
    merged = S.merge_summaries(parts, ("key",))
    a = {r.key: r for r in direct.collect()}
    b = {r.key: r for r in merged.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for col in ("ts", "ts_end", "count", "min", "max", "first", "last"):
            assert a[k][col] == b[k][col], (k, col)
        for col in ("mean", "sum", "stddev"):
            assert math.isclose(a[k][col], b[k][col], rel_tol=1e-9, abs_tol=1e-6), (k, col)


def test_rollups_merge_duplicates_once(spark):
    hist = spark.createDataFrame([
        ("t", "s", ts("2024-03-01 10:00:00"), ts("2024-03-01 10:15:00"), 2, 2.0, 1.0, 4.0, 1.0, 3.0, 1.0, 3.0, "20240301"),
        ("t", "s", ts("2024-03-01 10:00:00"), ts("2024-03-01 10:15:00"), 2, 2.0, 1.0, 4.0, 1.0, 3.0, 1.0, 3.0, "20240301"),
        ("t", "s", ts("2024-03-01 10:45:00"), ts("2024-03-01 11:00:00"), 1, 6.0, 0.0, 6.0, 6.0, 6.0, 6.0, 6.0, "20240301"),
    ], "source_key string, stream_name string, ts timestamp, ts_end timestamp, count long, mean double, "
       "stddev double, sum double, min double, max double, first double, last double, day string")
    h = S.hourly_rollup(hist).collect()[0]
    assert (h["count"], h.sum, h["first"], h["last"], str(h.ts), str(h.ts_end)) == \
        (3, 10.0, 1.0, 6.0, "2024-03-01 10:00:00", "2024-03-01 11:00:00")
    d = S.daily_rollup(hist).collect()[0]
    assert (d["count"], str(d.ts_end), d.day) == (3, "2024-03-01 11:00:00", "20240301")


def test_moments_skip_non_finite(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", float("nan")), ("b", 5.0)], "k string, value double")
    got = {r.k: r for r in S.moments(df, ("k",)).collect()}
    assert got["a"]["count"] == 3 and math.isclose(got["a"].variance, 14 / 9)
    assert got["b"].skewness is None and got["b"].kurtosis is None
