from pyspark.sql import Window
from pyspark.sql import functions as F

from gridwatch.operators.sequence import running_count


def test_running_count_equals_row_number_with_a_hot_key(spark):
    # One key holds most rows, so it spans several range partitions.
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"k{i % 7}", i % 13, 10_000 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, t long, id long")
    got = running_count(df, ["key"], ["t", "id"], partitions=8)
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy("t", "id")) - 1)
    assert got.select("key", "t", "id", "seq").exceptAll(expected.select("key", "t", "id", "seq")).count() == 0
    assert got.count() == df.count()


def test_previous_value_matches_lag_with_a_hot_key(spark):
    from gridwatch.operators.sequence import previous_value

    # One key holds most rows, so its blocks span several range partitions.
    rows = [("hot", i * 7) for i in range(2000)] + [(f"k{i % 5}", i * 3) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, t long")
    got = previous_value(df, ["key"], "t", out="prev", partitions=8)
    expected = df.withColumn("prev", F.lag("t").over(Window.partitionBy("key").orderBy("t")))
    assert got.select("key", "t", "prev").exceptAll(expected).count() == 0
    assert got.count() == df.count()
