import json
import os

from pyspark.sql import functions as F

from gridwatch.sinks.entities import entity_rows, write_entities
from gridwatch.sinks.files import read_windowed_text, windowed_text
from helpers import ts


def test_entities_are_unique_and_keep_content(spark, scratch):
    # Two identical rows (a double append) must still give two entities.
    rows = [("t1", "d1.P", ts("2024-03-01 23:45:00"), 2, 1.5, "20240302")] * 2 + \
           [("t1", "d2.P", ts("2024-03-01 10:00:00"), 1, float("nan"), "20240301")]
    df = spark.createDataFrame(rows, "source_key string, stream_name string, ts timestamp, count long, mean double, day string")
    target = os.path.join(scratch, "entities")
    write_entities(entity_rows(df, kind="spoint_stat", namespace="telemetry"), target)
    got = spark.read.json(target).collect()
    assert len(got) == 3 and len({r.id for r in got}) == 3
    assert {(r.namespace, r.parent_kind, r.parent_name, r.kind) for r in got} == {("telemetry", "spoint_stat", "root", "spoint_stat")}
    contents = [json.loads(r.content) for r in got]
    first = [c for c in contents if c["stream_name"] == "d1.P"][0]
    assert first["ts"].startswith("2024-03-01T23:45:00") and first["ts"].endswith("Z")
    assert first["count"] == 2 and first["mean"] == 1.5 and first["day"] == "20240302"


def test_windowed_text_outputs_one_folder_per_window(spark, scratch):
    lines = spark.createDataFrame([("20191029", "scada-23:45-00:00", "Temp / 1572393000000 => 1.5"),
                                   ("20191029", "scada-23:45-00:00", "Temp / 1572393000000 => 1.5"),
                                   ("20191029", "scada-13:30-13:45", "Rpm / 1572355810500 => 7")],
                                  "day string, window_label string, line string")
    target = os.path.join(scratch, "text")
    windowed_text(lines, target)
    back = spark.read.text(target).select(F.col("day").cast("string"), "window_label", F.col("value").alias("line"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))
    folders = sorted(os.listdir(os.path.join(target, "day=20191029")))
    assert len(folders) == 2 and all(f.startswith("window_label=scada-") for f in folders)


def test_text_lines_come_back_with_their_line_breaks(spark, scratch):
    lines = ["plain", "two\nlines\r\n", "50 % %0A %250A", "", "\n"]
    rows = spark.createDataFrame([("20240305", "x-12:00-12:15", line) for line in lines], "day string, window_label string, line string")
    windowed_text(rows, f"{scratch}/text")
    assert sorted(r.line for r in read_windowed_text(spark, f"{scratch}/text").collect()) == sorted(lines)
