"""Physical-plan checks for the jobs that carry the volume."""

import os

import pytest

from gridwatch.plans import device_queries, metric_queries, scada_queries


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_window_statistics_shuffle_once_with_hash_aggregation(spark, tables):
    plan = _plan(metric_queries.series_window_stats(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_window_statistics_shuffle_one_sum_and_count(spark, tables):
    plan = _plan(metric_queries.measurement_window_stats(spark, tables))
    assert "partial_sum(" in plan and "partial_avg(" not in plan


def test_payload_is_parsed_once(spark, tables):
    for df in (metric_queries.series_window_stats(spark, tables), metric_queries.metric_readings(spark, tables),
               metric_queries.classify_drift(spark, tables)):
        assert _plan(df).count("from_json(") == 1


def test_filters_on_scada_readings_hold_no_tag_rules(spark, tables):
    plan = _plan(scada_queries.windowed_lines(spark, tables))
    assert "StartsWith(" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "StartsWith(" in line]


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(device_queries.point_stats(spark, tables))
    assert "ReadSchema: struct<time:bigint,dev_id:string,volts:double,amps:double,power_w:double,temp_c:double>" in plan
    plan = _plan(metric_queries.series_key(spark, tables))
    assert "ReadSchema: struct<msg_offset:bigint,payload:string>" in plan


@pytest.mark.parametrize("job", [metric_queries.series_window_stats, metric_queries.source_sequence,
                                 scada_queries.scada_window_stats, device_queries.merge_stats,
                                 device_queries.render_stat_lines, metric_queries.metric_last_values])
def test_batch_jobs_run_no_python(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
