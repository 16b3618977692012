import math


from gridwatch.operators import metrics as M
from helpers import message, metric_log


def _readings(spark, payloads, arrived="2019-10-29 13:30:10"):
    return {(r.msg_offset, r.measurement): r for r in M.metric_readings(metric_log(spark, payloads, arrived)).collect()}


def test_message_variations(spark):
    # Payloads made up for the test, one per variation of the message format.
    payloads = [
        message(),
        message(tags='{"tenant_id": "t1"}'),
        message(extra=', "firmware": {"very": "long"}'),
        message(fields='{"A": NaN, "B": "on", "C": -Infinity, "D": 12.50, "E": ""}'),
        message(timestamp="1602000000"),
        message(timestamp="1/1/19-00:00:00"),
        message(timestamp="31/02/19-00:00:00"),
        message(timestamp=None),
        message(timestamp="01/01/99-00:00:00"),
    ]
    r = _readings(spark, payloads)
    first = r[(1, "ACTIVE_POWER")]
    assert (first.source_key, first.stream_name, first.value) == ("t1", "d1", 1.0)
    assert str(first.event_time) == "2019-10-29 13:30:10" and not first.time_defaulted
    assert r[(2, "ACTIVE_POWER")].stream_name == "NA"
    assert r[(3, "ACTIVE_POWER")].value == 1.0
    assert math.isnan(r[(4, "A")].value) and r[(4, "B")].value is None and r[(4, "C")].value == -math.inf
    assert r[(4, "D")].value == 12.5 and r[(4, "E")].value is None
    for offset in (5, 6, 7, 8):
        row = r[(offset, "ACTIVE_POWER")]
        assert row.time_defaulted and str(row.event_time) == "2019-10-29 13:30:10" and row.drift == 0
    assert r[(9, "ACTIVE_POWER")].event_time.year == 2099


def test_rejects_partition_the_log(spark):
    # Made-up broken payloads: truncated, JSON null, empty, blank, NULL, array, scalar.
    payloads = [message(), '{"name":"x",', "null", "", "   ", None, '[{"name": "x"}]', '"text"', message(tags="{}")]
    decoded = M.decode_metric_log(metric_log(spark, payloads))
    rejects = {r.msg_offset: r.reason for r in M.metric_rejects(decoded).collect()}
    assert rejects == {2: "malformed", 3: "malformed", 4: "empty", 5: "empty", 6: "empty", 7: "malformed", 8: "malformed"}
    accepted = {r.msg_offset for r in M.accepted_messages(decoded).select("msg_offset").collect()}
    assert accepted | set(rejects) == set(range(1, 10)) and not accepted & set(rejects)


def test_one_whole_object_is_a_message(spark):
    # Payloads made up for the test: text behind the object, and parts that are no objects.
    payloads = [message() + " trailing", message() + message(), message() + "," + message(), message() + "] x",
                message(fields="5"), message(tags="[]"), message() + " \n", message(fields='{"A": 1, "B": 2, "A": 3}')]
    log = metric_log(spark, payloads)
    status = [r.decode_status for r in M.decode_metric_log(log).orderBy("msg_offset").collect()]
    assert status == ["malformed"] * 4 + ["ok"] * 4
    readings = sorted((r.msg_offset, r.source_key, r.measurement, r.value) for r in M.metric_readings(log).collect())
    assert readings == [(6, "NA", "ACTIVE_POWER", 1.0), (7, "t1", "ACTIVE_POWER", 1.0), (8, "t1", "A", 3.0), (8, "t1", "B", 2.0)]


def test_drift_boundaries(spark):
    arrivals = ["2024-01-02 00:00:01", "2024-01-02 00:00:00", "2024-01-01 00:00:00.7",
                "2023-12-31 00:00:00", "2023-12-30 23:59:59"]
    payloads = [message(timestamp="01/01/24-00:00:00")] * 5
    got = M.classified_messages(metric_log(spark, payloads, arrivals)).orderBy("msg_offset").collect()
    assert [(r.drift, r.timeliness) for r in got] == [
        (86401, "late"), (86400, "on_time"), (0, "on_time"), (-86400, "on_time"), (-86401, "future")]


def test_explode_tags_and_archive_text(spark):
    log = metric_log(spark, [message(fields='{"A": 12.50, "B": "0.170", "C": NaN}',
                                     tags='{"tenant_id": "t1", "device_id": null, "site": " s "}')])
    accepted = M.accepted_messages(M.decode_metric_log(log))
    tags = {(r.tag_key, r.tag_value) for r in M.explode_tags(accepted).collect()}
    assert tags == {("tenant_id", "t1"), ("device_id", None), ("site", " s ")}
    readings = M.readings_from_messages(M.classified_messages(log))
    archive = {r.measurement: r for r in M.raw_archive_rows(readings).collect()}
    assert archive["A"].stream_value == "12.5" and archive["B"].stream_value == "0.170"
    assert archive["C"].stream_value == "NaN"
    assert archive["A"].timestamp_data == "2019-10-29 13:30:10" and archive["A"].stream_name == "NA"
