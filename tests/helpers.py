"""Small in-memory tables for edge-case tests (all rows are invented)."""

from datetime import datetime

from gridwatch import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def metric_log(spark, payloads, arrived="2019-10-29 13:30:10"):
    """A metric log with one record per payload, offsets 1.. in order."""
    arrivals = arrived if isinstance(arrived, list) else [arrived] * len(payloads)
    rows = [(i + 1, 0, None, p, ts(a)) for i, (p, a) in enumerate(zip(payloads, arrivals))]
    return spark.createDataFrame(rows, schemas.METRIC_LOG)


def message(timestamp="29/10/19-13:30:10", fields='{"ACTIVE_POWER": "1.0"}',
            tags='{"tenant_id": "t1", "device_id": "d1"}', extra=""):
    ts_part = "" if timestamp is None else f'"timestamp": {timestamp if timestamp.startswith(("1", "[")) and "/" not in timestamp else chr(34) + timestamp + chr(34)}, '
    return "{" + ts_part + f'"name": "inverter", "fields": {fields}, "tags": {tags}{extra}' + "}"
