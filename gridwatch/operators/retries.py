"""Producer retries in the metric log.

A producer that gets no answer sends the same payload again. Deliveries of one
payload that follow each other closely therefore count as one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The longest a producer keeps retrying, in seconds.
RETRY_SECONDS = 120
#: Deliveries are first chained within slices of time, so that a payload with most rows spans many tasks.
SLICE_SECONDS = 3600

_RECORD = ("msg_offset", "topic_part", "msg_key", "payload", "arrived_at")


def _first_record():
    return F.min(F.struct("arrived_at", "msg_offset", "topic_part", "msg_key")).alias("head")


def _flat(chains: DataFrame) -> DataFrame:
    return chains.select("head.msg_offset", "head.topic_part", "head.msg_key", "payload", "head.arrived_at", "deliveries")


def count_deliveries(records: DataFrame, retry_seconds: int = RETRY_SECONDS) -> DataFrame:
    """The log without retries: its record columns and ``deliveries`` for each message.

    A record is a retry if the one before it with the same payload, by arrival
    and offset, came at most ``retry_seconds`` earlier, retry or not. ``deliveries``
    counts a record and the retries that follow it, so the counts add up to the input's rows.
    """
    second = F.unix_seconds("arrived_at")
    slice_start = F.timestamp_seconds(second - F.pmod(second, F.lit(SLICE_SECONDS)))
    chains = (records.groupBy("payload", slice_start.alias("slice"), F.session_window("arrived_at", f"{retry_seconds} seconds"))
              .agg(_first_record(), F.max("arrived_at").alias("last"), F.count(F.lit(1)).alias("deliveries")))
    seconds, width = (F.make_dt_interval(secs=F.lit(n)) for n in (retry_seconds, SLICE_SECONDS))
    open_ended = (F.col("head.arrived_at") <= F.col("slice") + seconds) | (F.col("last") >= F.col("slice") + width - seconds)
    # Only chains near the edge of a slice can go on in the next one.
    in_order = Window.partitionBy("payload").orderBy("head.arrived_at")
    edge = chains.where(open_ended)
    starts = F.coalesce(F.col("head.arrived_at") > F.lag("last").over(in_order) + seconds, F.lit(True))
    edge = edge.withColumn("starts", starts.cast("int"))
    numbered = edge.withColumn("chain", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("payload", "chain").agg(F.min("head").alias("head"), F.sum("deliveries").alias("deliveries"))
    return _flat(chains.where(~open_ended)).unionByName(_flat(joined))


def count_deliveries_stream(records: DataFrame, retry_seconds: int = RETRY_SECONDS, lateness: str = "10 minutes") -> DataFrame:
    """As ``count_deliveries`` for a stream in append mode.

    A message's row comes when no more retries can: the state of a payload goes
    when the watermark, ``lateness`` behind the latest arrival, has passed its last delivery
    by ``retry_seconds``.
    """
    chains = (records.withWatermark("arrived_at", lateness)
              .groupBy("payload", F.session_window("arrived_at", f"{retry_seconds} seconds"))
              .agg(_first_record(), F.count(F.lit(1)).alias("deliveries")))
    return _flat(chains)


def removed_retries(records: DataFrame, messages: DataFrame) -> DataFrame:
    """The records that ``count_deliveries`` left out of ``messages``."""
    return records.select(*_RECORD).join(messages.select("msg_offset"), "msg_offset", "left_anti").select(*_RECORD)
