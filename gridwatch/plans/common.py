"""Helpers shared by the job functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.functions import seconds_then_long
from gridwatch.session import ensure_utc
from gridwatch.sources import read_table, spread_input


#: Tables whose rows carry JSON payloads that every job parses.
PAYLOAD_TABLES = ("metric_messages", "scada_batches")


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read stored tables; payload tables are spread for a parallel parse."""
    ensure_utc(spark)
    return [spread_input(read_table(spark, tables_dir, n)) if n in PAYLOAD_TABLES else read_table(spark, tables_dir, n)
            for n in names]


def reading_order():
    """First/last order of metric readings in batch jobs: event time, then log offset."""
    return seconds_then_long(F.unix_seconds("event_time"), F.col("msg_offset"), by_bytes=True)


def read_back(spark: SparkSession, df_schema, path: str, columns: Sequence[str],
              fmt: str = "parquet") -> DataFrame:
    """Read a table this job wrote, with its declared schema and column order."""
    return spark.read.format(fmt).schema(df_schema).load(path).select(*columns)
