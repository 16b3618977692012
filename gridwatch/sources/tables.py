"""Batch readers for the stored telemetry tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridwatch import schemas
from gridwatch.session import small_splits, state_partitions


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


#: Tables read in more splits than this are never redistributed before parsing.
MOST_SPLITS_TO_SPREAD = 32


def in_few_splits(df: DataFrame) -> bool:
    """True if a scan has fewer tasks than the cluster has slots, and few at all."""
    return df.rdd.getNumPartitions() < min(df.sparkSession.sparkContext.defaultParallelism, MOST_SPLITS_TO_SPREAD)


def aggregation_tasks(spark: SparkSession, tables_dir: str, name: str) -> int:
    """How many tasks sum up a stored table: more for a larger one, so that the memory of each stays the same."""
    with small_splits(spark):
        return max(state_partitions(spark), read_table(spark, tables_dir, name).rdd.getNumPartitions())


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a payload table over the cluster when it arrives in few splits.

    Parsing JSON dominates the jobs over raw payloads. A table stored as a
    handful of unsplittable files would otherwise be parsed by that many
    tasks, so its rows are redistributed round-robin first. A large table has
    many splits and stays as it is, however many slots the cluster has.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if in_few_splits(df) else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no footer inference).

    Column pruning and filters placed on the result reach the Parquet scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
