"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwatch.session import fresh_dir
from gridwatch.sources import table_path

#: Spark deletes a query's shuffle files when the query ends, if this is on.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it as read back.

    This cuts the lineage: a lost executor costs its own tasks only, and what
    is read twice is computed once. The shuffle files behind the written
    table are of no further use, so Spark drops them when the write ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored corpus table with the columns its files declare."""
    return spark.read.parquet(table_path(tables_dir, name))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
