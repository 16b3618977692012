"""Jobs over the stored 15-minute statistics history (``stats_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwatch.operators import deviations as D
from gridwatch.operators import stats as S
from gridwatch.plans.common import tables


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "stats_history")[0]


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rolled up to UTC hours per series."""
    return S.hourly_rollup(_history(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rolled up to one summary per series and stored day."""
    return S.daily_rollup(_history(spark, tables_dir))


def restamp_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with bounds replaced by the UTC day of their start."""
    return S.restamp_to_day(_history(spark, tables_dir))


def history_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each stored window from what is usual for its series at that hour, to spot faults."""
    return D.history_deviations(_history(spark, tables_dir))
