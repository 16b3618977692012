"""Jobs that plant operators read: power in context, a clean log, and a checked history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwatch.operators import metrics as M
from gridwatch.operators import plants as P
from gridwatch.operators import reconcile as R
from gridwatch.operators.retries import count_deliveries, removed_retries
from gridwatch.plans.common import read_back, tables
from gridwatch.plans.scada_queries import scada_window_stats
from gridwatch.session import fresh_dir
from gridwatch.sinks.files import append_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.metric_readings(tables(spark, tables_dir, "metric_messages")[0])


def power_with_irradiation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every power reading with the irradiation its plant last reported at that time."""
    return P.power_with_irradiation(_readings(spark, tables_dir))


def inverter_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily power of each inverter next to that of its tenant's other inverters."""
    return P.inverter_peer_comparison(_readings(spark, tables_dir))


def daily_plant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy yield, reporting inverters and irradiation of each plant and day."""
    return P.daily_plant_report(_readings(spark, tables_dir))


def inverter_status_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each inverter's status began and ended, to account for downtime."""
    return P.inverter_status_log(_readings(spark, tables_dir))


def meter_energy_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy of each meter and inverter from its counters, for billing."""
    return P.meter_energy_by_day(_readings(spark, tables_dir))


def plant_power_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power of each plant for every quarter of an hour, without gaps."""
    return P.plant_power_profile(_readings(spark, tables_dir))


def turbine_power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean power of each turbine by wind speed, next to its site's, to find turbines that yield too little."""
    return P.turbine_power_curve(scada_window_stats(spark, tables_dir))


def metric_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted log without producer retries, written as a table; the retries go to another."""
    run = fresh_dir(spark, "clean-log")
    log = tables(spark, tables_dir, "metric_messages")[0]
    accepted = M.accepted_messages(M.decode_metric_log(log)).select(*log.columns)
    messages = count_deliveries(accepted)
    append_table(messages, f"{run}/messages")
    clean = read_back(spark, messages.schema, f"{run}/messages", messages.columns)
    append_table(removed_retries(accepted, clean), f"{run}/retries")
    return clean


def history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that the history lacks, has without support in the log, or stores repeatedly; lists those to fill in."""
    run = fresh_dir(spark, "reconcile")
    log, history = tables(spark, tables_dir, "metric_messages", "stats_history")
    windows = R.compare_windows(M.metric_readings(log), history)
    append_table(windows, f"{run}/windows")
    windows = read_back(spark, windows.schema, f"{run}/windows", windows.columns)
    append_table(R.missing_windows(windows), f"{run}/backfill", partition_by=("day",))
    return R.count_differences(windows)
