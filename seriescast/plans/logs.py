"""Jobs over the job's log events (batch views of the shipped log index)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators import logs
from seriescast.plans import params as P
from seriescast.sources.tables import read_table


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_events")


def log_records(spark: SparkSession, tables_dir: str, zone: str = P.LOG_ZONE) -> DataFrame:
    """Events at INFO or above shaped into tagged records, one per event."""
    return logs.log_records(log_events(spark, tables_dir), zone)


def log_local_time(spark: SparkSession, tables_dir: str, zone: str = P.LOG_ZONE) -> DataFrame:
    """Each event's own UTC time rendered in the configured zone as log text."""
    return logs.local_times(log_events(spark, tables_dir), zone)


def log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries collapsed to one row per event, keeping the first arrival."""
    return logs.dedupe_events(log_events(spark, tables_dir))


def log_daily_counts(spark: SparkSession, tables_dir: str, zone: str = P.LOG_ZONE) -> DataFrame:
    """Shipped records per tag, UTC day and level."""
    return logs.daily_counts(logs.log_records(log_events(spark, tables_dir), zone))


def log_error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error events grouped by where they happened and their last stack-trace line, per day."""
    return logs.error_digest(log_events(spark, tables_dir))


def log_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the collector, per host and UTC day."""
    return logs.arrival_lag(log_events(spark, tables_dir))


def log_run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's run timeline: first and last event, warnings and errors per module."""
    return logs.run_timeline(log_events(spark, tables_dir))


def metrics_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors, timings and row counts that runs only wrote into log messages, per day."""
    return logs.message_metrics(log_events(spark, tables_dir))
