"""Data quality reports: which records the job drops, pads or duplicates, and why."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs.quarantine import quarantine_logs, read_quarantine
from watchtally.operators import (
    catalog_quality,
    log_quality,
    log_repair,
    log_templates,
    outages,
)
from watchtally.operators.plays import get_rejected_lines
from watchtally.plans.inputs import Inputs
from watchtally.sources.workspace import create_work_folder


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected log lines in a new directory and read them back with their rejection reasons."""
    work_dir = create_work_folder(spark, "quarantine")
    quarantine_logs(
        Inputs(spark, data_dir).logs, f"{work_dir}/plays", f"{work_dir}/rejected"
    )
    return read_quarantine(spark, f"{work_dir}/rejected")


def recovered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover plays from rejected log lines using only unambiguous repairs."""
    return log_repair.recover_plays(
        get_rejected_lines(Inputs(spark, data_dir).logs),
        "server",
        "received_at",
        "reason",
    )


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring message templates from rejected lines to help detect new failures and formats."""
    return log_templates.log_message_templates(Inputs(spark, data_dir).logs)


def daily_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts for each daily load, from raw log lines to enriched rows."""
    inputs = Inputs(spark, data_dir)
    return log_quality.daily_load_reconciliation(inputs.logs, inputs.catalog)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile play arrival delays per server, to decide how long daily aggregates must accept late data."""
    return log_quality.late_arrival_profile(Inputs(spark, data_dir).logs)


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a server delivered no logs, with the expected line count and the backlog."""
    return outages.delivery_outages(Inputs(spark, data_dir).logs)


def server_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily errors per server and flag spikes relative to its previous week."""
    return log_quality.server_error_bursts(Inputs(spark, data_dir).logs)


def title_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's log error rate and flag titles that fail far more often than the rest."""
    return log_quality.title_error_rates(Inputs(spark, data_dir).logs)


def repeated_play_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered lines and re-reported plays inflate daily play counts and watch time."""
    return log_quality.repeated_play_inflation(Inputs(spark, data_dir).plays)


def catalog_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV export lines that are silently dropped, padded or truncated on load."""
    return catalog_quality.catalog_csv_audit(Inputs(spark, data_dir).catalog_lines)


def catalog_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows for each data quality issue that affects rankings or warehouse partitions."""
    return catalog_quality.catalog_quality_profile(Inputs(spark, data_dir).catalog)


def orphan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played titles that are missing from the catalog."""
    inputs = Inputs(spark, data_dir)
    return catalog_quality.orphan_plays(inputs.plays, inputs.catalog)


def repeated_id_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each duplicate catalog id inflates play counts and watch time."""
    inputs = Inputs(spark, data_dir)
    return catalog_quality.repeated_id_inflation(inputs.plays, inputs.raw_catalog)
