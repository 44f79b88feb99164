"""Operational monitoring for exports: gaps, conflicts, renamed reports and volumes."""

from pyspark.sql import DataFrame, SparkSession

from mailsluice.operators import monitoring
from mailsluice.operators.search import find_matches
from mailsluice.sources.tables import (
    IS_SCHEDULED_RUN,
    IS_STORE_SINK,
    HAS_PATTERN,
    Tables,
)


def shared_root_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find manifest paths where exports sharing a prefix would silently overwrite each other."""
    tables = Tables(spark, input_dir)
    exports = monitoring.exports_sharing_roots(tables.exports())
    return monitoring.manifest_conflicts(
        find_matches(tables.messages(exports), exports)
    )


def missed_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find matching messages that have no usable manifest and that the daily run will not recover."""
    tables = Tables(spark, input_dir)
    return monitoring.find_missed_messages(
        tables.matches(IS_STORE_SINK), tables.due_runs(IS_SCHEDULED_RUN), tables.store()
    )


def backfill_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date ranges to backfill in order to recover the missed messages."""
    return monitoring.day_ranges(missed_messages(spark, input_dir))


def label_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find messages that are marked but were never delivered, or were delivered but are not marked."""
    tables = Tables(spark, input_dir)
    return monitoring.drifted_marks(
        tables.matches("mark_processed"),
        tables.read("handoff_lists"),
        tables.read("export_runs"),
        tables.marks(),
    )


def renamed_report_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which mail still arrived but its attachments stopped matching the pattern."""
    return monitoring.days_without_matches(Tables(spark, input_dir).hits(HAS_PATTERN))


def lookback_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fraction of each export's matches covered by each lookback from 0 to 14 days."""
    return monitoring.compute_lookback_coverage(Tables(spark, input_dir).matches())


def resent_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find reports that were sent more than once and therefore cause duplicate deliveries."""
    tables = Tables(spark, input_dir)
    return monitoring.resent_contents(tables.matches(), tables.bodies())


def delivery_latency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the latency from a message's arrival to the write of its current manifest, per root."""
    return monitoring.compute_write_latency(Tables(spark, input_dir).manifests())


def export_volume_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count hits, matches, files and bytes per export and day, with rollup totals."""
    tables = Tables(spark, input_dir)
    return monitoring.volume_totals(tables.hits(), tables.bodies())
