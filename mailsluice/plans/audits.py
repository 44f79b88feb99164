"""Read-only audits of the store and of downstream handoffs."""

from pyspark.sql import DataFrame, SparkSession

from mailsluice.operators import audits
from mailsluice.operators.layout import with_folder
from mailsluice.sources.tables import Tables
from mailsluice.support.scratch import Scratch


def store_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count message folders, manifests, files and bytes per root and day."""
    tables = Tables(spark, input_dir)
    return audits.inventory(
        tables.read("stored_manifests"), tables.read("stored_files")
    )


def manifest_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find files listed in a manifest that are missing, differ in size or were written after it."""
    tables = Tables(spark, input_dir)
    return audits.unsound_listed_files(tables.manifests(), tables.read("stored_files"))


def stored_content_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored files whose content differs from their source attachments."""
    tables = Tables(spark, input_dir)
    return audits.changed_contents(
        with_folder(tables.matches()),
        tables.bodies(),
        tables.read("stored_files"),
        Scratch(spark),
    )


def orphan_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored files that no manifest references, such as those left by interrupted attempts."""
    tables = Tables(spark, input_dir)
    return audits.orphans(tables.manifests(), tables.read("stored_files"))


def misplaced_manifests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find manifests at paths that no run would look up, e.g. after a time zone change or a manual copy."""
    tables = Tables(spark, input_dir)
    return audits.misplaced(tables.manifests(), tables.exports())


def repeated_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find manifests that were handed off downstream by more than one run."""
    tables = Tables(spark, input_dir)
    return audits.handed_over_repeatedly(
        tables.read("handoff_lists"), tables.read("export_runs")
    )


def lost_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find messages stored by a permanently failed run, which later runs skip although they were never handed off."""
    tables = Tables(spark, input_dir)
    return audits.never_handed_over(
        tables.manifests(),
        tables.read("handoff_lists"),
        tables.read("export_runs"),
        tables.exports(),
    )
