"""Queries over the stored manifests and the manifest lists that runs have handed off."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from mailsluice.jobs.catalog import Catalog, quarantine_invalid
from mailsluice.jobs.resolution import FileInbox, FileListResolver
from mailsluice.operators import resolver
from mailsluice.operators.decisions import IS_DOWNLOADED, manifest_document
from mailsluice.operators.manifests import (
    dated_reports,
    list_manifest_files,
    newest_reports,
)
from mailsluice.sources.tables import IS_MANUAL_RUN, IS_STORE_SINK, Tables
from mailsluice.support.scratch import Scratch, new_work_folder


def manifest_validation(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the first validation error of every stored manifest, and quarantine the invalid ones."""
    tables = Tables(spark, input_dir)
    invalid_manifests = quarantine_invalid(
        tables.manifests(), work_dir or new_work_folder(spark, "validation")
    )
    paths = tables.read("stored_manifests").select("manifest_path")
    return paths.join(
        invalid_manifests.select("manifest_path", "problem"), "manifest_path", "left"
    )


def manifest_catalog(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the typed catalog of all valid manifests and return it."""
    catalog = Catalog(spark, work_dir or new_work_folder(spark, "catalog"))
    catalog.add_stored(Tables(spark, input_dir).manifests())
    return catalog.read().drop("merge_result")


def merge_replay_into_catalog(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the manifests of the pending backfills into the catalog and return it."""
    tables = Tables(spark, input_dir)
    catalog = Catalog(spark, work_dir or new_work_folder(spark, "catalog"))
    catalog.add_stored(tables.manifests())
    runs = tables.due_runs(IS_STORE_SINK, IS_MANUAL_RUN)
    manifest_bytes = when(
        expr(IS_DOWNLOADED), manifest_document().cast("binary")
    ).alias("manifest_bytes")
    updates = tables.outcomes(runs, "run_key", "manifest_path", manifest_bytes).filter(
        "manifest_bytes IS NOT NULL"
    )
    catalog.merge_replays(
        updates.join(runs.select("run_key", "interval_end"), "run_key")
    )
    return catalog.read().select(
        "manifest_path", "merge_result", "run_id", "n_files", "n_bytes"
    )


def manifest_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every file listed in a valid manifest, with its full path."""
    return list_manifest_files(Tables(spark, input_dir).manifests()).drop("written_at")


def latest_report_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest stored report for each root and day, and the number of reports it supersedes."""
    reports = dated_reports(Tables(spark, input_dir).manifests()).withColumn(
        "n_manifests", lit(1)
    )
    return newest_reports(reports, ["root_path", "dt"]).selectExpr(
        "* EXCEPT (n_manifests)", "n_manifests - 1 AS n_superseded"
    )


def resolve_input_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether the resolver can use each handoff path, and report the reason if not."""
    tables = Tables(spark, input_dir)
    return resolver.check_entries(tables.read("handoff_lists"), tables.store()).select(
        "entry_id", "run_key", "store_kind", "bucket_name", "object_key", "status"
    )


def _resolve_lists(tables: Tables, pick_mode: str, work_dir: str | None) -> DataFrame:
    spark = tables.spark
    entries = tables.read("handoff_lists").withColumn("pick_mode", lit(pick_mode))
    list_resolver = FileListResolver(
        spark, tables.store(), work_dir or new_work_folder(spark, "resolution")
    )
    return list_resolver.resolve(entries, Scratch(spark)).files


def resolve_all(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve every handoff list to a flat list of attachment paths, oldest message first."""
    files = _resolve_lists(Tables(spark, input_dir), "all", work_dir)
    return files.select("run_key", "seq", "entry_id", "file_no", "full_path")


def resolve_latest(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the attachment paths of the latest message in every handoff list."""
    files = _resolve_lists(Tables(spark, input_dir), "latest", work_dir)
    return files.select("run_key", "file_no", "entry_id", "message_id", "full_path")


def resolve_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count input manifests and output attachments for each finished run, using the run's own pick mode."""
    tables = Tables(spark, input_dir)
    finished_runs = tables.read("export_runs").filter("run_state = 'done'")
    return resolver.summarise_lists(
        finished_runs, tables.read("handoff_lists"), tables.store()
    )


def read_resolved_files(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the content of every resolved file into a table for the parsing layer, and return file metadata."""
    tables = Tables(spark, input_dir)
    work_dir = work_dir or new_work_folder(spark, "inbox")
    return (
        FileInbox(spark, work_dir)
        .load(_resolve_lists(tables, "all", work_dir), tables.store())
        .selectExpr(
            "* EXCEPT (file_bytes)",
            "file_bytes IS NOT NULL AS is_present",
            "bigint(octet_length(file_bytes)) AS n_bytes",
            "sha2(file_bytes, 256) AS sha256",
        )
    )
