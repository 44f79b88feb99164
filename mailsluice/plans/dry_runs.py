"""Delivery dry runs and probes for pending work. None of these modify the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailsluice.operators import decisions, probes
from mailsluice.operators.layout import list_placed_files, with_folder
from mailsluice.operators.settings import as_mail_probes
from mailsluice.sources.tables import (
    IS_SCHEDULED_RUN,
    IS_MANUAL_RUN,
    IS_FOLDER_SINK,
    IS_STORE_SINK,
    Tables,
)


def collision_free_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unique names under which each export stores a message's matched files."""
    files = list_placed_files(with_folder(Tables(spark, input_dir).matches()))
    return files.select(
        "export_id", "message_id", "file_no", "safe_name", "stored_name"
    )


def storage_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the paths at which each export stores every matched file and its manifest."""
    files = list_placed_files(with_folder(Tables(spark, input_dir).matches()))
    path_cols = ["file_path", "listed_path", "manifest_path"]
    return files.select(
        "export_id", "message_id", "file_no", "dt", *path_cols, "too_long"
    )


def manifest_documents(
    spark: SparkSession, input_dir: str, run_id: str = "rebuild"
) -> DataFrame:
    """Build the manifest JSON for every match that can be stored, exactly as it would be written."""
    tables = Tables(spark, input_dir)
    exports = tables.exports()
    key_cols = ["export_id", "message_id"]
    matches = decisions.located_matches(tables.messages(exports), exports)
    return (
        decisions.with_sized_files(matches, tables.bodies(), key_cols)
        .filter("obstacle IS NULL")
        .withColumn("run_id", lit(run_id))
        .select(
            *key_cols,
            "manifest_path",
            decisions.manifest_document().alias("manifest_json"),
        )
    )


def delivery_decisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pending run's decision per candidate: download, hand off only, skip or fail."""
    tables = Tables(spark, input_dir)
    return tables.decisions(tables.due_runs()).selectExpr(
        "run_key",
        "message_id",
        "manifest_path",
        "decision",
        "if(overwrite_on, NULL, prior_run_id) AS prior_run_id",
    )


def run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the expected counts and final status of each pending run."""
    tables = Tables(spark, input_dir)
    runs = tables.due_runs()
    return decisions.summarise_runs(
        tables.outcomes(runs, "run_key", "outcome", "n_new_files", "n_new_bytes"), runs
    )


def delivery_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a one-line log record for every message that a pending run would download or hand off again."""
    tables = Tables(spark, input_dir)
    outcomes = tables.outcomes(
        tables.due_runs(),
        "run_key",
        "outcome",
        "manifest_path",
        "subject_line",
        "name_lines",
    )
    return decisions.log_records(outcomes)


def failed_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the messages that would fail their pending runs, with the reason, so they can be fixed in advance."""
    tables = Tables(spark, input_dir)
    outcomes = tables.outcomes(
        tables.due_runs(), "run_key", "outcome", "manifest_path", "reason"
    )
    return outcomes.filter("outcome = 'failed'").select(
        "run_key", "message_id", "manifest_path", "reason"
    )


def probe_matching_mail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each pending run's mailbox contains any matching mail."""
    tables = Tables(spark, input_dir)
    return probes.probe_mail(
        tables.messages, as_mail_probes(tables.due_runs()), tables.marks()
    )


def probe_new_work(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each pending object store run has a message that no other run has processed."""
    tables = Tables(spark, input_dir)
    return probes.probe_store(
        tables.messages, tables.due_runs(IS_STORE_SINK), tables.store()
    )


def probe_window_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report where the mail probe triggers a folder delivery for mail outside the delivery's window."""
    tables = Tables(spark, input_dir)
    searches = as_mail_probes(tables.due_runs(IS_FOLDER_SINK))
    return probes.count_window_mismatches(
        tables.messages(searches), searches, tables.marks()
    )


def replay_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report what each pending replay would add, repair and replace, and which deliveries it puts at risk."""
    tables = Tables(spark, input_dir)
    replays = tables.due_runs(IS_STORE_SINK, IS_MANUAL_RUN, "overwrite_on")
    daily_runs = tables.read("export_runs").filter(
        f"run_state = 'due' AND {IS_SCHEDULED_RUN}"
    )
    return probes.compute_replay_impact(tables.decisions(replays), replays, daily_runs)
