"""Journal tables that record the results of each run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from mailsluice.operators.decisions import (
    IS_DELIVERED,
    IS_DOWNLOADED,
    log_records,
    with_log_lines,
)
from mailsluice.sinks.table import KeepsTables, Lists, Table
from mailsluice.sources.schemas import SCHEMAS
from mailsluice.support.threads import run_concurrently

_OUTCOMES_SCHEMA = """
    run_key bigint, message_id string, outcome string, reason string, dt date, manifest_path string,
    file_paths array<string>, n_files bigint, n_bytes bigint, handed_over boolean,
    subject_line string, name_lines array<string>
"""
_DROPPED_SCHEMA = """
    run_key bigint, message_id string, arrival_ms bigint, reason string, label_name string,
    attachment_pattern string, filenames array<string>
"""
_SUMMARIES_SCHEMA = """
    run_key bigint, status string, n_downloaded bigint, n_files bigint, n_bytes bigint,
    n_redelivered bigint, n_skipped bigint, n_failed bigint
"""
# Use a prime so that keys with a fixed stride still spread across all buckets.
_NUM_RUN_BUCKETS = 13


class Journal(KeepsTables):
    """Stores each run's ``dropped`` messages, per-candidate ``outcomes``, ``handoffs`` and, on completion, its summary.

    Retrying a run overwrites all rows from its previous attempt, even if the retry writes fewer rows or none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        bucket_options = {"owner": ["run_key"], "n_buckets": _NUM_RUN_BUCKETS}
        self.dropped = Lists(
            spark, f"{folder}/dropped", _DROPPED_SCHEMA, **bucket_options
        )
        self.outcomes = Lists(
            spark, f"{folder}/outcomes", _OUTCOMES_SCHEMA, **bucket_options
        )
        self.handoffs = Lists(
            spark, f"{folder}/handoffs", SCHEMAS["handoff_lists"], **bucket_options
        )
        self.summaries = Table(
            spark, f"{folder}/summaries", _SUMMARIES_SCHEMA, ["run_key"]
        )

    def record(
        self, plan: DataFrame, runs: DataFrame, hands_over: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Commit and return the outcomes of an executed plan and the handoffs of runs matching ``hands_over``."""
        outcomes = with_log_lines(plan.withColumn("hands_over", hands_over)).selectExpr(
            "* EXCEPT (n_files, n_bytes)",
            "n_new_files AS n_files",
            "n_new_bytes AS n_bytes",
            f"if({IS_DOWNLOADED}, files.file_path, array()) AS file_paths",
            f"hands_over AND {IS_DELIVERED} AS handed_over",
        )
        handoffs = (
            outcomes.filter("handed_over")
            .orderBy("run_key", "arrival_ms", "message_id")
            .withColumn("entry_id", monotonically_increasing_id())
        )
        return run_concurrently(
            self._spark,
            lambda: self.outcomes.commit(outcomes, runs),
            lambda: self.handoffs.commit(handoffs, runs),
        )

    def log(self) -> DataFrame:
        """Return a one-line log record for each downloaded or redelivered message."""
        return log_records(self.outcomes.read())

    def failures(self) -> DataFrame:
        """Return the messages that could not be delivered, each with its ``reason``."""
        failed = self.outcomes.read().filter("outcome = 'failed'")
        return failed.select("run_key", "message_id", "manifest_path", "reason")

    def stored_files(self) -> DataFrame:
        """Return one row per run and stored file."""
        files = self.outcomes.read().selectExpr(
            "run_key",
            "message_id",
            "dt",
            "handed_over",
            "posexplode(file_paths) AS (i, file_path)",
        )
        return files.selectExpr("* EXCEPT (i)", "i + 1 AS file_no")
