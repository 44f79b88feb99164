"""The daily pipeline: probe for new mail, deliver attachments and resolve file lists."""

from pyspark.sql import DataFrame, SparkSession

from mailsluice.jobs.delivery import Delivery
from mailsluice.jobs.resolution import FileListResolver
from mailsluice.operators.decisions import located_hits, filter_matches
from mailsluice.operators.probes import find_new_work
from mailsluice.sinks.table import KeepsTables, Lists, Table
from mailsluice.support.frames import broadcast_if_small, is_in_values
from mailsluice.support.scratch import Scratch
from mailsluice.support.threads import run_concurrently

_STAGE_EXPR = """CASE
    WHEN answer != 'work' THEN 'probe' WHEN status != 'delivered' THEN 'delivery' ELSE 'resolving'
END AS last_stage"""
_STATUS_EXPR = """CASE
    WHEN answer = 'error' OR reason IS NOT NULL THEN 'failed' ELSE coalesce(status, 'skipped')
END AS status"""


class DailyFlow(KeepsTables):
    """Executes runs end to end. A failure in one run never affects the results of another.

    ``file_lists`` holds each run's files in order. ``statuses`` records each run as ``delivered``,
    ``skipped`` or ``failed``, with the last stage it reached. A retry overwrites the run's rows in both.
    """

    def __init__(self, spark: SparkSession, delivery: Delivery, folder: str):
        self._spark, self._delivery = spark, delivery
        self.resolution = FileListResolver(spark, delivery.store, folder)
        file_list_schema = (
            "run_key bigint, seq bigint, manifest_path string, full_path string"
        )
        self.file_lists = Lists(
            spark, f"{folder}/file_lists", file_list_schema, owner=["run_key"]
        )
        self.statuses = Table(
            spark,
            f"{folder}/statuses",
            "run_key bigint, status string, last_stage string",
            ["run_key"],
        )

    def run(self, messages: DataFrame, runs: DataFrame) -> DataFrame:
        """Run the pipeline and return the file lists it wrote. Messages are searched only once."""
        delivery = self._delivery
        with Scratch(self._spark) as scratch:
            hits = scratch.save(located_hits(messages, runs))
            _, decisions = run_concurrently(
                self._spark,
                lambda: delivery.report_dropped(hits, runs),
                lambda: scratch.save(delivery.decide(filter_matches(hits), runs)),
            )
            probe_results = broadcast_if_small(
                find_new_work(decisions, runs)
                .select("run_key", "answer")
                .join(runs, "run_key")
            )
            active_runs = probe_results.filter("answer = 'work'")
            inactive_runs = probe_results.filter("answer != 'work'")
            active_decisions = decisions.filter(is_in_values(active_runs, "run_key"))
            records = delivery.execute(
                delivery.plan(active_decisions, active_runs, scratch), active_runs
            )
            pick_modes = active_runs.selectExpr(
                "run_key", "coalesce(pick_mode, 'all') AS pick_mode"
            )
            entries = records.handoffs.join(pick_modes, "run_key")
            delivery.journal.handoffs.commit(entries.limit(0), inactive_runs)

            files, failures = self.resolution.resolve(entries, scratch, runs)
            committed_file_lists = self.file_lists.commit(files, runs)

            stage_results = probe_results.join(
                records.summaries, "run_key", "left"
            ).join(failures, "run_key", "left")
            self.statuses.commit(
                stage_results.selectExpr("run_key", _STATUS_EXPR, _STAGE_EXPR)
            )
            return committed_file_lists
