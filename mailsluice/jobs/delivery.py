"""Delivery job: write attachments, manifests, handoffs, processed marks and summaries, in that order.

Recovery relies entirely on this write order. A manifest guarantees that its files have been written,
so an interrupted run can simply be retried: it reprocesses messages without a manifest and hands off
those whose manifest has its own run ID. The number of Spark jobs is independent of the number of runs.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, format_string, raise_error

from mailsluice.functions.columns import total
from mailsluice.jobs.journal import Journal
from mailsluice.jobs.ledger import Ledger
from mailsluice.operators.contents import with_bytes
from mailsluice.operators.decisions import (
    IS_DOWNLOADED,
    decide,
    dropped_mail,
    located_hits,
    manifest_document,
    filter_matches,
    plan_delivery,
    summarise_runs,
)
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.operators.settings import warn_of_ignored_lookback
from mailsluice.sinks.stores import Store
from mailsluice.sinks.table import KeepsTables
from mailsluice.sources.bodies import (
    SizedRows,
    ReadBodies,
    days_of_windows,
    compute_file_sizes,
)
from mailsluice.support.frames import broadcast_if_small, is_in_values
from mailsluice.support.scratch import Scratch
from mailsluice.support.threads import run_concurrently


def store_messages(plan: SizedRows, store: Store) -> None:
    """Write all files for a plan's downloads, then write their manifests.

    The counts and sizes in the plan determine the number of write tasks.
    """
    spark = plan.rows.sparkSession
    downloads = plan.rows.filter(IS_DOWNLOADED)
    n_messages, n_files, n_bytes = downloads.agg(
        count("*"), total("n_files"), total("n_bytes")
    ).first()
    if not n_messages:
        return
    files = downloads.selectExpr(*store.scope, *MESSAGE_KEY, "inline(files)")
    files_with_content = with_bytes(
        files, plan.bodies, n_files, store.write_tasks(spark, n_files, n_bytes)
    )
    missing_body_error = raise_error(
        format_string("The body of %s has gone since planning", "file_path")
    )
    store.files.put(
        files_with_content.withColumn(
            "file_bytes", coalesce("content", missing_body_error)
        )
    )
    manifests = downloads.repartition(
        store.write_tasks(spark, n_messages), "manifest_path"
    )
    store.manifests.put(
        manifests.withColumn("manifest_bytes", manifest_document().cast("binary"))
    )


class Records(NamedTuple):
    """The journal rows just committed by a batch of runs. Reading them does not scan other runs' files."""

    outcomes: DataFrame
    handoffs: DataFrame
    summaries: DataFrame


@dataclass(frozen=True)
class Delivery(KeepsTables):
    """Delivers attachments to a store, reading their content from decoded ``bodies``.

    Manifest and body reads are pruned to the runs' dates, so a run's cost scales with its window
    rather than with the full history.
    """

    bodies: ReadBodies
    store: Store
    journal: Journal
    ledger: Ledger

    def run(self, messages: DataFrame, runs: DataFrame) -> DataFrame:
        """Execute valid runs as one batch and return their summaries."""
        return self.run_with_records(messages, runs).summaries

    def run_with_records(self, messages: DataFrame, runs: DataFrame) -> Records:
        """Execute valid runs as one batch and return their outcomes, handoffs and summaries."""
        self.store.refuse_races(runs)
        with Scratch(runs.sparkSession) as scratch:
            hits = scratch.save(located_hits(messages, runs))
            _, plan = run_concurrently(
                runs.sparkSession,
                lambda: self.report_dropped(hits, runs),
                lambda: self.plan(
                    self.decide(filter_matches(hits), runs), runs, scratch
                ),
            )
            return self.execute(plan, runs)

    def report_dropped(self, hits: DataFrame, runs: DataFrame) -> DataFrame:
        """Record and return the search hits that are not delivery candidates, based on the current marks."""
        return self.journal.dropped.commit(
            dropped_mail(hits, runs, self.ledger.marks(runs)), runs
        )

    def decide(self, matches: DataFrame, runs: DataFrame) -> DataFrame:
        """Return a decision for each candidate among the matches (with paths), based on the current store and marks."""
        return decide(matches, runs, self.store, self.ledger.marks(runs))

    def plan(
        self, decisions: DataFrame, runs: DataFrame, scratch: Scratch
    ) -> SizedRows:
        """Compute the candidates' outcomes, materialized because recomputing them after a write would change them."""
        return compute_file_sizes(
            lambda bodies: plan_delivery(decisions, bodies),
            self.bodies,
            days_of_windows(runs),
            scratch,
        )

    def execute(self, plan: SizedRows, runs: DataFrame) -> Records:
        """Execute a delivery plan, writing the run summaries last.

        A run with a failed message keeps its other stored messages, but writes no handoffs or marks.
        """
        self.store.refuse_races(runs)
        warn_of_ignored_lookback(runs)
        _, summaries = run_concurrently(
            runs.sparkSession,
            lambda: store_messages(plan, self.store),
            lambda: broadcast_if_small(summarise_runs(plan.rows, runs)),
        )
        run_succeeded = is_in_values(summaries.filter("status != 'failed'"), "run_key")
        outcomes, handoffs = self.journal.record(
            plan.rows, runs, hands_over=run_succeeded
        )
        should_mark = run_succeeded & col("mark_processed")
        if not runs.filter(should_mark).isEmpty():
            self.ledger.mark(plan.rows.filter(should_mark), runs.filter(should_mark))
        return Records(
            outcomes, handoffs, self.journal.summaries.commit(summaries.coalesce(1))
        )
