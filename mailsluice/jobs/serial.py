"""Process a queue of runs against a shared store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from mailsluice.jobs.delivery import Delivery
from mailsluice.operators.decisions import (
    located_hits,
    filter_matches,
    with_outcome,
    with_sized_files,
)
from mailsluice.sources.bodies import SizedRows, days_of_windows, compute_file_sizes
from mailsluice.support.frames import broadcast_if_small
from mailsluice.support.scratch import Scratch
from mailsluice.support.threads import run_concurrently


def deliver_in_turns(delivery: Delivery, messages: DataFrame, runs: DataFrame) -> None:
    """Execute runs in order per root, so that each sees the writes of earlier runs under that root.

    Each round executes the oldest pending run of every root, so roots advance in parallel without
    concurrent writes to any one root. The mail search and body sizes are computed once for all rounds.
    Both are partitioned by round (``turn``), so a round reads only its own rows regardless of queue length.
    A run writes its summary last, so skipping runs that have one resumes an interrupted job.
    """
    unfinished = runs.join(delivery.journal.summaries.read(), "run_key", "left_anti")
    queue_window = Window.partitionBy("root_path").orderBy("interval_end", "run_key")
    pending_runs = broadcast_if_small(
        unfinished.withColumn("turn", row_number().over(queue_window))
    )
    n_rounds = pending_runs.agg(F.max("turn")).first()[0] or 0
    with Scratch(runs.sparkSession, partition_by="turn") as scratch:
        hits = scratch.save(
            located_hits(messages, pending_runs).join(
                pending_runs.select("run_key", "turn"), "run_key"
            )
        )
        sized_rows = compute_file_sizes(
            lambda bodies: with_sized_files(
                filter_matches(hits), bodies, ["run_key", "message_id"]
            ),
            delivery.bodies,
            days_of_windows(pending_runs),
            scratch,
        )
        for round_number in range(1, n_rounds + 1):
            is_current_round = col("turn") == round_number
            round_rows = sized_rows._replace(
                rows=sized_rows.rows.filter(is_current_round)
            )
            _deliver_round(
                delivery,
                hits.filter(is_current_round),
                round_rows,
                pending_runs.filter(is_current_round),
            )


def _deliver_round(
    delivery: Delivery, hits: DataFrame, sized_rows: SizedRows, runs: DataFrame
) -> None:
    """Execute one run per root. The materialized plan is discarded when the round ends."""
    with Scratch(runs.sparkSession) as scratch:
        _, plan = run_concurrently(
            runs.sparkSession,
            lambda: delivery.report_dropped(hits, runs),
            lambda: scratch.save(with_outcome(delivery.decide(sized_rows.rows, runs))),
        )
        delivery.execute(sized_rows._replace(rows=plan), runs)
