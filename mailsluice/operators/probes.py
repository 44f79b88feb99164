"""Lightweight, read-only checks to run before a delivery. They do not read attachment bodies."""

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from mailsluice.functions.times import DAY_S, MAX_EPOCH_MS
from mailsluice.operators.decisions import with_prior_manifest
from mailsluice.operators.labels import Marks
from mailsluice.operators.layout import with_folder
from mailsluice.operators.search import find_candidates, in_window
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.stores import Store
from mailsluice.support.frames import computed, is_in_values, aggregate_per_run

# A manifest written by the current run counts as unprocessed; otherwise a retry would never hand off its message.
IS_UNPROCESSED = "prior_run_id IS NULL OR prior_run_id = run_id"

# Cumulative lookback in days after each step of the mail probe; None scans the rest of the window.
_BACKWARD_SCAN_DAYS = (1, 16, None)
# Cumulative days scanned from the window start after each step of the store probe; a final step scans the rest.
_FORWARD_SCAN_DAYS = (1, 32, 366)

# Returns the messages that the given searches could match.
MailFinder = Callable[[DataFrame], DataFrame]


def _clip_windows(runs: DataFrame, start_s: str, end_s: str) -> DataFrame:
    """Clip run windows to a time range given as SQL expressions, dropping runs that do not overlap it."""
    bounds = {
        "after_s": expr(f"greatest(after_s, {start_s})"),
        "before_s": expr(f"least(before_s, {end_s})"),
    }
    return runs.withColumns(bounds).filter("(after_s < before_s) IS NOT FALSE")


def probe_mail(
    find_mail: MailFinder, mail_probes: DataFrame, marks: Marks | None
) -> DataFrame:
    """Return ``has_mail`` per run: whether its probe window contains an unmarked match.

    Windows are scanned backward in increasingly large ranges. A run's scan stops at the first range
    with a match, so its older messages are not read.
    """
    end_s = "least(before_s, unix_seconds(interval_end))"
    pending_runs = mail_probes
    previous_start_s = "NULL"
    for days in _BACKWARD_SCAN_DAYS:
        start_s = f"{end_s} - {days * DAY_S}" if days else "NULL"
        clipped_runs = _clip_windows(pending_runs, start_s, previous_start_s)
        previous_start_s = start_s
        if not clipped_runs.isEmpty():
            matched_runs = (
                find_candidates(find_mail(clipped_runs), clipped_runs, marks)
                .select("run_key")
                .distinct()
            )
            pending_runs = pending_runs.filter(
                ~is_in_values(computed(matched_runs), "run_key")
            )
    return mail_probes.select(
        "run_key",
        "export_id",
        (~is_in_values(pending_runs, "run_key")).alias("has_mail"),
    )


def find_new_work(decisions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's oldest candidate that no other run has processed, with an ``answer``.

    ``answer`` is ``work``, ``error`` if the candidate's manifest is invalid, or ``none`` if there is no candidate.
    """
    unprocessed = decisions.filter(IS_UNPROCESSED).selectExpr(
        "run_key", "struct(arrival_ms, message_id, prior_problem) AS candidate"
    )
    answer = """CASE
        WHEN oldest IS NULL THEN 'none' WHEN oldest.prior_problem IS NULL THEN 'work' ELSE 'error'
    END AS answer"""
    oldest = aggregate_per_run(unprocessed, runs, F.min("candidate").alias("oldest"))
    return oldest.selectExpr("run_key", answer, "oldest.message_id")


def probe_store(
    find_mail: MailFinder, runs: DataFrame, store: Store, marks: Marks | None = None
) -> DataFrame:
    """Compute ``find_new_work`` directly from the messages.

    Windows are scanned forward in increasingly large ranges. The first range with work contains the
    run's oldest candidate, so later messages and manifests are not read. For a window with no lower
    bound, the first range covers everything except its last month.
    """
    window_end_s = "least(before_s, unix_seconds(interval_end))"
    unbounded_end_s = str(MAX_EPOCH_MS // 1000 + 1)
    boundaries = [
        f"coalesce(after_s, {window_end_s} - {_FORWARD_SCAN_DAYS[1] * DAY_S}) + {days * DAY_S}"
        for days in _FORWARD_SCAN_DAYS
    ]
    # Few messages arrive after a run's interval end, so that range does not get a separate step.
    boundaries = [
        "NULL",
        *(
            f"if({bound} < {window_end_s}, {bound}, {unbounded_end_s})"
            for bound in boundaries
        ),
        unbounded_end_s,
    ]
    pending_runs, results = runs, []
    for start_s, end_s in itertools.pairwise(boundaries):
        if not (clipped_runs := _clip_windows(pending_runs, start_s, end_s)).isEmpty():
            candidates = with_folder(
                find_candidates(find_mail(clipped_runs), clipped_runs, marks)
            )
            with_manifests = with_prior_manifest(
                candidates, store.on(Shelves.of_runs(clipped_runs))
            )
            results.append(
                computed(find_new_work(with_manifests, clipped_runs.limit(0)))
            )
            pending_runs = pending_runs.filter(~is_in_values(results[-1], "run_key"))
    idle_runs = pending_runs.selectExpr(
        "run_key", "'none' AS answer", "string(NULL) AS message_id"
    )
    return functools.reduce(DataFrame.unionByName, results, idle_runs)


def count_window_mismatches(
    messages: DataFrame, mail_probes: DataFrame, marks: Marks
) -> DataFrame:
    """Compare, per run, the messages that trigger its probe with those inside its own, shorter window."""
    probe_candidates = (
        find_candidates(messages, mail_probes, marks)
        .withColumn("after_s", col("run_after_s"))
        .select("run_key", "arrival_ms", in_window().alias("reached"))
    )
    return aggregate_per_run(
        probe_candidates,
        mail_probes,
        count("arrival_ms").alias("n_probe"),
        count_if("reached").alias("n_candidates"),
        expr("max(arrival_ms) FILTER (WHERE NOT reached) AS newest_unreached_ms"),
    ).selectExpr("*", "n_probe > 0 AND n_candidates = 0 AS fires_in_vain")


def compute_replay_impact(
    decisions: DataFrame, replays: DataFrame, daily_runs: DataFrame
) -> DataFrame:
    """Count the manifests that each replay would add, repair and replace.

    ``n_endangered`` counts replaced manifests written by unfinished ``daily_runs``. Retries of those
    runs would find another run's id in the manifest and skip the message without ever handing it off.
    """
    unfinished_runs = daily_runs.selectExpr(
        "export_id", "run_id AS prior_run_id", "true AS unfinished"
    )
    classified = decisions.join(
        unfinished_runs.distinct(), ["export_id", "prior_run_id"], "left"
    ).selectExpr(
        "run_key",
        "prior_problem",
        "prior_run_id",
        "unfinished",
        "prior_problem IS NULL AND prior_run_id IS NULL AS is_new",
    )
    return aggregate_per_run(
        classified,
        replays,
        count_if("is_new").alias("n_new"),
        count("prior_problem").alias("n_repaired"),
        count("prior_run_id").alias("n_replaced"),
        count("unfinished").alias("n_endangered"),
    )
