"""Plan the delivery action for each candidate message before anything is written.

The manifest in a message's folder is the only delivery state. A manifest from an earlier run means
the message was already delivered downstream. A manifest from the current run was left by an
interrupted attempt, so the message is stored but still has to be delivered.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, transform, when

from mailsluice.functions.columns import total
from mailsluice.functions.manifest_json import to_manifest_json
from mailsluice.functions.text import one_line, null_if_empty
from mailsluice.functions.times import local_iso
from mailsluice.operators.contents import with_contents
from mailsluice.operators.labels import Marks
from mailsluice.operators.layout import list_placed_files, with_folder
from mailsluice.operators.manifests import with_manifest
from mailsluice.operators.search import find_hits, with_skip_flag, exclude_marked
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.stores import Store
from mailsluice.support.frames import aggregate_per_run

IS_DOWNLOADED = "outcome = 'download_and_deliver'"
IS_DELIVERED = "outcome IN ('download_and_deliver', 'deliver_only')"

_RUN_COLUMNS = ["run_key", "run_id", "overwrite_on", "skip_marked"]
_EXPORT_COLUMNS = [
    "export_id",
    "sink",
    "before_key",
    "source_name",
    "zone_name",
    "label_name",
    "mark_processed",
]
_MESSAGE_COLUMNS = "mailbox_id message_id fetch_id fetched_at arrival_ms label_ids sender subject".split()
_LOCATION_COLUMNS = ["dt", "folder_path", "manifest_path"]


def located_hits(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the search hits of exports or runs with their paths and the columns needed for delivery and reporting."""
    run_columns = _RUN_COLUMNS if "run_key" in searches.columns else []
    return with_folder(find_hits(messages, searches)).selectExpr(
        *run_columns,
        *_EXPORT_COLUMNS,
        *_MESSAGE_COLUMNS,
        *_LOCATION_COLUMNS,
        "matched",
        "if(n_matched > 0, inline_texts, NULL) AS inline_texts",
        "if(n_matched > 0, NULL, struct(attachment_pattern, attachments.filename AS filenames)) AS rejection",
    )


def filter_matches(hits: DataFrame) -> DataFrame:
    """Keep the hits from ``located_hits`` that have at least one matched attachment."""
    return hits.filter("size(matched) > 0").drop("rejection")


def located_matches(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the matches of exports or runs with their paths and the columns needed for delivery."""
    return filter_matches(located_hits(messages, searches))


def dropped_mail(hits: DataFrame, runs: DataFrame, marks: Marks | None) -> DataFrame:
    """Return the runs' hits that are not delivery candidates, with the ``reason``.

    A ``labelled`` row has the ``label_name`` that excluded it. All others are ``no_match`` and have the
    ``attachment_pattern`` and the unmatched ``filenames``, which helps to spot a renamed report.
    """
    return (
        with_skip_flag(hits, runs, marks)
        .filter("held_back OR rejection IS NOT NULL")
        .selectExpr(
            "run_key",
            "message_id",
            "arrival_ms",
            "if(held_back, 'labelled', 'no_match') AS reason",
            "if(held_back, label_name, NULL) AS label_name",
            *(
                f"if(held_back, NULL, rejection.{name}) AS {name}"
                for name in ("attachment_pattern", "filenames")
            ),
        )
    )


def with_prior_manifest(matches: DataFrame, store: Store) -> DataFrame:
    """Add fields from the existing manifest at each ``manifest_path``; folder exports ignore manifests.

    ``prior_problem`` is set for an invalid manifest. ``prior_run_id``, ``prior_subject`` and
    ``prior_names`` are set for a valid one. Only manifests that exist are parsed.
    """
    lookup_df = store.manifests.get(matches)
    masked_df = lookup_df.withColumn(
        "manifest_bytes", expr("if(sink = 's3', manifest_bytes, NULL)")
    )
    return with_manifest(masked_df).selectExpr(
        "* EXCEPT (manifest_bytes, problem, manifest, entries)",
        "problem AS prior_problem",
        "manifest.run_id AS prior_run_id",
        "manifest.subject AS prior_subject",
        "entries.name AS prior_names",
    )


def with_decision(candidates: DataFrame, store: Store) -> DataFrame:
    """Add the prior manifest and the ``decision`` derived from it.

    Overwrite mode ignores the manifest entirely, which is how a corrupt manifest is repaired.
    """
    decision_expr = """CASE
        WHEN overwrite_on THEN 'download_and_deliver'
        WHEN prior_problem IS NOT NULL THEN 'failed'
        WHEN prior_run_id IS NULL THEN 'download_and_deliver'
        WHEN prior_run_id = run_id THEN 'deliver_only'
        ELSE 'skip'
    END AS decision"""
    return with_prior_manifest(candidates, store).selectExpr("*", decision_expr)


def with_download_decision(candidates: DataFrame) -> DataFrame:
    """Add the constant download ``decision`` for folder exports, which need no store lookup."""
    null_prior_exprs = [
        f"string(NULL) AS prior_{name}" for name in ("problem", "run_id", "subject")
    ]
    null_names_expr = "CAST(NULL AS array<string>) AS prior_names"
    return candidates.selectExpr(
        "*", *null_prior_exprs, null_names_expr, "'download_and_deliver' AS decision"
    )


def decide(
    matches: DataFrame, runs: DataFrame, store: Store, marks: Marks | None = None
) -> DataFrame:
    """Return the candidates among the runs' matches (with paths) and their decisions, without reading bodies.

    Store reads are pruned to the runs' roots and days, and ledger reads to their labels.
    """
    candidates = exclude_marked(matches, runs, marks)
    s3_runs = runs.filter("sink = 's3'")
    if s3_runs.isEmpty():
        return with_download_decision(candidates)
    return with_decision(candidates, store.on(Shelves.of_runs(s3_runs)))


def with_sized_files(
    matches: DataFrame, bodies: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one match per ``keys``, with a ``files`` array that includes each file's path and size.

    ``obstacle`` is set if the message cannot be stored: ``key_too_long`` or the status of the first
    file without content. ``n_missing`` counts the files without content, and ``absent_ids`` lists
    those whose bodies may still arrive. Only the bodies' keys and lengths are shuffled, and each
    collected list is bounded by the attachments of one message.
    """
    files_df = with_contents(
        list_placed_files(matches, keep_empty=True), bodies, "n_bytes", "landed_at"
    )
    dropped_columns = ("matched", "inline_texts", "folder_path", "before_key")
    file_struct = "struct(file_no, filename, file_path, listed_path, n_bytes, attachment_id, landed_at, inline_text)"
    error_expr = (
        "CASE WHEN too_long THEN 'key_too_long' WHEN status != 'ok' THEN status END"
    )
    aggregates = [
        *(
            f"first({name}) AS {name}"
            for name in matches.columns
            if name not in (*keys, *dropped_columns)
        ),
        f"sort_array(collect_list(if(file_no IS NULL, NULL, {file_struct}))) AS files",
        f"min_by({error_expr}, if({error_expr} IS NULL, NULL, file_no)) AS obstacle",
        "bool_or(too_long) AS too_long",
        "count_if(file_no IS NOT NULL AND status != 'ok') AS n_missing",
        "collect_list(if(status = 'missing_body', attachment_id, NULL)) AS absent_ids",
        "count(file_no) AS n_files",
        "sum(n_bytes) AS n_bytes",
    ]
    return files_df.groupBy(keys).agg(*map(expr, aggregates))


def with_outcome(decisions_with_sizes: DataFrame) -> DataFrame:
    """Add the ``outcome``, the failure ``reason``, and the number of files and bytes to store."""
    reason_expr = """CASE decision
        WHEN 'failed' THEN 'manifest_' || prior_problem WHEN 'download_and_deliver' THEN obstacle
    END AS reason"""
    return decisions_with_sizes.selectExpr(
        "*",
        reason_expr,
        "if(reason IS NULL, decision, 'failed') AS outcome",
        f"if({IS_DOWNLOADED}, n_files, 0) AS n_new_files",
        f"if({IS_DOWNLOADED}, n_bytes, 0) AS n_new_bytes",
    )


def plan_delivery(decisions: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add an outcome to each candidate's decision. Bodies are only looked up for downloads."""
    pruned_df = decisions.withColumn(
        "matched", expr("if(decision = 'download_and_deliver', matched, array())")
    )
    return with_outcome(with_sized_files(pruned_df, bodies, ["run_key", "message_id"]))


@functools.cache
def manifest_document() -> Column:
    """Build the manifest JSON for a row that has a ``run_id`` and ``files`` with their sizes."""
    files_expr = "transform(files, f -> struct(f.filename AS name, f.n_bytes AS size, f.listed_path AS path)) AS files"
    document = struct(
        col("source_name").alias("source"),
        "message_id",
        local_iso(col("arrival_ms"), col("zone_name")).alias("internal_date"),
        "subject",
        col("sender").alias("from"),
        "run_id",
        expr(files_expr),
    )
    return to_manifest_json(document)


def summarise_runs(plan: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per run with its counts and ``status``, including runs without candidates."""
    counts_df = aggregate_per_run(
        plan.select("run_key", "outcome", "n_new_files", "n_new_bytes"),
        runs,
        expr(f"count_if({IS_DOWNLOADED}) AS n_downloaded"),
        total("n_new_files").alias("n_files"),
        total("n_new_bytes").alias("n_bytes"),
        expr("count_if(outcome = 'deliver_only') AS n_redelivered"),
        expr("count_if(outcome = 'skip') AS n_skipped"),
        expr("count_if(outcome = 'failed') AS n_failed"),
    )
    status_expr = """CASE
        WHEN n_failed > 0 THEN 'failed'
        WHEN n_downloaded + n_redelivered = 0 THEN 'skipped'
        ELSE 'delivered'
    END AS status"""
    return counts_df.selectExpr("run_key", status_expr, "* EXCEPT (run_key)")


@functools.cache
def _log_columns() -> dict[str, Column]:
    subject = one_line(expr(f"if({IS_DOWNLOADED}, subject, prior_subject)"))
    filenames = expr(f"if({IS_DOWNLOADED}, files.filename, prior_names)")
    return {
        "subject_line": when(
            expr(IS_DELIVERED), coalesce(null_if_empty(subject), lit("(no subject)"))
        ),
        "name_lines": when(expr(IS_DELIVERED), transform(filenames, one_line)),
    }


def with_log_lines(plan: DataFrame) -> DataFrame:
    """Add the single-line ``subject_line`` and ``name_lines`` of each delivered message.

    For a message that is only redelivered, the values come from its stored manifest.
    """
    return plan.withColumns(_log_columns())


def log_records(plan_with_log_lines: DataFrame) -> DataFrame:
    """Return one log record per delivered message. Senders are deliberately omitted."""
    columns = [
        "run_key",
        "message_id",
        "outcome",
        "manifest_path",
        "subject_line",
        "name_lines",
    ]
    return plan_with_log_lines.filter(IS_DELIVERED).select(columns)
