"""Message search logic shared by deliveries, probes and reports.

A *hit* is a message that passes a search's filters and time window. A *match* is a hit with at least
one attachment whose name matches the pattern. A *candidate* is a match that a run has to consider.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    expr,
    isnull,
    lit,
    lower,
    when,
)

from mailsluice.functions.columns import evaluate_once, total
from mailsluice.functions.names import tokens
from mailsluice.functions.patterns import found_by_python
from mailsluice.functions.search_terms import search_holds
from mailsluice.functions.text import mentions
from mailsluice.functions.times import floor_to_day_ms
from mailsluice.operators.labels import Marks, with_marks
from mailsluice.support.frames import aggregate_per_run

_NEEDS_PYTHON_REGEX = "attachment_pattern != '' AND name_regex IS NULL"


def in_window(epoch_ms_col: str = "arrival_ms") -> Column:
    """Check whether the timestamp in the given column falls within the row's search window."""
    return expr(
        f"(after_s IS NULL OR {epoch_ms_col} >= after_s * 1000)"
        f" AND (before_s IS NULL OR {epoch_ms_col} < before_s * 1000)"
    )


def has_named_part() -> Column:
    """Check whether any part of the message has a file name, including inline images."""
    return expr("size(part_names) > 0")


def has_name_token(token: Column) -> Column:
    """Check whether any part's file name contains the whole token: 'stock' does not match 'restock.csv'."""
    return array_contains(tokens(array_join("part_names", " ")), lower(token))


@functools.cache
def _passes_filters() -> Column:
    sender, subject, token = map(
        col, ("from_email", "subject_contains", "filename_contains")
    )
    return (
        (isnull(sender) | mentions(col("sender"), sender))
        & (isnull(subject) | mentions(col("subject"), subject))
        & (~col("has_attachment") | has_named_part())
        & (isnull(token) | has_name_token(token))
    )


def find_hits(
    messages: DataFrame, searches: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Return one row per search and hit, with the columns of both plus ``matched`` and ``n_matched``.

    With ``keep_others``, a message that no search finds is kept as one row with null search columns.
    """
    join_condition = expr("mailbox_id = searched_mailbox") & _passes_filters()
    if "after_s" in searches.columns:
        join_condition = in_window() & join_condition
    if "search_steps" in searches.columns:
        join_condition &= search_holds(col("search_steps"))
    hits = messages.join(
        searches.withColumnRenamed("mailbox_id", "searched_mailbox"),
        join_condition,
        "left" if keep_others else "inner",
    )
    matched = expr(
        "CASE WHEN export_id IS NULL THEN array() WHEN name_regex IS NULL THEN attachments"
        " ELSE filter(attachments, a -> regexp_like(a.filename, name_regex)) END"
    )
    if not searches.filter(_NEEDS_PYTHON_REGEX).isEmpty():
        pattern = expr(f"if({_NEEDS_PYTHON_REGEX}, attachment_pattern, NULL)")
        hits = hits.withColumn(
            "fits", found_by_python(pattern, col("attachments.filename"))
        )
        matched = when(isnull("fits"), matched).otherwise(
            expr("filter(attachments, (a, i) -> fits[i])")
        )
    return (
        hits.withColumn("matched", evaluate_once(matched))
        .drop("searched_mailbox", "fits", "search_steps", "known_labels")
        .withColumn("n_matched", expr("bigint(size(matched))"))
    )


def find_matches(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the hits with at least one matched attachment."""
    return find_hits(messages, searches).filter("n_matched > 0")


def with_skip_flag(hits: DataFrame, runs: DataFrame, marks: Marks | None) -> DataFrame:
    """Add ``held_back``, true if the hit is marked and its run skips marked mail. A retry ignores its own marks."""
    skip_marked_runs = runs.filter("skip_marked")
    if marks is None or skip_marked_runs.isEmpty():
        return hits.withColumn("held_back", lit(False))
    skip_expr = "skip_marked AND (by_label OR by_ledger) AND marked_by IS DISTINCT FROM run_key AS held_back"
    return with_marks(
        hits, marks.on(hits.filter("skip_marked")).of(skip_marked_runs)
    ).select(*hits.columns, expr(skip_expr))


def exclude_marked(
    matches: DataFrame, runs: DataFrame, marks: Marks | None
) -> DataFrame:
    """Drop the matches that their run skips because they are marked as processed."""
    return (
        with_skip_flag(matches, runs, marks).filter("NOT held_back").drop("held_back")
    )


def find_candidates(
    messages: DataFrame, runs: DataFrame, marks: Marks | None = None
) -> DataFrame:
    """Return the matches in each run's window, excluding marked ones if the run skips marked mail."""
    return exclude_marked(find_matches(messages, runs), runs, marks)


def list_matched_attachments(matches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per matched attachment, with its ``file_no``, fields and ``inline_text``.

    With ``keep_empty``, a row without matched attachments is kept, with nulls in those columns.
    """
    generator = "posexplode_outer" if keep_empty else "posexplode"
    return matches.selectExpr(
        "* EXCEPT (matched)", f"{generator}(matched) AS (position, file)"
    ).selectExpr(
        "* EXCEPT (position, file, inline_texts)",
        "position + 1 AS file_no",
        "file.*",
        "element_at(inline_texts, file.att_no) AS inline_text",
    )


def count_in_windows(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's window and the number of its mailbox's messages in that window, ignoring filters.

    Messages are pre-aggregated by day so that years of daily runs join to daily counts rather than
    to individual messages.
    """
    day_ms = floor_to_day_ms(col("arrival_ms"), col("zone_name")).alias("day_ms")
    daily_counts = (
        messages.join(runs.select("mailbox_id", "zone_name").distinct(), "mailbox_id")
        .groupBy("mailbox_id", "zone_name", day_ms)
        .agg(count("*").alias("n_messages"))
    )
    days_in_window = daily_counts.join(runs, ["mailbox_id", "zone_name"]).filter(
        in_window("day_ms")
    )
    run_counts = aggregate_per_run(
        days_in_window, runs, total("n_messages").alias("n_messages")
    )
    return run_counts.join(runs, "run_key").select(
        "run_key", "after_s", "before_s", "n_messages"
    )
