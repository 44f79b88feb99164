"""Support for exports with a custom search string, which overrides their structured filters."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from mailsluice.functions.columns import evaluate_once
from mailsluice.functions.search_terms import parse_search
from mailsluice.operators.labels import Marks, distinct_marks
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.operators.settings import without_filters
from mailsluice.support.frames import broadcast_if_small, is_in_values

log = logging.getLogger(__name__)


def check_search_strings(df: DataFrame) -> DataFrame:
    """Validate each ``search_string`` and add its ``status``: ``unset``, ``ok`` or ``invalid``.

    Valid strings get ``n_terms`` and ``search_steps``; invalid ones get a ``reason``.
    """
    status_expr = """CASE
        WHEN coalesce(search_string, '') = '' THEN 'unset' WHEN reading.reason IS NULL THEN 'ok' ELSE 'invalid'
    END AS status"""
    return df.withColumn(
        "reading", evaluate_once(parse_search(col("search_string")))
    ).selectExpr(
        "* EXCEPT (reading)",
        status_expr,
        "if(status = 'ok', reading.n_terms, NULL) AS n_terms",
        "reading.steps AS search_steps",
        "reading.reason",
    )


def with_search_strings(
    runs: DataFrame, search_strings: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the runs as searches that apply their exports' ``search_strings``.

    ``labels`` maps label names to ids. An export without a search string keeps its filters. Runs of
    an export with an invalid string are dropped with a warning. The messages to be searched must
    first be passed through ``with_ledger_labels``.
    """
    known_labels = labels.groupBy("mailbox_id").agg(
        collect_list(struct("label_name", "label_id")).alias("known_labels")
    )
    checked_runs = check_search_strings(runs.join(search_strings, "export_id", "left"))
    checked_runs = broadcast_if_small(
        checked_runs.join(known_labels, "mailbox_id", "left")
    )
    if (
        first_invalid := checked_runs.filter("status = 'invalid'")
        .select("export_id", "reason")
        .first()
    ):
        log.warning(
            "Exports with an invalid search string are skipped, such as %s: %s",
            *first_invalid,
        )
    searches = checked_runs.filter("status != 'invalid'").drop(
        "status", "n_terms", "reason"
    )
    return without_filters(searches, "coalesce(search_string, '') != ''")


def with_ledger_labels(
    messages: DataFrame, searches: DataFrame, marks: Marks
) -> DataFrame:
    """Add the ``ledger_labels`` that runs have set on each message, in mailboxes where a search filters by label."""
    label_searches = searches.filter(
        "exists(search_steps, step -> step.action IN ('label:', 'in:'))"
    )
    ledger = (marks if label_searches.isEmpty() else marks.on(messages)).ledger
    labels_per_message = (
        distinct_marks(ledger.filter(is_in_values(label_searches, "mailbox_id")))
        .groupBy(MESSAGE_KEY)
        .agg(collect_list(struct("label_name", "marked_by")).alias("ledger_labels"))
    )
    return messages.join(labels_per_message, MESSAGE_KEY, "left")
