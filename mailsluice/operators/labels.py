"""Processed markers: determine which messages already have an export's label."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, min_by

from mailsluice.support.frames import broadcast_if_small, is_in_values

LABEL_KEY = ["mailbox_id", "label_name"]
MARK_KEY = ["mailbox_id", "message_id", "label_name"]


class Marks(NamedTuple):
    """Mailbox labels and the ledger of labels that runs have applied to messages.

    The ledger may have an ``is_own`` column that flags marks set by a run of the current job. If it
    covers only some days, ``widened`` extends it with the days that hold the given messages' marks.
    """

    labels: DataFrame
    ledger: DataFrame
    widened: Callable[[DataFrame], DataFrame] | None = None

    def on(self, messages: DataFrame) -> "Marks":
        """Return marks that include every ledger entry for these messages, whichever day it was recorded on."""
        return (
            self if self.widened is None else Marks(self.labels, self.widened(messages))
        )

    def of(self, searches: DataFrame) -> "Marks":
        """Filter the ledger to the mailboxes and labels of these exports or runs, using predicate pushdown."""
        return self._replace(
            ledger=self.ledger.filter(
                is_in_values(searches, "mailbox_id")
                & is_in_values(searches, "label_name")
            )
        )


def label_ids(labels: DataFrame) -> DataFrame:
    """Return the label id per mailbox and exact label name, keeping the first listed of any duplicates."""
    return broadcast_if_small(
        labels.groupBy(LABEL_KEY).agg(min_by("label_id", "label_key").alias("label_id"))
    )


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label_id`` of each row's export and ``by_label``, true if the fetched message has that label."""
    joined = df.join(label_ids(labels), LABEL_KEY, "left")
    return joined.selectExpr(
        "*", "array_contains(label_ids, label_id) IS TRUE AS by_label"
    )


def distinct_marks(ledger: DataFrame) -> DataFrame:
    """Return one row per mark. ``marked_by`` is the run that set it, if only the current job did."""
    is_own = "is_own" if "is_own" in ledger.columns else "false"
    return ledger.groupBy(MARK_KEY).agg(
        expr(f"if(every({is_own}), min(run_key), NULL) AS marked_by")
    )


def with_marks(df: DataFrame, marks: Marks) -> DataFrame:
    """Add ``label_id``, ``by_label``, ``by_ledger`` and ``marked`` to (message, export) rows.

    A message's labels date from its last fetch and may be stale, so the ledger is checked too.
    """
    ledger_marks = distinct_marks(marks.ledger).withColumn("in_ledger", lit(True))
    joined = with_label(df, marks.labels).join(ledger_marks, MARK_KEY, "left")
    return joined.selectExpr(
        "* EXCEPT (in_ledger)",
        "in_ledger IS TRUE AS by_ledger",
        "by_label OR by_ledger AS marked",
    )
