"""Combined access to the handoff lists and processed marks written by runs."""

from pyspark.sql import DataFrame, SparkSession

from mailsluice.jobs.journal import Journal
from mailsluice.jobs.ledger import Ledger
from mailsluice.operators.labels import MARK_KEY
from mailsluice.sinks.table import KeepsTables
from mailsluice.support.frames import number_rows
from mailsluice.support.scratch import Scratch
from mailsluice.support.threads import run_concurrently


class RunHistory(KeepsTables):
    """Wraps the ``journal`` and ``ledger`` under a delivery folder to backfill, query and ``compact`` them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.journal = Journal(spark, folder)
        self.ledger = Ledger(spark, folder)

    def append(self, entries: DataFrame, marks: DataFrame) -> None:
        """Idempotently add complete handoff lists and marks, such as those from a legacy system."""
        run_concurrently(
            self._spark,
            lambda: self.journal.handoffs.commit(entries, entries.limit(0)),
            lambda: self.ledger.merge(marks),
        )

    def list_of(self, run_key: int) -> DataFrame:
        """Return a run's handoff list in order, reading only that run's bucket."""
        run = self._spark.sql("VALUES (bigint(:key)) AS run(run_key)", {"key": run_key})
        return (
            self.journal.handoffs.of(run)
            .orderBy("entry_id")
            .select("entry_id", "manifest_path")
        )

    def read(self) -> DataFrame:
        """Return all handoff entries (``kind`` is ``entry``, with a 1-based ``seq``) and marks (``kind`` is ``mark``)."""
        entries = number_rows(
            self.journal.handoffs.read(), "run_key", ["entry_id"], Scratch(self._spark)
        )
        entry_rows = entries.selectExpr(
            "'entry' AS kind", "run_key", "seq", "manifest_path"
        )
        mark_rows = self.ledger.mark_table.read().selectExpr(
            "'mark' AS kind", *MARK_KEY
        )
        return entry_rows.unionByName(mark_rows, allowMissingColumns=True)
