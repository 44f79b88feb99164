"""Ledger tables for processed marks and the labels they reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    format_string,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mailsluice.functions.times import DAY_MS, utc_day
from mailsluice.operators.labels import LABEL_KEY, MARK_KEY, Marks
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.sinks.day_index import DayIndex
from mailsluice.sinks.table import KeepsTables, Table, PartitionRanges
from mailsluice.sources.mail import windows_ms
from mailsluice.sources.schemas import SCHEMAS
from mailsluice.support.spans import MailboxSpans
from mailsluice.support.threads import run_concurrently


class Ledger(KeepsTables):
    """Mark and label tables under a folder, layered over optional read-only inherited marks and labels.

    Marks are partitioned by the UTC ``day`` their message arrived, similar to manifests, so a run reads
    only the partitions in its window. Marks without an arrival time are read by every run.

    A later fetch can move a message to a different day than its mark. The ``index`` locates such
    marks, and additional partitions are read only in that case.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inherited: Marks | None = None
    ):
        self._spark, self._inherited = spark, inherited
        marks_schema = f"{SCHEMAS['processed_marks']}, day date"
        self.mark_table = Table(
            spark,
            f"{folder}/marks",
            marks_schema,
            MARK_KEY,
            partition_by="day",
            sort_by=LABEL_KEY,
        )
        self.index = DayIndex(spark, f"{folder}/mark_days", MESSAGE_KEY)
        self.label_table = Table(
            spark, f"{folder}/labels", SCHEMAS["mailbox_labels"], LABEL_KEY
        )

    def labels(self) -> DataFrame:
        """Return all current labels, including inherited ones."""
        own_labels = self.label_table.read()
        return (
            own_labels
            if self._inherited is None
            else own_labels.unionByName(self._inherited.labels)
        )

    def marks(self, runs: DataFrame | None = None) -> Marks:
        """Return the current labels and marks. Given ``runs``, marks are pruned to their days; ``on`` can add more."""
        day_ranges = (
            None if runs is None else MailboxSpans(windows_ms(runs)).ranges(DAY_MS)
        )

        def read_with_indexed_days(messages: DataFrame) -> DataFrame:
            indexed_ranges = self.index.days_of(messages).ranges()
            return self._filed_on(
                None if indexed_ranges is None else [*day_ranges, *indexed_ranges]
            )

        return Marks(
            self.labels(),
            self._filed_on(day_ranges),
            (
                read_with_indexed_days
                if self.mark_table.reaches_beyond(day_ranges)
                else None
            ),
        )

    def merge(self, marks: DataFrame, runs: DataFrame | None = None) -> DataFrame:
        """Insert and return the marks not yet in the ledger, deduplicated to the earliest per key.

        Marks should include their message's ``arrival_ms``. If the ``runs`` that set them are given,
        ledger reads are limited to those runs' days, mailboxes and labels.
        """
        arrival_ms = (
            col("arrival_ms")
            if "arrival_ms" in marks.columns
            else lit(None).cast("long")
        )
        marks_with_day = marks.withColumn("day", utc_day(arrival_ms))
        earliest_marks = marks_with_day.groupBy(MARK_KEY).agg(
            F.min(struct("marked_at", "run_key", "day")).alias("first")
        )
        existing_marks = (
            self.marks() if runs is None else self.marks(runs).on(marks).of(runs)
        )
        new_marks = earliest_marks.join(
            existing_marks.ledger.select(MARK_KEY).distinct(), MARK_KEY, "left_anti"
        )
        # Index existing marks too, so that retrying an interrupted merge completes the index.
        _, inserted_marks = run_concurrently(
            self._spark,
            lambda: self.index.add(marks_with_day),
            lambda: self.mark_table.commit(new_marks.select(*MARK_KEY, "first.*")),
        )
        return inserted_marks

    def mark(self, messages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
        """Mark messages at the current time and return the new marks. Rows need ``label_name`` and ``run_key``."""
        _, inserted_marks = run_concurrently(
            self._spark,
            lambda: self._create_labels(messages),
            lambda: self.merge(
                messages.withColumn("marked_at", current_timestamp()), runs
            ),
        )
        return inserted_marks

    def _filed_on(self, day_ranges: PartitionRanges) -> DataFrame:
        own_marks = (
            self.mark_table.read(within=day_ranges)
            .drop("day")
            .withColumn("is_own", lit(True))
        )
        if self._inherited is None:
            return own_marks
        return own_marks.unionByName(
            self._inherited.ledger.withColumn("is_own", lit(False))
        )

    def _create_labels(self, required_labels: DataFrame) -> None:
        """Create missing labels. IDs are hashed from the names, so jobs that create the same label get the same ID."""
        missing_labels = (
            required_labels.select(LABEL_KEY)
            .distinct()
            .join(self.labels(), LABEL_KEY, "left_anti")
        )
        label_key = shiftrightunsigned(xxhash64(*LABEL_KEY), 2).bitwiseOR(2**62)
        self.label_table.commit(
            missing_labels.withColumns(
                {
                    "label_key": label_key,
                    "label_id": format_string("Label_%x", label_key),
                }
            )
        )
