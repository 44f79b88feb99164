"""Streaming ingestion jobs that maintain current messages, hourly counts and attachment-body pairs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnull,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from mailsluice.functions.times import DAY_MS, HOUR_MS, floor_div, utc_day
from mailsluice.jobs.ingest import DAILY_PARTITIONING, MessageTable
from mailsluice.operators.contents import BODY_KEY, decode_bodies
from mailsluice.operators.messages import usable_fetches
from mailsluice.sinks.table import KeepsTables, Table
from mailsluice.streaming.runner import for_each_batch, touched_groups
from mailsluice.support.spans import MailboxSpans, date_range_predicate


class MessageStream(MessageTable):
    """A table of current messages, updated from each micro-batch of landed fetches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._folder = folder

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume loading a stream of fetches."""
        return for_each_batch(fetches, self.load, self._folder, trigger_interval)


class ArrivalCounts(KeepsTables):
    """Maintains exact counts of fetches, messages and late messages per mailbox and UTC hour of arrival."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=2),
    ):
        self._folder = folder
        self._late_after_ms = late_after // timedelta(milliseconds=1)
        counts_schema = """
            mailbox_id bigint, hour_start timestamp, n_fetches bigint, n_messages bigint,
            n_late bigint
        """
        self.counts = Table(
            spark, f"{folder}/counts", counts_schema, ["mailbox_id", "hour_start"]
        )
        event_schema = "mailbox_id bigint, hour_ms bigint, message_id string, fetch_id bigint, is_late boolean, day date"
        self._seen = Table(spark, f"{folder}/fetches", event_schema, partition_by="day")

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume counting a stream of fetches."""
        events = (
            usable_fetches(fetches, keep="none")
            .selectExpr("*", f"arrival_ms - arrival_ms % {HOUR_MS} AS hour_ms")
            .selectExpr(
                "*",
                f"unix_millis(fetched_at) >= hour_ms + {self._late_after_ms} AS is_late",
            )
            .withColumn("day", utc_day(col("arrival_ms")))
        )
        return for_each_batch(
            events.select(self._seen.columns),
            self._recount,
            self._folder,
            trigger_interval,
        )

    def _recount(self, events: DataFrame, batch_name: str) -> None:
        """Recompute the counts for the hours that a batch affects.

        Distinct counts are not additive, and an earlier fetch can change a message from late to on time.
        """
        self.counts.commit(
            touched_groups(self._seen, events, batch_name, ["mailbox_id", "hour_ms"])
            .groupBy(
                "mailbox_id",
                timestamp_millis("hour_ms").alias("hour_start"),
                "message_id",
            )
            .agg(
                count_distinct("fetch_id").alias("n"), every("is_late").alias("is_late")
            )
            .groupBy("mailbox_id", "hour_start")
            .agg(
                F.sum("n").alias("n_fetches"),
                count("*").alias("n_messages"),
                count_if("is_late").alias("n_late"),
            )
        )


class AttachmentBodyJoin(KeepsTables):
    """Joins the attachments of each fetch to their bodies, which land separately.

    A stream-stream join without a watermark would keep every body in executor state indefinitely.
    Instead, both sides are appended to a table partitioned by day, and each batch is joined with
    the partitions within ``tolerance`` of its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(hours=1),
    ):
        self._folder = folder
        self._tolerance_us = tolerance // timedelta(microseconds=1)
        pair_schema = "fetch_id bigint, att_no int, attachment_id string, n_bytes bigint, content binary"
        arrival_schema = f"{pair_schema}, mailbox_id bigint, message_id string, landed_us bigint, is_body boolean, day date"
        self._arrivals = Table(
            spark, f"{folder}/arrivals", arrival_schema, **DAILY_PARTITIONING
        )
        self.paired = Table(
            spark, f"{folder}/paired", pair_schema, ["fetch_id", "att_no"]
        )

    def start(
        self, fetches: DataFrame, bodies: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume joining a stream of fetches with a stream of bodies."""
        attachments = (
            usable_fetches(fetches)
            .selectExpr("*", "inline(attachments)")
            .filter("attachment_id IS NOT NULL")
            .selectExpr(
                *BODY_KEY, "unix_micros(fetched_at) AS landed_us", "fetch_id", "att_no"
            )
        )
        decoded_bodies = decode_bodies(bodies).selectExpr(
            *BODY_KEY, "unix_micros(landed_at) AS landed_us", "n_bytes", "content"
        )
        combined = attachments.unionByName(decoded_bodies, allowMissingColumns=True)
        day = utc_day(floor_div(col("landed_us"), 1000))
        arrivals = combined.withColumns({"is_body": isnull("att_no"), "day": day})
        return for_each_batch(arrivals, self._pair, self._folder, trigger_interval)

    def statuses(self) -> DataFrame:
        """Return every attachment seen so far, with a status of ``paired`` or ``unpaired``."""
        join_key = ["fetch_id", "att_no"]
        attachments = (
            self._arrivals.read()
            .filter("NOT is_body")
            .select(*join_key, "attachment_id")
            .distinct()
        )
        paired = self.paired.read().selectExpr(
            *join_key, "'paired' AS status", "n_bytes"
        )
        return attachments.join(paired, join_key, "left").fillna("unpaired", "status")

    def _pair(self, batch: DataFrame, batch_name: str) -> None:
        deduplicated = batch.dropDuplicates([*BODY_KEY, "fetch_id", "att_no"])
        new_arrivals = self._arrivals.commit(
            self._arrivals.arranged(deduplicated), batch_name
        )
        day_bounds = (
            floor_div(col("landed_us") + sign * self._tolerance_us, 1000 * DAY_MS)
            for sign in (-1, 1)
        )
        day_ranges = MailboxSpans(
            new_arrivals.select("mailbox_id", *day_bounds).distinct()
        )
        arrivals_in_range = self._arrivals.read(within=day_ranges.ranges()).filter(
            day_ranges.hold(date_range_predicate("day"))
        )
        affected = arrivals_in_range.join(
            new_arrivals.select(BODY_KEY), BODY_KEY, "left_semi"
        )
        attachments = affected.filter("NOT is_body").selectExpr(
            *BODY_KEY, "fetch_id", "att_no", "landed_us AS fetched_us"
        )
        bodies = affected.filter("is_body").select(
            *BODY_KEY, "landed_us", "n_bytes", "content"
        )
        pairs = attachments.distinct().join(bodies.dropDuplicates(BODY_KEY), BODY_KEY)
        self.paired.commit(
            pairs.filter(f"abs(landed_us - fetched_us) <= {self._tolerance_us}"),
            batch_name,
        )
