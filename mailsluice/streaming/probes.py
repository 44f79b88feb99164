"""Streaming jobs that monitor incoming mail for runs and exports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from mailsluice.functions.times import floor_div, floor_to_day_ms, utc_day
from mailsluice.operators.decisions import with_prior_manifest
from mailsluice.operators.layout import with_folder
from mailsluice.operators.messages import usable_fetches
from mailsluice.operators.probes import IS_UNPROCESSED
from mailsluice.operators.search import find_matches, in_window
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.stores import Store
from mailsluice.sinks.table import KeepsTables, Lists, Table, View
from mailsluice.streaming.runner import (
    COMPACTION_THRESHOLD,
    for_each_batch,
    touched_groups,
)
from mailsluice.support.frames import aggregate_per_run
from mailsluice.support.scratch import Scratch


class WorkQueue(KeepsTables):
    """Maintains a ``queue`` of the messages that each pending run has yet to deliver."""

    def __init__(self, spark: SparkSession, folder: str, runs: DataFrame, store: Store):
        self._folder = folder
        self._runs = runs
        self._store = store
        schema = (
            "run_key bigint, manifest_path string, message_id string, work_kind string"
        )
        self.queue = Table(
            spark, f"{folder}/queue", schema, ["run_key", "manifest_path"]
        )

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume enqueuing work from a stream of fetches."""
        candidates = with_folder(find_matches(usable_fetches(fetches), self._runs))
        candidate_paths = candidates.select("run_key", "manifest_path", "message_id")
        return for_each_batch(
            candidate_paths, self._enqueue, self._folder, trigger_interval
        )

    def _enqueue(self, candidate_paths: DataFrame, _: str) -> None:
        work_kind_expr = """CASE
            WHEN prior_problem IS NOT NULL THEN 'damaged' WHEN prior_run_id IS NULL THEN 'new' ELSE 'redeliver'
        END AS work_kind"""
        with Scratch(candidate_paths.sparkSession) as scratch:
            distinct_paths = scratch.save(candidate_paths.distinct())
            store = self._store.on(Shelves.of_paths(distinct_paths, "manifest_path"))
            candidates = with_prior_manifest(
                distinct_paths.join(self._runs, "run_key"), store
            )
            self.queue.commit(
                candidates.filter(IS_UNPROCESSED).selectExpr("*", work_kind_expr)
            )


class MailWaits(KeepsTables):
    """Tracks the first poll of each run that finds matching mail, using event time.

    Poll 0 is at the run's ``interval_end``. A run is reported as ``timed_out`` until matching mail is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports: DataFrame,
        runs: DataFrame,
        poll_interval: timedelta = timedelta(minutes=30),
        timeout: timedelta = timedelta(hours=6),
    ):
        self._folder = folder
        self._exports = exports
        self._runs = runs
        self._poll_us = poll_interval // timedelta(microseconds=1)
        self._last_poll = timeout // poll_interval
        schema = "run_key bigint, outcome string, poll_no int, found_at timestamp"
        self.table = Table(
            spark,
            f"{folder}/waits",
            schema,
            merge=self._earliest,
            max_commits=COMPACTION_THRESHOLD,
        )

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring a stream of fetches."""
        return for_each_batch(fetches, self._advance, self._folder, trigger_interval)

    def states(self) -> DataFrame:
        """Return one row per run, even before the first batch has been processed."""
        return self._earliest(self.table.read())

    def _earliest(self, polls: DataFrame) -> DataFrame:
        return aggregate_per_run(
            polls,
            self._runs,
            expr("if(count(poll_no) > 0, 'found', 'timed_out') AS outcome"),
            F.min("poll_no").alias("poll_no"),
            F.min("found_at").alias("found_at"),
        )

    def _advance(self, fetches: DataFrame, _: str) -> None:
        """Record each run's earliest successful poll for a batch.

        Matches are pre-aggregated by day to avoid joining years of runs to individual messages.
        """
        day_ms = floor_to_day_ms(col("arrival_ms"), col("zone_name")).alias("day_ms")
        daily_matches = (
            find_matches(usable_fetches(fetches), self._exports)
            .groupBy("export_id", day_ms)
            .agg(F.min(unix_micros("fetched_at")).alias("landed_us"))
        )
        first_poll_us = unix_micros("interval_end")
        poll_no = greatest(
            -floor_div(first_poll_us - col("landed_us"), self._poll_us), lit(0)
        )
        polls = (
            daily_matches.join(self._runs, "export_id")
            .filter(in_window("day_ms") & (poll_no <= self._last_poll))
            .select(
                "run_key",
                poll_no.cast("int").alias("poll_no"),
                timestamp_micros(first_poll_us + poll_no * self._poll_us).alias(
                    "found_at"
                ),
            )
        )
        self.table.commit(self._earliest(polls))


class ReportBursts(KeepsTables):
    """Sessionizes each export's matches by inactivity ``gap`` and tracks the latest message per session.

    Built-in session windows require a watermark and process a whole export in one task. Instead, sessions
    are split at UTC midnight and stored in ``daily_bursts``, so a batch rewrites only the days it affects.
    The ``bursts`` view merges sessions that span midnight.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports: DataFrame,
        gap: timedelta = timedelta(minutes=30),
    ):
        self._folder, self._exports = folder, exports
        self._gap_ms = gap // timedelta(milliseconds=1)
        session_schema = """
            export_id bigint, first_ms bigint, last_ms bigint, n_events bigint,
            latest_message_id string
        """
        event_schema = (
            "export_id bigint, message_id string, arrival_ms bigint, day date"
        )
        self._events = Table(
            spark, f"{folder}/events", event_schema, partition_by="day"
        )
        self.daily_bursts = Lists(
            spark,
            f"{folder}/bursts",
            f"{session_schema}, day date",
            ["export_id", "day"],
        )
        self.bursts = View(
            lambda: self._joined(self.daily_bursts.read(), ["export_id"])
        )

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume sessionizing a stream of fetches."""
        matches = find_matches(usable_fetches(fetches), self._exports)
        events = matches.withColumn("day", utc_day(col("arrival_ms"))).select(
            self._events.columns
        )
        return for_each_batch(events, self._update, self._folder, trigger_interval)

    def _update(self, events: DataFrame, batch_name: str) -> None:
        """Recompute the sessions for the days that a batch affects.

        Events are pre-aggregated into time buckets of length ``gap``, which cannot contain a session boundary.
        """
        day_key = ["export_id", "day"]
        time_buckets = (
            touched_groups(self._events, events, batch_name, day_key)
            .distinct()
            .groupBy(*day_key, floor_div(col("arrival_ms"), self._gap_ms).alias("slot"))
            .agg(
                F.min("arrival_ms").alias("first_ms"),
                F.max("arrival_ms").alias("last_ms"),
                count("*").alias("n_events"),
                expr(
                    "max(struct(arrival_ms, message_id)).message_id AS latest_message_id"
                ),
            )
        )
        self.daily_bursts.commit(
            self._joined(time_buckets, day_key), time_buckets.limit(0)
        )

    def _joined(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        """Merge consecutive event intervals that are at most ``gap`` apart into sessions."""
        window_spec = Window.partitionBy(*keys).orderBy("first_ms")
        idle_ms = col("first_ms") - lag("last_ms").over(window_spec)
        return (
            intervals.withColumn("begins_burst", idle_ms > self._gap_ms)
            .withColumn("burst", count_if("begins_burst").over(window_spec))
            .groupBy(*keys, "burst")
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"),
                F.sum("n_events").alias("n_events"),
                max_by("latest_message_id", "last_ms").alias("latest_message_id"),
            )
            .drop("burst")
        )
