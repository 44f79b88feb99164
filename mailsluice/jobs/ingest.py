"""Ingest raw message fetches and attachment bodies into tables, so they are parsed and decoded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, unix_millis

from mailsluice.functions.times import DAY_MS, utc_day
from mailsluice.operators.contents import BODY_KEY, decode_bodies
from mailsluice.operators.messages import MESSAGE_KEY, latest_fetches, parse_fetches
from mailsluice.sinks.day_index import DayIndex
from mailsluice.sinks.table import KeepsTables, Table
from mailsluice.sources.bodies import IndexedBodies, get_days_around
from mailsluice.sources.landing import CORRUPT_RECORD_COLUMN
from mailsluice.sources.mail import (
    get_superseding_fetch_ranges,
    has_windows,
    of_mailboxes,
    windows_ms,
)
from mailsluice.sources.schemas import SCHEMAS
from mailsluice.support.frames import broadcast_if_small
from mailsluice.support.scratch import Scratch
from mailsluice.support.spans import MailboxSpans, date_range_predicate
from mailsluice.support.threads import run_concurrently

_MESSAGES_SCHEMA = """
    mailbox_id bigint, message_id string, fetch_id bigint, fetched_at timestamp,
    first_seen timestamp, arrival_ms bigint, label_ids array<string>, sender string, subject string,
    recipient string, part_names array<string>, inline_texts array<string>, payload string,
    attachments array<struct<
        att_no: int, decoded_name: string, filename: string, mime_type: string,
        attachment_id: string, declared_bytes: bigint
    >>,
    declared_total bigint, body_texts array<string>, day date
"""
_FETCH_KEY = [*MESSAGE_KEY, "fetch_id"]
_FETCHES_SCHEMA = "mailbox_id bigint, message_id string, fetch_id bigint, fetched_ms bigint, arrival_ms bigint"
_BODIES_SCHEMA = """
    mailbox_id bigint, message_id string, attachment_id string, landed_at timestamp, status string,
    n_bytes bigint, sha256 string, content binary, day date
"""
# Layout of day-partitioned tables. Sorting by mailbox enables Parquet data skipping on mailbox filters.
DAILY_PARTITIONING = {"partition_by": "day", "sort_by": ["mailbox_id"]}


def _get_quarantine_table(spark: SparkSession, folder: str, source_table: str) -> Table:
    schema = f"{SCHEMAS[source_table]}, {CORRUPT_RECORD_COLUMN} string, reason string"
    return Table(
        spark,
        f"{folder}/quarantine",
        schema,
        merge=lambda df: df.drop("commit_no").distinct(),
    )


def _flag_unreadable(df: DataFrame, required_columns: list[str]) -> DataFrame:
    """Add an ``unreadable`` flag for records that do not match the schema or have a null required column."""
    if CORRUPT_RECORD_COLUMN not in df.columns:
        df = df.withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast("string"))
    conditions = [
        f"{CORRUPT_RECORD_COLUMN} IS NOT NULL",
        *(f"{name} IS NULL" for name in required_columns),
    ]
    return df.withColumn("unreadable", expr(" OR ".join(conditions)))


def _build_day_range_filter(first_ms: int, last_ms: int) -> str:
    return date_range_predicate("day")(first_ms // DAY_MS, last_ms // DAY_MS)


class MessageTable(KeepsTables):
    """The latest version of each message, parsed and with its payload; a mail source for all other jobs.

    Loads are incremental, idempotent and order-independent: the table keeps each message's latest
    fetch by fetch time. It is partitioned by the UTC ``day`` of arrival, and ``fetch_ids`` records
    the timestamps of every fetch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = Table(
            spark,
            f"{folder}/messages",
            _MESSAGES_SCHEMA,
            merge=latest_fetches,
            **DAILY_PARTITIONING,
        )
        self.quarantine = _get_quarantine_table(spark, folder, "mail_messages")
        self.fetch_ids = Table(
            spark,
            f"{folder}/fetch_ids",
            _FETCHES_SCHEMA,
            _FETCH_KEY,
            sort_by=["fetched_ms"],
        )

    def load(self, fetches: DataFrame, commit_name: str | None = None) -> None:
        """Upsert valid fetches and quarantine the rest with a ``reason``."""
        flagged = _flag_unreadable(fetches, [*MESSAGE_KEY, "fetch_id", "fetched_at"])
        parsed = parse_fetches(flagged, "searched").selectExpr(
            "* EXCEPT (parts, enclosing)",
            "if(unreadable, 'unreadable', problem) AS reason",
        )
        with Scratch(self._spark) as scratch:
            parsed = scratch.save(parsed.withColumn("day", utc_day(col("arrival_ms"))))
            valid_fetches = parsed.filter("reason IS NULL")
            invalid_fetches = parsed.filter("reason IS NOT NULL")
            fetch_times = valid_fetches.withColumn(
                "fetched_ms", unix_millis("fetched_at")
            )
            run_concurrently(
                self._spark,
                lambda: self.table.commit(
                    self.table.arranged(latest_fetches(valid_fetches)), commit_name
                ),
                lambda: self.fetch_ids.commit(
                    fetch_times.select(self.fetch_ids.columns).distinct(), commit_name
                ),
                lambda: self.quarantine.commit(
                    invalid_fetches.select(self.quarantine.columns).distinct(),
                    commit_name,
                ),
            )

    def messages(self, searches: DataFrame | None = None) -> DataFrame:
        """Return all current messages or, given ``searches``, at least those they could match.

        Runs read only the partitions in their windows, plus any partition that a later fetch moved a message to.
        """
        if not has_windows(searches):
            return self.table.read(lambda versions: of_mailboxes(versions, searches))
        windows = MailboxSpans(windows_ms(searches))

        def filter_to_windows(versions: DataFrame) -> DataFrame:
            return windows.inside(
                versions.filter(windows.hold(_build_day_range_filter)), "arrival_ms"
            )

        window_versions = filter_to_windows(self.table.versions(windows.ranges(DAY_MS)))
        is_later = get_superseding_fetch_ranges(window_versions).hold(
            lambda first_ms, _: f"fetched_ms >= {first_ms}L"
        )
        later_fetches = windows.outside(
            self.fetch_ids.versions().filter(is_later), "arrival_ms"
        )
        superseding_fetches = broadcast_if_small(
            later_fetches.join(window_versions, MESSAGE_KEY, "left_semi")
        )
        if not (
            moved_spans := MailboxSpans(
                superseding_fetches.selectExpr(
                    "mailbox_id", "arrival_ms AS first", "arrival_ms AS last"
                )
            )
        ):
            return self.table.read(filter_to_windows, windows.ranges(DAY_MS))

        def include_superseding_versions(versions: DataFrame) -> DataFrame:
            moved_versions = versions.filter(
                moved_spans.hold(_build_day_range_filter)
            ).join(superseding_fetches, _FETCH_KEY, "left_semi")
            return filter_to_windows(versions).unionByName(moved_versions)

        return self.table.read(
            include_superseding_versions, (windows | moved_spans).ranges(DAY_MS)
        )

    def with_fetch_counts(self) -> DataFrame:
        """Return the current messages with ``n_fetches``, the count of distinct valid fetches across all loads."""
        counts = (
            self.fetch_ids.read()
            .groupBy(MESSAGE_KEY)
            .agg(count("*").alias("n_fetches"))
        )
        return self.table.read().join(counts, MESSAGE_KEY)


class BodyTable(KeepsTables):
    """Decoded attachment bodies. Sizes and hashes are separate columns, so planning never reads the content.

    A body that cannot be decoded keeps its row and status, to distinguish it from one that never landed.
    The table is partitioned by the UTC ``day`` of landing, which is the same for duplicates of a body, and
    ``index`` maps each key to that day. ``bodies`` is the reader used by deliveries and audits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, f"{folder}/bodies", _BODIES_SCHEMA, **DAILY_PARTITIONING
        )
        self.index = DayIndex(spark, f"{folder}/body_days", BODY_KEY)
        self.quarantine = _get_quarantine_table(spark, folder, "attachment_bodies")
        self.bodies = IndexedBodies(self.table, self.index)

    def load(self, bodies: DataFrame) -> None:
        """Insert new bodies after writing their index entries, and quarantine the raw data of invalid ones."""
        decoded = decode_bodies(
            _flag_unreadable(bodies, [*BODY_KEY, "fetched_at"])
        ).selectExpr(
            "* EXCEPT (body_data)",
            "landed_at AS fetched_at",
            "if(unreadable, 'unreadable', nullif(status, 'ok')) AS reason",
            "if(reason IS NULL, NULL, body_data) AS body_data",
        )
        with Scratch(bodies.sparkSession) as scratch:
            decoded = scratch.save(
                decoded.withColumn("day", utc_day(unix_millis("landed_at")))
            )
            readable_bodies = decoded.filter("NOT unreadable")
            invalid_bodies = decoded.filter("reason IS NOT NULL")
            existing_bodies = self.bodies.on(
                get_days_around(readable_bodies, "landed_at")
            )
            new_bodies = readable_bodies.dropDuplicates(BODY_KEY).join(
                existing_bodies, BODY_KEY, "left_anti"
            )
            run_concurrently(
                decoded.sparkSession,
                lambda: self.index.add(readable_bodies),
                lambda: self.quarantine.commit(
                    invalid_bodies.select(self.quarantine.columns).distinct()
                ),
            )
            self.table.commit(self.table.arranged(new_bodies))
