"""Streaming delivery: each micro-batch of landed fetches is processed as one run of every export.

The batch name is the run ID, so a retried batch recognizes its own manifests. Delivery log entries
are committed under the same name, which makes the commit idempotent. Object store sinks detect
delivered messages by their manifests. Folder sinks are stateless and rely on the processed marks,
which are written last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from mailsluice.jobs.delivery import store_messages
from mailsluice.jobs.ingest import BodyTable
from mailsluice.operators.decisions import (
    IS_DELIVERED,
    with_download_decision,
    located_matches,
    with_decision,
    with_log_lines,
    with_outcome,
    with_sized_files,
)
from mailsluice.operators.labels import Marks, with_marks
from mailsluice.operators.messages import MESSAGE_KEY, usable_fetches
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.stores import Store
from mailsluice.sinks.table import KeepsTables, Table, View
from mailsluice.sources.bodies import ReadBodies, get_days_around, compute_file_sizes
from mailsluice.sources.schemas import SCHEMAS
from mailsluice.streaming.runner import COMPACTION_THRESHOLD, for_each_batch
from mailsluice.support.frames import latest_per_key
from mailsluice.support.scratch import Scratch
from mailsluice.support.spans import KEY_HASH_LAYOUT, near_hashes, with_key_hash
from mailsluice.support.threads import run_concurrently

_FETCH_KEY = ["export_id", "fetch_id"]
_MESSAGE_KEY = ["export_id", "message_id"]
# Deduplication key: only one fetch is delivered per combination of these columns.
_DELIVERY_KEY = ["export_id", "delivered_as"]

_LOG_SCHEMA = """
    export_id bigint, delivered_as string, sink string, manifest_path string, mailbox_id bigint,
    message_id string, dt date, label_name string, run_id string, fetch_id bigint, n_files bigint,
    n_bytes bigint, outcome string, subject_line string, name_lines array<string>
"""
_FETCH_STATUS_SCHEMA = """
    export_id bigint, fetch_id bigint, message_id string, manifest_path string, fetched_at timestamp,
    is_eligible boolean, reason string, n_missing bigint, absent_ids array<string>
"""
_MARKS_SCHEMA = "export_id bigint, mailbox_id bigint, message_id string, label_name string, key_hash bigint"


class DeliveryStream(KeepsTables):
    """Delivers a stream of fetches to object store and folder sinks; folder exports start from ``initial_marks``.

    ``log`` lists the delivered messages with their log records. A fetch that cannot be delivered appears
    in ``quarantine`` and does not fail the stream. If it is missing attachment bodies, it is also kept
    in ``waiting`` and retried in every later batch, each of which calls ``bodies`` again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports: DataFrame,
        bodies: ReadBodies,
        store: Store,
        initial_marks: Marks | None = None,
    ):
        self._folder = folder
        self._exports = exports
        self._bodies = bodies
        self._store = store
        self._earlier = initial_marks
        self.log = Table(spark, f"{folder}/handed_over", _LOG_SCHEMA)
        self.marks = Table(spark, f"{folder}/marks", _MARKS_SCHEMA, **KEY_HASH_LAYOUT)
        self.verdicts = Table(
            spark, f"{folder}/verdicts", _FETCH_STATUS_SCHEMA, _FETCH_KEY
        )
        pending_schema = self._located(
            spark.createDataFrame([], SCHEMAS["mail_messages"])
        ).schema
        self.held = Table(
            spark,
            f"{folder}/waiting",
            pending_schema,
            merge=_get_pending_fetches,
            max_commits=COMPACTION_THRESHOLD,
        )
        self.waiting = View(lambda: self.held.read().filter("waits"))
        self.quarantine = View(
            lambda: self.verdicts.read()
            .filter("reason IS NOT NULL")
            .select(*_FETCH_KEY, "manifest_path", "reason")
        )

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume delivering a stream of fetches."""
        self._store.refuse_races(self._exports)
        return for_each_batch(
            fetches, self.deliver_batch, self._folder, trigger_interval
        )

    def deliver_batch(
        self, fetches: DataFrame, run_id: str, retry_fetches: DataFrame | None = None
    ) -> None:
        """Deliver new and pending fetches, writing files, manifests, log entries and marks in that order."""
        spark = fetches.sparkSession
        new_and_pending = self._located(fetches).unionByName(
            self.waiting.read() if retry_fetches is None else retry_fetches
        )
        with Scratch(spark) as scratch:
            candidates = scratch.save(
                latest_per_key(new_and_pending, _FETCH_KEY, ["waits"])
            )
            decisions = self._decide(candidates, run_id)
            plan = compute_file_sizes(
                lambda bodies: with_outcome(
                    with_sized_files(decisions, bodies, _FETCH_KEY)
                ),
                self._bodies,
                get_days_around(candidates, "fetched_at", margin=1),
                scratch,
            )
            # Once a batch's log is committed, a retry must not store more messages: they would never be logged.
            if (log_entries := self.log.committed(run_id)) is None:
                deliverable = plan.rows.filter(f"{IS_DELIVERED} AND obstacle IS NULL")
                deduplicated = scratch.save(
                    latest_per_key(deliverable, _DELIVERY_KEY, ["fetch_id"])
                )
                store_messages(plan._replace(rows=deduplicated), self._store)
                log_entries = self.log.commit(with_log_lines(deduplicated), run_id)
            statuses = plan.rows.withColumn(
                "is_eligible", expr("is_unclaimed AND NOT too_long")
            )
            run_concurrently(
                spark,
                lambda: self.verdicts.commit(statuses),
                lambda: self._hold(candidates, statuses, log_entries),
            )
            if self._has("local"):
                self.marks.commit(
                    _to_folders(log_entries).sortWithinPartitions("key_hash"), run_id
                )

    def handed_over(self) -> DataFrame:
        """Return the latest log entry per export and message, with the entry count in ``n_handed_over``."""
        return latest_per_key(
            self.log.read(),
            _DELIVERY_KEY,
            ["fetch_id", "run_id"],
            n_handed_over=count("*"),
        )

    def states(self) -> DataFrame:
        """Return the state (``delivered``, ``waiting`` or ``failed``) per export and message, with a fetch in that state.

        Only eligible fetches are considered: those whose delivery depends solely on their attachment content.
        """
        eligible = self.verdicts.read().filter("is_eligible")
        fetches = eligible.selectExpr(
            *_MESSAGE_KEY,
            "fetched_at",
            "int(n_missing = size(absent_ids)) AS rank",
            "fetch_id",
            "n_missing",
        )
        delivered = self.log.read().selectExpr(
            *_MESSAGE_KEY, "NULL", "2", "fetch_id", "0L"
        )
        top_ranked = latest_per_key(
            fetches.union(delivered),
            _MESSAGE_KEY,
            ["rank", "fetch_id"],
            first_seen=F.min("fetched_at"),
            n_handed_over=expr("count_if(rank = 2)"),
        )
        state_expr = "elt(rank + 1, 'failed', 'waiting', 'delivered') AS state"
        return top_ranked.selectExpr(
            *_MESSAGE_KEY,
            state_expr,
            "first_seen",
            "n_handed_over",
            "fetch_id",
            "n_missing",
        )

    def _has(self, sink: str) -> bool:
        return not self._exports.filter(col("sink") == sink).isEmpty()

    def _located(self, fetches: DataFrame) -> DataFrame:
        return located_matches(usable_fetches(fetches), self._exports).selectExpr(
            "*",
            "if(sink = 's3', manifest_path, message_id) AS delivered_as",
            "false AS waits",
        )

    def _decide(self, candidates: DataFrame, run_id: str) -> DataFrame:
        """Add ``decision`` and ``is_unclaimed``, which is true if no other writer has delivered the message."""
        fetches = candidates.withColumns(
            {"run_id": lit(run_id), "overwrite_on": lit(False)}
        )
        if self._has("local") and self._earlier:
            fetches_with_marks = with_marks(
                fetches, self._earlier.of(self._exports.filter("sink = 'local'"))
            )
            fetches = fetches_with_marks.filter("sink = 's3' OR NOT marked").select(
                fetches.columns
            )
        if self._has("s3"):
            decisions = with_decision(
                fetches, self._store.on(Shelves.of_paths(candidates, "manifest_path"))
            )
        else:
            decisions = with_download_decision(fetches)
        marks = self.marks.read(
            lambda all_marks: near_hashes(all_marks, _to_folders(candidates))
        )
        already_processed = marks.join(
            candidates, _MESSAGE_KEY, "left_semi"
        ).selectExpr(*_MESSAGE_KEY, "'skip' AS as_marked")
        delivered_by_this_stream = col("prior_run_id").startswith(
            run_id.rstrip("0123456789")
        )
        return decisions.join(already_processed, _MESSAGE_KEY, "left").withColumns(
            {
                "decision": coalesce("as_marked", "decision"),
                "is_unclaimed": coalesce(
                    delivered_by_this_stream, isnull("prior_problem")
                ),
            }
        )

    def _hold(
        self, candidates: DataFrame, statuses: DataFrame, log_entries: DataFrame
    ) -> None:
        """Update the pending fetches: keep those whose outcome a later batch can change and remove the rest."""
        retryable = statuses.filter(
            "is_eligible AND decision != 'skip' AND (size(absent_ids) > 0 OR obstacle IS NULL)"
        )
        pending = retryable.join(log_entries, _DELIVERY_KEY, "left_anti").selectExpr(
            *_FETCH_KEY, "true AS stays"
        )
        changed = candidates.join(pending, _FETCH_KEY, "left").filter(
            "waits != (stays IS TRUE)"
        )
        self.held.commit(changed.withColumn("waits", ~col("waits")))


def _to_folders(df: DataFrame) -> DataFrame:
    return with_key_hash(df.filter("sink = 'local'"), _MESSAGE_KEY)


def _get_pending_fetches(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, _FETCH_KEY, ["commit_no"]).filter("waits")


class MailAndBodyStream(KeepsTables):
    """Delivers messages from separate streams of fetches and attachment bodies, which may arrive in any order.

    Bodies are loaded into a table owned by this job. A pending fetch is retried as soon as a body or
    another fetch of the same message is read, and adds no work to other batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exports: DataFrame,
        store: Store,
        initial_marks: Marks | None = None,
    ):
        self._folder = folder
        self._exports = exports
        self._store = store
        self.bodies = BodyTable(spark, folder)
        self.delivery = DeliveryStream(
            spark, folder, exports, self.bodies.bodies, store, initial_marks
        )

    def start(
        self, fetches: DataFrame, bodies: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume delivering from a stream of fetches and a stream of bodies."""

        def process_batch(batch: DataFrame, run_id: str) -> None:
            self.bodies.load(batch.filter("is_body").select(bodies.columns))
            retry_fetches = self.delivery.waiting.read().join(
                batch.select(MESSAGE_KEY).distinct(), MESSAGE_KEY
            )
            self.delivery.deliver_batch(
                batch.filter("is_body IS NULL").select(fetches.columns),
                run_id,
                retry_fetches,
            )

        self._store.refuse_races(self._exports)
        combined = fetches.unionByName(
            bodies.withColumn("is_body", lit(True)), allowMissingColumns=True
        )
        return for_each_batch(combined, process_batch, self._folder, trigger_interval)
