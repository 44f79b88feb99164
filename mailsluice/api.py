"""API for executing a single export run, intended to be called from a scheduler task.

Settings are converted to single-row DataFrames and use the same validation and jobs as batches of
runs. Errors that those report per run are raised here as exceptions so that the calling task fails.
"""

import functools
import hashlib
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsluice.jobs.delivery import Delivery
from mailsluice.jobs.journal import Journal
from mailsluice.jobs.ledger import Ledger
from mailsluice.jobs.resolution import FileListResolver
from mailsluice.operators import probes, settings
from mailsluice.operators.decisions import located_hits
from mailsluice.operators.labels import Marks
from mailsluice.operators.resolver import PICK_MODES
from mailsluice.operators.search import find_candidates
from mailsluice.operators.search_string import (
    check_search_strings,
    with_ledger_labels,
    with_search_strings,
)
from mailsluice.sinks.stores import Store
from mailsluice.sinks.table import KeepsTables
from mailsluice.sources.bodies import ReadBodies
from mailsluice.sources.mail import MailSource
from mailsluice.sources.schemas import SCHEMAS
from mailsluice.support.scratch import Scratch

log = logging.getLogger(__name__)

_VALIDATION_MESSAGES = {
    "zone": "zone_name must be an IANA zone name",
    "pattern": "attachment_pattern must be a well-formed regular expression",
    "location": "an s3 export needs a bucket_name, and a local one an absolute base_path",
    "prefix": "base_path holds characters that are unsafe in object keys",
    "lookback": "lookback_days must be a whole number from 0 to 99999",
    "overwrite": "overwrite must be true, false, 1 or 0",
    "date": "date_from and date_to must be real dates written as YYYY-MM-DD",
    "reversed": "date_from must not be after date_to",
}


class SettingsError(ValueError):
    """Raised when export settings or run options are invalid, before any data is read or written."""


class ManifestError(Exception):
    """Raised when a required manifest is missing or corrupt."""


class DeliveryError(Exception):
    """Raised when any message fails to be stored. The others are stored, but nothing is handed off."""


@dataclass(frozen=True)
class Export:
    """Export configuration: which attachments to extract from a mailbox and where to write them.

    ``condition`` (a Spark SQL predicate on the message columns) and ``search_string`` (mail client
    search syntax) override the four structured filters declared above them.
    """

    source_name: str
    mailbox_id: int
    sink: str = "s3"
    bucket_name: str | None = None
    base_path: str | None = None
    from_email: str | None = None
    subject_contains: str | None = None
    has_attachment: bool = False
    filename_contains: str | None = None
    condition: str | None = None
    search_string: str | None = None
    attachment_pattern: str | None = None
    mark_processed: bool = False
    label_suffix: str | None = None
    zone_name: str | None = None


@dataclass(frozen=True)
class Run:
    """A single execution of an export. Retries must reuse the same ``run_id`` and ``interval_end``.

    The window starts ``lookback_days`` before the date of ``interval_end``, unless an explicit date
    is given. Options may be strings rendered from a template; None means unset.
    """

    run_id: str
    interval_end: datetime
    lookback_days: int | str | None = None
    overwrite: bool | int | str | None = None
    date_from: date | str | None = None
    date_to: date | str | None = None


def _stable_key(*key_parts: object) -> int:
    return int.from_bytes(hashlib.sha256(repr(key_parts).encode()).digest()[:7])


def _create_arrow_df(
    spark: SparkSession, schema_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan so that reads start no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[schema_name]))
        )
    )


def _build_search_df(spark: SparkSession, export: Export, run: Run) -> DataFrame:
    if run.interval_end.tzinfo is None:
        raise SettingsError("interval_end must have a time zone")
    export_id = _stable_key(
        export.source_name, export.mailbox_id, export.bucket_name, export.base_path
    )
    options = {**asdict(run), "overwrite_flag": run.overwrite}
    run_row = {
        **{
            name: None if value is None else str(value)
            for name, value in options.items()
        },
        "run_key": _stable_key(export_id, run.run_id),
        "export_id": export_id,
        "interval_end": run.interval_end,
    }
    configs_df = _create_arrow_df(
        spark, "export_configs", [{**asdict(export), "export_id": export_id}]
    )
    runs_df = _create_arrow_df(spark, "export_runs", [run_row])
    search_df = settings.valid_runs(runs_df, configs_df)
    if search_df.isEmpty():
        error_code = settings.check_exports(configs_df).first().problem
        raise SettingsError(
            _VALIDATION_MESSAGES[
                error_code or settings.check_runs(runs_df, configs_df).first().problem
            ]
        )
    return settings.without_filters(search_df) if export.condition else search_df


def _validate_pick_mode(pick: str) -> None:
    if pick not in PICK_MODES:
        raise SettingsError(f"pick must be 'all' or 'latest', not {pick!r}")


def resolve_attachments(
    spark: SparkSession,
    store: Store,
    manifests: Sequence[str] | DataFrame,
    pick: str = "all",
) -> DataFrame:
    """Return the ``seq`` and ``full_path`` of the attachments listed in the given manifests.

    ``manifests`` is a list of paths or a DataFrame of ``entry_id`` and ``manifest_path``, as returned
    by ``deliver``. ``pick="all"`` returns every message's files, oldest message first;
    ``pick="latest"`` returns only the latest message's files.
    """
    _validate_pick_mode(pick)
    if manifests is None or isinstance(manifests, str):
        raise TypeError("manifests must be a list of paths or a DataFrame")
    if not isinstance(manifests, DataFrame):
        rows = [
            {"entry_id": entry_id, "manifest_path": path}
            for entry_id, path in enumerate(manifests)
        ]
        manifests = _create_arrow_df(spark, "handoff_lists", rows)
    entries_df = manifests.withColumns(
        {"run_key": lit(0).cast("long"), "pick_mode": lit(pick)}
    )
    scratch = Scratch(spark)
    files_df, failures_df = FileListResolver(spark, store, scratch.folder).resolve(
        entries_df, scratch
    )
    if failure := failures_df.first():
        raise ManifestError(
            f"Cannot resolve {failure.manifest_path!r}: {failure.reason}"
        )
    return files_df.select("seq", "full_path").orderBy("seq")


class Exporter(KeepsTables):
    """Probe and deliver individual runs. Runs that share a root path must not execute concurrently.

    ``mail`` is a ``LandedMail`` or a ``MessageTable``, and ``bodies`` is a function that reads the
    decoded bodies, such as ``BodyTable.bodies``. Both are re-read on every call. The journal and
    the ledger of marks, which is initialized from ``marks``, are stored under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        mail: MailSource,
        bodies: ReadBodies,
        store: Store,
        folder: str,
        marks: Marks | None = None,
    ):
        self._spark = spark
        self._mail = mail
        self._store = store
        self.journal = Journal(spark, folder)
        self.ledger = Ledger(spark, folder, marks)
        self._delivery = Delivery(bodies, store, self.journal, self.ledger)

    def find_messages(self, export: Export, run: Run) -> DataFrame:
        """Return the run's candidate messages, each with its ``matched`` attachments."""
        search_df = self._search(export, run)
        candidates_df = find_candidates(
            self._messages(export, search_df), search_df, self.ledger.marks(search_df)
        )
        return candidates_df.select(
            "message_id", "arrival_ms", "sender", "subject", "matched"
        )

    def has_mail(self, export: Export, run: Run) -> bool:
        """Return whether the mailbox has any matching mail, delivered or not. Stops early on a recent match."""
        search_df = settings.as_mail_probes(self._search(export, run))
        read_messages = functools.partial(self._messages, export)
        return (
            probes.probe_mail(read_messages, search_df, self.ledger.marks(search_df))
            .first()
            .has_mail
        )

    def has_new_work(self, export: Export, run: Run) -> bool:
        """Return whether any matching message has not been processed by another run. Stops at the oldest one."""
        search_df = self._search(export, run)
        read_messages = functools.partial(self._messages, export)
        probe_result = probes.probe_store(
            read_messages, search_df, self._store, self.ledger.marks(search_df)
        ).first()
        if probe_result.answer == "error":
            raise ManifestError(
                f"The manifest of message {probe_result.message_id} is damaged"
            )
        return probe_result.answer == "work"

    def deliver(self, export: Export, run: Run) -> DataFrame:
        """Execute the run and return its handoff list, which is empty if there are no new messages."""
        search_df = self._search(export, run)
        records = self._delivery.run_with_records(
            self._messages(export, search_df), search_df
        )
        summary = records.summaries.first()
        log.info(
            "Run %s of %s ended: %s", run.run_id, export.source_name, summary.asDict()
        )
        if summary.status == "failed":
            failure = records.outcomes.where("outcome = 'failed'").first()
            raise DeliveryError(
                f"{summary.n_failed} message(s) failed, such as {failure.message_id}: {failure.reason}"
            )
        return records.handoffs.select("entry_id", "manifest_path").orderBy("entry_id")

    def dropped_mail(self, export: Export, run: Run) -> DataFrame:
        """Record and return the messages that match the search but are dropped. ``deliver`` also records them."""
        search_df = self._search(export, run)
        return self._delivery.report_dropped(
            located_hits(self._messages(export, search_df), search_df), search_df
        )

    def backfill(
        self,
        export: Export,
        run_id: str,
        interval_end: datetime,
        date_from: date | str | None,
        date_to: date | str | None,
        overwrite: bool | str = True,
    ) -> DataFrame:
        """Deliver an inclusive date range, overwriting existing data for those dates by default.

        Age filters in a search string are relative to ``interval_end``, so retries must reuse that value.
        """
        if date_from is None and date_to is None:
            raise SettingsError("a backfill needs date_from or date_to")
        return self.deliver(
            export, Run(run_id, interval_end, None, overwrite, date_from, date_to)
        )

    def daily_export(self, export: Export, run: Run, pick: str = "all") -> DataFrame:
        """Check for new work, deliver it if there is any, and return the delivered files in order.

        Dropped mail is always recorded, because a renamed report would otherwise look like a day with no new work.
        """
        _validate_pick_mode(pick)
        if self.has_new_work(export, run):
            return resolve_attachments(
                self._spark, self._store, self.deliver(export, run), pick
            )
        self.dropped_mail(export, run)
        return resolve_attachments(self._spark, self._store, [], pick)

    def _search(self, export: Export, run: Run) -> DataFrame:
        search_df = _build_search_df(self._spark, export, run)
        if not export.search_string:
            return search_df
        search_strings_df = search_df.select(
            "export_id", lit(export.search_string).alias("search_string")
        )
        if reason := check_search_strings(search_strings_df).first().reason:
            raise SettingsError(f"search_string is not valid: {reason}")
        return with_search_strings(search_df, search_strings_df, self.ledger.labels())

    def _messages(self, export: Export, search_df: DataFrame) -> DataFrame:
        messages_df = self._mail.messages(search_df).where(export.condition or "true")
        return (
            with_ledger_labels(messages_df, search_df, self.ledger.marks(search_df))
            if export.search_string
            else messages_df
        )
