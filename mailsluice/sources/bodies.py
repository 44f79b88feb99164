"""Look up the bodies of selected messages without scanning the full history.

A body can land on any day, but nearly always lands close to its message's arrival, so the expected
landing days are scanned first. Bodies not found there are located through a key-to-day index if they
have been loaded into a table. For bodies that have only landed, the key columns of the other days are scanned.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from mailsluice.functions.times import DAY_MS, DAY_S, floor_div
from mailsluice.operators.contents import BODY_KEY
from mailsluice.sinks.day_index import DayIndex
from mailsluice.sinks.table import Table
from mailsluice.sources.mail import windows_ms
from mailsluice.support.scratch import Scratch
from mailsluice.support.spans import MailboxSpans, date_range_predicate

# Returns the decoded bodies as of the time of the call, since new ones keep landing.
ReadBodies = Callable[[], DataFrame]

# Mail is rarely fetched more than this many days after it arrived.
_TYPICAL_DELAY_DAYS = 31


class SizedRows(NamedTuple):
    """Materialized ``rows`` with their file sizes, and the subset of ``bodies`` that contains those files."""

    rows: DataFrame
    bodies: DataFrame


def days_of_windows(runs_df: DataFrame) -> MailboxSpans:
    """Return the expected landing days for the bodies of messages in the runs' windows."""
    day_bounds = (
        f"first_ms DIV {DAY_MS} - 1",
        f"last_ms DIV {DAY_MS} + {_TYPICAL_DELAY_DAYS}",
    )
    return MailboxSpans(windows_ms(runs_df).selectExpr("mailbox_id", *day_bounds))


def get_days_around(
    df: DataFrame, timestamp_column: str, margin: int = 0
) -> MailboxSpans:
    """Return per-mailbox ranges covering the UTC day of each row's timestamp, plus ``margin`` days on either side."""
    day = floor_div(unix_millis(timestamp_column), DAY_MS)
    return MailboxSpans(df.select("mailbox_id", day - margin, day + margin).distinct())


@dataclass(frozen=True)
class IndexedBodies:
    """Reads bodies from a ``table`` partitioned by ``day``, using an ``index`` that maps each key to its day."""

    table: Table
    index: DayIndex

    def __call__(self) -> DataFrame:
        return self.table.read()

    def on(self, days: MailboxSpans) -> DataFrame:
        """Read the bodies that landed on the given days, pruning all other day partitions."""
        return self.table.read(
            lambda bodies_df: bodies_df.filter(days.hold(date_range_predicate("day"))),
            days.ranges(),
        )

    def days_of(self, keys_df: DataFrame, _: MailboxSpans) -> MailboxSpans:
        """Return the landing days for the given body keys."""
        return self.index.days_of(keys_df)


@dataclass(frozen=True)
class _ScannedBodies:
    """Provides the ``IndexedBodies`` lookups for any decoded ``bodies``, using only Parquet statistics to skip data."""

    bodies: DataFrame

    def on(self, days: MailboxSpans) -> DataFrame:
        return self.bodies.filter(days.hold(_landed_between))

    def days_of(self, keys_df: DataFrame, scanned_days: MailboxSpans) -> MailboxSpans:
        unscanned_df = self.bodies.filter(
            scanned_days.have_mailbox() & ~scanned_days.hold(_landed_between)
        )
        return get_days_around(
            unscanned_df.select(*BODY_KEY, "landed_at").join(
                keys_df, BODY_KEY, "left_semi"
            ),
            "landed_at",
        )


def _landed_between(first: int, last: int) -> str:
    return f"landed_at >= timestamp_seconds({first * DAY_S}) AND landed_at < timestamp_seconds({(last + 1) * DAY_S})"


def compute_file_sizes(
    with_sizes: Callable[[DataFrame], DataFrame],
    body_reader: ReadBodies,
    expected_days: MailboxSpans,
    scratch: Scratch,
) -> SizedRows:
    """Apply ``with_sizes``, which must output ``absent_ids``, to as few days of bodies as possible and save the result."""
    source = (
        body_reader
        if isinstance(body_reader, IndexedBodies)
        else _ScannedBodies(body_reader())
    )
    bodies_df = source.on(expected_days)
    sized_df = scratch.save(with_sizes(bodies_df))
    missing_keys_df = sized_df.selectExpr(
        "mailbox_id", "message_id", "explode(absent_ids) AS attachment_id"
    )
    if not missing_keys_df.isEmpty() and (
        extra_days := source.days_of(missing_keys_df, expected_days)
    ):
        bodies_df = source.on(expected_days | extra_days)
        sized_df = scratch.save(with_sizes(bodies_df))
    return SizedRows(sized_df, bodies_df)
