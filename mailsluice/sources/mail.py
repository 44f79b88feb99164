"""Mail sources that return the current messages a set of searches could match.

Parsing is the most expensive step, and a message's latest fetch is only known after a shuffle, which
Catalyst cannot push a time window filter through. Sources therefore filter their rows first.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from mailsluice.functions.mime import KeptParts
from mailsluice.functions.times import DAY_MS, MAX_EPOCH_MS
from mailsluice.operators.messages import MESSAGE_KEY, current_messages
from mailsluice.support.frames import broadcast_if_small, is_in_values
from mailsluice.support.spans import MailboxSpans


class MailSource(Protocol):
    """A source of messages, backed by landed fetches or by a table they were loaded into."""

    def messages(self, searches: DataFrame | None = None) -> DataFrame:
        """Return all current messages, or at least those in the searches' mailboxes and time windows."""


def windows_ms(runs: DataFrame) -> DataFrame:
    """Return each run's ``mailbox_id`` and its inclusive arrival window, ``first_ms`` to ``last_ms``."""
    return runs.selectExpr(
        "mailbox_id",
        "greatest(after_s * 1000, 0) AS first_ms",
        f"least(before_s * 1000 - 1, {MAX_EPOCH_MS}) AS last_ms",
    )


def has_windows(searches: DataFrame | None) -> bool:
    """Return whether the searches have time windows. Runs do; exports are unbounded."""
    return searches is not None and "after_s" in searches.columns


def of_mailboxes(fetches: DataFrame, searches: DataFrame | None) -> DataFrame:
    """Filter fetches to the searches' mailboxes, or return all of them if ``searches`` is None."""
    return (
        fetches
        if searches is None
        else fetches.filter(is_in_values(searches, "mailbox_id"))
    )


def get_superseding_fetch_ranges(inside: DataFrame) -> MailboxSpans:
    """Return, per mailbox, the epoch millisecond range in which a fetch could supersede one in ``inside``.

    ``inside`` holds the fetches within the time windows. Fetches of the same message can have different
    arrival times, so a superseding fetch may fall outside those windows.
    """
    first_day_ms = expr(
        f"min(unix_millis(fetched_at) - pmod(unix_millis(fetched_at), {DAY_MS}))"
    )
    return MailboxSpans(
        inside.groupBy("mailbox_id").agg(first_day_ms, lit(MAX_EPOCH_MS))
    )


def _internal_date_between(first_ms: int, last_ms: int) -> str:
    """Build a range predicate that compares strings, so that it can be pushed down to the scan.

    String order only matches numeric order for numbers of equal length, so shorter bounds disable the filter.
    """
    if len(str(first_ms)) < len(str(MAX_EPOCH_MS)):
        return "true"
    return f"internal_date >= '{first_ms}' AND internal_date <= '{last_ms}'"


class LandedMail:
    """A mail source that parses landed fetches directly; ``keep`` selects the MIME parts to retain."""

    def __init__(self, fetches: DataFrame, keep: KeptParts = "named"):
        self._fetches, self._keep = fetches, keep

    def messages(self, searches: DataFrame | None = None) -> DataFrame:
        filtered_fetches = (
            self._in_windows(searches)
            if has_windows(searches)
            else of_mailboxes(self._fetches, searches)
        )
        has_search_steps = searches is not None and "search_steps" in searches.columns
        return current_messages(
            filtered_fetches, "searched" if has_search_steps else self._keep
        )

    def _in_windows(self, runs: DataFrame) -> DataFrame:
        """Return the fetches within their mailbox's windows, plus any that may supersede them, found by message key."""
        windows = MailboxSpans(windows_ms(runs))
        arrival_ms = "try_cast(internal_date AS bigint)"
        window_fetches = windows.inside(
            self._fetches.filter(windows.hold(_internal_date_between)), arrival_ms
        )
        may_supersede = get_superseding_fetch_ranges(window_fetches).hold(
            lambda first_ms, _: f"fetched_at >= timestamp_millis({first_ms})"
        )
        later_fetches = windows.outside(self._fetches.filter(may_supersede), arrival_ms)
        overlapping_keys = broadcast_if_small(
            later_fetches.select(MESSAGE_KEY).join(
                window_fetches, MESSAGE_KEY, "left_semi"
            )
        )
        return window_fetches.unionByName(
            later_fetches.join(overlapping_keys, MESSAGE_KEY, "left_semi")
        )
