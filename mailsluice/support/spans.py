"""Build literal predicates from time, date, path or hash ranges for partition pruning and data skipping.

These filters may return a superset of the matching rows. With very many ranges they become less selective,
which only leaves more rows for the exact join downstream.
"""

import collections
import functools
import itertools
import math
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, unix_date, xxhash64

from mailsluice.support.frames import broadcast_if_small, collect_if_small

MAX_TERMS = 128
# Table layout for point lookups. Parquet reads whole pages, so keep the pages small.
KEY_HASH_LAYOUT = {"sort_by": ["key_hash"], "page_rows": 1000}

Bound = TypeVar("Bound", int, str)

# Builds a SQL predicate for an inclusive integer range.
RangePredicate = Callable[[int, int], str]


def any_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with OR. An empty input evaluates to false."""
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def merge_ranges(ranges: Iterable[tuple[Bound, Bound]]) -> list[tuple[Bound, Bound]]:
    """Merge overlapping or adjacent inclusive ranges and return them in ascending order."""
    merged = []
    for start, end in sorted(ranges):
        if merged and (start - 1 if isinstance(start, int) else start) <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def coalesce_ranges(
    ranges: Iterable[tuple[Bound, Bound]], limit: int = MAX_TERMS
) -> list[tuple[Bound, Bound]]:
    """Return at most ``limit`` sorted, disjoint ranges that cover the given inclusive ranges."""
    merged = merge_ranges(ranges)
    step = max(math.ceil(len(merged) / limit), 1)
    return [
        (merged[i][0], merged[i : i + step][-1][1]) for i in range(0, len(merged), step)
    ]


def number_range_predicate(value_expr: str) -> RangePredicate:
    """Return a range predicate builder for a numeric SQL expression."""
    return lambda start, end: f"{value_expr} >= {start}L AND {value_expr} <= {end}L"


def date_range_predicate(column: str) -> RangePredicate:
    """Return a range predicate builder for a date column, with bounds in days since the Unix epoch."""
    return (
        lambda start, end: f"{column} BETWEEN date_from_unix_date({start}) AND date_from_unix_date({end})"
    )


def collect_day_ranges(rows: DataFrame, column: str) -> list[tuple[int, int]] | None:
    """Collect a column's distinct dates as ranges of epoch days, or return None if there are too many."""
    collected = collect_if_small(rows.select(unix_date(column)).dropna().distinct())
    return (
        None if collected is None else merge_ranges((day, day) for (day,) in collected)
    )


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``key_hash`` column. Sorting a table by it enables point lookups by key, regardless of date."""
    return rows.withColumn("key_hash", xxhash64(*keys))


def near_hashes(entries: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Prune a ``KEY_HASH_LAYOUT`` table to a superset of the entries whose ``key_hash`` is in ``lookup_keys``.

    Each key costs one page read per commit. Hashes have no locality, so a coarser filter would skip no data.
    Instead, large key sets are split across several scans, each covering its own hash range. Falls back to
    a full scan if a large key set would hit most pages.
    """
    if (collected := collect_if_small(lookup_keys.select("key_hash"))) is None:
        return entries
    hashes = sorted({key_hash for (key_hash,) in collected})
    if (
        len(hashes) > MAX_TERMS
        and len(hashes) * KEY_HASH_LAYOUT["page_rows"] >= entries.count()
    ):
        return entries
    terms = [
        number_range_predicate("key_hash")(key_hash, key_hash) for key_hash in hashes
    ]
    scans = (
        entries.filter(any_of(terms[i : i + MAX_TERMS]))
        for i in range(0, len(terms) or 1, MAX_TERMS)
    )
    return functools.reduce(DataFrame.union, scans)


class MailboxSpans:
    """Inclusive ranges for each mailbox, built from rows of (mailbox ID, start, end)."""

    def __init__(
        self, rows: DataFrame, collected: list[tuple[int, int, int]] | None = None
    ):
        self._rows = rows
        self._listed = collect_if_small(rows) if collected is None else collected
        self._terms, self._is_exact = (
            (None, False) if self._listed is None else self._shared_terms(self._listed)
        )

    def __bool__(self) -> bool:
        return self._terms != {}

    def __or__(self, other: "MailboxSpans") -> "MailboxSpans":
        both_collected = self._listed is not None and other._listed is not None
        return MailboxSpans(
            self._rows.union(other._rows),
            self._listed + other._listed if both_collected else None,
        )

    def ranges(self, unit: int = 1) -> list[tuple[int, int]] | None:
        """Return the merged ranges of all mailboxes, floor-divided by ``unit``, or None if too many to collect."""
        if self._listed is None:
            return None
        return merge_ranges(
            (start // unit, end // unit) for _, start, end in self._listed
        )

    def hold(self, predicate: RangePredicate) -> Column:
        """Build a pushdown filter that matches a superset of the rows within their mailbox's ranges."""
        if self._terms is None:
            return lit(True)
        return any_of(
            f"{self._among(mailboxes)} AND {predicate(*span)}"
            for span, mailboxes in self._terms.items()
        )

    def inside(self, rows: DataFrame, value_expr: str) -> DataFrame:
        """Return exactly the rows where the SQL expression falls within one of their mailbox's ranges."""
        candidates = rows.filter(self.hold(number_range_predicate(value_expr)))
        return (
            candidates
            if self._is_exact
            else self._joined(candidates, value_expr, "left_semi")
        )

    def outside(self, rows: DataFrame, value_expr: str) -> DataFrame:
        """Return exactly the rows where the SQL expression is non-null and outside all of their mailbox's ranges."""
        if self._is_exact:
            return rows.filter(~self.hold(number_range_predicate(value_expr)))
        return self._joined(
            rows.filter(f"{value_expr} IS NOT NULL"), value_expr, "left_anti"
        )

    def have_mailbox(self) -> Column:
        """Build a predicate that checks whether a row's mailbox has any ranges."""
        return (
            expr(self._among(set().union(*self._terms.values())))
            if self._terms
            else lit(bool(self))
        )

    @functools.cached_property
    def _table(self) -> DataFrame:
        return broadcast_if_small(
            self._rows.toDF("span_mailbox", "span_first", "span_last").distinct()
        )

    def _joined(self, rows: DataFrame, value_expr: str, how: str) -> DataFrame:
        join_condition = f"mailbox_id = span_mailbox AND {value_expr} >= span_first AND {value_expr} <= span_last"
        return rows.join(self._table, expr(join_condition), how)

    @staticmethod
    def _among(mailboxes: set[int]) -> str:
        return f"mailbox_id IN ({', '.join(f'{mailbox}L' for mailbox in sorted(mailboxes))})"

    @staticmethod
    def _shared_terms(
        rows: list[tuple[int, int, int]],
    ) -> tuple[dict[tuple[int, int], set[int]], bool]:
        """Return a mapping from each range to its mailboxes, and whether the ranges are exact.

        If there are more than ``MAX_TERMS`` ranges, their bounds are rounded outwards until enough coincide.
        Ranges widen only through rounding, so one mailbox never inherits another mailbox's long range.
        """
        ranges_by_mailbox, terms = collections.defaultdict(
            list
        ), collections.defaultdict(set)
        for mailbox, start, end in rows:
            ranges_by_mailbox[mailbox].append((start, end))
        for mailbox, ranges in ranges_by_mailbox.items():
            for span in merge_ranges(ranges):
                terms[span].add(mailbox)
        max_end = max((end for _, end in terms), default=0)
        step = 1
        while len(terms) > MAX_TERMS:
            previous_terms, terms, step = terms, collections.defaultdict(set), 2 * step
            for (start, end), mailboxes in previous_terms.items():
                terms[start - start % step, min(end | (step - 1), max_end)] |= mailboxes
        return dict(sorted(terms.items())), step == 1
