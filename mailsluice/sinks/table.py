"""Parquet tables with atomic, idempotent commits and automatic compaction to keep costs low as they grow."""

import re
import uuid
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from mailsluice.sinks.commits import BUNDLE, SNAPSHOT, WHOLE, Commit, Commits, Pieces
from mailsluice.support.frames import collect_if_small, latest_per_key, is_in_values

# Compaction fan-in: this many commits merge into one at the next level, so a row is rewritten once per 8x growth.
BUNDLE_SIZE = 8
# Retention period for replaced commits, so readers that started before an automatic compaction can finish.
KEEP_REPLACED = timedelta(days=1)

RowFilter = Callable[[DataFrame], DataFrame]
# Inclusive ranges of partition values, as integers or epoch days. None selects all partitions.
PartitionRanges = Sequence[tuple[int, int]] | None


class Table:
    """A single-writer folder of immutable commits. Incomplete writes are never visible to readers.

    With ``keys``, a commit is a merge-on-read upsert that writes only its own rows: ``read`` keeps
    the latest row per key, or applies ``merge``, which must also accept its own output as input.

    Tables that grow over time set ``partition_by`` to a day or bucket column, which should be the same
    for all versions of a key. Each partition is read and compacted independently. A commit compacts
    the partitions it wrote to once they have too many commits, sorting by ``sort_by``, to limit the
    folder count. A small table can set ``max_commits`` instead, at which it is fully compacted.
    ``page_rows`` is the Parquet page row limit, the smallest unit that a filter on ``sort_by`` reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        merge: RowFilter | None = None,
        max_commits: int | None = None,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        page_rows: int = 20_000,
    ):
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self._sort_by = list(sort_by)
        self._keys = list(keys)
        self._merge = merge
        self._max_commits = max_commits
        self._page_rows = page_rows
        self._commits = Commits(spark, path, bool(partition_by))
        self._last_named = None
        data_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._schema = StructType(
            [*data_schema, StructField("commit_no", IntegerType())]
        )
        self.columns = data_schema.fieldNames()

    def commit(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Commit rows, at most one per key, and return them as stored.

        The write is skipped if a commit with this name still exists. The latest named commit is
        always retained, which makes retries idempotent.
        """
        if name is not None:
            if Commit(0, name).level or not re.fullmatch(r"[\w.-]+", name):
                raise ValueError(f"{name!r} cannot name a commit.")
            if (existing_df := self.committed(name)) is not None:
                return existing_df
        commit, partitions = self._write(rows, name or uuid.uuid4().hex, {})
        self._last_named = commit if name else self._last_named
        if commit.number >= (self._max_commits or BUNDLE_SIZE):
            self.drop_replaced(KEEP_REPLACED)
            self._relieve(partitions)
        return self._scan({WHOLE: [commit]} if partitions else {}).select(self.columns)

    def committed(self, name: str) -> DataFrame | None:
        """Return the rows of the named commit, or None if it does not exist."""
        commit = self._commits.named(name)
        return (
            None
            if commit is None
            else self._scan({WHOLE: [commit]}).select(self.columns)
        )

    def read(
        self, prefilter: RowFilter | None = None, within: PartitionRanges = None
    ) -> DataFrame:
        """Read the current rows ``within`` the partition ranges, plus rows with no partition value; the rest is pruned.

        ``prefilter`` may drop keys before their versions are merged.
        """
        return self._merged(self._live(within), prefilter)

    def versions(self, within: PartitionRanges = None) -> DataFrame:
        """Like ``read`` but without merging, for lookups that tolerate stale or duplicate rows."""
        return self._scan(self._live(within)).select(self.columns)

    def reaches_beyond(self, within: PartitionRanges) -> bool:
        """Return whether the table has partitions outside the ``within`` ranges."""
        return not all(
            _is_partition_in_ranges(partition, within, or_without=True)
            for partition in self._commits.partitions()
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows into a few files per partition. Adaptive query execution splits large partitions.

        Unpartitioned tables are range-partitioned on ``sort_by``, so only a hot key spans several files.
        """
        if self._sort_by and not self._partition_by:
            return rows.orderBy(*self._sort_by, xxhash64(*self.columns))
        partition_columns = [self._partition_by] if self._partition_by else []
        rebalanced_df = rows.hint("rebalance", *partition_columns)
        sort_columns = [*partition_columns, *self._sort_by]
        return (
            rebalanced_df.sortWithinPartitions(sort_columns)
            if sort_columns
            else rebalanced_df
        )

    def replace(self, rows: DataFrame) -> None:
        """Write a snapshot that supersedes all earlier commits."""
        self._write(rows, SNAPSHOT, self._live())

    def retain(self, row_filter: RowFilter, within: PartitionRanges = None) -> None:
        """Rewrite the selected partitions with only the rows that ``row_filter`` keeps. Others are unchanged."""
        if commits_by_partition := self._live(within, or_without=False):
            self._write(
                self.arranged(row_filter(self._merged(commits_by_partition))),
                SNAPSHOT,
                commits_by_partition,
            )

    def compact(self) -> None:
        """Merge every partition that has multiple commits into a single snapshot."""
        self._rewrite(
            {
                partition: commits
                for partition, commits in self._live().items()
                if len(commits) > 1
            },
            SNAPSHOT,
        )

    def drop_replaced(self, min_age: timedelta = timedelta(0)) -> None:
        """Delete the folders that this instance wrote and replaced at least ``min_age`` ago."""
        self._commits.drop_replaced(min_age, spared=self._last_named)

    def unread_folders(self) -> list[str]:
        """Return obsolete folders that still exist, such as those left by earlier applications."""
        return self._commits.unread()

    def _live(self, within: PartitionRanges = None, or_without: bool = True) -> Pieces:
        return self._commits.live(
            name
            for name in self._commits.partitions()
            if _is_partition_in_ranges(name, within, or_without)
        )

    def _relieve(self, partitions: list[str], level: int = 0) -> None:
        live_commits = self._commits.live(partitions)
        if self._max_commits:
            self._rewrite(
                {
                    name: commits
                    for name, commits in live_commits.items()
                    if len(commits) >= self._max_commits
                },
                SNAPSHOT,
            )
            return
        candidates = {
            name: [commit for commit in commits if commit.level <= level]
            for name, commits in live_commits.items()
        }
        if to_compact := {
            name: commits
            for name, commits in candidates.items()
            if len(commits) >= BUNDLE_SIZE
        }:
            self._rewrite(to_compact, f"{BUNDLE}{level + 1}")
            self._relieve(list(to_compact), level + 1)

    def _rewrite(self, commits_by_partition: Pieces, name: str) -> None:
        if commits_by_partition:
            self._write(
                self.arranged(self._merged(commits_by_partition)),
                name,
                commits_by_partition,
            )

    def _write(
        self, rows: DataFrame, name: str, replaced_commits: Pieces
    ) -> tuple[Commit, list[str]]:
        commit = self._commits.begin(name)
        versioned_df = rows.selectExpr(*self.columns, f"{commit.number} AS commit_no")
        writer = versioned_df.write.option(
            "parquet.page.row.count.limit", self._page_rows
        )
        writer.parquet(self._commits.folder(commit), partitionBy=self._partition_by)
        return commit, self._commits.finish(commit, replaced_commits)

    def _merged(
        self, commits_by_partition: Pieces, prefilter: RowFilter | None = None
    ) -> DataFrame:
        df = (
            prefilter(self._scan(commits_by_partition))
            if prefilter and commits_by_partition
            else self._scan(commits_by_partition)
        )
        has_multiple_commits = len(set().union(*commits_by_partition.values())) > 1
        if has_multiple_commits and self._merge:
            df = self._merge(df)
        elif has_multiple_commits and self._keys:
            df = latest_per_key(df, self._keys, ["commit_no"])
        return df.select(self.columns)

    def _scan(self, commits_by_partition: Pieces) -> DataFrame:
        if not commits_by_partition:
            return self._spark.createDataFrame([], self._schema).limit(0)
        folders = [
            self._commits.folder(commit, name)
            for name, commits in commits_by_partition.items()
            for commit in commits
        ]
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*folders)
            .drop("commit")
        )


def _is_partition_in_ranges(
    partition: str, within: PartitionRanges, or_without: bool
) -> bool:
    if within is None:
        return True
    value = _parse_partition_value(partition)
    return (
        or_without
        if value is None
        else any(first <= value <= last for first, last in within)
    )


def _parse_partition_value(partition: str) -> int | None:
    value = partition.partition("=")[2]
    try:
        return (
            int(value)
            if value.isdigit()
            else (date.fromisoformat(value) - date(1970, 1, 1)).days
        )
    except ValueError:
        return None


class KeepsTables:
    """Base class for components that keep their state in tables, directly or through nested components."""

    def tables(self) -> list[Table]:
        """Return all owned tables, including those of nested components."""
        members = vars(self).values()
        nested_tables = [
            table
            for member in members
            if isinstance(member, KeepsTables)
            for table in member.tables()
        ]
        return list(
            dict.fromkeys(
                [
                    *(member for member in members if isinstance(member, Table)),
                    *nested_tables,
                ]
            )
        )

    def compact(self) -> list[str]:
        """Compact every table into a few files. Requires exclusive access, but is safe to interrupt at any point.

        Replaced commits that this instance wrote are deleted. The folders of the other replaced
        commits are returned: they are never read again, and their owner is responsible for deleting them.
        """
        for table in self.tables():
            table.compact()
            table.drop_replaced()
        return [folder for table in self.tables() for folder in table.unread_folders()]


class Lists(KeepsTables):
    """A table with one list of rows per owner, where a new list fully replaces the previous one.

    ``owner`` gives the key columns that identify a list, such as a run; the first must be numeric. Each
    list is written with a header row, so that an empty list also replaces the previous one. With
    ``n_buckets``, the table is bucketed on the first key column, and compacted files are sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        owner: Sequence[str],
        max_commits: int | None = None,
        n_buckets: int = 1,
    ):
        self._owner = list(owner)
        self._n_buckets = n_buckets
        self.table = Table(
            spark,
            path,
            f"{schema}, is_heading boolean, bucket int",
            merge=self._last,
            max_commits=max_commits,
            partition_by="bucket" if n_buckets > 1 else None,
            sort_by=owner,
        )

    def commit(self, rows: DataFrame, owners_df: DataFrame) -> DataFrame:
        """Replace each owner's list with its ``rows``, clearing the lists of owners in ``owners_df`` that have none."""
        entries_df = rows.selectExpr(*self.table.columns[:-2], "false AS is_heading")
        headers_df = owners_df.selectExpr(*self._owner, "true AS is_heading").coalesce(
            1
        )
        combined_df = entries_df.unionByName(headers_df, allowMissingColumns=True)
        bucket_expr = f"int(pmod({self._owner[0]}, {self._n_buckets})) AS bucket"
        return self._entries(
            self.table.commit(combined_df.selectExpr("*", bucket_expr))
        )

    def read(self) -> DataFrame:
        """Return the rows of every owner's latest list."""
        return self._entries(self.table.read())

    def of(self, owners_df: DataFrame) -> DataFrame:
        """Return the latest lists of the given owners, pruning the scan to their buckets and key ranges."""
        owner_filter = is_in_values(owners_df, self._owner[0])
        owner_rows = collect_if_small(owners_df.select(self._owner[0]))
        bucket_ranges = (
            None
            if owner_rows is None
            else list({(owner_id % self._n_buckets,) * 2 for (owner_id,) in owner_rows})
        )
        return self._entries(
            self.table.read(
                lambda versions_df: versions_df.filter(owner_filter), bucket_ranges
            )
        )

    @staticmethod
    def _entries(rows: DataFrame) -> DataFrame:
        return rows.filter("NOT is_heading").drop("is_heading", "bucket")

    def _last(self, versions_df: DataFrame) -> DataFrame:
        latest_commits_df = versions_df.groupBy(self._owner).agg(
            F.max("commit_no").alias("commit_no")
        )
        return versions_df.join(
            latest_commits_df, [*self._owner, "commit_no"], "left_semi"
        )


class View(NamedTuple):
    """A read-only view derived from tables, read like a table."""

    read: Callable[[], DataFrame]
