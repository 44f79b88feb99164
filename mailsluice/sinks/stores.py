"""Storage backends for attachments and manifests, keyed by full path.

``table_store`` stores objects as rows of Parquet tables, which suits large numbers of small files.
``file_store`` stores one file or object per path, for consumers that open them individually.
Every job works with either backend.

When ``isolate_by`` names a column such as ``run_key``, each value of that column sees only its own
writes. Runs that share a prefix can then execute concurrently in one job.
"""

import copy
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    format_string,
    lit,
    raise_error,
    when,
)

from mailsluice.functions.paths import is_valid_path, layout_columns, to_local_subpath
from mailsluice.sinks.files import FileSystems, read_files, write_files
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.table import Table, PartitionRanges
from mailsluice.support import hadoop

Digest = Callable[[Column], Column]

# Per-task write targets, which bound the work retried after an executor loss. Each file costs one request.
TASK_BYTES = 128 * 2**20
FILES_PER_TASK = 5_000
ROWS_PER_TASK = 500_000
# Fewer objects than this do not justify another task, even if a core is idle.
_MIN_ROWS_PER_TASK = 50


def _identity(content: Column) -> Column:
    return content


class Objects(Protocol):
    """Storage interface for objects of one kind, ``file`` or ``manifest``."""

    def put(self, objects_df: DataFrame) -> None:
        """Store each row's ``<kind>_bytes`` at its ``<kind>_path``, overwriting any existing object.

        The rows are not shuffled, so the input should have ``Store.write_tasks`` partitions.
        """

    def get(self, df: DataFrame, digest: Digest = _identity) -> DataFrame:
        """Add the ``<kind>_bytes`` stored at each row's ``<kind>_path``, or null if the object does not exist.

        A ``digest``, such as a length or hash, replaces the bytes before any shuffle.
        """

    def on(self, scan_ranges: Shelves) -> "Objects":
        """Return these objects prepared for lookups only within ``scan_ranges``."""


@dataclass(frozen=True)
class Store:
    """File and manifest storage; ``scope`` lists the columns that isolate writers, if any."""

    files: Objects
    manifests: Objects
    scope: tuple[str, ...] = ()
    objects_per_task: int = ROWS_PER_TASK

    def write_tasks(self, spark: SparkSession, n_objects: int, n_bytes: int = 0) -> int:
        """Return a task count that keeps each write task small while using the available cores."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_objects / _MIN_ROWS_PER_TASK
        )
        return math.ceil(
            max(n_objects / self.objects_per_task, n_bytes / TASK_BYTES, parallelism, 1)
        )

    def on(self, scan_ranges: Shelves) -> "Store":
        """Return a copy of this store for lookups within ``scan_ranges``, pruning other data at scan time."""
        return replace(
            self,
            files=self.files.on(scan_ranges),
            manifests=self.manifests.on(scan_ranges),
        )

    def over(
        self, manifests: DataFrame | None = None, files: DataFrame | None = None
    ) -> "Store":
        """Layer this store over read-only object tables, which lookups fall back to when an object is missing."""
        return replace(
            self,
            files=(
                self.files
                if files is None
                else LayeredObjects("file", self.files, files)
            ),
            manifests=(
                self.manifests
                if manifests is None
                else LayeredObjects("manifest", self.manifests, manifests)
            ),
        )

    def refuse_races(self, writers_df: DataFrame) -> None:
        """Reject concurrent runs or exports under one root, as both could find no manifest and deliver a message twice."""
        if "run_key" in self.scope:
            return
        if (
            conflict := writers_df.groupBy("root_path", *self.scope)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"Writers under {conflict.root_path} must go one after another."
            )


class TableObjects:
    """Stores objects as rows of a table partitioned by the date in their paths."""

    def __init__(
        self, spark: SparkSession, folder: str, kind: str, scope: tuple[str, ...]
    ):
        self._path = f"{kind}_path"
        self._bytes = f"{kind}_bytes"
        self._keys = [*scope, self._path]
        self._shelves = Shelves()
        schema = "".join(f"{column} bigint, " for column in scope)
        schema += (
            f"{self._path} string, written_at timestamp, {self._bytes} binary, dt date"
        )
        self.table = Table(
            spark,
            f"{folder}/{kind}s",
            schema,
            self._keys,
            partition_by="dt",
            sort_by=[self._path],
        )

    def put(self, objects_df: DataFrame) -> None:
        day = layout_columns(col(self._path))["dt"]
        self.table.commit(
            objects_df.withColumns({"written_at": current_timestamp(), "dt": day})
        )

    def get(self, df: DataFrame, digest: Digest = _identity) -> DataFrame:
        def prune(objects_df: DataFrame) -> DataFrame:
            return self._shelves.narrow(
                objects_df.filter(self._shelves.hold_day("dt")), self._path
            )

        stored_df = self.table.read(prune, self._shelves.days)
        return df.join(
            stored_df.select(*self._keys, digest(col(self._bytes)).alias(self._bytes)),
            self._keys,
            "left",
        )

    def remove(self, paths_df: DataFrame, days: PartitionRanges) -> None:
        """Rewrite the given day partitions without these paths, then delete the old folders this store wrote itself."""
        self.table.retain(
            lambda objects_df: objects_df.join(paths_df, self._keys, "left_anti"), days
        )
        self.table.drop_replaced()

    def on(self, scan_ranges: Shelves) -> "TableObjects":
        restricted = copy.copy(self)
        restricted._shelves = scan_ranges
        return restricted


class FileObjects:
    """Stores objects as individual files, at their own paths or remapped under a single base folder."""

    def __init__(
        self,
        kind: str,
        scope: tuple[str, ...],
        folder: str | None,
        resolver: FileSystems,
    ):
        self._path = f"{kind}_path"
        self._bytes = f"{kind}_bytes"
        self._scope = scope
        self._folder = folder
        self._systems = resolver

    def put(self, objects_df: DataFrame) -> None:
        invalid_path_error = raise_error(
            format_string("Cannot write to %s", self._path)
        )
        location = coalesce(self._location(objects_df.sparkSession), invalid_path_error)
        write_files(objects_df, location, col(self._bytes), self._systems)

    def get(self, df: DataFrame, digest: Digest = _identity) -> DataFrame:
        contents_df = read_files(
            df, self._location(df.sparkSession), self._bytes, self._systems
        )
        return contents_df.withColumn(self._bytes, digest(col(self._bytes)))

    def on(self, scan_ranges: Shelves) -> "FileObjects":
        return self

    def _location(self, spark: SparkSession) -> Column:
        location = path = col(self._path)
        if self._folder is not None:
            scope_segments = [
                format_string(f"/{column}=%d", column) for column in self._scope
            ]
            location = concat(
                lit(hadoop.qualify_path(spark, self._folder)),
                *scope_segments,
                to_local_subpath(path),
            )
        return when(is_valid_path(path), location)


@dataclass(frozen=True)
class LayeredObjects:
    """Overlay in which writes go to ``own`` and reads fall back to the ``inherited`` rows."""

    kind: str
    own: Objects
    inherited: DataFrame
    shelves: Shelves = Shelves()

    def put(self, objects_df: DataFrame) -> None:
        self.own.put(objects_df)

    def get(self, df: DataFrame, digest: Digest = _identity) -> DataFrame:
        path_column = f"{self.kind}_path"
        bytes_column = f"{self.kind}_bytes"
        fallback_df = self.shelves.narrow(self.inherited, path_column).select(
            path_column, digest(col(bytes_column)).alias("older")
        )
        joined_df = self.own.get(df, digest).join(fallback_df, path_column, "left")
        return joined_df.withColumn(bytes_column, coalesce(bytes_column, "older")).drop(
            "older"
        )

    def on(self, scan_ranges: Shelves) -> "LayeredObjects":
        return replace(self, own=self.own.on(scan_ranges), shelves=scan_ranges)


def table_store(
    spark: SparkSession, folder: str, isolate_by: str | None = None
) -> Store:
    """Create a store backed by Parquet tables under ``folder``."""
    scope = (isolate_by,) if isolate_by else ()
    return Store(
        TableObjects(spark, folder, "file", scope),
        TableObjects(spark, folder, "manifest", scope),
        scope,
    )


def file_store(
    folder: str | None = None,
    isolate_by: str | None = None,
    s3: fs.FileSystem | None = None,
) -> Store:
    """Create a store backed by individual files.

    Without ``folder``, ``s3://`` paths go to their buckets and absolute paths to a disk that all
    executors share. With it, they map to ``<folder>/s3/<bucket>/...`` and ``<folder>/disk/...``; a
    folder without a scheme resolves against Spark's default file system.
    """
    if isolate_by and folder is None:
        raise ValueError("Writers can only be kept apart below a folder.")
    scope = (isolate_by,) if isolate_by else ()
    resolver = FileSystems(s3)
    return Store(
        FileObjects("file", scope, folder, resolver),
        FileObjects("manifest", scope, folder, resolver),
        scope,
        FILES_PER_TASK,
    )
