"""Resolve handover lists, record the lists that fail, and load the referenced files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mailsluice.operators import resolver
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.stores import Store
from mailsluice.sinks.table import KeepsTables, Lists
from mailsluice.support.scratch import Scratch
from mailsluice.support.threads import run_concurrently


class ResolutionResult(NamedTuple):
    """The files of the valid lists with their sequence numbers, and the committed failure records."""

    files: DataFrame
    failures: DataFrame


class FileListResolver(KeepsTables):
    """Resolves lists against a store; ``failures`` holds one offending entry per list whose latest attempt failed."""

    def __init__(self, spark: SparkSession, store: Store, folder: str):
        self._spark, self._store = spark, store
        schema = "run_key bigint, reason string, entry_id bigint, manifest_path string"
        self.failures = Lists(
            spark, f"{folder}/failed_lists", schema, owner=["run_key"]
        )

    def resolve(
        self, entries: DataFrame, scratch: Scratch, runs: DataFrame | None = None
    ) -> ResolutionResult:
        """Resolve each list according to its pick mode. The files are readable while ``scratch`` is open.

        Store reads are pruned to the listed roots and days. Pass ``runs`` if some of their lists
        may be empty, so that earlier failures of those lists are cleared too.
        """
        store = self._store.on(Shelves.of_paths(entries, "manifest_path"))
        checked_entries = scratch.save(
            resolver.check_entries(entries, store).select(resolver.CHECKED_COLUMNS)
        )
        lists = scratch.save(resolver.assess_lists(checked_entries))

        def select_files() -> DataFrame:
            latest_files = resolver.newest_files(lists)
            if lists.filter("status = 'ok' AND pick_mode = 'all'").isEmpty():
                return latest_files
            return resolver.all_files(checked_entries, lists, scratch).unionByName(
                latest_files
            )

        def record_failures() -> DataFrame:
            return self.failures.commit(
                resolver.failed_lists(lists), lists if runs is None else runs
            )

        return ResolutionResult(
            *run_concurrently(self._spark, select_files, record_failures)
        )


class FileInbox:
    """Input tables for the parsing layer: each list's resolved paths with their contents, and its missing files."""

    def __init__(self, spark: SparkSession, folder: str):
        base_schema = "run_key bigint, seq bigint, full_path string"
        self.contents = Lists(
            spark,
            f"{folder}/contents",
            f"{base_schema}, file_bytes binary",
            owner=["run_key"],
        )
        self.missing = Lists(spark, f"{folder}/missing", base_schema, owner=["run_key"])

    def load(self, resolved: DataFrame, store: Store) -> DataFrame:
        """Load the contents of resolved paths and return the committed rows, with null bytes for missing files.

        A path may be listed many times. To avoid skew, its entries are salted and its contents are
        fetched once per salt, which spreads the writes across all tasks.
        """
        n_partitions = int(
            resolved.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_keys = [*store.scope, "file_path", "salt"]
        runs = resolved.select("run_key").distinct()
        salt = pmod(xxhash64("run_key", "seq"), lit(4 * n_partitions))
        salted = resolved.withColumns({"file_path": col("full_path"), "salt": salt})
        file_contents = store.on(Shelves.of_paths(resolved, "full_path")).files.get(
            salted.select(join_keys).distinct()
        )
        loaded = self.contents.commit(
            salted.repartition(n_partitions, *join_keys).join(
                file_contents, join_keys, "left"
            ),
            runs,
        )
        self.missing.commit(loaded.filter("file_bytes IS NULL"), runs)
        return loaded
