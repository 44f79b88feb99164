"""Retention job that frees storage by expiring old date partitions of delivered files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from mailsluice.operators.retention import (
    STORED_DAY_KEY,
    judge_days,
    placed_objects,
    find_deletable_objects,
)
from mailsluice.sinks.stores import Store, TableObjects
from mailsluice.sinks.table import Table
from mailsluice.support.scratch import Scratch
from mailsluice.support.spans import collect_day_ranges

_REMOVALS_SCHEMA = "kind string, path string, n_bytes bigint, root_path string, dt date"


class Expiry:
    """Records the retention outcome of each stored root and date in ``days``, and deletable objects in ``removals``.

    ``run`` deletes those objects from a table-backed store. This library never deletes existing objects
    from a real object store. For such a store, call ``plan`` and pass the list to the store's own bulk
    delete: first the ``manifest`` rows, then the ``file`` rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.days = Table(
            spark, f"{folder}/days", "root_path string, dt date, outcome string"
        )
        self.removals = Table(spark, f"{folder}/removals", _REMOVALS_SCHEMA)

    def plan(
        self,
        manifests: DataFrame,
        files: DataFrame,
        exports: DataFrame,
        pending_runs: DataFrame,
        cutoff_date: date,
    ) -> None:
        """Overwrite ``days`` and ``removals`` based on tables of all stored objects. The store is not modified."""
        with Scratch(self._spark) as scratch:
            objects = scratch.save(placed_objects(manifests, files))
            self.days.replace(
                judge_days(
                    objects.select(STORED_DAY_KEY).distinct(),
                    exports,
                    pending_runs,
                    cutoff_date,
                )
            )
            self.removals.replace(
                find_deletable_objects(
                    objects, self.days.read().filter("outcome = 'expired'"), manifests
                )
            )

    def run(
        self,
        store: Store,
        exports: DataFrame,
        pending_runs: DataFrame,
        cutoff_date: date,
    ) -> DataFrame:
        """Expire partitions before ``cutoff_date`` in a ``table_store``. Requires exclusive access to the store.

        Manifests are deleted first, so an interrupted job leaves no dangling file references and is safe to rerun.
        Returns each partition with the deleted ``n_manifests``, ``n_files`` and ``n_bytes``, and the remaining ``n_left``.
        """
        if store.scope or not all(
            isinstance(objects, TableObjects)
            for objects in (store.manifests, store.files)
        ):
            raise ValueError(
                "Only a plain store of tables can be cleaned; for any other, use the planned removals."
            )
        self.plan(
            store.manifests.table.read(),
            store.files.table.read(),
            exports,
            pending_runs,
            cutoff_date,
        )
        for kind, objects in (("manifest", store.manifests), ("file", store.files)):
            to_delete = self.removals.read().filter(col("kind") == kind)
            objects.remove(
                to_delete.selectExpr(f"path AS {kind}_path"),
                collect_day_ranges(to_delete, "dt"),
            )
        return self._report(
            placed_objects(store.manifests.table.read(), store.files.table.read())
        )

    def _report(self, remaining_objects: DataFrame) -> DataFrame:
        count_exprs = [
            count_if(col("kind") == kind).alias(f"n_{kind}s")
            for kind in ("manifest", "file")
        ]
        removed_counts = (
            self.removals.read()
            .groupBy(STORED_DAY_KEY)
            .agg(*count_exprs, F.sum("n_bytes").alias("n_bytes"))
        )
        remaining_counts = remaining_objects.groupBy(STORED_DAY_KEY).agg(
            count("*").alias("n_left")
        )
        return (
            self.days.read()
            .join(removed_counts, STORED_DAY_KEY, "left")
            .join(remaining_counts, STORED_DAY_KEY, "left")
            .fillna(0)
        )
