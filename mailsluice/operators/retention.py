"""Retention rules: find the expired day partitions and the objects in them that are safe to delete.

A manifest is the only thing that prevents a run from redelivering its message, so a partition is
retained while a pending run still needs it. Files referenced by a retained manifest are also
retained, whichever partition they are in.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, unix_date, when

from mailsluice.functions.paths import layout_columns
from mailsluice.functions.times import day_start_s
from mailsluice.operators.manifests import list_manifest_files
from mailsluice.operators.search import in_window

STORED_DAY_KEY = ["root_path", "dt"]


def placed_objects(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``kind``, ``path``, ``n_bytes``, ``root_path`` and ``dt`` for each object in the partition layout."""
    manifest_objects, file_objects = (
        df.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_path AS path",
            f"bigint(octet_length({kind}_bytes)) AS n_bytes",
        )
        for kind, df in (("manifest", manifests), ("file", files))
    )
    return (
        manifest_objects.union(file_objects)
        .withColumns(layout_columns(col("path")))
        .filter("dt IS NOT NULL")
        .drop("folder_id")
    )


def judge_days(
    days: DataFrame, exports: DataFrame, pending_runs: DataFrame, cutoff_date: date
) -> DataFrame:
    """Add the retention ``outcome`` for each root and day.

    The outcome is ``unowned`` if no export uses the root, ``recent`` on or after the cutoff date,
    ``needed`` if a pending run will look up its manifests, and ``expired`` otherwise. Folder exports
    and replays never look up manifests.
    """
    lookup_runs = pending_runs.filter("sink = 's3' AND NOT overwrite_on")
    needed_days = (
        days.select(STORED_DAY_KEY)
        .join(
            lookup_runs.select("root_path", "zone_name", "after_s", "before_s"),
            "root_path",
        )
        .withColumn("day_ms", day_start_s(col("dt"), col("zone_name")) * 1000)
        .filter(in_window("day_ms"))
        .selectExpr(*STORED_DAY_KEY, "true AS is_needed")
    )
    owned_roots = exports.selectExpr("root_path", "true AS is_owned")
    outcome = (
        when(isnull("is_owned"), "unowned")
        .when(unix_date("dt") >= (cutoff_date - date(1970, 1, 1)).days, "recent")
        .when(col("is_needed"), "needed")
        .otherwise("expired")
    )
    flagged_days = days.join(owned_roots.distinct(), "root_path", "left").join(
        needed_days.distinct(), STORED_DAY_KEY, "left"
    )
    return flagged_days.select(*days.columns, outcome.alias("outcome"))


def find_deletable_objects(
    objects: DataFrame, expired_days: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Return the objects in expired partitions, excluding files referenced by a retained manifest."""
    expired_keys = expired_days.select(STORED_DAY_KEY)
    retained_manifests = manifests.withColumns(
        layout_columns(col("manifest_path"))
    ).join(expired_keys, STORED_DAY_KEY, "left_anti")
    referenced_files = (
        list_manifest_files(retained_manifests.select(manifests.columns))
        .selectExpr("'file' AS kind", "full_path AS path")
        .withColumns(layout_columns(col("path")))
        .join(expired_keys, STORED_DAY_KEY, "left_semi")
        .select("kind", "path")
    )
    return objects.join(expired_keys, STORED_DAY_KEY, "left_semi").join(
        referenced_files.distinct(), ["kind", "path"], "left_anti"
    )
