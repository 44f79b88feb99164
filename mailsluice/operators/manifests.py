"""Validate stored manifests, parse them into a catalog and explode their file entries."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, transform, when

from mailsluice.functions.columns import descending_sort_key, evaluate_once
from mailsluice.functions.manifest_json import (
    file_entries,
    manifest_fields,
    get_manifest_error,
)
from mailsluice.functions.paths import resolve_listed_path, layout_columns
from mailsluice.functions.times import iso_instant_us
from mailsluice.support.frames import latest_per_key

CATALOG_SCHEMA = """
    manifest_path string, root_path string, dt date, folder_id string, source_name string,
    message_id string, instant_us bigint, subject string, sender string, run_id string,
    n_files bigint, n_bytes bigint
"""


@functools.cache
def _problem_column() -> Column:
    return get_manifest_error(col("manifest_bytes"))


def with_problem(df: DataFrame) -> DataFrame:
    """Add ``problem``, the validation error for ``manifest_bytes``; null if the bytes are valid or null."""
    return df.withColumn("problem", evaluate_once(_problem_column()))


def with_manifest(df: DataFrame) -> DataFrame:
    """Add ``problem`` and, for valid manifests, the parsed ``manifest`` struct and its ``entries``."""
    valid_bytes = when(isnull("problem"), col("manifest_bytes"))
    return (
        with_problem(df)
        .withColumn("manifest", evaluate_once(manifest_fields(valid_bytes)))
        .withColumn("entries", file_entries(col("manifest.files")))
    )


@functools.cache
def _catalog_columns() -> dict[str, Column]:
    return {
        **layout_columns(col("manifest_path")),
        "source_name": col("manifest.source"),
        "message_id": col("manifest.message_id"),
        "instant_us": iso_instant_us(col("manifest.internal_date")),
        "subject": col("manifest.subject"),
        "sender": col("manifest.from"),
        "run_id": col("manifest.run_id"),
        "n_files": expr("bigint(array_size(entries))"),
        "n_bytes": expr(
            "aggregate(entries, 0L, (n, entry) -> try_add(n, try_cast(entry.size AS bigint)))"
        ),
        "full_paths": transform(
            "entries.path", lambda p: resolve_listed_path(col("manifest_path"), p)
        ),
    }


def describe_manifests(manifests: DataFrame) -> DataFrame:
    """Add ``problem``, the catalog columns and the files' ``full_paths`` to every manifest."""
    return with_manifest(manifests).withColumns(_catalog_columns())


def catalog(manifests: DataFrame) -> DataFrame:
    """Return the valid manifests with their catalog columns."""
    return describe_manifests(manifests).filter("problem IS NULL")


def dated_reports(manifests: DataFrame) -> DataFrame:
    """Return the valid manifests that follow the partition layout and have a timestamp."""
    return catalog(manifests).filter("dt IS NOT NULL AND instant_us IS NOT NULL")


def list_manifest_files(manifests: DataFrame) -> DataFrame:
    """Return one row per file listed in a valid manifest, with its ``full_path``.

    Input that already has ``entries`` from ``with_manifest`` is not reparsed and needs no ``manifest_bytes``.
    """
    parsed = manifests if "entries" in manifests.columns else with_manifest(manifests)
    return (
        parsed.selectExpr(
            *manifests.columns, "posexplode_outer(entries) AS (position, entry)"
        )
        .filter("position IS NOT NULL")
        .select(
            *manifests.drop("manifest_bytes", "entries").columns,
            expr("position + 1 AS file_no"),
            expr("entry.name AS filename"),
            expr("try_cast(entry.size AS bigint) AS n_bytes"),
            resolve_listed_path(col("manifest_path"), col("entry.path")).alias(
                "full_path"
            ),
        )
    )


def newest_reports(reports: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest report per key and the sum of ``n_manifests``, which is 1 for a single report.

    Timestamp ties are broken by highest message id, then lowest path. The latest report is kept even
    if it has no files, since falling back to an older one would silently return stale data.
    """
    candidates = reports.select(
        *keys, "manifest_path", "message_id", "instant_us", "n_files", "n_manifests"
    ).withColumn("path_order", descending_sort_key(col("manifest_path")))
    order_by = ["instant_us", "message_id", "path_order"]
    return latest_per_key(
        candidates, keys, order_by, n_manifests=F.sum("n_manifests")
    ).drop("path_order")
