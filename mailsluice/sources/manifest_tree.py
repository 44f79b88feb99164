"""Read manifests directly from a directory tree or bucket, as a consumer without table access would."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from mailsluice.functions.paths import MANIFEST_NAME, from_local_subpath
from mailsluice.operators.manifests import describe_manifests
from mailsluice.sinks.files import FileSystems, find_files, read_files
from mailsluice.sources.listing import S3Client, list_objects
from mailsluice.support import hadoop
from mailsluice.support.scratch import Scratch

_MANIFESTS_PER_TASK = 5000


class StoreContents(NamedTuple):
    """Bucket contents in the format the audits expect: files have a ``file_size`` instead of their bytes."""

    manifests: DataFrame
    files: DataFrame


def read_bucket(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], S3Client],
    first_day: date | None = None,
    last_day: date | None = None,
    s3: fs.FileSystem | None = None,
) -> StoreContents:
    """Return the manifests and files under a bucket prefix, using one paginated listing; see ``list_objects``.

    Each manifest is read once, regardless of how many audits use the result, and no other file is opened.
    Manifests deleted between the listing and the read are skipped.
    """
    objects = list_objects(spark, root, client_factory, first_day, last_day)
    is_manifest = _is_manifest("path")
    manifest_listing = objects.filter(is_manifest).selectExpr(
        "path AS manifest_path", "written_at"
    )
    n_tasks = max(
        manifest_listing.count() // _MANIFESTS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    path = col("manifest_path")
    manifests = read_files(
        manifest_listing.repartition(n_tasks, path),
        path,
        "manifest_bytes",
        FileSystems(s3),
    )
    return StoreContents(
        Scratch(spark).save(manifests.filter("manifest_bytes IS NOT NULL")),
        objects.filter(~is_manifest).selectExpr(
            "path AS file_path", "n_bytes AS file_size", "written_at"
        ),
    )


def read_manifest_tree(
    spark: SparkSession,
    root: str,
    stands_in: bool = False,
    s3: fs.FileSystem | None = None,
) -> DataFrame:
    """Return ``manifest_path`` and ``manifest_bytes`` for every manifest under a folder or bucket prefix.

    Set ``stands_in`` when ``root`` is the folder of a ``file_store``, to map physical paths back to logical
    ones. The directory walk lists each remote folder all at once, so prefer ``read_bucket`` for large buckets.
    """
    root = hadoop.qualify_path(spark, root) if stands_in else root
    root = root.rstrip("/")
    fs_resolver = FileSystems(s3)
    subpath = col("subpath")
    full_path = concat(lit(root), subpath)
    manifests = (
        find_files(spark, root, fs_resolver)
        .filter(_is_manifest("subpath"))
        .repartition(spark.sparkContext.defaultParallelism, subpath)
    )
    return read_files(manifests, full_path, "manifest_bytes", fs_resolver).select(
        (from_local_subpath(subpath) if stands_in else full_path).alias(
            "manifest_path"
        ),
        "manifest_bytes",
    )


def inspect_manifest_tree(
    spark: SparkSession, root: str, stands_in: bool = False
) -> DataFrame:
    """Return one row per manifest under ``root``, with its size, validity, run ID and file count."""
    return describe_manifests(read_manifest_tree(spark, root, stands_in)).selectExpr(
        "manifest_path",
        "bigint(octet_length(manifest_bytes)) AS n_bytes",
        "manifest IS NOT NULL AS is_valid",
        "run_id",
        "n_files",
    )


def _is_manifest(path_col: str) -> Column:
    return col(path_col).endswith(f"/{MANIFEST_NAME}")
