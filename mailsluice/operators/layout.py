"""Storage paths for matches, shared by deliveries, probes and audits to keep them consistent."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mailsluice.functions import paths
from mailsluice.functions.names import distinct_names, safe_names
from mailsluice.functions.times import local_day
from mailsluice.operators.search import list_matched_attachments


@functools.cache
def _folder_columns() -> dict[str, Column]:
    day = local_day(col("arrival_ms"), col("zone_name"))
    folder = paths.build_message_folder(col("root_path"), day, col("message_id"))
    return {
        "dt": day,
        "folder_path": folder,
        "manifest_path": paths.build_manifest_path(folder),
    }


def with_folder(hits: DataFrame) -> DataFrame:
    """Add ``dt`` (the arrival date in the export's time zone), ``folder_path`` and ``manifest_path``."""
    return hits.withColumns(_folder_columns())


@functools.cache
def _name_columns() -> tuple[Column, Column]:
    return safe_names(col("matched.decoded_name")), distinct_names(col("safe_names"))


def list_placed_files(matches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per matched attachment. ``matches`` must have the ``with_folder`` columns.

    ``file_path`` is the full path and ``listed_path`` is the path recorded in the manifest (just the
    key in an object store). ``too_long`` flags a file or manifest key over the store's length limit.
    """
    safe_names_col, stored_names_col = _name_columns()
    with_names = matches.withColumn("safe_names", safe_names_col).withColumn(
        "stored_names", stored_names_col
    )
    longest_key_bytes = "greatest(octet_length(file_path), octet_length(manifest_path)) - octet_length(before_key)"
    return list_matched_attachments(with_names, keep_empty).selectExpr(
        "* EXCEPT (safe_names, stored_names)",
        "element_at(safe_names, file_no) AS safe_name",
        "element_at(stored_names, file_no) AS stored_name",
        "folder_path || '/' || stored_name AS file_path",
        "substr(file_path, length(before_key) + 1) AS listed_path",
        f"sink = 's3' AND {longest_key_bytes} > {paths.MAX_KEY_BYTES} AS too_long",
    )
