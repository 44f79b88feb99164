"""Resolve lists of manifest paths into ordered lists of attachment paths.

Each entry has a ``run_key`` (its list), ``entry_id`` (its position), ``manifest_path`` and
``pick_mode``. Resolution is all-or-nothing per list, since a partial result would cause silent
data loss. No step collects a list into a single task, so lists can be of any length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64

from mailsluice.functions import paths
from mailsluice.operators.manifests import describe_manifests
from mailsluice.sinks.stores import Store
from mailsluice.support.frames import number_rows
from mailsluice.support.scratch import Scratch

PICK_MODES = ("all", "latest")

# Columns of a checked entry that are needed to validate and expand its list.
CHECKED_COLUMNS = "run_key pick_mode entry_id manifest_path status instant_us message_id full_paths".split()

# Salt frequently repeated paths across this many join keys to avoid skew; each salted key is read once.
_SALT_BUCKETS = 1024


def check_entries(entries: DataFrame, store: Store) -> DataFrame:
    """Add each entry's ``status``, path components and manifest fields."""
    join_keys = [*store.scope, "manifest_path", "salt"]
    salted = entries.withColumn("salt", pmod(xxhash64("entry_id"), lit(_SALT_BUCKETS)))
    manifests = describe_manifests(
        store.manifests.get(salted.select(join_keys).distinct())
    ).selectExpr(
        *join_keys,
        "instant_us",
        "message_id",
        "full_paths",
        """CASE
            WHEN manifest_bytes IS NULL THEN 'missing'
            WHEN problem IS NOT NULL THEN 'invalid'
            WHEN instant_us IS NULL THEN 'bad_date'
            WHEN exists(full_paths, path -> path IS NULL) THEN 'bad_key'
            ELSE 'ok'
        END AS status""",
    )
    path = col("manifest_path")
    is_s3 = paths.is_s3(path)
    bucket = paths.s3_bucket(path)
    key = paths.s3_key(path)
    is_valid_s3_path = is_s3 & (bucket != "") & (key != "")
    return salted.join(manifests, join_keys, "left").withColumns(
        {
            "store_kind": when(is_s3, "s3").otherwise("local"),
            "bucket_name": when(is_valid_s3_path, bucket),
            "object_key": when(is_valid_s3_path, key),
            "status": when(is_valid_s3_path | ~is_s3, col("status")).otherwise(
                "bad_path"
            ),
        }
    )


def assess_lists(checked_entries: DataFrame) -> DataFrame:
    """Return each list's ``status``, counts, latest entry (``winner``) and failing entry (``offender``), if any.

    Both modes require every entry to be readable and have a timestamp, but ``latest`` requires valid
    keys only in the latest entry. That entry is selected even if it has no files.
    """
    entry_struct = "struct(entry_id, manifest_path, status)"
    latest_entry_struct = (
        "struct(entry_id, manifest_path, status, message_id, full_paths)"
    )
    failing_entry = """CASE
        WHEN pick_mode = 'all' THEN first_flawed
        WHEN first_unreadable IS NOT NULL THEN first_unreadable
        WHEN winner.status != 'ok'
            THEN struct(winner.entry_id, winner.manifest_path, winner.status)
    END AS offender"""
    status = when(~col("pick_mode").isin(*PICK_MODES), "bad_pick").otherwise(
        expr("if(offender IS NULL, 'ok', 'failed')")
    )
    n_files = "if(pick_mode = 'all', n_listed, array_size(winner.full_paths))"
    return (
        checked_entries.groupBy("run_key", "pick_mode")
        .agg(
            expr("count(*) AS n_manifests"),
            expr("sum(array_size(full_paths)) AS n_listed"),
            expr(f"min({entry_struct}) FILTER (WHERE status != 'ok') AS first_flawed"),
            expr(
                f"min({entry_struct}) FILTER (WHERE status NOT IN ('ok', 'bad_key')) AS first_unreadable"
            ),
            expr(
                f"max_by({latest_entry_struct}, struct(instant_us, message_id, ~entry_id)) AS winner"
            ),
        )
        .selectExpr("* EXCEPT (first_flawed, first_unreadable)", failing_entry)
        .withColumn("status", status)
        .selectExpr(
            "* EXCEPT (n_listed)", f"if(status = 'ok', {n_files}, NULL) AS n_files"
        )
    )


def summarise_lists(runs: DataFrame, handoffs: DataFrame, store: Store) -> DataFrame:
    """Return each run's ``pick_mode``, list ``status``, and counts of input manifests and output files."""
    pick_modes = runs.selectExpr("run_key", "coalesce(pick_mode, 'all') AS pick_mode")
    lists = assess_lists(check_entries(handoffs, store).join(pick_modes, "run_key"))
    status_if_empty = when(col("pick_mode").isin(*PICK_MODES), "ok").otherwise(
        "bad_pick"
    )
    return (
        pick_modes.join(lists.drop("pick_mode"), "run_key", "left")
        .withColumn("status", coalesce("status", status_if_empty))
        .selectExpr(
            "run_key",
            "pick_mode",
            "status",
            "coalesce(n_manifests, 0) AS n_manifests",
            "if(status = 'ok', coalesce(n_files, 0), NULL) AS n_files",
        )
    )


def failed_lists(lists: DataFrame) -> DataFrame:
    """Return the lists that failed validation, each with a ``reason`` and the failing entry, if any."""
    return lists.filter("status != 'ok'").selectExpr(
        "run_key",
        "if(status = 'failed', offender.status, status) AS reason",
        "if(status = 'failed', offender.entry_id, NULL) AS entry_id",
        "if(status = 'failed', offender.manifest_path, NULL) AS manifest_path",
    )


def _list_files(entries: DataFrame) -> DataFrame:
    required_columns = ["run_key", "entry_id", "manifest_path", "message_id"]
    optional_columns = ["instant_us"] if "instant_us" in entries.columns else []
    return entries.selectExpr(
        *required_columns,
        *optional_columns,
        "posexplode(full_paths) AS (file_no, full_path)",
    ).withColumn("file_no", expr("file_no + 1"))


def newest_files(lists: DataFrame) -> DataFrame:
    """Return the files of the latest entry in each valid ``latest`` list."""
    latest_entries = lists.filter("status = 'ok' AND pick_mode = 'latest'").select(
        "run_key", "winner.*"
    )
    return _list_files(latest_entries).selectExpr("*", "bigint(file_no) AS seq")


def all_files(
    checked_entries: DataFrame, lists: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the files of each valid ``all`` list, numbered by ``seq`` with the oldest message first."""
    valid_lists = lists.filter("status = 'ok' AND pick_mode = 'all'")
    files = _list_files(
        checked_entries.join(valid_lists.select("run_key"), "run_key", "left_semi")
    )
    order_by = ["instant_us", "entry_id", "file_no"]
    return number_rows(files, "run_key", order_by, scratch).drop("instant_us")
