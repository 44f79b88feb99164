"""Strict validation of export configs and run options, and the searches derived from them.

Each valid export or run becomes one *search* row holding everything a job needs, so any number of
them can be processed in a single pass over the mail.
"""

import functools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lit,
    nvl2,
    regexp_replace,
    unix_millis,
    when,
)

from mailsluice.functions.columns import evaluate_once
from mailsluice.functions.paths import S3_SCHEME, UNSAFE_KEY_CHAR_CLASS
from mailsluice.functions.patterns import is_well_formed, jvm_pattern
from mailsluice.functions.text import trim_whitespace, null_if_empty
from mailsluice.functions.times import (
    day_start_s,
    is_valid_timezone,
    local_day,
    parse_strict_date,
)
from mailsluice.support.frames import broadcast_if_small

log = logging.getLogger(__name__)

DEFAULT_ZONE = "Europe/Moscow"
PROCESSED_LABEL = "workflow/processed"

# Default lookback in days. A folder sink keeps no delivery history, so it defaults to today only.
DEFAULT_LOOKBACK = 7
DEFAULT_FOLDER_LOOKBACK = 0

_TEXT_FILTERS = ("from_email", "subject_contains", "filename_contains")


@functools.cache
def _export_columns() -> dict[str, Column]:
    base_path = expr("coalesce(base_path, '')")
    is_s3 = expr("sink = 's3'")
    has_valid_location = expr(
        "CASE sink WHEN 's3' THEN coalesce(bucket_name, '') != ''"
        " WHEN 'local' THEN coalesce(base_path, '') LIKE '/%' ELSE false END"
    )
    normalized_path = regexp_replace(concat(lit("/"), base_path), r"/(?=/|\z)", "")
    bucket_uri = when(is_s3, concat(lit(S3_SCHEME), "bucket_name")).otherwise("")
    return {
        "problem": when(~is_valid_timezone(col("zone_name")), "zone")
        .when(~col("is_well_formed"), "pattern")
        .when(~has_valid_location, "location")
        .when(
            is_s3 & base_path.rlike(rf"{UNSAFE_KEY_CHAR_CLASS}|[\\\p{{Cntrl}}]"),
            "prefix",
        ),
        "root_path": concat(bucket_uri, normalized_path),
        "before_key": when(is_s3, concat(bucket_uri, lit("/"))).otherwise(""),
        "label_name": concat_ws(
            "/", lit(PROCESSED_LABEL), null_if_empty(col("label_suffix"))
        ),
        "has_attachment": expr("has_attachment IS TRUE"),
        "mark_processed": expr("mark_processed IS TRUE"),
        **{name: null_if_empty(col(name)) for name in _TEXT_FILTERS},
    }


def check_exports(configs: DataFrame) -> DataFrame:
    """Add each export's derived settings and its first validation error as ``problem`` (null if valid)."""
    pattern = null_if_empty(col("attachment_pattern"))
    return (
        configs.withColumn("is_well_formed", evaluate_once(is_well_formed(pattern)))
        .withColumns(
            {
                "zone_name": coalesce("zone_name", lit(DEFAULT_ZONE)),
                "name_regex": jvm_pattern(pattern),
            }
        )
        .withColumns(_export_columns())
        .drop("is_well_formed")
    )


def _sound_exports(configs: DataFrame) -> DataFrame:
    valid_exports = check_exports(configs).filter("problem IS NULL")
    return valid_exports.drop("problem", "bucket_name", "base_path", "label_suffix")


def _join_with_and(*conditions: str) -> str:
    return " AND ".join(f"({condition})" for condition in ("true", *conditions))


def valid_exports(configs: DataFrame, *conditions: str) -> DataFrame:
    """Return the valid exports that meet all conditions, as searches with no time window."""
    return broadcast_if_small(
        _sound_exports(configs).filter(_join_with_and(*conditions))
    )


@functools.cache
def _option_columns() -> dict[str, Column]:
    days = trim_whitespace(col("lookback_days"))
    flag = trim_whitespace(col("overwrite_flag"))
    default_lookback = when(expr("sink = 'local'"), DEFAULT_FOLDER_LOOKBACK).otherwise(
        DEFAULT_LOOKBACK
    )
    return {
        "default_lookback": default_lookback,
        "lookback": when(isnull(days), default_lookback).when(
            days.rlike(r"\A\d{1,5}\z"), days.cast("int")
        ),
        "overwrite_on": when(
            isnull(flag) | flag.rlike(r"(?i)\A(false|0)\z"), False
        ).when(flag.rlike(r"(?i)\A(true|1)\z"), True),
        "first_day": parse_strict_date(col("date_from")),
        "last_day": parse_strict_date(col("date_to")),
        "has_range": expr("date_from IS NOT NULL OR date_to IS NOT NULL"),
    }


def check_runs(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Add each run's export, parsed options and first validation error as ``problem`` (null if valid).

    Options arrive as rendered template strings. An empty string or 'None' indicates a rendering
    error, so it fails validation instead of falling back to the default.
    """
    problem_expr = """CASE
        WHEN sink IS NULL THEN 'export'
        WHEN lookback IS NULL THEN 'lookback'
        WHEN overwrite_on IS NULL THEN 'overwrite'
        WHEN isnull(first_day) != isnull(date_from) THEN 'date'
        WHEN isnull(last_day) != isnull(date_to) THEN 'date'
        WHEN first_day > last_day THEN 'reversed'
    END AS problem"""
    return (
        runs.join(_sound_exports(configs), "export_id", "left")
        .withColumns(_option_columns())
        .selectExpr(
            "*", problem_expr, "has_range AND lookback != default_lookback AS warned"
        )
    )


@functools.cache
def _window_columns() -> dict[str, Column]:
    zone = col("zone_name")
    run_date = local_day(unix_millis("interval_end"), zone)

    def window_start_s(lookback: Column) -> Column:
        start_date = when(col("has_range"), col("first_day")).otherwise(
            date_sub(run_date, lookback)
        )
        return day_start_s(start_date, zone)

    return {
        "after_s": window_start_s(col("lookback")),
        "probe_after_s": window_start_s(
            nvl2("lookback_days", "lookback", lit(DEFAULT_LOOKBACK))
        ),
        "before_s": day_start_s(date_add("last_day", 1), zone),
        "skip_marked": expr("mark_processed AND sink = 'local'"),
    }


def valid_runs(runs: DataFrame, configs: DataFrame, *conditions: str) -> DataFrame:
    """Return the valid runs that meet all conditions, as searches with a time window.

    The window, ``after_s`` to ``before_s`` (null means unbounded), is derived from the run rather
    than the wall clock, so a retry gets the same window. Only folder sinks skip marked mail. Object
    stores deduplicate by manifest; otherwise a run that crashed after marking would lose its
    messages on retry.
    """
    valid_runs = check_runs(runs, configs).filter(
        _join_with_and("problem IS NULL", *conditions)
    )
    searches = valid_runs.withColumns(_window_columns()).drop(
        "problem", "default_lookback", "has_range", "first_day", "last_day"
    )
    return broadcast_if_small(
        searches.drop(
            "try_number", "lookback_days", "overwrite_flag", "date_from", "date_to"
        )
    )


def as_mail_probes(runs: DataFrame) -> DataFrame:
    """Convert runs to mail probe searches, which use the same default lookback and label rule for both sinks."""
    probes = runs.withColumnRenamed("after_s", "run_after_s")
    return probes.withColumns(
        {"after_s": col("probe_after_s"), "skip_marked": col("mark_processed")}
    )


def without_filters(searches: DataFrame, condition: str = "true") -> DataFrame:
    """Clear the four structured filters on the searches that satisfy ``condition``.

    Used when a raw condition or search string filters the mail, so that there is a single source of
    truth. ``overridden`` flags the searches that had a filter cleared; a warning is logged if any did.
    """
    uses_raw_filter = expr(condition)
    is_overridden = uses_raw_filter & (
        col("has_attachment") | isnotnull(coalesce(*_TEXT_FILTERS))
    )
    if not searches.filter(is_overridden).isEmpty():
        log.warning(
            "A raw condition was given; the exports' structured filters are ignored."
        )
    cleared_filters = {
        name: when(~uses_raw_filter, col(name)) for name in _TEXT_FILTERS
    }
    return searches.withColumns(
        {
            "overridden": is_overridden,
            "has_attachment": ~uses_raw_filter & col("has_attachment"),
            **cleared_filters,
        }
    )


def warn_of_ignored_lookback(runs: DataFrame) -> None:
    """Log a warning if a date range overrides a non-default lookback."""
    if not runs.filter("warned").isEmpty():
        log.warning("A date range was given; the look-back given beside it is ignored.")
