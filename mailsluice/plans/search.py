"""Queries that validate export and run settings and search for matching messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsluice.functions.times import local_day, local_iso
from mailsluice.operators import settings
from mailsluice.operators.labels import with_marks
from mailsluice.operators.search import (
    count_in_windows,
    find_candidates,
    list_matched_attachments,
)
from mailsluice.operators.search_string import (
    check_search_strings,
    with_ledger_labels,
    with_search_strings,
)
from mailsluice.sinks.table import Table
from mailsluice.sources.tables import Tables
from mailsluice.support.frames import number_rows
from mailsluice.support.scratch import Scratch, new_work_folder

INVOICE_CONDITION = """
    contains(lower(subject), 'invoice')
    OR (contains(sender, 'billing@') AND NOT startswith(subject, 'Re:'))
"""


def _null_if_invalid(*columns: str) -> list[str]:
    return [f"if(problem IS NULL, {name}, NULL) AS {name}" for name in columns]


def export_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export's first validation error or, if it is valid, its time zone, root path and label."""
    validated_df = settings.check_exports(Tables(spark, folder).read("export_configs"))
    return validated_df.selectExpr(
        "export_id",
        "problem",
        *_null_if_invalid("zone_name", "root_path", "label_name"),
    )


def run_option_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's first validation error or, if it is valid, its effective options."""
    tables = Tables(spark, folder)
    validated_df = settings.check_runs(
        tables.read("export_runs"), tables.read("export_configs")
    )
    return validated_df.selectExpr(
        "run_key", "problem", *_null_if_invalid("lookback", "overwrite_on", "warned")
    )


def run_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid run's time window and the count of its mailbox's messages in that window."""
    tables = Tables(spark, folder)
    return count_in_windows(tables.messages(keep="none"), tables.runs())


def message_local_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's partition date and local time for every export of its mailbox."""
    tables = Tables(spark, folder)
    arrival = col("arrival_ms")
    zone = col("zone_name")
    return (
        tables.messages(keep="none")
        .join(tables.exports(), "mailbox_id")
        .withColumns(
            {"dt": local_day(arrival, zone), "local_iso": local_iso(arrival, zone)}
        )
        .select("export_id", "message_id", "arrival_ms", "dt", "local_iso")
    )


def export_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that pass each export's sender, subject, attachment and file name filters."""
    return Tables(spark, folder).hits().select("export_id", "message_id", "arrival_ms")


def export_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attachments in each export's search hits whose file names match its pattern."""
    matched_df = list_matched_attachments(Tables(spark, folder).matches())
    return matched_df.select("export_id", "message_id", "file_no", "att_no", "filename")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search hits with no attachment matching the pattern, along with their attachment file names."""
    return (
        Tables(spark, folder)
        .hits()
        .filter("n_matched = 0")
        .selectExpr(
            "export_id",
            "message_id",
            "attachment_pattern",
            "bigint(size(attachments)) AS n_attachments",
            "attachments.filename AS filenames",
        )
    )


def processed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that already have each export's processed label, in the mailbox or the ledger."""
    tables = Tables(spark, folder)
    export_messages_df = tables.messages(keep="none").join(
        tables.exports(), "mailbox_id"
    )
    processed_df = with_marks(export_messages_df, tables.marks()).filter("marked")
    return processed_df.select(
        "export_id", "message_id", "label_id", "by_label", "by_ledger"
    )


def run_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending run's candidate messages, numbered oldest first."""
    tables = Tables(spark, folder)
    runs_df = tables.due_runs()
    detail_columns = ["arrival_ms", "sender", "subject", "n_matched"]
    results_df = find_candidates(tables.messages(runs_df), runs_df, tables.marks())
    candidates_df = results_df.select("run_key", "message_id", *detail_columns)
    numbered_df = number_rows(
        candidates_df, "run_key", ["arrival_ms", "message_id"], Scratch(spark)
    )
    return numbered_df.select("run_key", "message_id", "seq", *detail_columns)


def raw_condition_search(
    spark: SparkSession, folder: str, condition: str = INVOICE_CONDITION
) -> DataFrame:
    """Return the pending runs' candidates, using a Spark SQL condition instead of their exports' filters."""
    tables = Tables(spark, folder)
    runs_df = settings.without_filters(tables.due_runs())
    candidates_df = find_candidates(
        tables.messages(runs_df).filter(condition), runs_df, tables.marks()
    )
    return candidates_df.select("run_key", "message_id", "n_matched", "overridden")


def _write_invalid_search_strings(validated_df: DataFrame, work: str | None) -> None:
    report_path = f"{work or new_work_folder(validated_df.sparkSession, 'searches')}/invalid_searches"
    report_table = Table(
        validated_df.sparkSession,
        report_path,
        "export_id bigint, search_string string, reason string",
    )
    report_table.replace(validated_df.filter("status = 'invalid'"))


def search_string_check(
    spark: SparkSession, folder: str, work: str | None = None
) -> DataFrame:
    """Validate each export's search string and write the invalid ones to a report with the reason."""
    validated_df = check_search_strings(Tables(spark, folder).read("export_searches"))
    _write_invalid_search_strings(validated_df, work)
    return validated_df.select("export_id", "status", "n_terms")


def mail_search_string(
    spark: SparkSession, folder: str, work: str | None = None
) -> DataFrame:
    """Return the pending runs' candidates, using each export's search string instead of its filters.

    Exports with an invalid search string are skipped and written to a report with the reason.
    """
    tables = Tables(spark, folder)
    due_runs_df = tables.due_runs()
    searches_df = tables.read("export_searches")
    marks = tables.marks()
    _write_invalid_search_strings(
        check_search_strings(searches_df.join(due_runs_df, "export_id", "left_semi")),
        work,
    )
    runs_df = with_search_strings(due_runs_df, searches_df, marks.labels)
    candidates_df = find_candidates(
        with_ledger_labels(tables.messages(runs_df), runs_df, marks), runs_df, marks
    )
    return candidates_df.select("run_key", "message_id", "arrival_ms", "n_matched")
