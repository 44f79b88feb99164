"""Estimates and models for planning and troubleshooting exports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from mailsluice.operators import estimates, models
from mailsluice.sinks.table import Table
from mailsluice.sources.tables import HAS_PATTERN, Tables
from mailsluice.support.scratch import Scratch, new_work_folder

# Default train/test split: models are trained on mail before this timestamp and evaluated on the rest.
TRAINING_END = datetime(2026, 3, 22, tzinfo=UTC)


def _epoch_ms(timestamp: datetime) -> int:
    return int(timestamp.timestamp() * 1000)


def approx_distinct_senders(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily summaries and use them to estimate the distinct senders and file names per mailbox."""
    summaries = Table(
        spark,
        f"{work_dir or new_work_folder(spark, 'summaries')}/daily_summaries",
        "mailbox_id bigint, day date, n_messages bigint, senders binary, filenames binary",
        keys=["mailbox_id", "day"],
    )
    summaries.commit(estimates.daily_summaries(Tables(spark, input_dir).messages()))
    return estimates.estimate_distinct_per_mailbox(summaries.read())


def approx_attachment_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of attachment size per export, for memory and storage planning."""
    tables = Tables(spark, input_dir)
    return estimates.size_quantiles(tables.matches(), tables.bodies())


def approx_unclaimed_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most common file name patterns that no export matches, to help add or fix attachment patterns."""
    tables = Tables(spark, input_dir)
    return estimates.unclaimed_shapes(tables.messages(), tables.exports())


def approx_export_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many messages each pair of exports on a mailbox shares, as a check before merging them."""
    return estimates.estimate_export_overlap(Tables(spark, input_dir).matches())


def renamed_report_classifier(
    spark: SparkSession,
    input_dir: str,
    training_end: datetime = TRAINING_END,
    work_dir: str | None = None,
) -> DataFrame:
    """Score attachments after the training period by how likely they are to belong to the export, regardless of name.

    Unmatched attachments are also written to a table for review, highest score first.
    """
    hits = Tables(spark, input_dir).hits(HAS_PATTERN)
    scratch = Scratch(spark)
    scored = scratch.save(
        models.score_later_attachments(hits, _epoch_ms(training_end), scratch)
    )
    key_cols = ["export_id", "message_id", "att_no"]
    suspected_renames = Table(
        spark,
        f"{work_dir or new_work_folder(spark, 'classifier')}/suspected_renames",
        "export_id bigint, message_id string, att_no int, filename string, score double",
    )
    suspected_renames.replace(
        scored.filter("NOT is_matched").orderBy(desc("score"), *key_cols)
    )
    return scored.select(*key_cols, "is_matched", "score")


def arrival_time_model(
    spark: SparkSession, input_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit the time-of-day interval in which each export's reports usually arrive, and evaluate it on later mail."""
    matches = Tables(spark, input_dir).matches()
    return models.arrival_spans(matches, _epoch_ms(training_end), Scratch(spark))


def attachment_pattern_proposal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose an updated pattern for each export whose report was renamed, with supporting evidence."""
    return models.propose_patterns(
        Tables(spark, input_dir).hits(HAS_PATTERN), Scratch(spark)
    )
