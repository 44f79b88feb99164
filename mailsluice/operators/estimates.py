"""Approximate aggregations using fixed-size sketches, which can be merged regardless of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from mailsluice.functions.names import shape
from mailsluice.functions.times import utc_day
from mailsluice.operators.contents import with_contents
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.operators.search import find_hits, list_matched_attachments

# 2**14 buckets or entries give both the HLL and theta sketches a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most the reciprocal of this value.
_QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a frequent item's count is under 0.03% of all items.
_MAX_TRACKED_NAME_PATTERNS = 10_000


def daily_summaries(messages: DataFrame) -> DataFrame:
    """Return the message count and HLL sketches of senders and file names per mailbox and UTC day."""
    sender_expr = "if(nvl(position, 0) = 0 AND sender != '', lower(sender), NULL)"
    return (
        messages.selectExpr(
            "*", "posexplode_outer(attachments.filename) AS (position, filename)"
        )
        .groupBy("mailbox_id", utc_day(col("arrival_ms")).alias("day"))
        .agg(
            expr("count_if(nvl(position, 0) = 0) AS n_messages"),
            hll_sketch_agg(expr(sender_expr), _SKETCH_BITS).alias("senders"),
            hll_sketch_agg("filename", _SKETCH_BITS).alias("filenames"),
        )
    )


def estimate_distinct_per_mailbox(summaries: DataFrame) -> DataFrame:
    """Merge any set of daily summaries into approximate distinct counts per mailbox."""
    return summaries.groupBy("mailbox_id").agg(
        F.sum("n_messages").alias("n_messages"),
        hll_sketch_estimate(hll_union_agg("senders")).alias("approx_senders"),
        hll_sketch_estimate(hll_union_agg("filenames")).alias("approx_filenames"),
    )


def size_quantiles(matches: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return the count, maximum size and approximate p50/p90/p99 sizes of each export's matched files with content."""
    return (
        with_contents(list_matched_attachments(matches), bodies, "n_bytes")
        .groupBy("export_id")
        .agg(
            count("n_bytes").alias("n_files"),
            F.max("n_bytes").alias("max_bytes"),
            percentile_approx("n_bytes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .filter("n_files > 0")
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_bytes",
            "at[1] AS p90_bytes",
            "at[2] AS p99_bytes",
        )
    )


def unclaimed_shapes(
    messages: DataFrame, exports: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the file name patterns that account for at least ``min_share`` of the attachments no export matches."""
    unmatched_df = (
        find_hits(messages, exports, keep_others=True)
        .selectExpr(*MESSAGE_KEY, "matched.att_no AS taken", "inline(attachments)")
        .groupBy(*MESSAGE_KEY, "att_no", "filename")
        .agg(expr("bool_or(array_contains(taken, att_no)) AS claimed"))
        .filter("NOT claimed")
        .select(shape(col("filename")).alias("shape"))
    )
    max_patterns = int(1 / min_share) + 1
    top_k_expr = f"approx_top_k(shape, {max_patterns}, {max(max_patterns, _MAX_TRACKED_NAME_PATTERNS)}) AS top"
    return (
        unmatched_df.selectExpr(top_k_expr, "count(*) AS n_total")
        .selectExpr("inline(top) AS (name_shape, approx_count)", "n_total")
        .filter(col("approx_count") >= col("n_total") * min_share)
    )


def estimate_export_overlap(matches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of matched messages for each pair of exports in a mailbox.

    Each export is aggregated to one theta sketch first, so the self-join pairs exports, never messages.
    """
    sketches_df = matches.groupBy("mailbox_id", "export_id").agg(
        count("*").alias("n"),
        theta_sketch_agg(xxhash64("message_id"), _SKETCH_BITS).alias("sketch"),
    )
    left_df, right_df = (
        sketches_df.toDF("mailbox_id", f"export_{side}", f"n_{side}", f"sketch_{side}")
        for side in "ab"
    )
    union_sketch = theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    intersection_sketch = theta_intersection("sketch_a", "sketch_b")
    return (
        left_df.join(right_df, "mailbox_id")
        .filter("export_a < export_b")
        .select(
            "export_a",
            "export_b",
            "n_a",
            "n_b",
            theta_sketch_estimate(union_sketch).alias("approx_either"),
            theta_sketch_estimate(intersection_sketch).alias("approx_both"),
        )
    )
