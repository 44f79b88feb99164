"""Monitoring reports for exports: missed messages, drift, latency and data volumes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    substring_index,
    unix_micros,
    unix_millis,
)

from mailsluice.functions.columns import total
from mailsluice.functions.times import DAY_S, floor_div, local_day
from mailsluice.operators.contents import with_contents
from mailsluice.operators.decisions import with_prior_manifest
from mailsluice.operators.labels import Marks, with_marks
from mailsluice.operators.layout import with_folder
from mailsluice.operators.manifests import dated_reports
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.operators.search import in_window, list_matched_attachments
from mailsluice.sinks.stores import Store
from mailsluice.support.frames import broadcast_if_small

# Latencies are ranked within buckets of this many seconds to bound the size of each window partition.
_LATENCY_BUCKET_S = 16_384


def exports_sharing_roots(exports: DataFrame) -> DataFrame:
    """Return exports whose paths could collide because they share the prefix before the first ``dt=`` partition."""
    root_prefix = substring_index("root_path", "/dt=", 1)
    shared_prefixes = (
        exports.groupBy(root_prefix.alias("trunk")).count().filter("count > 1")
    )
    return broadcast_if_small(
        exports.join(shared_prefixes, root_prefix == col("trunk"), "left_semi")
    )


def manifest_conflicts(matches: DataFrame) -> DataFrame:
    """Return manifest paths written by multiple exports, and whether their file lists would differ."""
    return (
        with_folder(matches)
        .groupBy("manifest_path")
        .agg(
            F.min("message_id").alias("message_id"),
            count("*").alias("n_exports"),
            F.min("export_id").alias("first_export_id"),
            F.max("export_id").alias("last_export_id"),
            expr("min(matched.filename) != max(matched.filename) AS files_differ"),
        )
        .filter("n_exports > 1")
    )


def find_missed_messages(
    matches: DataFrame, daily_runs: DataFrame, store: Store
) -> DataFrame:
    """Return matches with a ``damaged`` manifest, or with none and outside all daily windows (``expired``)."""
    run_windows = daily_runs.selectExpr(
        "export_id AS run_export_id", "after_s", "before_s"
    )
    is_pending = (
        expr("export_id = run_export_id AND prior_problem IS NULL") & in_window()
    )
    return (
        with_prior_manifest(with_folder(matches), store)
        .filter("prior_run_id IS NULL")
        .join(run_windows, is_pending, "left_anti")
        .withColumn("reason", expr("if(prior_problem IS NULL, 'expired', 'damaged')"))
        .select("export_id", "message_id", "dt", "manifest_path", "reason", "n_matched")
    )


def day_ranges(missed_messages: DataFrame) -> DataFrame:
    """Group each export's missed messages into consecutive date ranges (gaps and islands).

    Messages are aggregated first, so each window partition has one row per day.
    """
    daily_counts = missed_messages.groupBy("export_id", "dt").agg(
        count("*").alias("n_messages"), expr("bool_or(reason = 'damaged') AS damaged")
    )
    row_number = F.row_number().over(Window.partitionBy("export_id").orderBy("dt"))
    return (
        daily_counts.withColumn("stretch", date_sub("dt", row_number))
        .groupBy("export_id", "stretch")
        .agg(
            F.min("dt").alias("date_from"),
            F.max("dt").alias("date_to"),
            F.sum("n_messages").alias("n_messages"),
            bool_or("damaged").alias("needs_overwrite"),
        )
        .drop("stretch")
    )


def drifted_marks(
    matches: DataFrame, handoffs: DataFrame, runs: DataFrame, marks: Marks
) -> DataFrame:
    """Return matches that their export delivered but did not mark, or marked but did not deliver."""
    delivered = (
        handoffs.join(runs.select("run_key", "export_id"), "run_key")
        .selectExpr("export_id", "manifest_path", "true AS delivered")
        .distinct()
    )
    return (
        with_marks(with_folder(matches), marks)
        .join(delivered, ["export_id", "manifest_path"], "left")
        .filter("marked != (delivered IS TRUE)")
        .withColumn("drift", expr("if(marked, 'undelivered', 'unmarked')"))
        .select("export_id", "message_id", "sink", "drift")
    )


def days_without_matches(hits: DataFrame) -> DataFrame:
    """Return days on which fewer than half of an export's hits with attachments matched.

    Each row has the most frequent filename in the unmatched hits and the last day that met the threshold.
    Hits and filenames are counted in one pass by counting each hit only on its first filename.
    """
    filenames = with_folder(hits.filter("size(attachments) > 0")).selectExpr(
        "export_id",
        "dt",
        "posexplode_outer(if(n_matched > 0, NULL, attachments.filename)) AS (position, name)",
    )
    daily_stats = (
        filenames.groupBy("export_id", "dt", "name")
        .agg(
            count("position").alias("n_files"),
            expr("count_if(nvl(position, 0) = 0) AS n_hits"),
        )
        .groupBy("export_id", "dt")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            expr("sum(if(name IS NULL, n_hits, 0)) AS n_matches"),
            expr("min_by(name, struct(-n_files, name)) AS top_filename"),
        )
        .withColumn("good_day", expr("if(2 * n_matches >= n_hits, dt, NULL)"))
    )
    running_window = Window.partitionBy("export_id").orderBy("dt")
    return (
        daily_stats.withColumn("last_good_day", F.max("good_day").over(running_window))
        .filter("good_day IS NULL")
        .drop("good_day")
    )


def compute_lookback_coverage(
    matches: DataFrame, max_lookback_days: int = 14
) -> DataFrame:
    """Count the matches ingested within each lookback of up to ``max_lookback_days``, per export."""
    zone = col("zone_name")
    delay_days = datediff(
        local_day(unix_millis("first_seen"), zone), local_day(col("arrival_ms"), zone)
    )
    return (
        matches.groupBy("export_id", delay_days.alias("delay"))
        .count()
        .withColumn("lookback", explode(sequence(lit(0), lit(max_lookback_days))))
        .groupBy("export_id", "lookback")
        .agg(
            F.sum("count").alias("n_matches"),
            expr("sum(if(delay <= lookback, count, 0)) AS n_covered"),
        )
        .selectExpr("*", "n_covered / n_matches AS covered_share")
    )


def resent_contents(matches: DataFrame, bodies: DataFrame) -> DataFrame:
    """Find non-empty attachments that an export matches in multiple messages, compared by content hash."""
    arrival_order = "struct(arrival_ms, message_id)"
    return (
        with_contents(list_matched_attachments(matches), bodies, "n_bytes", "sha256")
        .groupBy("export_id", "sha256", "n_bytes")
        .agg(
            count_distinct("message_id").alias("n_messages"),
            count("*").alias("n_copies"),
            expr(f"min({arrival_order}).message_id AS first_message_id"),
            expr(f"max({arrival_order}).message_id AS last_message_id"),
        )
        .filter("n_bytes > 0 AND n_messages > 1")
    )


def compute_write_latency(manifests: DataFrame) -> DataFrame:
    """Compute exact percentiles, per root path, of the seconds from message arrival to manifest write.

    Manifests are counted per second of latency, and the counts are grouped into buckets. Each window
    partition then has one row per bucket, and only the bucket containing a target rank is scanned.
    """
    latency_s = floor_div(unix_micros("written_at") - col("instant_us"), 1_000_000)
    buckets = (
        dated_reports(manifests)
        .groupBy("root_path", latency_s.alias("seconds"))
        .agg(count("*").alias("n"))
        .groupBy(
            "root_path", floor_div(col("seconds"), _LATENCY_BUCKET_S).alias("band")
        )
        .agg(
            expr("sort_array(collect_list(struct(seconds, n))) AS histogram"),
            F.sum("n").alias("n"),
            F.max("seconds").alias("max_s"),
            expr(f"sum(if(seconds > {DAY_S}, n, 0)) AS n_over_day"),
        )
    )
    root_window = Window.partitionBy("root_path")
    ranked = buckets.withColumns(
        {
            "n_all": F.sum("n").over(root_window),
            "n_so_far": F.sum("n").over(root_window.orderBy("band")),
        }
    )

    def percentile(percent: int):
        rank = f"(n_all * {percent} + 99) div 100"
        latency_at_rank = f"""aggregate(
            histogram,
            struct(0L AS seconds, n_so_far - n AS n),
            (seen, bar) -> if(seen.n >= {rank}, seen, struct(bar.seconds AS seconds, seen.n + bar.n AS n))
        ).seconds"""
        in_bucket = f"{rank} BETWEEN n_so_far - n + 1 AND n_so_far"
        return expr(f"max(if({in_bucket}, {latency_at_rank}, NULL)) AS p{percent}_s")

    return ranked.groupBy("root_path").agg(
        F.sum("n").alias("n_manifests"),
        percentile(50),
        percentile(95),
        F.max("max_s").alias("max_s"),
        F.sum("n_over_day").alias("n_over_day"),
    )


def volume_totals(hits: DataFrame, bodies: DataFrame) -> DataFrame:
    """Aggregate hits, matches, files and bytes per day, rolled up to export, mailbox and grand total.

    Above the export grain, each message is attributed only to its first export, which turns the
    distinct count of messages into a plain sum.
    """
    first_export = F.min("export_id").over(Window.partitionBy(MESSAGE_KEY))
    attributed_hits = with_folder(hits).withColumn("first_export", first_export)
    daily_volumes = (
        with_contents(
            list_matched_attachments(attributed_hits, keep_empty=True),
            bodies,
            "n_bytes",
        )
        .groupBy("mailbox_id", "export_id", "dt")
        .agg(
            expr(
                "count_if(nvl(file_no, 1) = 1 AND export_id = first_export) AS n_messages"
            ),
            expr("count_if(nvl(file_no, 1) = 1) AS n_hits"),
            expr("count_if(file_no = 1) AS n_matches"),
            count("file_no").alias("n_files"),
            total("n_bytes").alias("n_bytes"),
        )
    )
    metric_columns = ["n_hits", "n_matches", "n_files", "n_bytes"]
    return (
        daily_volumes.rollup("mailbox_id", "export_id", "dt")
        .agg(
            expr(
                "array('day', 'export', 'mailbox', 'total')[bit_count(grouping_id())] AS grain"
            ),
            expr(
                "if(grouping(export_id) = 1, sum(n_messages), sum(n_hits)) AS n_messages"
            ),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
        .select("grain", "mailbox_id", "export_id", "dt", "n_messages", *metric_columns)
    )
