"""Lightweight per-export models for detecting renamed reports and choosing schedules.

All models are fitted from counts, which support map-side aggregation and do not depend on row
order, so training is deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
)

from mailsluice.functions.columns import total
from mailsluice.functions.names import shape
from mailsluice.functions.patterns import literal_pattern
from mailsluice.functions.times import DAY_MS, MINUTE_MS, floor_div
from mailsluice.operators.layout import with_folder
from mailsluice.support.frames import broadcast_if_small
from mailsluice.support.scratch import Scratch

_MINUTES_PER_DAY = DAY_MS // MINUTE_MS
_EXAMPLE_KEY = ["export_id", "message_id", "att_no"]

# Pseudo-count that smooths each feature value's match rate towards the prior.
_SMOOTHING = 4

# Log odds are summed as fixed-point integers, because floating-point sums depend on row order.
_LOG_ODDS_SCALE = 1_000_000


def _minute_of_day() -> Column:
    return floor_div(pmod("arrival_ms", lit(DAY_MS)), MINUTE_MS).cast("int")


def attachment_examples(hits: DataFrame) -> DataFrame:
    """Return one example per attachment of a hit, with ``is_matched`` and filename-independent ``features``."""
    raw_features = {
        "type": lower("mime_type"),
        "size": expr("floor(2 * log2(greatest(declared_bytes, 1)))"),
        "place": expr("least(att_no, 8) || ' of ' || least(size(attachments), 8)"),
        "sender": lower("sender"),
        "subject": shape(lower("subject")),
        "hour": floor(_minute_of_day() / 60),
    }
    hashed_features = [
        xxhash64(lit(name), value) for name, value in raw_features.items()
    ]
    return hits.selectExpr("*", "inline(attachments)").select(
        *_EXAMPLE_KEY,
        "filename",
        "arrival_ms",
        expr("array_contains(matched.att_no, att_no) AS is_matched"),
        array(*hashed_features).alias("features"),
    )


def _log_odds(probability: str) -> str:
    return f"ln(({probability}) / (1 - ({probability})))"


def fit_match_model(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit Naive Bayes per export, returning its ``prior`` and each feature value's log-odds ``shift``."""
    counts = (count("*").alias("n"), count_if("is_matched").alias("n_matched"))
    totals = examples.groupBy("export_id").agg(*counts)
    priors = broadcast_if_small(
        totals.selectExpr("export_id", "(n_matched + 1) / (n + 2) AS prior")
    )
    probability = f"(n_matched + {_SMOOTHING} * prior) / (n + {_SMOOTHING})"
    weight = f"bigint({_LOG_ODDS_SCALE} * ({_log_odds(probability)} - {_log_odds('prior')})) AS shift"
    weights = (
        examples.withColumn("feature", explode("features"))
        .groupBy("export_id", "feature")
        .agg(*counts)
        .join(priors, "export_id")
        .selectExpr("export_id", "feature", weight)
    )
    return priors, weights


def score_examples(
    examples: DataFrame, priors: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each example's ``score``, its predicted match probability. Unseen feature values have no effect."""
    log_odds = f"{_log_odds('nvl(prior, 0.5)')} + shift / {_LOG_ODDS_SCALE}"
    return (
        examples.withColumn("feature", explode("features"))
        .join(weights, ["export_id", "feature"], "left")
        .groupBy(*_EXAMPLE_KEY, "filename", "is_matched")
        .agg(total("shift").alias("shift"))
        .join(priors, "export_id", "left")
        .selectExpr(
            *_EXAMPLE_KEY,
            "filename",
            "is_matched",
            f"1 / (1 + exp(-({log_odds}))) AS score",
        )
    )


def score_later_attachments(
    hits: DataFrame, split_ms: int, scratch: Scratch
) -> DataFrame:
    """Train on messages that arrived before ``split_ms`` and score the attachments of the rest."""
    examples = scratch.save(attachment_examples(hits))
    is_train = col("arrival_ms") < split_ms
    priors, weights = fit_match_model(examples.filter(is_train))
    return score_examples(examples.filter(~is_train), priors, scratch.save(weights))


def _shortest_spans(minute_counts: DataFrame, percent: int) -> DataFrame:
    """Find each export's shortest time-of-day interval that contains ``percent`` of its training matches.

    Minutes are duplicated into a second day so that intervals can cross midnight. An interval ends at
    the first minute whose cumulative count reaches a target; sorting targets together with the counts
    finds all end points in one pass. A window partition has at most four rows per minute of the day.
    """
    export_window = Window.partitionBy("export_id")
    cumulative_counts = (
        minute_counts.filter("n_train > 0")
        .withColumn("n_all", F.sum("n_train").over(export_window))
        .withColumn(
            "minute", expr(f"explode(array(minute, minute + {_MINUTES_PER_DAY}))")
        )
        .withColumn("so_far", F.sum("n_train").over(export_window.orderBy("minute")))
    )
    target_count = f"so_far - n_train + (n_all * {percent} + 99) div 100"
    levels = cumulative_counts.selectExpr(
        "export_id",
        "n_all",
        "minute",
        f"stack(2, so_far, false, {target_count}, true) AS (level, is_goal)",
    )
    level_desc_window = export_window.orderBy(desc("level"))
    return (
        levels.withColumn(
            "last", F.min(expr("if(is_goal, NULL, minute)")).over(level_desc_window)
        )
        .filter(f"is_goal AND minute < {_MINUTES_PER_DAY}")
        .groupBy("export_id", "n_all")
        .agg(expr("min(struct(last - minute + 1 AS length, minute AS first)) AS span"))
        .select("export_id", "n_all", "span.*")
    )


def arrival_spans(
    matches: DataFrame, split_ms: int, scratch: Scratch, percent: int = 80
) -> DataFrame:
    """Estimate the UTC time-of-day interval in which ``percent`` of each export's reports arrive.

    The interval is fitted on matches before ``split_ms`` and evaluated on the rest. The shortest
    interval overfits the training sample, so both ends are padded with a margin that shrinks as
    the sample grows.
    """
    is_train = col("arrival_ms") < split_ms
    minute_counts = scratch.save(
        matches.groupBy("export_id", _minute_of_day().alias("minute")).agg(
            count_if(is_train).alias("n_train"), count_if(~is_train).alias("n_test")
        )
    )
    intervals = (
        _shortest_spans(minute_counts, percent)
        .selectExpr("*", "int((15 + length / 4) * least(1, 4 / sqrt(n_all))) AS margin")
        .selectExpr(
            "export_id",
            f"pmod(first - margin, {_MINUTES_PER_DAY}) AS start_minute",
            f"least(length + 2 * margin, {_MINUTES_PER_DAY}) AS n_minutes",
        )
    )
    in_interval = f"pmod(minute - start_minute, {_MINUTES_PER_DAY}) < n_minutes"
    return (
        minute_counts.join(intervals, "export_id")
        .groupBy("export_id", "start_minute", "n_minutes")
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_test").alias("n_test"),
            expr(f"sum(if({in_interval}, n_test, 0)) AS n_test_inside"),
        )
        .select(
            "export_id",
            "n_train",
            "n_test",
            "start_minute",
            "n_minutes",
            "n_test_inside",
        )
    )


def propose_patterns(
    hits: DataFrame, scratch: Scratch, min_messages: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Propose an updated attachment pattern for each export whose report appears to have been renamed.

    A renamed report replaces the old one, so its filename pattern appears in rejected hits and rarely
    alongside a matched file, whereas boilerplate such as terms and leaflets appears in both. A
    candidate must also share the MIME type of the matched files, and its count must be at least
    ``min_share`` of those received since it first appeared. The candidate that would recover the
    most messages is appended to the pattern as a regex alternative.
    """
    is_matched = expr("array_contains(matched.att_no, att_no)")
    attachment_stats = scratch.save(
        with_folder(hits)
        .selectExpr("*", "inline(attachments)")
        .groupBy(
            "export_id",
            "attachment_pattern",
            when(is_matched, col("mime_type")).alias("matched_type"),
            when(is_matched, col("dt")).alias("matched_day"),
            when(~is_matched, literal_pattern(col("filename"))).alias("name_pattern"),
        )
        .agg(
            expr("count(DISTINCT if(n_matched = 0, message_id, NULL)) AS n_recovered"),
            expr("count_if(n_matched > 0) AS n_in_matches"),
            expr("max(struct(arrival_ms, filename, mime_type)) AS newest"),
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
        )
    )
    match_counts = attachment_stats.selectExpr(
        "export_id",
        "matched_type AS mime_type",
        "matched_day AS day",
        "n_in_matches AS n",
    )
    evidence_fields = "n_recovered, name_pattern, n_in_matches, newest.filename AS example_name, first_day, last_day"
    return (
        attachment_stats.filter(
            f"n_recovered >= greatest({min_messages}, 10 * n_in_matches)"
        )
        .withColumn("mime_type", col("newest.mime_type"))
        .join(match_counts, ["export_id", "mime_type"])
        .groupBy(
            "export_id",
            "attachment_pattern",
            expr(f"struct({evidence_fields}) AS evidence"),
        )
        .agg(expr("sum(if(day >= first_day, n, 0)) AS n_matched_since"))
        .filter(f"evidence.n_recovered >= {min_share} * n_matched_since")
        .groupBy("export_id", "attachment_pattern")
        .agg(F.max("evidence").alias("best"))
        .selectExpr(
            "* EXCEPT (best)",
            "attachment_pattern || '|' || best.name_pattern AS proposed_pattern",
            "best.*",
        )
        .drop("name_pattern")
    )
