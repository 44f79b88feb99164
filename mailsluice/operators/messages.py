"""Parse raw fetches into messages, MIME parts and attachments."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    isnull,
    struct,
    transform,
    when,
)

from mailsluice.functions import mime
from mailsluice.functions.columns import evaluate_once
from mailsluice.functions.names import safe_names, tokens
from mailsluice.support.frames import latest_per_key

MESSAGE_KEY = ["mailbox_id", "message_id"]


def with_arrival(fetches: DataFrame) -> DataFrame:
    """Add ``arrival_ms``; null where ``internal_date`` is not epoch milliseconds."""
    raw_date = col("internal_date")
    return fetches.withColumn(
        "arrival_ms", when(raw_date.rlike(r"\A\d{1,13}\z"), raw_date.cast("long"))
    )


@functools.cache
def _attachment_steps() -> tuple[dict[str, Column], ...]:
    def build_attachment_struct(part: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("att_no"),
            coalesce(part["decoded_name"], part["filename"]).alias("decoded_name"),
            *(
                part[name].alias(name)
                for name in ("filename", "mime_type", "attachment_id", "declared_bytes")
            ),
        )

    container_paths = col("enclosing")
    return (
        {"enclosing": evaluate_once(mime.enclosing_paths(col("parts")))},
        {
            "attachments": F.filter(
                "parts", lambda p: isnull(mime.get_drop_reason(p, container_paths))
            )
        },
        {
            "part_names": col("parts.filename"),
            "inline_texts": col("attachments.data"),
            "attachments": transform("attachments", build_attachment_struct),
        },
    )


def parse_fetches(fetches: DataFrame, keep: mime.KeptParts = "named") -> DataFrame:
    """Add ``arrival_ms``, ``sender``, ``subject``, ``parts`` and ``problem`` (null for a usable fetch).

    ``keep="named"`` also adds ``part_names``, ``attachments`` and the parallel array ``inline_texts``,
    which is a separate column so that searches do not shuffle file contents.
    ``keep="searched"`` adds the same columns plus the message's ``declared_total`` and ``body_texts``.
    """
    parsed = (
        with_arrival(fetches)
        .withColumn("tree", evaluate_once(mime.flatten_mime_tree(col("payload"), keep)))
        .selectExpr(
            "* EXCEPT (tree, label_ids)",
            "coalesce(label_ids, array()) AS label_ids",
            "fetched_at AS first_seen",
            "tree.*",
            "CASE WHEN isnull(arrival_ms) THEN 'date' WHEN isnull(tree) THEN 'payload' END AS problem",
        )
    )
    if keep in ("named", "searched"):
        for step in _attachment_steps():
            parsed = parsed.withColumns(step)
    if keep == "searched":
        parsed = parsed.withColumn(
            "body_texts", mime.body_texts(col("text_data"))
        ).drop("text_data")
    return parsed


def usable_fetches(fetches: DataFrame, keep: mime.KeptParts = "named") -> DataFrame:
    """Return the parsed fetches with a valid arrival time and a readable payload, without deduplicating."""
    return (
        parse_fetches(fetches, keep)
        .filter("problem IS NULL")
        .drop("problem", "internal_date")
    )


def latest_fetches(usable: DataFrame) -> DataFrame:
    """Deduplicate to the latest fetch per message, taking ``first_seen`` from the earliest.

    Safe to apply incrementally: merging partial results is equivalent to processing all fetches at once.
    """
    order_by = ["fetched_at", "fetch_id"]
    return latest_per_key(usable, MESSAGE_KEY, order_by, first_seen=F.min("first_seen"))


def current_messages(fetches: DataFrame, keep: mime.KeptParts = "named") -> DataFrame:
    """Return the latest usable version of each message. Parses first to avoid shuffling payloads."""
    return latest_fetches(usable_fetches(fetches, keep))


def list_unusable_fetches(fetches: DataFrame) -> DataFrame:
    """Return one row per message with unusable fetches: their count, the latest ``problem`` and the ``effect``.

    ``effect`` is ``invisible`` if no fetch is usable, ``stale`` if only older fetches are usable, and
    ``none`` otherwise. Invisible and stale messages should be fetched again.
    """
    fetch_struct = "struct(fetched_at, fetch_id, problem)"
    effect = "CASE WHEN last_good IS NULL THEN 'invisible' WHEN last_good < last_bad THEN 'stale' ELSE 'none' END"
    return (
        parse_fetches(fetches, keep="none")
        .groupBy(MESSAGE_KEY)
        .agg(
            expr("count(DISTINCT if(problem IS NULL, NULL, fetch_id)) AS n_unusable"),
            expr(f"max({fetch_struct}) FILTER (WHERE problem IS NOT NULL) AS last_bad"),
            expr(f"max({fetch_struct}) FILTER (WHERE problem IS NULL) AS last_good"),
        )
        .filter("n_unusable > 0")
        .selectExpr(
            *MESSAGE_KEY, "n_unusable", "last_bad.problem", f"{effect} AS effect"
        )
    )


def list_parts(fetches: DataFrame) -> DataFrame:
    """Return one row per MIME part of each message, at any depth, numbered in traversal order."""
    return (
        current_messages(fetches, keep="all")
        .selectExpr(*MESSAGE_KEY, "posexplode(parts) AS (position, part)")
        .selectExpr(
            *MESSAGE_KEY,
            "position + 1 AS part_no",
            "part.part_path",
            "regexp_count(part.part_path, '[0-9]+') AS depth",
            "part.mime_type",
            "part.filename",
            "part.n_descendants",
        )
    )


def list_dropped_parts(fetches: DataFrame) -> DataFrame:
    """Return one row per part that has a filename but is not an attachment, with the ``reason``."""
    reason = mime.get_drop_reason(col("part"), col("enclosing"))
    return (
        current_messages(fetches)
        .select(*MESSAGE_KEY, "enclosing", explode("parts").alias("part"))
        .select(*MESSAGE_KEY, "part.part_path", "part.filename", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def list_attachments(messages: DataFrame) -> DataFrame:
    """Return one row per attachment, with its ``inline_text`` if it has one."""
    return messages.selectExpr(
        *MESSAGE_KEY, "inline(arrays_zip(attachments, inline_texts))"
    ).select(*MESSAGE_KEY, "attachments.*", col("inline_texts").alias("inline_text"))


def list_safe_names(messages: DataFrame) -> DataFrame:
    """Return one row per attachment, with its filename sanitized for use as a path segment."""
    return (
        messages.withColumn("safe_name", safe_names(col("attachments.decoded_name")))
        .selectExpr(*MESSAGE_KEY, "inline(arrays_zip(attachments, safe_name))")
        .select(*MESSAGE_KEY, "attachments.att_no", "attachments.filename", "safe_name")
    )


def index_name_tokens(messages: DataFrame) -> DataFrame:
    """Return part counts, message counts and the latest arrival per mailbox and filename token.

    Each message emits its per-part tokens followed by its distinct tokens, so both counts are plain
    sums and the shuffle needs no distinct aggregation.
    """
    tokens_per_part = transform("part_names", lambda name: array_distinct(tokens(name)))
    return (
        messages.select(
            "mailbox_id",
            "arrival_ms",
            evaluate_once(flatten(tokens_per_part)).alias("tokens"),
        )
        .selectExpr("*", "size(tokens) AS n_uses")
        .selectExpr(
            "*", "posexplode(tokens || array_distinct(tokens)) AS (position, token)"
        )
        .groupBy("mailbox_id", "token")
        .agg(
            expr("count_if(position < n_uses) AS n_parts"),
            expr("count_if(position >= n_uses) AS n_messages"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
    )
