"""Resolve attachment contents from separately landed bodies or from inline text."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, when, xxhash64

from mailsluice.functions.base64url import decode_base64url, decoded_length

BODY_KEY = ["mailbox_id", "message_id", "attachment_id"]

# As 8-byte hashes, the keys of this many files are small enough to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


@functools.cache
def _length_and_bytes(text: str) -> tuple[Column, Column]:
    return decoded_length(col(text)), when(
        isnotnull("n_bytes"), decode_base64url(col(text))
    )


def _decode(df: DataFrame, text: str) -> DataFrame:
    """Decode the base64url column named by ``text``. Column pruning skips decoding if only sizes are used."""
    length, content = _length_and_bytes(text)
    status_expr = f"CASE WHEN isnull({text}) THEN 'no_data' WHEN isnull(n_bytes) THEN 'undecodable' ELSE 'ok' END"
    return (
        df.withColumn("n_bytes", length)
        .withColumn("content", content)
        .selectExpr("*", f"{status_expr} AS status", "sha2(content, 256) AS sha256")
    )


def decode_bodies(raw_bodies: DataFrame) -> DataFrame:
    """Decode landed bodies, adding ``status`` and, where it is ok, ``n_bytes``, ``content`` and ``sha256``."""
    return _decode(raw_bodies, "body_data").withColumnRenamed("fetched_at", "landed_at")


def with_contents(files: DataFrame, bodies: DataFrame, *body_columns: str) -> DataFrame:
    """Add ``status`` and the requested ``body_columns`` of the decoded ``bodies`` to each attachment.

    An attachment with an id takes them from its body, or gets status ``missing_body`` if there is
    none; any other takes them from its ``inline_text``. Lengths and hashes are computed before the
    shuffle, so body bytes are only shuffled if ``content`` is requested. In that case ``files`` is
    read twice, first for a semi join that drops unreferenced bodies.
    """
    struct_expr = f"struct({', '.join(['status', *body_columns])})"
    fetched_df = bodies.select(*BODY_KEY, "status", *body_columns)
    if "content" in body_columns:
        fetched_df = fetched_df.join(files, BODY_KEY, "left_semi").dropDuplicates(
            BODY_KEY
        )
    else:
        fetched_df = fetched_df.distinct()
    passthrough_columns = [
        name for name in files.columns if name not in (*body_columns, "status")
    ]
    inline_df = _decode(
        files.selectExpr(*passthrough_columns), "inline_text"
    ).withColumn("landed_at", expr("timestamp(NULL)"))
    return (
        inline_df.selectExpr(*passthrough_columns, f"{struct_expr} AS inline")
        .join(
            fetched_df.selectExpr(*BODY_KEY, f"{struct_expr} AS body"), BODY_KEY, "left"
        )
        .selectExpr(
            "* EXCEPT (inline, body)",
            "nvl2(attachment_id, nvl(body.status, 'missing_body'), inline.status) AS status",
            *(
                f"nvl2(attachment_id, body.{name}, inline.{name}) AS {name}"
                for name in body_columns
            ),
        )
    )


def with_bytes(
    files: DataFrame, bodies: DataFrame, n_files: int, n_partitions: int
) -> DataFrame:
    """Add the ``content`` of each of ``n_files`` attachments, spread evenly over ``n_partitions`` partitions.

    A single shuffle of the bytes serves the deduplication, join and repartitioning. Unreferenced
    bodies are filtered out before the shuffle, unless there are too many file keys to broadcast.
    """
    bodies_df = bodies.selectExpr(*BODY_KEY, "content AS fetched")
    key_hash = xxhash64(*BODY_KEY)
    if n_files <= MAX_BROADCAST_KEYS:
        required_keys_df = broadcast(files.select(key_hash.alias("needed")))
        bodies_df = bodies_df.join(
            required_keys_df, key_hash == col("needed"), "left_semi"
        )
    deduplicated_df = bodies_df.repartition(n_partitions, *BODY_KEY).dropDuplicates(
        BODY_KEY
    )
    joined_df = files.repartition(n_partitions, *BODY_KEY).join(
        deduplicated_df.hint("merge"), BODY_KEY, "left"
    )
    text = col("inline_text")
    content = when(isnotnull("attachment_id"), col("fetched")).when(
        decoded_length(text) >= 0, decode_base64url(text)
    )
    return joined_df.select(*files.columns, content.alias("content"))
