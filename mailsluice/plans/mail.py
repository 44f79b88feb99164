"""Queries over the ingested mail, independent of any export."""

from pyspark.sql import DataFrame, SparkSession

from mailsluice.operators import messages
from mailsluice.operators.contents import with_contents
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.sources.tables import Tables


def unusable_fetches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List corrupt fetches, and whether each leaves its message missing or falls back to an older fetch."""
    return messages.list_unusable_fetches(Tables(spark, input_dir).fetches())


def message_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the decoded sender and subject of every message."""
    return (
        Tables(spark, input_dir)
        .messages(keep="none")
        .select(*MESSAGE_KEY, "sender", "subject")
    )


def mime_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten every message's MIME tree into one row per part, in traversal order."""
    return messages.list_parts(Tables(spark, input_dir).fetches())


def mime_attachments(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every message's attachments, excluding inline images and parts nested in forwarded mail."""
    attachments = messages.list_attachments(Tables(spark, input_dir).messages())
    return attachments.select(
        *MESSAGE_KEY, "att_no", "filename", "mime_type", "attachment_id"
    )


def dropped_named_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the parts that have a file name but are never delivered, with the reason."""
    return messages.list_dropped_parts(Tables(spark, input_dir).fetches())


def attachment_contents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the origin, availability, size and hash of every attachment's content."""
    tables = Tables(spark, input_dir)
    attachments = messages.list_attachments(tables.messages())
    return with_contents(attachments, tables.bodies(), "n_bytes", "sha256").selectExpr(
        *MESSAGE_KEY,
        "att_no",
        "if(attachment_id IS NULL, 'inline', 'fetched') AS origin",
        "status",
        "n_bytes",
        "sha256",
        "declared_bytes",
    )


def safe_file_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sanitized path segment for every untrusted attachment name."""
    return messages.list_safe_names(Tables(spark, input_dir).messages())


def filename_token_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index file name tokens per mailbox, showing what each possible file name filter would match."""
    return messages.index_name_tokens(Tables(spark, input_dir).messages())
