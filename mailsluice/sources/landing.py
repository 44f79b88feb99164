"""Batch and streaming readers for the landing folders that fetchers write files to."""

from pyspark.sql import DataFrame, SparkSession

from mailsluice.sources.schemas import SCHEMAS

# Holds the raw text of a JSON line that does not match the schema; null for all other lines.
CORRUPT_RECORD_COLUMN = "unreadable_line"

# Spark's default limit of 20 million characters is too small for a large encoded attachment.
_MAX_JSON_STRING = 2**31 - 1


def _configure_reader(reader, table: str, file_format: str):
    return (
        reader.format(file_format)
        .schema(f"{SCHEMAS[table]}, {CORRUPT_RECORD_COLUMN} string")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
        .option("maxStringLen", _MAX_JSON_STRING)
        .option("recursiveFileLookup", "true")
    )


def read_landing(
    spark: SparkSession, paths: str | list[str], table: str, file_format: str = "json"
) -> DataFrame:
    """Read an input table from landed files or folders as a batch DataFrame."""
    return _configure_reader(spark.read, table, file_format).load(paths)


def stream_landing(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "json",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read an input table from a landing folder as a streaming DataFrame."""
    reader = _configure_reader(spark.readStream, table, file_format)
    return reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
