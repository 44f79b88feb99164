"""DataFrame helpers that limit data skew and disk usage."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from mailsluice.support.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORKSPACE_SPARK_CONF = {
    # Shuffle files are never reused once a step is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several off-heap copies, so keep batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def split_into_words(text: str | Column) -> Column:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, converting null texts to empty strings and replacing malformed UTF-8."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_utf8("text").alias("text"),
    )


def sanitize_utf8(text: str | Column) -> Column:
    """Return the text as non-null, valid UTF-8, which is safe to pass to Arrow kernels."""
    return make_valid_utf8(coalesce(text, lit("")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic bucket id in ``[0, n_buckets)``."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


class Workspace(Scratch):
    """Scratch tables for corpus-sized intermediate results, written with settings that reduce disk and memory usage."""

    def save(self, rows: DataFrame, **options: object) -> DataFrame:
        return self.save_all([rows], **options)

    def save_all(self, steps: Iterable[DataFrame], **options: object) -> DataFrame:
        """Materialise one or more DataFrames with the same schema sequentially and return their union."""
        conf, paths = self._spark.conf, []
        original_conf = {name: conf.get(name) for name in _WORKSPACE_SPARK_CONF}
        try:
            for name, value in _WORKSPACE_SPARK_CONF.items():
                conf.set(name, value)
            for rows in steps:
                paths.append(self.write(rows, **{"compression": "zstd", **options}))
        finally:
            for name, value in original_conf.items():
                conf.set(name, value)
        return self._spark.read.schema(rows.schema).parquet(*paths)


def kept(result: DataFrame) -> DataFrame:
    """Materialise a result in its own directory so that its upstream scratch tables can be deleted."""
    return Workspace(result.sparkSession).save(result)


def with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    **aggregates: tuple[Callable[[str | Column], Column], str | Column],
) -> DataFrame:
    """Add per-key aggregates to each row, using salting to avoid shuffling a hot key to a single task.

    Each aggregate is ``(F.sum, column)``, ``(F.min, column)`` or ``(F.max, column)``. Rows are salted
    by ``salt_by`` and pre-aggregated per salt; only the subtotals are combined. Keys must not be null.
    """
    salted = rows.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(rows.sparkSession), salt_by)
    )
    subtotals = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggregates.items())
    )
    key_window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [*keys, "salt"]).drop("salt")


def settle_shared_ids(
    rows: DataFrame, resolver: Callable[[DataFrame], DataFrame], key: str = "doc_id"
) -> DataFrame:
    """Apply ``resolver`` to rows with a duplicate id, including null, and leave the other rows unchanged.

    Only ids are shuffled to find the duplicates, and usually there are none. Any column added by
    ``resolver`` is null for the other rows.
    """
    duplicate_ids = (
        rows.groupBy(F.col(key).alias("shared_id")).count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = kept(duplicate_ids)
    join_condition = F.col(key).eqNullSafe(F.col("shared_id"))
    resolved = resolver(rows.join(duplicate_ids, join_condition, "left_semi"))
    return rows.join(duplicate_ids, join_condition, "left_anti").unionByName(
        resolved, allowMissingColumns=True
    )


def disambiguate_duplicate_ids(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add a ``row_no`` to rows with duplicate ids for salting hot ids. It is materialised to keep it stable."""
    return settle_shared_ids(
        rows,
        lambda df: kept(df.withColumn("row_no", monotonically_increasing_id())),
        key,
    )


def select_one_row_per_id(docs: DataFrame, order_by: str | Column) -> DataFrame:
    """Return each non-null ``doc_id`` with its first ``row`` by ``order_by``, packed as a struct."""
    return _select_preferred_rows(_pack_rows(docs, order_by)).select("doc_id", "row")


def without_repeated_ids(docs: DataFrame, order_by: str | Column) -> DataFrame:
    """Deduplicate like ``select_one_row_per_id``, keeping the original columns. Only duplicate rows are shuffled."""
    return settle_shared_ids(_pack_rows(docs, order_by), _select_preferred_rows).select(
        "row.*"
    )


def _pack_rows(docs: DataFrame, order_by: str | Column) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct(order_by).alias("preference"), struct("*").alias("row")
    )


def _select_preferred_rows(packed: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("preference"))
    return packed.withColumn("place", row_number).filter("place = 1").drop("place")
