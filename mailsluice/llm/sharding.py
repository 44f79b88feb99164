"""Shuffle rows into evenly sized shards using a Feistel permutation of their global row numbers.

A row's shard and slot depend only on its row number, the total row count and the seed, so they are
independent of input partitioning and deterministic across task retries. The implementation uses
only Spark expressions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from mailsluice.llm.support.feistel import permute_index
from mailsluice.llm.support.frames import Workspace


def write_shards(
    df: DataFrame, folder: str, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Shuffle all rows, write them to a new folder as ``shard=<n>/`` partitions, and read them back.

    Adds ``slot`` (consecutive from 0 within each shard) and ``shard``, replacing any existing columns
    with those names. Shard sizes differ by at most one row. A large shard is written by multiple
    tasks; sorting its files by name gives the slot order.

    Rows are numbered by ``key``, nulls first, with a content hash as the tiebreaker. All rows are
    preserved unchanged, including duplicates and rows with null, empty or very long texts. Empty
    input produces a folder with no shards.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    with Workspace(df.sparkSession) as workspace:
        position = permute_index(col("number"), col("n_rows"), lit(seed).cast("long"))
        sharded_df = (
            _assign_row_numbers(df.drop("shard", "slot"), key, workspace)
            .withColumn("position", position)
            .selectExpr(
                "row.*",
                f"position DIV {n_shards} AS slot",
                f"int(position % {n_shards}) AS shard",
            )
        )
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _assign_row_numbers(df: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Return each ``row`` with its zero-based global ``number`` and the total ``n_rows``.

    A global sort splits the rows into balanced range partitions, which are materialised so their
    boundaries cannot change on recomputation. Only one count per shuffle partition is aggregated
    and broadcast.
    """
    content_hash = xxhash64(
        *(col(f"`{name.replace('`', '``')}`").cast("string") for name in df.columns)
    )
    partitioned_df = workspace.save(
        df.select(
            col(key).alias("key"),
            content_hash.alias("content"),
            struct("*").alias("row"),
        )
        .orderBy("key", "content")
        .select(
            "row",
            spark_partition_id().alias("slice"),
            monotonically_increasing_id().alias("place"),
        )
    )
    partition_stats = partitioned_df.groupBy("slice").agg(
        count("*").alias("n"), F.max("place").alias("last_place")
    )
    partition_offsets = partition_stats.select(
        "slice",
        (F.sum("n").over(Window.orderBy("slice")) - 1 - col("last_place")).alias(
            "shift"
        ),
        F.sum("n").over(Window.partitionBy()).alias("n_rows"),
    )
    return partitioned_df.join(broadcast(partition_offsets), "slice").selectExpr(
        "row", "place + shift AS number", "n_rows"
    )
