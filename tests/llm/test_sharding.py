"""Tests for the Feistel permutation and the shuffled shards written with it."""

import statistics

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from mailsluice.llm.sharding import write_shards
from mailsluice.llm.support.feistel import permute_index
from tests.compare import assert_same_rows, collect_rows
from tests.llm.chance import feistel_permute
from tests.llm.corpus import documents


def test_permute_index_is_bijective_for_each_size(spark):
    indices_df = spark.sql(
        "SELECT explode(sequence(1L, 70L) || array(9999L, 10000L, 10001L)) AS n"
    )
    indices_df = indices_df.selectExpr("n", "explode(sequence(0L, n - 1)) AS number")
    permuted_df = indices_df.select("n", permute_index(col("number"), col("n"), lit(5)))
    assert_same_rows(permuted_df, collect_rows(indices_df))


def test_write_shards_preserves_rows_and_shuffles_deterministically(
    spark, tmp_path, configure
):
    rows = [(n, f"text {n}") for n in range(500)] + [
        (None, "no id"),
        (7, None),
        (8, "long " * 10**5),
        *[(9, "")] * 3,
    ]
    docs_df = documents(spark, rows).withColumns({"SLOT": lit("x"), "odd.name": lit(1)})
    shards_df = write_shards(docs_df, f"{tmp_path}/first", 7)
    assert_same_rows(
        shards_df.drop("shard", "slot"), collect_rows(docs_df.drop("shard", "slot"))
    )
    shuffled_rows = collect_rows(
        shards_df.selectExpr("slot * 7 + shard AS position", "doc_id", "text")
    )
    assert sorted(position for position, *_ in shuffled_rows) == list(range(len(rows)))
    assert (
        abs(
            statistics.correlation(
                [row[0] for row in shuffled_rows],
                [row[1] or 0 for row in shuffled_rows],
            )
        )
        < 0.15
    )

    configure(
        {
            "spark.sql.shuffle.partitions": 11,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rerun_df = write_shards(docs_df.repartition(3), f"{tmp_path}/again", 7)
    assert_same_rows(rerun_df, collect_rows(shards_df))
    files = sorted((tmp_path / "again/shard=0").glob("part-*"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(73))
    reseeded_df = write_shards(docs_df, f"{tmp_path}/other", 7, seed=1)
    assert len(set(collect_rows(reseeded_df)) & set(collect_rows(shards_df))) < 10


def test_shard_and_slot_can_be_computed_from_the_row_number(spark, tmp_path):
    ids = sorted(n * 7919 % 1009 - 500 for n in range(290))
    shards_df = write_shards(
        documents(spark, [(n, "text") for n in reversed(ids)]),
        f"{tmp_path}/shards",
        7,
        seed=3,
    )
    assert_same_rows(
        shards_df.select("doc_id", "slot", "shard"),
        [
            (doc_id, *divmod(feistel_permute(index, len(ids), "q", 3), 7))
            for index, doc_id in enumerate(ids)
        ],
    )


def test_handles_empty_input_and_fewer_rows_than_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/none", 3).count() == 0
    assert collect_rows(
        write_shards(documents(spark, [(1, "")]), f"{tmp_path}/one", 3).select(
            "shard", "slot"
        )
    ) == [(0, 0)]
