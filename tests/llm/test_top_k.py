"""Test tiled top-k search against brute-force pairwise scoring."""

import math
import random

from pyspark.sql.functions import col

from mailsluice.llm.support.frames import Workspace
from mailsluice.llm.top_k import quantise_vector, top_k
from tests.compare import assert_same_rows
from tests.llm.corpus import table


def make_vectors_df(spark, rows):
    return table(spark, "vec_id long, vector array<long>", rows)


def reference_top_k(queries, rows, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_matches_brute_force_across_tiles_shards_and_blocks(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(rng.choice([4] * 9 + [0, 2]))])
        for n in range(-5, 900)
    ]
    rows += rows[:9]
    vectors_df = make_vectors_df(
        spark, [*rows, (1000, None), (1002, [1, None]), (None, [9, 9, 9, 9])]
    )
    for divisor, matrix_bytes in ((2, 10**6), (20, 2500)):
        result_df = top_k(
            vectors_df.filter(f"vec_id % {divisor} = 0"),
            vectors_df,
            5,
            True,
            matrix_bytes,
            16,
            fan_in=3,
        )
        assert_same_rows(
            result_df,
            reference_top_k(
                [row for row in dict(rows).items() if row[0] % divisor == 0], rows, 5
            ),
        )


def test_query_blocks_scan_the_same_shard_table_without_shuffling_vectors(
    spark, monkeypatch
):
    write_calls, original_write = [], Workspace.write

    def spy_write(workspace, df, **options):
        write_calls.append(
            (
                df._jdf.queryExecution().executedPlan().toString(),
                frozenset(df.inputFiles()),
            )
        )
        return original_write(workspace, df, **options)

    monkeypatch.setattr(Workspace, "write", spy_write)
    rows = [(n, [n % 7 - 3, n % 5]) for n in range(60)]
    vectors_df = make_vectors_df(spark, rows)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 3, matrix_bytes=2000),
        reference_top_k(rows, rows, 3),
    )
    searches = [
        (plan.partition("MapInArrow")[2], files)
        for plan, files in write_calls
        if "MapInArrow" in plan
    ]
    assert len(searches) >= 3 and len({files for _, files in searches}) == 1
    assert all(
        "FileScan" in subplan and "Exchange" not in subplan for subplan, _ in searches
    )


def test_ties_break_by_smallest_id_regardless_of_input_order(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    rows = [(n, [1, 1]) for n in random.Random(0).sample(range(-300, 300), 600)] + [
        (7, [1, 1])
    ] * 200
    result_df = top_k(
        make_vectors_df(spark, [(-299, [2, 0]), (5, [0, 0])]),
        make_vectors_df(spark, rows),
        3,
    )
    assert_same_rows(result_df, reference_top_k([(-299, [2, 0]), (5, [0, 0])], rows, 3))


def test_large_dot_products_are_exact_and_results_are_not_padded_to_k(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    vectors_df = make_vectors_df(spark, rows)
    assert_same_rows(top_k(vectors_df, vectors_df, 20), reference_top_k(rows, rows, 20))


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_k(empty_df, single_row_df, 3).count()
        == top_k(single_row_df, empty_df, 3).count()
        == 0
    )


def test_quantise_vector_scales_values_and_returns_null_for_invalid_input(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    result_df = table(spark, "embedding array<float>", rows).select(
        quantise_vector(col("embedding"), 64)
    )
    assert [row[0] for row in result_df.collect()] == [
        [32, -1],
        [],
        None,
        None,
        None,
        None,
    ]
