"""Tests for source targets, recursive shard allocation and the resulting data mix."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from mailsluice.llm.mixing import (
    cyclic_weights,
    sample_hypergeometric,
    mixed_documents,
    plan_mix,
    shard_quotas,
)
from tests.brute_force.world import group_by
from tests.compare import assert_same_rows, collect_rows
from tests.llm.chance import spark_xxhash64, feistel_permute
from tests.llm.corpus import table, words

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes, weights, volume, max_epochs):
    capped = set()
    while True:
        remaining = volume * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else remaining * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def reference_hypergeometric(good, bad, n_drawn, seed):
    cumulative_weight = 0
    for k in range(max(n_drawn - bad, 0), min(good, n_drawn) + 1):
        weight = math.comb(good, k) * math.comb(bad, n_drawn - k)
        cumulative_weight += weight
        if (
            spark_xxhash64("qq", k, seed) % 2**64 >> 11
        ) * cumulative_weight < weight * 2**53:
            sample = k
    return sample


def reference_shard_draws(draws, shard_sizes, low, high, seed):
    """Recursively split each source's draws across the shards in ``[low, high)``."""
    if high - low == 1:
        return [draws]
    middle = (low + high) // 2
    node_seed = spark_xxhash64("iiq", low, high, seed)
    remaining = sum(shard_sizes[low:high])
    left_quota = sum(shard_sizes[low:middle])
    splits = []
    for source_no, source_draws in enumerate(draws):
        remaining -= len(source_draws)
        splits.append(
            reference_hypergeometric(
                len(source_draws),
                remaining,
                left_quota,
                spark_xxhash64("iq", source_no, node_seed),
            )
        )
        left_quota -= splits[-1]
    left, right = zip(
        *(
            (source_draws[:split], source_draws[split:])
            for source_draws, split in zip(draws, splits)
        )
    )
    return reference_shard_draws(
        left, shard_sizes, low, middle, seed
    ) + reference_shard_draws(right, shard_sizes, middle, high, seed)


def plain_blocks(sizes, target, block_words, source_no, seed):
    """Return a source's blocks of ``(doc_id, size, epoch)`` in sampling order."""
    blocks = [[] for _ in range(math.ceil(target / block_words))]
    offset = 0
    for epoch, doc_id in itertools.product(
        range(2), sorted(sizes, key=lambda n: spark_xxhash64("qq", n, seed))
    ):
        midpoint = offset + sizes[doc_id] / 2
        offset = offset + sizes[doc_id]
        if midpoint < target:
            blocks[int(midpoint // block_words)].append((doc_id, sizes[doc_id], epoch))
    return [
        blocks[feistel_permute(draw, len(blocks), "iq", source_no, seed)]
        for draw in range(len(blocks))
    ]


def test_draws_match_recursive_reference(spark):
    weights = {"a": 5, "b": 2, "c": 1}
    n_shards = 5
    seed = 11
    rows = [(n, "abcc"[n % 4], "w " * (n * 7 % 23 + 1)) for n in range(200)]
    sizes = {
        source: {
            n: len(words(text)) for n, doc_source, text in rows if doc_source == source
        }
        for source in weights
    }
    targets = reference_targets(
        {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()},
        weights,
        1.5,
        2,
    )
    blocks = [
        plain_blocks(sizes[source], targets[source], 30, n, seed)
        for n, source in enumerate(weights)
    ]
    shard_sizes = [
        len(range(shard, sum(map(len, blocks)), n_shards)) for shard in range(n_shards)
    ]
    expected = []
    for shard, allocations in enumerate(
        reference_shard_draws(blocks, shard_sizes, 0, n_shards, seed)
    ):
        shard_draws = [
            draw for allocation in allocations for block in allocation for draw in block
        ]
        shard_draws.sort(key=lambda draw: spark_xxhash64("iqq", draw[2], draw[0], seed))
        expected += [
            (*draw, shard, position) for position, draw in enumerate(shard_draws)
        ]
    docs = table(spark, SCHEMA, rows)
    assert_same_rows(
        plan_mix(
            docs, cyclic_weights(docs, (5, 2, 1)), 1.5, 2, n_shards, 30, seed
        ).draws,
        expected,
    )


def test_mix_meets_targets_regardless_of_partitioning(spark, configure):
    rng = random.Random(0)
    sources = ["", "Z", "a", "blank", "hot", "é", None]
    rows = [
        (n, rng.choice(sources + ["hot"] * 4), "w " * rng.randint(1, 40))
        for n in range(900)
    ]
    rows = [
        (n, source, None if source == "blank" else text) for n, source, text in rows
    ]
    rows += [(900, "a", " \n"), (901, "", "long " * 20_000)]
    docs = table(spark, SCHEMA, [*rows, *rows[:5], (None, "a", "no id")])
    weights = cyclic_weights(docs, (5, 2, 1))
    assert_same_rows(weights, zip(sources, (5, 2, 1) * 3))
    mix = plan_mix(docs, weights, 1.5, 2, n_shards=7, block_words=50)

    sizes = {
        source: [len(words(row[2])) for row in group]
        for source, group in group_by(rows, lambda r: r[1]).items()
    }
    targets = reference_targets(
        {s: sum(doc_sizes) for s, doc_sizes in sizes.items()},
        dict(collect_rows(weights)),
        1.5,
        2,
    )
    planned_docs = mix.documents.collect()
    draws = mix.draws.orderBy("shard", "position").collect()
    assert sorted(row.doc_id for row in planned_docs) == list(range(902))
    assert {row.source: row.target for row in planned_docs} == pytest.approx(targets)
    draw_counts = Counter(draw.doc_id for draw in draws)
    assert max(draw_counts.values()) == 2 and len(
        {(draw.doc_id, draw.epoch) for draw in draws}
    ) == len(draws)
    for source, group in group_by(planned_docs, lambda row: row.source).items():
        assert (
            abs(
                sum(row.size * draw_counts[row.doc_id] for row in group)
                - targets[source]
            )
            <= max(sizes[source]) / 2
        )
    for shard in map(group_by(draws, lambda draw: draw.shard).get, range(7)):
        assert [draw.position for draw in shard] == list(range(len(shard)))
        assert len({rows[draw.doc_id][1] for draw in shard}) == 6

    mixed_df = mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns
    assert [tuple(row)[:3] for row in mixed_df.collect()] == [
        rows[draw.doc_id] for draw in draws
    ]
    configure({"spark.sql.shuffle.partitions": 9})
    assert_same_rows(
        plan_mix(
            docs.repartition(3), weights, 1.5, 2, n_shards=7, block_words=50
        ).draws,
        draws,
    )


def test_excludes_sources_with_zero_or_missing_weight(spark):
    docs = table(
        spark,
        SCHEMA,
        [
            (n, source, "a b")
            for n, source in enumerate(["wanted", "zero", "null", "unnamed"])
        ],
    )
    weights = table(
        spark,
        "source string, weight double",
        [("wanted", 1), ("zero", 0), ("null", None), ("absent", 9)],
    )
    assert_same_rows(
        plan_mix(docs, weights, max_epochs=3, n_shards=1).draws.select("doc_id"),
        [(0,)] * 3,
    )


def test_empty_input(spark):
    docs = table(spark, SCHEMA, [])
    assert mixed_documents(docs, plan_mix(docs, cyclic_weights(docs, [1]))).count() == 0


def test_shard_quotas_are_exact_and_match_uniform_shuffle_variance(spark):
    quotas, n_shards = [30_000, 0, 1, 60_007], 300
    quotas_df = table(spark, "source_no int, quota long", enumerate(quotas))
    allocations = collect_rows(shard_quotas(quotas_df, sum(quotas), n_shards, lit(1)))
    assert {
        sum(row[2] for row in group)
        for group in group_by(allocations, lambda row: row[0]).values()
    } == {300, 301}
    by_source = group_by(allocations, lambda row: row[1])
    for source, quota in enumerate(quotas):
        assert sorted(
            start + i for *_, count, start in by_source[source] for i in range(count)
        ) == list(range(quota))
    assert statistics.variance(row[2] for row in by_source[0]) == pytest.approx(
        300 * 2 / 9, rel=0.25
    )


@pytest.mark.parametrize(
    "good, bad, n_drawn", [(7, 5, 8), (3, 10**12, 10**11), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, bad, n_drawn):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (good, bad, n_drawn)), col("id")
    )
    observed_counts = dict(spark.range(20_000).groupBy(sample_col).count().collect())
    for k in range(good + 1):
        probability = (
            math.comb(n_drawn, k)
            * math.comb(good + bad - n_drawn, good - k)
            / math.comb(good + bad, good)
        )
        assert observed_counts.get(k, 0) / 20_000 == pytest.approx(
            probability, abs=0.012 if probability else 0
        )
