"""Mix data sources to target weights using a multivariate hypergeometric splitting tree.

Each source is treated as a stream of whole documents in seeded order, repeated as needed to reach
its target, and split into *blocks* with a fixed number of words. Its block count is its exact quota.
A binary tree over the output shards allocates the quotas: each node splits its blocks between its
two children with a multivariate hypergeometric draw, matching a uniform shuffle of all blocks. Each
leaf gets a range of draw indices per source. The ranges are disjoint and mapped through a
permutation of the source's blocks, so every block is drawn exactly once. Finally, each shard is
shuffled independently.

The implementation uses only Spark expressions and derives all randomness from hashes, so reruns and
task retries are deterministic. Sources may be arbitrarily skewed, but there should be at most a few
thousand of them, because each tree node is a single row with an entry per source.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from mailsluice.llm.support.feistel import permute_index
from mailsluice.llm.support.frames import (
    Workspace,
    kept,
    select_one_row_per_id,
    get_shuffle_partitions,
    split_into_words,
)

# Outcomes more than this many standard deviations from the mean are negligible at double precision.
_TAIL_STDDEVS = 10
_LEVELS_PER_STAGE = 8
_MIN_SHARDS = 64
_WORDS_PER_SHARD = 2**24


class MixPlan(NamedTuple):
    """Sampling plan for a mix, excluding the document text.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and
    ``target``. ``draws`` has one row per sampled occurrence: ``doc_id``, ``size``, ``epoch``,
    ``shard`` and ``position``. Sizes are in words; epoch, shard and position are zero-based.
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[rank % len(cycle)])
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    n_shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan how often each document (``doc_id``, ``source``, ``text``) is sampled, and into which shards.

    A budget of ``volume`` times the corpus word count is divided among sources according to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_epochs`` times the source
    size, and any excess is redistributed to the other sources. A source deviates from its target by
    at most half a document. By default there are at least 64 shards of up to about 16 million words.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and blank texts have size 0 and are never sampled;
    long texts are never truncated. Rows with a null id are dropped, and duplicate ids are
    deduplicated deterministically. Extra columns are ignored regardless of name, and empty input
    produces no rows.
    """
    if (
        volume < 0
        or max_epochs < 1
        or block_words < 1
        or (n_shards is not None and n_shards < 1)
    ):
        raise ValueError(
            "The volume must not be negative; epochs, shards and block size must be positive."
        )
    seed_col = lit(seed).cast("long")
    with Workspace(docs.sparkSession) as workspace:
        doc_stats = docs.select(
            "doc_id",
            "source",
            size(split_into_words("text")).cast("long").alias("size"),
            _hash_content(),
        )
        sizes = workspace.save(
            select_one_row_per_id(doc_stats, "content").select(
                "doc_id", "row.source", "row.size"
            )
        )
        targets = _targets(sizes, weights, volume, max_epochs)
        targets = workspace.save(
            targets.withColumn("quota", ceil(col("target") / block_words))
        )
        n_blocks = targets.agg(F.sum("quota")).first()[0] or 0
        n_shards = n_shards or max(
            _MIN_SHARDS, math.ceil(n_blocks * block_words / _WORDS_PER_SHARD)
        )

        streams = kept(_streams(sizes, targets, seed_col))
        midpoint = expr("epoch * source_size + offset + size / 2")
        doc_blocks = (
            streams.filter("size > 0 AND target > 0")
            .withColumn(
                "epoch",
                explode(sequence(lit(0), expr("int(ceil(target / source_size)) - 1"))),
            )
            .filter(midpoint < col("target"))
            .withColumn("block", floor(midpoint / block_words))
        )
        sampled_docs = doc_blocks.join(
            _drawn_blocks(targets, n_blocks, n_shards, seed_col), ["source_no", "block"]
        )
        shuffle_window = Window.partitionBy("shard").orderBy(
            xxhash64("epoch", "doc_id", seed_col), "doc_id", "epoch"
        )
        position = (row_number().over(shuffle_window) - 1).alias("position")
        draws = kept(sampled_docs.select("doc_id", "size", "epoch", "shard", position))
    return MixPlan(
        streams.select("doc_id", "source", "size", "source_size", "target"),
        draws,
        n_shards,
    )


def mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return one full input row per draw, partitioned by shard and sorted by position."""
    sampled_docs = select_one_row_per_id(docs, _hash_content()).join(
        mix.draws, "doc_id"
    )
    return (
        sampled_docs.repartitionById(mix.n_shards, "shard")
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _hash_content() -> Column:
    return xxhash64("text", "source").alias("content")


def _targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by closed-form water-filling.

    Sources saturate in order of their cap-to-weight ratio. Treating any prefix of that order as
    saturated gives a lower bound on the level for the rest, so the maximum is the true level.
    """
    sources = (
        sizes.select("source", "size")
        .unionByName(
            weights.selectExpr("source", "double(weight) AS weight"),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    global_window = Window.partitionBy()
    cap_per_weight = try_divide("cap", "weight")
    prefix_window = global_window.orderBy(
        cap_per_weight.asc_nulls_last(), asc("source")
    )
    suffix_window = global_window.orderBy(
        cap_per_weight.desc_nulls_first(), desc("source")
    )
    remaining_words = F.sum("source_size").over(global_window) * float(volume) - (
        F.sum("cap").over(prefix_window) - col("cap")
    )
    remaining_weight = F.sum("weight").over(suffix_window)
    return sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    ).select(
        "source",
        "source_size",
        (row_number().over(global_window.orderBy("source")) - 1).alias("source_no"),
        least(
            "cap",
            col("weight") * coalesce(F.max("level").over(global_window), lit(0.0)),
        ).alias("target"),
    )


def _streams(sizes: DataFrame, targets: DataFrame, seed: Column) -> DataFrame:
    """Add each document's ``offset`` within its source's stream, plus the source-level columns.

    The stream is ordered by a hash and bucketed into cells by the leading bits, which spreads a large
    source's cumulative sum across many tasks. The number of cells does not affect the result.
    """
    cell_bits = (4 * get_shuffle_partitions(sizes.sparkSession)).bit_length()
    keyed = sizes.withColumn("key", xxhash64("doc_id", seed)).withColumn(
        "cell", shiftright("key", 64 - cell_bits)
    )
    cell_offsets = (
        keyed.groupBy(col("source").alias("cell_source"), col("cell").alias("cell_no"))
        .agg(F.sum("size").alias("n"))
        .withColumn(
            "before",
            F.sum("n").over(Window.partitionBy("cell_source").orderBy("cell_no"))
            - col("n"),
        )
        .join(targets, expr("cell_source <=> source"))
        .drop("source")
    )
    offset_in_cell = F.sum("size").over(
        Window.partitionBy("source", "cell").orderBy("key", "doc_id")
    ) - col("size")
    joined = keyed.withColumn("within", offset_in_cell).join(
        cell_offsets, expr("source <=> cell_source AND cell = cell_no")
    )
    return joined.selectExpr(
        *sizes.columns,
        "source_no",
        "source_size",
        "target",
        "before + within AS offset",
    )


def _drawn_blocks(
    targets: DataFrame, n_blocks: int, n_shards: int, seed: Column
) -> DataFrame:
    """Assign every block in the mix to a shard, returning ``shard``, ``source_no`` and ``block``."""
    ranges = shard_quotas(targets, n_blocks, n_shards, seed).join(
        targets.select("source_no", "quota"), "source_no"
    )
    repartitioned = ranges.repartition(
        get_shuffle_partitions(targets.sparkSession), "shard", "source_no"
    )
    draws = repartitioned.withColumn(
        "draw", explode(sequence("first", expr("first + count - 1")))
    )
    block = permute_index(col("draw"), col("quota"), col("source_no"), seed)
    return draws.select("shard", "source_no", block.alias("block"))


def shard_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: Column
) -> DataFrame:
    """Distribute ``n_blocks`` blocks evenly across shards, given a ``quota`` per zero-based ``source_no``.

    Each output row assigns ``count`` draws from ``source_no`` to ``shard``, starting at draw index
    ``first``. A tree node covers the shard range [``low``, ``high``) and stores a count and first
    draw index for every source.
    """

    def count_blocks_before(shard_col: str) -> Column:
        return col(shard_col).cast("long") * (n_blocks // n_shards) + least(
            col(shard_col), lit(n_blocks % n_shards)
        )

    left_share = _sample_multivariate_hypergeometric(
        col("counts"),
        count_blocks_before("high") - count_blocks_before("low"),
        count_blocks_before("middle") - count_blocks_before("low"),
        xxhash64("low", "high", seed),
    )
    children_expr = """inline(array(
        struct(low, middle AS high, left_share AS counts, firsts),
        struct(middle AS low, high,
               zip_with(counts, left_share, (n, gone) -> n - gone) AS counts,
               zip_with(firsts, left_share, (n, gone) -> n + gone) AS firsts)))"""
    nodes = quotas.agg(
        sort_array(collect_list(struct("source_no", "quota")))["quota"].alias("counts")
    )
    nodes = nodes.selectExpr(
        "0 AS low",
        f"{n_shards} AS high",
        "counts",
        "array_repeat(0L, size(counts)) AS firsts",
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("middle", expr("int((low + high) DIV 2)")).withColumn(
            "left_share", left_share
        )
        nodes = nodes.selectExpr(children_expr).filter("low < high")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "low"
            )
    leaves = nodes.selectExpr(
        "low AS shard", "posexplode(arrays_zip(counts, firsts)) AS (source_no, own)"
    )
    return leaves.selectExpr(
        "shard", "source_no", "own.counts AS count", "own.firsts AS first"
    ).filter("count > 0")


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``n_draws`` draws, sampling each category in turn against the remainder."""

    def make_state(remaining: Column, draws_left: Column, samples: Column) -> Column:
        return struct(
            remaining.alias("rest"), draws_left.alias("wanted"), samples.alias("shares")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining = acc["rest"] - count
        draws_left = acc["wanted"]
        samples = acc["shares"]
        sample_array = array(
            sample_hypergeometric(
                count, remaining, draws_left, xxhash64(size(samples), seed)
            )
        )
        return transform(
            sample_array,
            lambda x: make_state(remaining, draws_left - x, array_append(samples, x)),
        )[0]

    return aggregate(
        counts, make_state(total, n_draws, array().cast("array<long>")), sample_category
    )["shares"]


def sample_hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws without replacement.

    The probabilities of consecutive outcomes have a simple ratio, so a single pass of weighted
    reservoir sampling selects an outcome without factorials or normalisation.
    """
    total = greatest(n_good + n_bad, lit(1)).cast("double")
    mean = n_draws * (n_good / total)
    margin = _TAIL_STDDEVS * (sqrt(mean * (n_bad / total) * (1 - n_draws / total)) + 1)
    lower_bound = greatest(lit(0), n_draws - n_bad, floor(mean - margin))
    upper_bound = least(n_good, n_draws, ceil(mean + margin))

    def make_state(weight: Column, total_weight: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"), total_weight.alias("seen"), choice.alias("choice")
        )

    def update_reservoir(acc: Column, k: Column) -> Column:
        weight = acc["weight"]
        total_weight = acc["seen"] + acc["weight"]
        uniform = shiftrightunsigned(xxhash64(k, seed), 11) / 2.0**53
        ratio = (n_good - k) / (k + 1) * (n_draws - k) / (n_bad - n_draws + k + 1)
        return make_state(
            weight * ratio,
            total_weight,
            when(uniform * total_weight < weight, k).otherwise(acc["choice"]),
        )

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lit(1.0), lit(0.0), lower_bound),
        update_reservoir,
    )["choice"]
