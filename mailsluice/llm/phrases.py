"""Count phrases (word n-grams) in a corpus using a depth-limited suffix tree.

The tree is too large for one task, so it is partitioned vertically (Mansour et al., "ERA", 2011).
The memory load of the suffixes under each one-word prefix is estimated, and any prefix over budget
is replaced by its extensions, which requires another scan of the corpus. Prefixes are then packed
into *groups* that fit the budget. Each group's subtrees are built independently, and a phrase's count
is the sum of the leaves below its node. Only nodes shared across groups need further aggregation.

For partition planning, words are hashed to a few thousand symbols. This bounds the fan-out of a
prefix and makes each group an integer range. The trees store the actual words, so counts are exact.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftleft, shiftright

from mailsluice.llm.support.arrays import (
    Words,
    isin_sorted,
    hash_strings,
    pack_ragged,
    find_run_bounds,
    text_slices,
    unpack_ragged,
)
from mailsluice.llm.support.frames import (
    Workspace,
    kept,
    sanitize_utf8,
    get_shuffle_partitions,
)

GROUP_BYTES = 128 * 2**20
# Maximum ratio of total load to group budget; the budget is raised for larger corpora. This keeps the
# plan, which is broadcast to every task, below 32 MB per prefix word.
MAX_BUDGETS = 2**20

_PHRASE_BREAK_PATTERN = r"[.,;:!?\x0A-\x0D]+"
# Sentinel that replaces every phrase break and pads suffixes that reach one. It cannot occur in a word.
_END_MARKER = "."
_SYMBOL_BITS = 12
_MAX_PREFIX_LENGTH = 5
# Memory overhead per suffix word when building a tree, excluding the word's own bytes.
_BYTES_PER_WORD = 24


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 1,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. Words are split on spaces and tabs, and
    A-Z is lowercased. Phrases never span a line break or any of ``.,;:!?``, and occurrences may
    overlap. The count of the empty phrase is the total word count for its language.

    A null ``lang`` is treated as ``und`` and a null ``text`` as empty. Texts are never truncated, and
    duplicate rows are counted separately. Extra columns are ignored regardless of name, and empty
    input produces no rows. ``group_bytes`` limits the tree size per task and does not affect the result.
    """
    if max_words < 1:
        raise ValueError("A phrase needs a word.")
    texts = docs.select(
        expr("coalesce(string(lang), 'und') AS lang"),
        sanitize_utf8("text").alias("text"),
    )
    with Workspace(docs.sparkSession) as workspace:
        boundaries = _plan_groups(texts, max_words, group_bytes, workspace)
    nodes = _nodes(_leaves(texts, max_words, boundaries), max_words, min_count)
    totals = nodes.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return kept(totals.filter(col("count") >= min_count))


class _Suffixes:
    """Dictionary-encoded suffixes of equal length, with one array of vocabulary ``codes`` per word position."""

    def __init__(self, vocabulary: pa.Array, codes: list[np.ndarray]):
        self.vocabulary, self.codes = vocabulary, codes
        self._symbols = (hash_strings(vocabulary) >> (64 - _SYMBOL_BITS)).view(np.int64)

    def prefixes(self, length: int) -> np.ndarray:
        """Bit-pack the symbols of each suffix's leading words into a single integer."""
        symbols = (
            self._symbols[codes]
            for codes in self.codes[: min(length, _MAX_PREFIX_LENGTH)]
        )
        return functools.reduce(
            lambda acc, symbol: acc << _SYMBOL_BITS | symbol, symbols
        )

    def n_bytes(self) -> np.ndarray:
        sizes = (
            pc.binary_length(self.vocabulary).to_numpy().astype(np.int64)
            + _BYTES_PER_WORD
        )
        return sum(sizes[codes] for codes in self.codes)

    def spelled(self, rows: np.ndarray, length: int, bounds: np.ndarray) -> pa.Array:
        """Decode the first ``length`` words of the selected suffixes into one string per range in ``bounds``."""
        words = self.vocabulary.take(
            np.column_stack([codes[rows] for codes in self.codes[:length]]).ravel()
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(bounds * length, words),
            pa.scalar(" ", words.type),
        )


def _iter_suffixes_by_language(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[pa.Scalar, _Suffixes]]:
    for batch in text_slices(batches):
        for lang in batch["lang"].unique():
            texts = pc.ascii_lower(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).cast(pa.string())
            terminated = pc.binary_join_element_wise(texts, _END_MARKER, "")
            words = Words(
                pc.replace_substring_regex(
                    terminated, _PHRASE_BREAK_PATTERN, f" {_END_MARKER} "
                )
            )
            is_word = words.codes != pc.index(words.vocabulary, _END_MARKER).as_py()
            positions = [np.flatnonzero(is_word)]
            while len(positions) < depth:
                positions.append(positions[-1] + is_word[positions[-1]])
            if is_word.any():
                yield lang, _Suffixes(
                    words.vocabulary, [words.codes[indices] for indices in positions]
                )


def _plan_groups(
    texts: DataFrame, depth: int, group_bytes: int, workspace: Workspace
) -> np.ndarray:
    """Return the first prefix of each group, sorted and padded to the full prefix length.

    Adjacent prefixes are grouped until their load reaches half the budget. Any single prefix above
    that threshold is split further, up to the maximum prefix length.
    """
    max_length = min(depth, _MAX_PREFIX_LENGTH)
    boundaries = []
    oversized_prefixes = np.zeros(1, np.int64)
    for length in range(1, max_length + 1):
        loads = workspace.save(
            _weigh_extensions(texts, depth, oversized_prefixes, length)
        )
        if length == 1:
            half_budget = math.ceil(
                max(
                    group_bytes,
                    (loads.agg(F.sum("load")).first()[0] or 0) / MAX_BUDGETS,
                )
                / 2
            )
        sibling_window = Window.partitionBy("parent").orderBy("prefix")
        groups = (
            loads.withColumn("parent", shiftright("prefix", _SYMBOL_BITS))
            .withColumn("before", F.sum("load").over(sibling_window) - col("load"))
            .groupBy("parent", expr(f"before DIV {half_budget}"))
            .agg(
                shiftleft(F.min("prefix"), _SYMBOL_BITS * (max_length - length)).alias(
                    "first"
                )
            )
        )
        boundaries.append(groups.select("first").toArrow()["first"].to_numpy())
        oversized_prefixes = np.sort(
            loads.filter(col("load") > half_budget)
            .select("prefix")
            .toArrow()["prefix"]
            .to_numpy()
        )
        if not len(oversized_prefixes):
            break
    return np.unique(np.concatenate(boundaries))


def _weigh_extensions(
    texts: DataFrame, depth: int, parents: np.ndarray, length: int
) -> DataFrame:
    """Estimate the ``load`` in bytes of each ``prefix`` of this length that extends one of the sorted ``parents``."""
    broadcast_parents = texts.sparkSession.sparkContext.broadcast(parents)

    def compute_partial_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, suffixes in _iter_suffixes_by_language(batches, depth):
            prefixes, inverse = np.unique(
                suffixes.prefixes(length), return_inverse=True
            )
            loads = np.bincount(inverse, suffixes.n_bytes()).astype(np.int64)
            extends_parent = isin_sorted(
                prefixes >> _SYMBOL_BITS, broadcast_parents.value
            )
            yield pa.record_batch(
                {"prefix": prefixes[extends_parent], "load": loads[extends_parent]}
            )

    return (
        texts.mapInArrow(compute_partial_loads, "prefix long, load long")
        .groupBy("prefix")
        .agg(F.sum("load").alias("load"))
    )


def _leaves(texts: DataFrame, depth: int, boundaries: np.ndarray) -> DataFrame:
    """Partition suffixes by group, pre-aggregating each text slice into one row per group and language."""
    broadcast_boundaries = texts.sparkSession.sparkContext.broadcast(boundaries)

    def pack_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in _iter_suffixes_by_language(batches, depth):
            prefixes = suffixes.prefixes(depth)
            order = np.argsort(prefixes)
            starts = np.flatnonzero(
                np.any(
                    [np.diff(codes[order], prepend=-1) for codes in suffixes.codes],
                    axis=0,
                )
            )
            groups = (
                np.searchsorted(
                    broadcast_boundaries.value, prefixes[order[starts]], side="right"
                ).astype(np.int32)
                - 1
            )
            bounds = find_run_bounds(groups)
            yield pa.record_batch(
                {
                    "group": groups[bounds[:-1]],
                    "lang": pa.repeat(lang, len(bounds) - 1),
                    "words": suffixes.spelled(order[starts], depth, bounds),
                    "counts": pack_ragged(
                        np.diff(starts, append=len(order)).astype(np.uint32), bounds
                    ),
                }
            )

    packed = texts.mapInArrow(
        pack_suffixes, "group int, lang string, words string, counts binary"
    )
    return packed.repartitionById(
        max(len(boundaries) // 4, get_shuffle_partitions(texts.sparkSession)), "group"
    )


def _nodes(leaves: DataFrame, depth: int, min_count: int) -> DataFrame:
    """Return each group's node counts, keeping nodes that reach ``min_count`` or may be shared with other groups."""

    def count_group_nodes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words, counts, n_leaves, n_added = [], [], 0, 0
        for batch in batches:
            words.append(batch["words"])
            counts.append(unpack_ragged(batch["counts"], np.uint32)[0])
            n_added += len(counts[-1])
            # A hot phrase arrives from every slice and cannot be split. Merge incrementally to keep it a single leaf.
            if n_added > max(n_leaves, GROUP_BYTES // (depth * _BYTES_PER_WORD)):
                suffixes, levels = _subtrees(words, counts, depth)
                rows, totals = levels[-1]
                words = [suffixes.spelled(rows, depth, np.arange(len(rows) + 1))]
                counts = [totals]
                n_leaves, n_added = len(rows), 0

        def make_node_batch(
            phrases: pa.Array, length: int, totals: np.ndarray
        ) -> pa.RecordBatch:
            constant_columns = {
                "lang": pa.repeat(key[1], len(totals)),
                "n_words": np.full(len(totals), length, np.int32),
            }
            return pa.record_batch(
                {**constant_columns, "phrase": phrases, "count": totals}
            )

        suffixes, levels = _subtrees(words, counts, depth)
        yield make_node_batch(
            pa.array([""], suffixes.vocabulary.type), 0, levels[0][1].sum(keepdims=True)
        )
        for length, (rows, totals) in enumerate(levels, 1):
            prefixes = suffixes.prefixes(length)[rows]
            is_boundary = (length < depth) & (
                (prefixes == prefixes.min()) | (prefixes == prefixes.max())
            )
            is_phrase = (
                suffixes.codes[length - 1][rows]
                != pc.index(suffixes.vocabulary, _END_MARKER).as_py()
            )
            selected = np.flatnonzero(is_phrase & (is_boundary | (totals >= min_count)))
            yield make_node_batch(
                suffixes.spelled(rows[selected], length, np.arange(len(selected) + 1)),
                length,
                totals[selected],
            )

    return leaves.groupBy("group", "lang").applyInArrow(
        count_group_nodes, "lang string, n_words int, phrase string, count long"
    )


def _subtrees(
    suffix_texts: list[pa.Array], counts: list[np.ndarray], depth: int
) -> tuple[_Suffixes, list[tuple[np.ndarray, np.ndarray]]]:
    """Build a tree from counted suffixes.

    Returns the suffixes and, for each level from the top down, a representative suffix index and the
    total count for every node.
    """
    words = Words(pa.chunked_array(suffix_texts))
    suffixes = _Suffixes(words.vocabulary, list(words.codes.reshape(-1, depth).T))
    n_codes = len(words.vocabulary)
    node_ids, level_nodes = np.int64(0), []
    for codes in suffixes.codes:
        edges, node_ids = np.unique(node_ids * n_codes + codes, return_inverse=True)
        rows = np.empty(len(edges), np.int64)
        rows[node_ids] = np.arange(len(node_ids))
        level_nodes.append((rows, edges // n_codes))
    levels = []
    totals = np.concatenate(counts)
    parents = node_ids
    for rows, next_parents in reversed(level_nodes):
        totals = np.bincount(parents, totals).astype(np.int64)
        parents = next_parents
        levels.append((rows, totals))
    return suffixes, levels[::-1]
