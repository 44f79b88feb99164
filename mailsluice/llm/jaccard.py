"""An exact Jaccard self-join on word shingles, using multi-token prefix filtering.

Shingles are counted across all documents, and each set is sorted by ascending token frequency. Two
similar sets must overlap within a prefix of that order. A rare token is selective enough to be
indexed alone. Frequent tokens are indexed in pairs and very frequent ones in triples, for which the
prefix is extended (Wang et al., "Local Similarity Search for Unstructured Text", 2016). Sets that
share such a *signature* are candidate pairs, and are verified on all their tokens.

Identical sets are deduplicated to one representative before the join. Tokens are 64-bit shingle hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
)

from mailsluice.llm.support.arrays import (
    RollingHash,
    Words,
    isin_sorted,
    lengths_to_bounds,
    distinct,
    pack_ragged,
    ranges,
    find_run_bounds,
    unpack_ragged,
)
from mailsluice.llm.support.components import find_connected_components
from mailsluice.llm.support.frames import (
    Workspace,
    hash_bucket,
    ids_and_texts,
    kept,
    settle_shared_ids,
    get_shuffle_partitions,
    with_totals,
)
from mailsluice.llm.support.parts import Parts, packets, replies, short_keys

# Document frequencies above which tokens are indexed in pairs and in triples, respectively.
CLASS_LIMITS = (64, 4096)

_POSTINGS_PER_SLICE = 256
_SETS_PER_BATCH = 256
# A group is *large* within a posting list if it has more than this many sets in that list.
_LARGE_GROUP_THRESHOLD = 32
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_PROFILES_SCHEMA = "doc_id long, size long, typicality float, digest binary, tokens binary, levels binary"
_POSTINGS_SCHEMA = (
    "doc_id long, size long, typicality float, signature long, reach long"
)
_EDGE_TYPE = pa.struct(
    {"left": pa.int64(), "right": pa.int64(), "similarity": pa.float64()}
)


def similar_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    part_bytes: int | None = None,
) -> DataFrame:
    """Group documents that are connected, directly or transitively, by a similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words for a shingle
    is treated as one shingle. Returns one row per document with ``doc_id``, ``n_shingles``, ``copy_of``
    (the smallest id with the same set) and ``component_id`` (the smallest id in its group).

    The groups are exact, but the pairs within a group of near-duplicates are never enumerated. Each
    set is first verified against one pivot set from its posting lists. After that, only candidates
    not yet known to be connected are checked. A task holds ``part_bytes`` of text at a time, which
    defaults to the value of ``fitting_part_bytes`` for the corpus.

    A null or blank text has no shingles and forms its own group. Rows with a null id are dropped, and
    for duplicate ids the smallest text is used. A text of any length is read in full by a single task.
    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(
            docs, threshold, shingle_words, class_limits, part_bytes, workspace
        )
        initial_roots = find_connected_components(
            join.verified(join.likeliest_pairs()).select("left", "right"), workspace
        )
        cross_edges = join.verified(join.pairs_across(initial_roots))
        cross_edges = _map_ids_to_roots(
            _map_ids_to_roots(cross_edges, "left", initial_roots),
            "right",
            initial_roots,
        )
        merged_roots = find_connected_components(
            cross_edges.select("left", "right"), workspace
        )
        groups = join.members().withColumn("component_id", col("copy_of"))
        return kept(
            _map_ids_to_roots(
                _map_ids_to_roots(groups, "component_id", initial_roots),
                "component_id",
                merged_roots,
            )
        )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    part_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the mapping from documents to their sets.

    The pairs have ``left`` < ``right`` and ``similarity``. The mapping has ``doc_id``, ``n_shingles``
    and ``copy_of``, the id that represents the document's set in the pairs. Edge cases are handled as
    in ``similar_groups``. Prefer that function when the pairs themselves are not needed, since
    ``n`` near-duplicates produce ``n * (n - 1) / 2`` pairs.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(
            docs, threshold, shingle_words, class_limits, part_bytes, workspace
        )
        return kept(join.verified(join.all_pairs())), kept(join.members())


def _smallest_texts(texts: DataFrame) -> DataFrame:
    """Return the smallest text for each id. Partial aggregation reduces a hot id before the shuffle."""
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))


def _map_ids_to_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id with its component root, if it has one. Adaptive query execution handles skewed ids."""
    joined = rows.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(rows.columns)


class _SimilarityJoin:
    """The distinct shingle sets of a corpus and their signature posting lists, stored as temporary tables."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        class_limits: tuple[int, ...],
        part_bytes: int | None,
        workspace: Workspace,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )
        self._workspace = workspace
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        parts = Parts(
            settle_shared_ids(
                ids_and_texts(docs).filter("doc_id IS NOT NULL"), _smallest_texts
            ),
            part_bytes,
        )
        self._n_parts = parts.n_parts
        self._profiles = workspace.save(
            _profiles(parts, shingle_words, self._threshold)
        )
        set_attributes = (
            any_value(name).alias(name)
            for name in ("size", "typicality", "tokens", "levels")
        )
        self._sets = workspace.save(
            self._profiles.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *set_attributes)
            .drop("digest")
        )
        postings = workspace.save(_postings(self._sets, self._threshold, class_limits))
        posting_lists = with_totals(
            postings,
            ["signature"],
            "doc_id",
            n_sets=(F.sum, lit(1)),
            least_size=(F.min, "size"),
            pivot=(F.max, struct("typicality", "doc_id", "size", "reach")),
        )
        can_match = (col("n_sets") > 1) & self._is_enough(
            col("reach"), expr("size + least_size")
        )
        self._lists = workspace.save(posting_lists.filter(can_match).drop("least_size"))

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= (size_sum - overlap) * self._threshold.numerator
        )

    def members(self) -> DataFrame:
        """Return every document with the representative id of its set."""
        sizes = self._profiles.selectExpr("doc_id", "size AS n_shingles", "digest")
        matchable = with_totals(
            sizes.filter("digest IS NOT NULL"),
            ["digest"],
            "doc_id",
            copy_of=(F.min, "doc_id"),
        )
        singletons = sizes.filter("digest IS NULL").withColumn("copy_of", col("doc_id"))
        return singletons.unionByName(matchable).drop("digest")

    def likeliest_pairs(self) -> DataFrame:
        """Pair each set with the pivot that shares the most signatures with it."""
        can_match = self._is_enough(
            least("reach", "pivot.reach"), expr("size + pivot.size")
        )
        pairs = self._lists.filter(can_match).selectExpr(
            "doc_id AS left", "pivot.doc_id AS right"
        )
        pair_counts = pairs.filter("left != right").groupBy("left", "right").count()
        return pair_counts.groupBy("left").agg(
            F.max(struct("count", "right"))["right"].alias("right")
        )

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets have different component roots.

        At least one set of such a pair is outside the posting list's main group, the group of its set
        with the highest ``typicality``. Only sets outside the main group probe the list, so pairs within
        it are never generated. When two large groups share a list, a set is only paired if it could
        meet the threshold against the union of the other group's tokens.
        """
        posting_lists = with_totals(
            _map_ids_to_roots(
                self._lists.drop("pivot").withColumn("group", col("doc_id")),
                "group",
                roots,
            ),
            ["signature"],
            "doc_id",
            first_group=(F.min, "group"),
            last_group=(F.max, "group"),
            main=(F.max, struct("typicality", "group")),
        )
        mixed_lists = self._workspace.save(
            posting_lists.filter("first_group < last_group").selectExpr(
                "signature",
                "n_sets",
                "doc_id",
                "size",
                "reach",
                "group",
                "group != main.group AS outside",
            )
        )
        group_keys = ["signature", "group"]
        dedup_condition = "NOT indexed.outside OR indexed.group < probing.group"
        group_sizes = (
            mixed_lists.filter(col("n_sets") > 2 * _LARGE_GROUP_THRESHOLD)
            .groupBy(group_keys)
            .count()
        )
        large_groups = self._workspace.save(
            group_sizes.filter(col("count") > _LARGE_GROUP_THRESHOLD).select(group_keys)
        )
        group_pairs = large_groups.join(
            large_groups.withColumnRenamed("group", "rival"), "signature"
        ).filter("group != rival")
        if group_pairs.isEmpty():
            return self._pairs(
                mixed_lists, mixed_lists.filter("outside"), dedup_condition
            )
        large_postings = mixed_lists.join(large_groups, group_keys, "left_semi")
        small_postings = mixed_lists.join(large_groups, group_keys, "left_anti")
        paired_postings = mixed_lists.join(
            group_pairs.select(group_keys), group_keys, "left_semi"
        )
        candidates = paired_postings.join(
            self._within_reach(
                paired_postings, group_pairs.select("group", "rival").distinct()
            ),
            "doc_id",
        )
        reciprocal_condition = (
            "indexed.group = probing.rival AND indexed.rival = probing.group"
        )
        return (
            self._pairs(
                small_postings, small_postings.filter("outside"), dedup_condition
            )
            .union(self._pairs(large_postings, small_postings, "true"))
            .union(
                self._pairs(
                    candidates.filter("group < rival"),
                    candidates.filter("group > rival"),
                    reciprocal_condition,
                )
            )
        )

    def _within_reach(self, postings: DataFrame, group_pairs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``rival`` for each set in the postings that could match a set in group ``rival``.

        Two revisions of a heavily duplicated text can fall just below the threshold, which signatures
        cannot detect. However, a set's overlap with the union of a group's tokens is an upper bound
        on its overlap with any member of that group.
        """
        members = (
            postings.select("doc_id", "group").distinct().join(self._sets, "doc_id")
        )
        token_expr = "explode(transform(sequence(1, length(tokens), 8), at -> substr(tokens, at, 8))) AS token"
        tokens = members.selectExpr("doc_id", "group", "size", token_expr)
        group_tokens = self._workspace.save(tokens.select("group", "token").distinct())
        shared_tokens = group_tokens.join(group_pairs, "group").join(
            group_tokens.withColumnRenamed("group", "rival"), ["rival", "token"]
        )
        overlaps = (
            tokens.join(shared_tokens, ["group", "token"])
            .groupBy("doc_id", "size", "group", "rival")
            .count()
        )
        upper_bounds = self._workspace.save(overlaps)
        max_bounds = (
            upper_bounds.groupBy("rival", "group", "size")
            .max("count")
            .toDF("group", "rival", "rival_size", "rival_count")
        )
        can_match = self._is_enough(
            least("count", "rival_count"), expr("size + rival_size")
        )
        candidates = upper_bounds.join(max_bounds, ["group", "rival"]).filter(can_match)
        return self._workspace.save(candidates.select("doc_id", "rival").distinct())

    def all_pairs(self) -> DataFrame:
        """Return all candidate pairs."""
        return self._pairs(self._lists, self._lists, "indexed.doc_id < probing.doc_id")

    def _pairs(
        self, indexed: DataFrame, probing: DataFrame, condition: str
    ) -> DataFrame:
        """Join postings on signature, salting long posting lists into slices that are probed separately."""
        n_slices = ceil(col("n_sets") / _POSTINGS_PER_SLICE).cast("int")
        indexed = indexed.withColumn("slice", hash_bucket(n_slices, "doc_id")).alias(
            "indexed"
        )
        probing = probing.withColumn(
            "slice", explode(sequence(lit(0), n_slices - 1))
        ).alias("probing")
        can_match = self._is_enough(
            least("indexed.reach", "probing.reach"), expr("indexed.size + probing.size")
        )
        joined = indexed.join(probing, ["signature", "slice"]).filter(
            can_match & expr(condition)
        )
        return joined.selectExpr("indexed.doc_id AS left", "probing.doc_id AS right")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that meet the threshold, with their ``similarity``.

        Left sets are hash-partitioned into parts and form the build side. A right set is sent once to
        each part that needs it, however many pairs it has there, and is streamed rather than buffered.
        """
        threshold = self._threshold

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current_part, left_sets = None, {}
            for batch in batches:
                edges = []
                for row in batch.to_pylist():
                    if row["part"] != current_part:
                        current_part, left_sets = row["part"], {}
                    tokens = np.frombuffer(row["tokens"], np.uint64)
                    if row["partners"] is None:
                        left_sets[row["doc_id"]] = row["size"], tokens
                    for left_id in row["partners"] or ():
                        left_size, left_tokens = left_sets[left_id]
                        overlap = int(
                            np.count_nonzero(isin_sorted(tokens, left_tokens))
                        )
                        similarity = Fraction(
                            overlap, left_size + row["size"] - overlap
                        )
                        if similarity >= threshold:
                            edges.append((left_id, row["doc_id"], float(similarity)))
                yield pa.RecordBatch.from_struct_array(pa.array(edges, _EDGE_TYPE))

        sets = self._sets.select("doc_id", "size", "tokens")
        n_parts = max(self._n_parts, get_shuffle_partitions(sets.sparkSession))
        grouped_pairs = pairs.groupBy(
            hash_bucket(n_parts, "left").alias("part"), col("right").alias("doc_id")
        )
        probe_side = grouped_pairs.agg(collect_set("left").alias("partners")).join(
            sets, "doc_id"
        )
        both_sides = sets.withColumn(
            "part", hash_bucket(n_parts, "doc_id")
        ).unionByName(probe_side, True)
        build_side_first = both_sides.repartition("part").sortWithinPartitions(
            "part", isnotnull("partners")
        )
        return build_side_first.mapInArrow(
            verify_pairs, "left long, right long, similarity double"
        )


def _compute_frequency_level(n_documents: np.ndarray) -> np.ndarray:
    """Quantize document frequencies on a log scale; 0 means that the token occurs in only one document."""
    return np.ceil(4 * np.log2(n_documents)).astype(np.uint8)


def _shingle_sets(
    texts: pa.Table, shingle_words: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return a part's document ids and their sorted shingle sets as a ragged array."""
    words = Words(pc.ascii_lower(texts["text"]))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = RollingHash(words.hashes()).of(
        ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    sets = [
        distinct(row) for row in np.split(shingles, lengths_to_bounds(counts)[1:-1])
    ]
    return (
        texts["doc_id"],
        np.concatenate(sets),
        lengths_to_bounds([len(row) for row in sets]),
    )


def _profiles(parts: Parts, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Compute each document's set size and, if it has enough to match, its shared tokens and their levels.

    Tokens are counted by their shortened keys. A hash collision only makes both tokens look more
    frequent, consistently across all sets, so no matching pair is lost.
    """
    n_buckets = parts.n_buckets

    def count_tokens(texts: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            short_keys(_shingle_sets(texts, shingle_words)[1], n_buckets),
            return_counts=True,
        )
        return packets(
            texts, keys, tags=keys.astype(np.uint32), counts=counts.astype(np.uint32)
        )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        tags, bounds = unpack_ragged(requests["tags"], np.uint32)
        tag_indices = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(
            tag_indices, unpack_ragged(requests["counts"], np.uint32)[0]
        )
        return replies(
            requests, "levels", _compute_frequency_level(totals)[tag_indices], bounds
        )

    def build_profiles(texts: pa.Table, replies: pa.Table) -> pa.Table:
        ids, tokens, bounds = _shingle_sets(texts, shingle_words)
        key_indices = np.unique(short_keys(tokens, n_buckets), return_inverse=True)[1]
        levels = unpack_ragged(replies.sort_by("bucket")["levels"], np.uint8)[0][
            key_indices
        ]
        sizes = np.diff(bounds)
        n_shared = np.diff(lengths_to_bounds(levels > 0)[bounds])
        can_match = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        keep_mask = (levels > 0) & np.repeat(can_match, sizes)
        kept_bounds = lengths_to_bounds(n_shared * can_match)
        sets = zip(np.split(tokens, bounds[1:-1]), can_match, strict=True)
        return pa.table(
            {
                "doc_id": ids,
                "size": sizes,
                "typicality": (
                    np.diff(lengths_to_bounds(levels)[bounds]) / np.maximum(sizes, 1)
                ).astype(np.float32),
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(row) if matchable else None
                        for row, matchable in sets
                    ],
                    pa.binary(),
                ),
                "tokens": pack_ragged(tokens[keep_mask], kept_bounds),
                "levels": pack_ragged(levels[keep_mask], kept_bounds),
            }
        )

    counts = parts.read(
        count_tokens, "part int, bucket int, tags binary, counts binary"
    )
    return parts.reread(
        parts.answer(counts, aggregate_counts, "part int, bucket int, levels binary"),
        build_profiles,
        _PROFILES_SCHEMA,
    )


def _postings(
    sets: DataFrame, threshold: Fraction, class_limits: tuple[int, ...]
) -> DataFrame:
    class_levels = _compute_frequency_level(np.array(sorted(class_limits), float))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_SETS_PER_BATCH):
                results = [
                    _signatures(row, threshold, class_levels)
                    for row in chunk.to_pylist()
                ]
                signatures, max_overlaps = map(
                    np.concatenate, zip(*results, strict=True)
                )
                row_indices = np.repeat(
                    np.arange(len(results)),
                    [len(row_signatures) for row_signatures, _ in results],
                )
                postings = chunk.select(["doc_id", "size", "typicality"]).take(
                    row_indices
                )
                postings = postings.append_column(
                    "signature", pa.array(signatures.view(np.int64))
                )
                yield postings.append_column("reach", pa.array(max_overlaps))

    return sets.mapInArrow(emit_postings, _POSTINGS_SCHEMA)


def _signatures(
    row: dict, threshold: Fraction, class_levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures, each with its ``reach``: the maximum overlap if no earlier signature is shared.

    Tokens of frequency class ``k`` are combined ``k`` at a time, within small hash cells to limit
    the number of combinations. A set that shares no signature has fewer than ``k`` tokens of any cell,
    so each additional token in that cell is a mismatch. The prefix ends once there would be too many
    mismatches to meet the threshold.

    The number of cells scales with the set size, in powers of four. A pair is matched at the scale of
    its smaller set, so each set is indexed at every scale that a smaller matching set could have.
    """
    size = row["size"]
    levels = np.frombuffer(row["levels"], np.uint8)
    order = np.argsort(levels, kind="stable")
    tokens = np.frombuffer(row["tokens"], np.uint64)[order]
    classes = np.searchsorted(class_levels, levels[order]) + 1
    min_overlap = math.ceil(threshold * size)
    slack_per_cell = max(sum(range(len(class_levels) + 1)), 1)
    signatures, max_overlaps = [], []
    for scale in range(
        (min_overlap.bit_length() - 1) // 2, (size.bit_length() - 1) // 2 + 1
    ):
        # Cap the number of cells so that any overlap meeting the threshold produces a shared signature.
        max_cells = (math.ceil(threshold * 4**scale) - 1) // slack_per_cell
        n_cells = min(math.ceil((1 - threshold) * 4**scale), max_cells)
        arities = classes if n_cells else np.ones_like(classes)
        cells = arities * max(n_cells, 1) + (
            tokens % np.uint64(max(n_cells, 1))
        ).astype(np.int64)
        cell_order = np.argsort(cells, kind="stable")
        cell_bounds = find_run_bounds(cells[cell_order])
        rank_in_cell = np.arange(len(cells)) - np.repeat(
            cell_bounds[:-1], np.diff(cell_bounds)
        )
        completes_signature = np.empty(len(cells), bool)
        completes_signature[cell_order] = rank_in_cell >= arities[cell_order] - 1
        max_overlap = (len(tokens) - lengths_to_bounds(completes_signature)[:-1])[
            cell_order
        ]
        for arity in range(1, arities[-1] + 1):
            last = np.flatnonzero(
                (arities[cell_order] == arity) & (max_overlap >= min_overlap)
            )
            first = last
            hashes = tokens[cell_order[last]] + np.uint64(scale)
            for _ in range(arity - 1):
                n_choices = rank_in_cell[first]
                last = np.repeat(last, n_choices)
                first = ranges(first - n_choices, n_choices)
                hashes = (
                    np.repeat(hashes, n_choices) * _HASH_MULTIPLIER
                    + tokens[cell_order[first]]
                )
            signatures.append(hashes)
            max_overlaps.append(max_overlap[last])
    return np.concatenate(signatures), np.concatenate(max_overlaps)
