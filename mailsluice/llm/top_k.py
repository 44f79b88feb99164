"""Exact top-k inner product search using tiled matrix multiplication.

The vectors are repartitioned into even shards and materialised once. The queries are split into
size-bounded blocks, and each block is broadcast to a scan of the shards. Each task multiplies the block
with its vectors tile by tile, keeping only a running top k per query. The per-task lists are then
combined in a tree merge with bounded fan-in. Blocks are processed sequentially, so memory and disk usage
stay bounded and the vectors are shuffled only once, regardless of the number of queries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    forall,
    size,
    sort_array,
    spark_partition_id,
    transform,
    when,
)

from mailsluice.llm.support.arrays import lengths_to_bounds, ranges
from mailsluice.llm.support.frames import Workspace, hash_bucket

MATRIX_BYTES = 16 * 2**20

_QUERIES_PER_TILE = 256
# Leave headroom in each block, since hashing distributes the queries only roughly evenly.
_BLOCK_FILL_RATIO = 0.9
# Up to this many times k candidates per query and tile are sorted directly, without a top-k preselection.
_CANDIDATES_PER_RANK = 3
_SENTINEL_SCORE = -(2**63)
_TOP_K_LISTS_SCHEMA = (
    "query_id long, node int, best array<struct<cost: long, vec_id: long>>"
)


def quantise_vector(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or not finite."""
    components = vector.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(components, lambda x: floor(x * float(scale))))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    matrix_bytes: int = MATRIX_BYTES,
    vectors_per_tile: int = 4096,
    fan_in: int = 16,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, an integer array such as ``quantise_vector`` returns.
    Scores are exact, but clamped to the range of a long. Ties are broken by the smaller id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate rows in ``vectors`` are ranked separately; queries are deduplicated by id, keeping
    the greatest vector.
    Extra columns are ignored regardless of their names, and empty input returns no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and the fan-in at least 2.")
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    n_vectors, n_dims = _get_matrix_shape(vectors)
    n_shards = max(
        math.ceil(n_vectors * 8 * (n_dims + 1) / matrix_bytes),
        spark.sparkContext.defaultParallelism,
    )
    with Workspace(spark) as workspace:
        queries = workspace.save(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        shards_df = workspace.save(_shard_vectors(vectors, n_shards))

        def iter_block_results() -> Iterator[DataFrame]:
            for block_df in _blocks(queries, matrix_bytes, k):
                broadcast_block = spark.sparkContext.broadcast(
                    _Vectors.of(block_df.toArrow())
                )
                yield _merged(
                    _best_of_tasks(
                        broadcast_block, shards_df, k, skip_own_id, vectors_per_tile
                    ),
                    n_shards,
                    k,
                    fan_in,
                )
                broadcast_block.destroy()

        return Workspace(spark).save_all(iter_block_results())


class _Vectors(NamedTuple):
    """Ids in ascending order and a matrix with the corresponding vector in each row."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Vectors":
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return cls(table["vec_id"].to_numpy(), matrix)

    def tiles(self, n_rows: int) -> Iterator[tuple[slice, "_Vectors"]]:
        for start in range(0, len(self.ids), n_rows):
            rows = slice(start, start + n_rows)
            yield rows, _Vectors(self.ids[rows], self.matrix[rows])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.toDF("vec_id", "vector").filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _shard_vectors(vectors: DataFrame, n_shards: int) -> DataFrame:
    """Distribute the vectors round-robin, one shard per partition, so duplicate ids cause no skew."""
    return vectors.repartition(n_shards).withColumn("shard", spark_partition_id())


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and the maximum vector length."""
    n_rows, n_dims = df.agg(count("*"), F.max(size("vector"))).first()
    return n_rows, n_dims or 0


def _blocks(queries: DataFrame, matrix_bytes: int, k: int) -> Iterator[DataFrame]:
    """Split the queries into blocks that fit in ``matrix_bytes`` with their top-k lists, or hold a single query."""
    (largest_block_size, n_dims), n_blocks = _get_matrix_shape(queries), 1
    capacity = max(matrix_bytes // (8 * (n_dims + 1 + 2 * k)), 1)
    while largest_block_size > capacity:
        n_blocks = math.ceil(
            n_blocks * largest_block_size / (_BLOCK_FILL_RATIO * capacity)
        )
        largest_block_size = (
            queries.groupBy(hash_bucket(n_blocks, "vec_id"))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    return (
        queries.filter(hash_bucket(n_blocks, "vec_id") == bucket)
        for bucket in range(n_blocks)
    )


def _best_of_tasks(
    broadcast_block: Broadcast,
    shards_df: DataFrame,
    k: int,
    skip_own_id: bool,
    vectors_per_tile: int,
) -> DataFrame:
    """Return one top-k list per query and task. ``node`` is the id of one of the shards the task reads."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, node = broadcast_block.value, None
        scores = np.full((len(queries.ids), k), _SENTINEL_SCORE)
        ids = np.zeros_like(scores)
        for batch in batches:
            node = batch["shard"][0]
            for _, vector_tile in _Vectors.of(pa.table(batch)).tiles(vectors_per_tile):
                for rows, query_tile in queries.tiles(_QUERIES_PER_TILE):
                    tile_scores = _score_tile(query_tile, vector_tile, skip_own_id)
                    scores[rows], ids[rows] = _update_top_k(
                        scores[rows], ids[rows], tile_scores, vector_tile.ids
                    )
        if node is not None:
            is_valid = scores != _SENTINEL_SCORE
            hits = pa.StructArray.from_arrays(
                [-scores[is_valid], ids[is_valid]], ["cost", "vec_id"]
            )
            top_k_lists = pa.ListArray.from_arrays(
                lengths_to_bounds(is_valid.sum(axis=1)).astype(np.int32), hits
            )
            yield pa.record_batch(
                {
                    "query_id": queries.ids,
                    "node": pa.repeat(node, len(top_k_lists)),
                    "best": top_k_lists,
                }
            )

    return shards_df.mapInArrow(search, _TOP_K_LISTS_SCHEMA)


def _merged(top_k_df: DataFrame, n_nodes: int, k: int, fan_in: int) -> DataFrame:
    """Tree-merge the top-k lists. ``cost`` is the negated score, so an ascending sort puts the best hit first."""
    top_hits = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    top_k_df = top_k_df.groupBy(
        "query_id", expr(f"node DIV {fan_in}").alias("node")
    ).agg(top_hits)
    if n_nodes > fan_in:
        return _merged(top_k_df, math.ceil(n_nodes / fan_in), k, fan_in)
    ranked_df = top_k_df.selectExpr("query_id", "posexplode(best) AS (place, hit)")
    return ranked_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.cost AS score"
    )


def _score_tile(queries: _Vectors, vectors: _Vectors, skip_own_id: bool) -> np.ndarray:
    scores = _products(queries.matrix, vectors.matrix)
    if skip_own_id:
        start, end = (
            np.searchsorted(vectors.ids, queries.ids, side)
            for side in ("left", "right")
        )
        scores[
            np.repeat(np.arange(len(scores)), end - start), ranges(start, end - start)
        ] = _SENTINEL_SCORE
    return scores


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products in float64 when that is lossless, otherwise with arbitrary-precision integers."""
    n_dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :n_dims], right[:, :n_dims]
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        np.abs(left_float).max(initial=0) * np.abs(right_float).max(initial=0) * n_dims
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _SENTINEL_SCORE + 1, 2**63 - 1
    ).astype(np.int64)


def _compute_top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, without sorting. Ties favour the lower column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_higher = scores > kth_score
    is_tied = scores == kth_score
    return is_higher | (
        is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_higher.sum(axis=1, keepdims=True)
        )
    )


def _update_top_k(
    scores: np.ndarray, ids: np.ndarray, tile_scores: np.ndarray, tile_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a tile of scores into the sorted top-k lists. ``tile_ids`` must be in ascending order.

    Only scores at or above the current k-th score are candidates. Few qualify after the first tiles,
    so most entries cost a single comparison.
    """
    k = scores.shape[1]
    is_candidate = tile_scores >= scores[:, -1:]
    needs_pruning = is_candidate.sum(axis=1, dtype=np.int32) > _CANDIDATES_PER_RANK * k
    if needs_pruning.any():
        is_candidate[needs_pruning] = _compute_top_k_mask(tile_scores[needs_pruning], k)
    rows, columns = np.divmod(np.flatnonzero(is_candidate), tile_scores.shape[1])
    positions = k + np.arange(len(rows)) - np.searchsorted(rows, rows)
    pad_width = (0, 0), (0, positions.max(initial=k) + 1 - k)
    scores = np.pad(scores, pad_width, constant_values=_SENTINEL_SCORE)
    ids = np.pad(ids, pad_width)
    scores[rows, positions], ids[rows, positions] = (
        tile_scores[rows, columns],
        tile_ids[columns],
    )
    order = np.lexsort((ids, ~scores))[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(
        ids, order, axis=1
    )
