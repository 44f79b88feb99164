"""Detect benchmark items in a corpus with greedy string tiling, even when their passages are reordered.

A document and an item that share a *seed* (a short word n-gram) form a candidate pair. Their longest
common run of unmarked words is repeatedly found with Karp-Rabin hashing and marked on both sides as
a *tile*. Coverage is the fraction of the item's words that are in tiles. Only document words within
the item's seeds are searched, so a page that lists a whole benchmark costs no more than the same
items on separate pages.

The corpus is read once and never shuffled. A size-bounded Bloom filter of all seeds reduces each
document to an *excerpt*: the hashes of the words that may belong to a seed. The items are then
broadcast and matched against the excerpts, one size-bounded block at a time.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    expr,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from mailsluice.llm.support.arrays import (
    RollingHash,
    Words,
    isin_sorted,
    distinct,
    pack_ragged,
    ranges,
    find_run_bounds,
    text_slices,
    unpack_ragged,
    strip_punctuation,
)
from mailsluice.llm.support.frames import (
    Workspace,
    hash_bucket,
    ids_and_texts,
    sanitize_utf8,
)

log = logging.getLogger(__name__)

# Matches one character and its combining marks in scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
)

# The index of a block is about six times as large as its text.
BLOCK_BYTES = 8 * 2**20
# With 200 MB of items, a Bloom filter of this size has a false positive rate of about 0.5% per window.
FILTER_BYTES = 64 * 2**20

# At each of these shifts, six bits of the seed hash select one bit in its Bloom filter cell.
_BIT_SHIFTS = (0, 6, 12, 18)
# Sentinel for words omitted from an excerpt, so that no tile spans the gap.
_GAP_HASH = 0

_TILE_TYPE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_MATCH_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    min_coverage: float = 0.5,
    min_tile: int = 4,
    block_bytes: int = BLOCK_BYTES,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return pairs of documents and items (``item_id``, ``text``) where tiles cover at least ``min_coverage`` of the item.

    Words are case-insensitive runs of letters and digits; in scripts without spaces, such as Chinese,
    Japanese and Thai, each character is a word. Each match has ``doc_id``, ``item_id``, ``coverage`` and
    ``tiles`` (zero-based word positions, in the order they were marked). Ties between equally long runs
    are broken by earliest position in the item, then in the document.

    Null texts and texts with fewer than ``min_tile`` words never match, because such short runs are common
    in uncontaminated text. A warning reports how many items are skipped, and ``unchecked_items`` lists
    them. Items are deduplicated by text, keeping the smallest ID. Each document row is matched in full
    and independently, regardless of its ID. ``block_bytes`` and ``filter_bytes`` limit broadcast sizes and
    do not affect the result.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if not 0 < min_coverage <= 1 or min_tile < 1:
        raise ValueError(
            "The coverage must be above 0 and at most 1, and a tile needs a word."
        )
    spark = docs.sparkSession
    items = items.groupBy(sanitize_utf8("text").alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    with Workspace(spark) as workspace:
        items = workspace.save(items)
        bloom_filter = spark.sparkContext.broadcast(
            _build_seed_bloom_filter(items, min_tile, filter_bytes)
        )
        excerpts = workspace.save(
            _excerpts(ids_and_texts(docs), bloom_filter, min_tile)
        )
        bloom_filter.destroy()

        def iter_block_matches() -> Iterator[DataFrame]:
            for block in _blocks(items, block_bytes):
                index = spark.sparkContext.broadcast(
                    _build_seed_index(block.toArrow(), min_tile)
                )
                yield _match_excerpts(excerpts, index, min_coverage, min_tile)
                index.destroy()

        return Workspace(spark).save_all(iter_block_matches())


def flag_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and best match (``item_id``, ``coverage``, ``tiles``).

    ``options`` are passed to ``benchmark_matches``. Ties are broken by smallest item ID. A clean document
    has a coverage of 0 and a null item. Rows with the same ID, including null, get the same result.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    match_summaries = (
        benchmark_matches(docs, items, **options)
        .groupBy(col("doc_id").alias("matched_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"), best_match.alias("best")
        )
    )
    docs_with_matches = docs.select("doc_id").join(
        match_summaries, expr("doc_id <=> matched_id"), "left"
    )
    return docs_with_matches.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0D) AS coverage",
        "best.tiles",
    )


def unchecked_items(items: DataFrame, min_tile: int = 4) -> DataFrame:
    """Return ``item_id`` and ``text`` of items with fewer than ``min_tile`` words, which can never match a document."""

    def filter_short_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(_words(batch["text"]).counts < min_tile)
            for batch in text_slices(batches)
        )

    sanitized = items.select("item_id", sanitize_utf8("text").alias("text"))
    return sanitized.mapInArrow(filter_short_items, sanitized.schema)


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words(
        pc.replace_substring_regex(
            strip_punctuation(texts), _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
    )


def _marks(seeds: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask of each seed."""
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (seeds >> shift & 63) for shift in _BIT_SHIFTS]
    )
    return ((seeds >> 32) * np.uint64(n_cells) >> 32).astype(np.int32), masks.view(
        np.int64
    )


def _build_seed_bloom_filter(
    items: DataFrame, min_tile: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of all seeds, sized to the items' total text and capped at ``max_bytes``."""
    n_cells = max(
        min(items.agg(F.sum(octet_length("text"))).first()[0] or 0, max_bytes) // 8, 1
    )

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = _words(batch["text"])
            cells, masks = _marks(
                RollingHash(words.hashes()).of(words.window_starts(min_tile), min_tile),
                n_cells,
            )
            yield pa.record_batch({"cell": cells, "bits": masks})

    cell_masks = (
        items.mapInArrow(compute_masks, "cell int, bits long")
        .groupBy("cell")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def _excerpts(texts: DataFrame, bloom_filter: Broadcast, min_tile: int) -> DataFrame:
    """Return the word hashes (``words``) and positions (``places``) of windows passing the filter, for texts with any."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = _words(batch["text"])
            hashes = words.hashes()
            starts = words.window_starts(min_tile)
            cells, masks = _marks(
                RollingHash(hashes).of(starts, min_tile), len(bloom_filter.value)
            )
            hit_starts = starts[bloom_filter.value[cells] & masks == masks]
            in_seed = np.zeros(len(hashes), bool)
            in_seed[hit_starts[:, None] + np.arange(min_tile)] = True
            kept_indices = np.flatnonzero(in_seed | np.roll(in_seed, 1))
            bounds = np.searchsorted(kept_indices, words.bounds)
            excerpts = {
                "doc_id": batch["doc_id"],
                "words": pack_ragged(
                    np.where(in_seed[kept_indices], hashes[kept_indices], _GAP_HASH),
                    bounds,
                ),
                "places": pack_ragged(
                    (
                        kept_indices - np.repeat(words.bounds[:-1], np.diff(bounds))
                    ).astype(np.int32),
                    bounds,
                ),
            }
            yield pa.record_batch(excerpts).filter(
                np.diff(np.searchsorted(hit_starts, words.bounds)) > 0
            )

    return texts.mapInArrow(
        extract_excerpts, "doc_id long, words binary, places binary"
    )


def _blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into blocks of at most ``block_bytes``, excluding each block's longest item."""
    n_bytes, n_blocks = octet_length("text"), 1
    while True:
        block_id = hash_bucket(n_blocks, "text")
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(n_bytes) - F.max(n_bytes)).alias("load")
        )
        max_block_size = block_sizes.agg(F.max("load")).first()[0] or 0
        if max_block_size <= block_bytes:
            return [items.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * max_block_size / block_bytes)


def _build_seed_index(items: pa.Table, min_tile: int) -> dict:
    words = _words(items["text"])
    if n_short := np.count_nonzero(words.counts < min_tile):
        log.warning(
            "%d benchmark item(s) have fewer than %d words and are not checked.",
            n_short,
            min_tile,
        )
    hashes = words.hashes()
    starts = words.window_starts(min_tile)
    seeds = RollingHash(hashes).of(starts, min_tile)
    order = np.argsort(seeds)
    # A single lookup in this table rejects most document windows, avoiding a binary search.
    occupied = np.zeros(8 << len(seeds).bit_length(), bool)
    occupied[seeds.view(np.int64) & (len(occupied) - 1)] = True
    return {
        "ids": items["item_id"].to_pylist(),
        "words": hashes,
        "bounds": words.bounds,
        "seeds": seeds[order],
        "starts": starts[order],
        "occupied": occupied,
    }


def _match_excerpts(
    excerpts: DataFrame, broadcast_index: Broadcast, min_coverage: float, min_tile: int
) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast_index.value
        for batch in batches:
            (hashes, bounds), (positions, _) = unpack_ragged(
                batch["words"], np.uint64
            ), unpack_ragged(batch["places"], np.int32)
            matches = []
            for row, text in _seeded_texts(hashes, bounds, index, min_tile):
                for item in _find_candidate_items(
                    distinct(text.seeds), index, min_coverage, min_tile
                ):
                    item_words = index["words"][
                        index["bounds"][item] : index["bounds"][item + 1]
                    ]
                    tiles = [
                        (item_start, int(positions[bounds[row] + start]), length)
                        for item_start, start, length in _greedy_tiles(
                            item_words, text, min_tile
                        )
                    ]
                    coverage = sum(length for _, _, length in tiles) / len(item_words)
                    if coverage >= min_coverage:
                        matches.append(
                            (
                                batch["doc_id"][row].as_py(),
                                index["ids"][item],
                                coverage,
                                tiles,
                            )
                        )
            yield pa.RecordBatch.from_struct_array(pa.array(matches, _MATCH_TYPE))

    return excerpts.mapInArrow(match_batches, from_arrow_type(_MATCH_TYPE))


class _SeededText(NamedTuple):
    """A text's word hashes, its sorted seed hashes, and the start position of each seed."""

    words: np.ndarray
    seeds: np.ndarray
    starts: np.ndarray

    def places_of(self, seeds: np.ndarray, seed_length: int) -> np.ndarray:
        """Return the sorted positions of the words covered by any of the given seeds."""
        left, right = (
            np.searchsorted(self.seeds, distinct(seeds), side)
            for side in ("left", "right")
        )
        return distinct(
            (
                self.starts[ranges(left, right - left), None] + np.arange(seed_length)
            ).ravel()
        )


def _seeded_texts(
    hashes: np.ndarray, bounds: np.ndarray, index: dict, min_tile: int
) -> Iterator[tuple[int, _SeededText]]:
    """Yield the row index and text of each row in a ragged array of word hashes that contains a seed."""
    starts = ranges(bounds[:-1], np.diff(bounds) - min_tile + 1)
    window_hashes = RollingHash(hashes).of(starts, min_tile)
    hits = np.flatnonzero(
        index["occupied"][window_hashes.view(np.int64) & (len(index["occupied"]) - 1)]
    )
    hits = hits[isin_sorted(window_hashes[hits], index["seeds"])]
    hit_bounds = np.searchsorted(starts[hits], bounds)
    for row in np.flatnonzero(np.diff(hit_bounds)):
        row_hits, (row_start, row_end) = (
            hits[hit_bounds[row] : hit_bounds[row + 1]],
            bounds[row : row + 2],
        )
        row_hits = row_hits[np.argsort(window_hashes[row_hits])]
        yield row, _SeededText(
            hashes[row_start:row_end],
            window_hashes[row_hits],
            starts[row_hits] - row_start,
        )


def _find_candidate_items(
    seeds: np.ndarray, index: dict, min_coverage: float, min_tile: int
) -> np.ndarray:
    """Return the items whose seed coverage reaches ``min_coverage``. Tiles consist of seeds, so no others can match."""
    left, right = (
        np.searchsorted(index["seeds"], seeds, side) for side in ("left", "right")
    )
    starts = np.sort(index["starts"][ranges(left, right - left)])
    item_indices = np.searchsorted(index["bounds"], starts, side="right") - 1
    group_starts = find_run_bounds(item_indices)[:-1]
    n_covered = np.add.reduceat(
        np.minimum(np.diff(starts, append=starts[-1] + min_tile), min_tile),
        group_starts,
    )
    items = item_indices[group_starts]
    return items[
        n_covered / (index["bounds"][items + 1] - index["bounds"][items])
        >= min_coverage
    ]


class _UnmarkedRuns:
    """Tiling state for one text: the length of the contiguous run of unmarked words starting at each position."""

    def __init__(self, words: np.ndarray, places: np.ndarray):
        indices = np.arange(len(places))
        run_bounds = find_run_bounds(places - indices)
        self._rolling = RollingHash(words[places])
        self._free = np.repeat(run_bounds[1:], np.diff(run_bounds)) - indices

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(self._free >= length)
        return starts, self._rolling.of(starts, length)

    def mark(self, start: int, length: int) -> None:
        self._free[:start] = np.minimum(self._free[:start], np.arange(start, 0, -1))
        self._free[start : start + length] = 0


def _greedy_tiles(
    item_words: np.ndarray, seeded_text: _SeededText, min_tile: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest common run until none remains. Tile lengths are non-increasing."""
    item = _UnmarkedRuns(item_words, np.arange(len(item_words)))
    positions = seeded_text.places_of(item.runs(min_tile)[1], min_tile)
    text = _UnmarkedRuns(seeded_text.words, positions)
    tiles = []
    length = min(len(item_words), len(positions))
    while tile := _find_longest_common_run(item, text, min_tile, length):
        item_start, text_start, length = tile
        item.mark(item_start, length)
        text.mark(text_start, length)
        tiles.append((item_start, int(positions[text_start]), length))
    return tiles


def _find_longest_common_run(
    item: _UnmarkedRuns, text: _UnmarkedRuns, min_length: int, max_length: int
) -> tuple[int, int, int] | None:
    """Binary search on the run length, which avoids comparing all pairs of positions even for periodic texts."""
    longest_run, length = None, max_length
    while min_length <= max_length:
        (item_starts, item_hashes), (text_starts, text_hashes) = item.runs(
            length
        ), text.runs(length)
        common = np.flatnonzero(isin_sorted(item_hashes, np.sort(text_hashes)))
        if len(common):
            text_index = np.argmax(text_hashes == item_hashes[common[0]])
            longest_run = (
                int(item_starts[common[0]]),
                int(text_starts[text_index]),
                length,
            )
            min_length = length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return longest_run
