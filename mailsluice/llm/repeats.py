"""Remove duplicated passages using seed-and-extend matching on fixed-block anchors.

Each text is split into non-overlapping *blocks* of half a window, so every window contains a full
block. The blocks form an index, which is probed with a block-length rolling hash at every position.
A block that matches anywhere other than its own position is an *anchor*. Each anchor hit is extended
left and right to all windows that contain it. Extensions that have a duplicate are confirmed, and
overlapping confirmed windows are merged into maximal repeats.

Hits are never compared pairwise. Extensions are grouped by fingerprint, so a passage shared by a
third of the corpus costs no more than any other. Each probe shuffles four bytes, and a false
positive only causes an unnecessary extension. Extensions are compared by 128-bit fingerprints.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailsluice.llm.support.arrays import (
    RollingHash,
    Words,
    isin_sorted,
    lengths_to_bounds,
    distinct,
    pack_ragged,
    find_run_bounds,
    unpack_ragged,
)
from mailsluice.llm.support.frames import ids_and_texts, disambiguate_duplicate_ids
from mailsluice.llm.support.parts import Parts, packets, replies, short_keys

_PROBES_SCHEMA = "part int, bucket int, tags binary, again binary, blocks binary"
_ANCHORS_SCHEMA = "part int, bucket int, anchors binary"
_EXTENSIONS_SCHEMA = "part int, bucket int, fingerprints binary, again binary"
_CONFIRMATIONS_SCHEMA = "part int, bucket int, confirmed binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, length: long>>, text string"


def remove_repeats(
    docs: DataFrame, window: int = 35, part_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs at another position.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences of a
    repeat are removed, including those within a single document. Each input row produces one row of
    ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal removed spans, as zero-based word
    offset and length) and ``text`` (the remaining text, with its original formatting). Each task
    holds ``part_bytes`` of text at a time; the default comes from ``fitting_part_bytes``.

    Null and blank texts have no words. Rows are processed individually even if their ids are null or
    duplicated, so duplicate rows count as repeats of each other. Each text is processed in full by a
    single task. Extra columns are ignored regardless of name, and empty input produces no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    parts = Parts(disambiguate_duplicate_ids(ids_and_texts(docs)), part_bytes)
    n_buckets = parts.n_buckets

    def build_probes(texts: pa.Table) -> pa.Table:
        return _CorpusPart(texts, window, n_buckets).probes()

    def extend_anchors(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        _, _, fingerprints, is_duplicate = _CorpusPart(
            texts, window, n_buckets
        ).extensions(anchors)
        return packets(
            texts,
            short_keys(fingerprints[:, 0], n_buckets),
            fingerprints=fingerprints,
            again=is_duplicate,
        )

    def remove_confirmed_windows(texts: pa.Table, replies: pa.Table) -> pa.Table:
        part = _CorpusPart(texts, window, n_buckets)
        starts, fingerprint_ids, _, _ = part.extensions(
            replies.select(["bucket", "anchors"]).drop_null()
        )
        is_confirmed, _ = unpack_ragged(
            replies.sort_by("bucket")["confirmed"].drop_null(), bool
        )
        return part.without_windows(starts[is_confirmed[fingerprint_ids]])

    anchors = parts.answer(
        parts.read(build_probes, _PROBES_SCHEMA), _find_anchors, _ANCHORS_SCHEMA
    )
    confirmations = parts.answer(
        parts.reread(anchors, extend_anchors, _EXTENSIONS_SCHEMA),
        _confirm_repeats,
        _CONFIRMATIONS_SCHEMA,
    )
    return parts.reread(
        anchors.unionByName(confirmations, allowMissingColumns=True),
        remove_confirmed_windows,
        _RESULT_SCHEMA,
    )


class _CorpusPart:
    """Tokenized texts of one corpus part, with word positions numbered consecutively across texts."""

    def __init__(self, texts: pa.Table, window: int, n_buckets: int):
        self._texts = texts
        self._window = window
        self._block = (window + 1) // 2
        self._n_buckets = n_buckets
        self._words = Words(texts["text"])
        self._rolling = RollingHash(self._words.hashes())

    def _block_keys(self, starts: np.ndarray) -> np.ndarray:
        return short_keys(self._rolling.of(starts, self._block), self._n_buckets)

    def probes(self) -> pa.Table:
        """Return, per bucket, the distinct probes, the probes duplicated within this part, and the blocks to index."""
        rolling_keys = np.sort(self._block_keys(self._words.window_starts(self._block)))
        run_bounds = find_run_bounds(rolling_keys)
        keys = rolling_keys[run_bounds[:-1]]
        block_keys = distinct(
            self._block_keys(self._words.window_starts(self._block, step=self._block))
        )
        table = packets(self._texts, keys, tags=keys.astype(np.uint32))
        for name, key_subset in (
            ("again", keys[np.diff(run_bounds) > 1]),
            ("blocks", block_keys),
        ):
            bucket_starts = np.searchsorted(
                key_subset >> 32, table["bucket"].to_numpy().astype(np.uint64)
            )
            table = table.append_column(
                name,
                pack_ragged(
                    key_subset.astype(np.uint32),
                    np.append(bucket_starts, len(key_subset)),
                ),
            )
        return table

    def extensions(
        self, anchors: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts of windows containing an anchor hit, followed by their ``_kinds`` output."""
        tags, bounds = unpack_ragged(anchors["anchors"], np.uint32)
        anchor_keys = np.sort(
            (
                np.repeat(
                    anchors["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
                )
                << 32
            )
            | tags
        )
        probe_starts = self._words.window_starts(self._block)
        hits = probe_starts[isin_sorted(self._block_keys(probe_starts), anchor_keys)]
        cumulative_hits = lengths_to_bounds(
            np.bincount(hits, minlength=len(self._words.codes))
        )
        starts = self._words.window_starts(self._window)
        starts = starts[
            cumulative_hits[starts + self._window - self._block + 1]
            > cumulative_hits[starts]
        ]
        hashers = (self._rolling, RollingHash(self._words.hashes(seed=1)))
        return starts, *_kinds(
            np.column_stack([hasher.of(starts, self._window) for hasher in hashers])
        )

    def without_windows(self, starts: np.ndarray) -> pa.Table:
        """Remove the windows at ``starts``, which must be sorted ascending, and return the result rows."""
        words = self._words
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        span_bounds = find_run_bounds(
            rows + np.cumsum(np.diff(starts, prepend=0) > self._window)
        )
        span_starts = starts[span_bounds[:-1]]
        span_ends = starts[span_bounds[1:] - 1] + self._window
        rows = rows[span_bounds[:-1]]
        row_offsets = np.searchsorted(rows, np.arange(len(words.bounds)))
        repeats = pa.StructArray.from_arrays(
            [span_starts - words.bounds[rows], span_ends - span_starts],
            ["start", "length"],
        )
        return pa.table(
            {
                "doc_id": self._texts["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(
                    lengths_to_bounds(span_ends - span_starts)[row_offsets]
                ),
                "repeats": pa.ListArray.from_arrays(
                    row_offsets.astype(np.int32), repeats
                ),
                "text": _without_words(
                    self._texts["text"], rows, span_starts, span_ends
                ),
            }
        )


def _kinds(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inverse indices, the sorted unique fingerprints, and a duplicate flag for each unique one."""
    order = np.lexsort(fingerprints.T[::-1])
    sorted_fingerprints = fingerprints[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_fingerprints[1:, 0] != sorted_fingerprints[:-1, 0]) | (
        sorted_fingerprints[1:, 1] != sorted_fingerprints[:-1, 1]
    )
    fingerprint_ids = np.empty(len(order), np.int64)
    fingerprint_ids[order] = np.cumsum(is_first) - 1
    return (
        fingerprint_ids,
        sorted_fingerprints[is_first],
        np.bincount(fingerprint_ids) > 1,
    )


def _find_anchors(asked: pa.Table) -> pa.Table:
    """Find the blocks with at least two hits, since every block always matches its own position."""
    tags, bounds = unpack_ragged(asked["tags"], np.uint32)
    block_index = distinct(unpack_ragged(asked["blocks"], np.uint32)[0])
    hits = np.flatnonzero(isin_sorted(tags, block_index))
    sorted_tags = np.sort(
        np.concatenate([tags[hits], unpack_ragged(asked["again"], np.uint32)[0]])
    )
    hits = hits[
        isin_sorted(tags[hits], sorted_tags[1:][sorted_tags[1:] == sorted_tags[:-1]])
    ]
    return replies(asked, "anchors", tags[hits], np.searchsorted(hits, bounds))


def _confirm_repeats(asked: pa.Table) -> pa.Table:
    repeats_within_part, bounds = unpack_ragged(asked["again"], bool)
    fingerprint_ids, _, repeats_across_parts = _kinds(
        unpack_ragged(asked["fingerprints"], np.uint64)[0].reshape(-1, 2)
    )
    return replies(
        asked,
        "confirmed",
        repeats_within_part | repeats_across_parts[fingerprint_ids],
        bounds,
    )


def _without_words(
    texts: pa.ChunkedArray,
    rows: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    """Remove word spans from the texts, along with each span's trailing whitespace."""
    data, bounds = unpack_ragged(texts, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[bounds] = True
    word_offsets = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    byte_starts = word_offsets[span_starts]
    byte_ends = np.minimum(word_offsets[span_ends], bounds[rows + 1])
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    bytes_removed_before = lengths_to_bounds(byte_ends - byte_starts)[
        np.searchsorted(rows, np.arange(len(bounds)))
    ]
    return pack_ragged(data[keep_mask], bounds - bytes_removed_before).cast(pa.string())
