"""Remove boilerplate lines shared by many documents, such as menus, licences and signatures.

Most lines in a corpus occur once, and shuffling them is the main cost of a naive count. Two Bloom
filters prune them first. Each line's hash is added to the *seen once* filter and, if it is already
present, to the *seen twice* filter. Only lines that pass the second filter are shuffled. They are
counted by their full text, so a false positive costs time but never removes a line.

Both filters are split into segments that are built by separate tasks, and all bits of a hash fall in
one word of one segment. No task holds an entire filter unless its size has been checked.

The texts are prefiltered in the same way before being joined to the lines to drop: a third filter holds
the ids of the affected documents, and the other documents go from scan to output without a shuffle.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    posexplode,
    shiftrightunsigned,
    split,
    struct,
    translate,
    xxhash64,
)

from mailsluice.functions.columns import evaluate_once
from mailsluice.llm.support.arrays import pack_ragged, find_run_bounds, unpack_ragged
from mailsluice.llm.support.frames import (
    Workspace,
    hash_bucket,
    ids_and_texts,
    kept,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 64 * 2**20

# A hash's 32-bit tag selects a word in its segment, and the six bits at each shift select a bit in that word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18
_WORDS_PER_SEGMENT = 2 ** (32 - _WORD_SHIFT)


def remove_shared_lines(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 1,
    keep: str = "first",
    bits_per_line: float = 12,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` with shared lines removed, original ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds. A line's *key* is the line trimmed of ASCII whitespace, with A-Z
    lowercased. If a key has at least ``min_chars`` code points and occurs in at least ``min_docs``
    documents, only the ``first`` or ``last`` of them by id keeps it, and keeps every occurrence.

    ``bits_per_line`` sizes the Bloom filters; at 12, the false positive rate is about 1 in 60. A filter
    of up to ``broadcast_bytes`` is broadcast. A larger one stays partitioned by segment and is probed by
    hash, except for the id filter, which is capped in size at the cost of more false positives.
    Neither setting changes the result.

    A null or empty text counts as one empty line, and a text of any length is read in full. Rows with the
    same id count as one document, and each produces an output row. The same goes for rows with a null id,
    which never keep a shared line. Other columns are ignored regardless of their names, and empty input
    returns no rows.
    """
    if min_docs < 2 or keep not in ("first", "last"):
        raise ValueError(
            "A shared line needs two documents, and stays in the 'first' or the 'last'."
        )
    texts = ids_and_texts(docs).withColumn(
        "row", struct("doc_id", xxhash64("text").alias("version"))
    )
    n_lines = (
        texts.agg(
            F.sum(expr("octet_length(text) - octet_length(replace(text, '\n')) + 1"))
        ).first()[0]
        or 0
    )
    n_segments = _compute_num_segments(n_lines * bits_per_line)
    max_broadcast_segments = broadcast_bytes // (8 * _WORDS_PER_SEGMENT)

    def split_by_id_filter(target_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the texts into those that may be in the materialized ``target_rows`` and those that definitely are not."""
        hash_columns = _get_segment_and_tag(
            xxhash64("row.doc_id"),
            min(
                _compute_num_segments(target_rows.count() * bits_per_line),
                max_broadcast_segments or 1,
            ),
        )
        id_filter = broadcast(
            kept(_seen(target_rows.withColumns(hash_columns), times=1))
        )
        hashed_texts = texts.withColumns(hash_columns)
        return tuple(
            _apply_bloom_filter(hashed_texts, id_filter, how).select(texts.columns)
            for how in ("left_semi", "left_anti")
        )

    lines = _trim_lines(
        texts.select("row", posexplode(split("text", "\n")).alias("line_no", "line"))
    )
    hashed = _hash_lines(lines.filter(length("line") >= min_chars), n_segments)
    with Workspace(docs.sparkSession) as workspace:
        seen_twice = workspace.save(_seen(hashed, times=2))
        if n_segments <= max_broadcast_segments:
            candidates = _apply_bloom_filter(hashed, broadcast(seen_twice)).select(
                lines.columns
            )
        else:
            line_numbers = workspace.save(
                _group_line_numbers_by_row(
                    _apply_bloom_filter(hashed.drop("line"), seen_twice)
                )
            )
            candidates = _lookup_lines(
                line_numbers, split_by_id_filter(line_numbers)[0]
            )
        key = translate("line", string.ascii_uppercase, string.ascii_lowercase)
        keyed = workspace.save(candidates.select("row", "line_no", key.alias("key")))
        lines_to_drop = kept(
            _group_line_numbers_by_row(_confirm_shared_lines(keyed, min_docs, keep))
        )
    maybe_affected, unaffected = split_by_id_filter(lines_to_drop)
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), line_nos), line_no -> lines[line_no])"
    return (
        maybe_affected.join(_disable_broadcast(lines_to_drop), "row", "left")
        .unionByName(unaffected, allowMissingColumns=True)
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            "doc_id",
            f"if(line_nos IS NULL, text, array_join({kept_lines_expr}, '\n')) AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(coalesce(array_size(line_nos), 0)) AS n_dropped",
        )
    )


def _disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for rows that grow with the corpus, as their compressed size could trigger a broadcast."""
    return rows.hint("merge")


def _trim_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "row",
        "line_no",
        evaluate_once(btrim("line", lit(string.whitespace))).alias("line"),
    )


def _hash_lines(lines: DataFrame, n_segments: int) -> DataFrame:
    """Hash each line. Equal keys only need equal hashes, so the much faster Unicode lowercasing is sufficient.

    Some locales have special casing rules for I and J, so those letters are lowercased first.
    """
    line_hash = expr("xxhash64(lower(replace(replace(line, 'I', 'i'), 'J', 'j')))")
    return lines.withColumns(_get_segment_and_tag(line_hash, n_segments))


def _get_segment_and_tag(hash_column: Column, n_segments: int) -> dict[str, Column]:
    return {
        "segment": shiftrightunsigned(hash_column, 32) % n_segments,
        "tag": hash_column.bitwiseAND(2**32 - 1),
    }


def _compute_num_segments(n_bits: float) -> int:
    return max(math.ceil(n_bits / 64 / _WORDS_PER_SEGMENT), 1)


def _group_line_numbers_by_row(lines: DataFrame) -> DataFrame:
    return lines.groupBy("row").agg(collect_set("line_no").alias("line_nos"))


def _lookup_lines(line_numbers: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the trimmed lines at the ``line_nos`` of each given ``row``."""
    joined = texts.join(_disable_broadcast(line_numbers), "row").select(
        "row", "line_nos", evaluate_once(split("text", "\n")).alias("lines")
    )
    selected_lines_expr = "transform(line_nos, line_no -> named_struct('line_no', line_no, 'line', lines[line_no]))"
    return _trim_lines(joined.selectExpr("row", f"inline({selected_lines_expr})"))


def _seen(hashed: DataFrame, times: int) -> DataFrame:
    """Build the Bloom filter of hashes seen at least ``times`` times (1 or 2), as ``words`` per ``segment``.

    Each task's partial filter is very sparse, so it is shuffled as a list of tags: four bytes per
    line, with each tag sent at most twice per batch, however frequent its line is.
    """

    def pack_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments, tags = (
                batch[name].to_numpy().view(np.uint64) for name in ("segment", "tag")
            )
            hashes, counts = np.unique(segments << 32 | tags, return_counts=True)
            hashes = np.repeat(hashes, np.minimum(counts, times))
            segments = (hashes >> 32).view(np.int64)
            bounds = find_run_bounds(segments)
            yield pa.record_batch(
                {
                    "segment": segments[bounds[:-1]],
                    "tags": pack_ragged(hashes.astype(np.uint32), bounds),
                }
            )

    def build_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = filters = np.zeros((2, _WORDS_PER_SEGMENT), np.uint64)
        for batch in batches:
            tags, counts = np.unique(
                unpack_ragged(batch["tags"], np.uint32)[0].astype(np.uint64),
                return_counts=True,
            )
            word_indices = tags >> _WORD_SHIFT
            masks = np.bitwise_or.reduce(
                [np.uint64(1) << (tags >> shift & 63) for shift in _BIT_SHIFTS]
            )
            is_repeat = (counts > 1) | (seen_once[word_indices] & masks == masks)
            np.bitwise_or.at(seen_twice, word_indices[is_repeat], masks[is_repeat])
            np.bitwise_or.at(seen_once, word_indices, masks)
        yield pa.record_batch(
            {"segment": [key[0]], "words": [filters[times - 1].view(np.int64)]}
        )

    packed_tags = hashed.select("segment", "tag").mapInArrow(
        pack_tags, "segment long, tags binary"
    )
    return packed_tags.groupBy("segment").applyInArrow(
        build_segment, "segment long, words array<long>"
    )


def _apply_bloom_filter(
    hashed: DataFrame, segments: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join rows against a Bloom filter. Adaptive query execution splits a segment skewed by a hot line."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(tag, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    might_contain = f"asking.segment = asked.segment AND (({mask_expr}) & ~words[int(shiftright(tag, {_WORD_SHIFT}))]) = 0"
    return hashed.alias("asking").join(
        segments.alias("asked"), expr(might_contain), how
    )


def _confirm_shared_lines(candidates: DataFrame, min_docs: int, keep: str) -> DataFrame:
    """Return the candidate lines to drop. Each key's result is replicated to its salts to spread hot keys across tasks."""
    salted = candidates.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(candidates.sparkSession), "row")
    )
    key_stats = salted.groupBy("key").agg(
        count_distinct(struct("row.doc_id")).alias("n_docs"),
        (F.min if keep == "first" else F.max)("row.doc_id").alias("keeper"),
        collect_set("salt").alias("salts"),
    )
    shared_keys = key_stats.filter(col("n_docs") >= min_docs).select(
        "key", "keeper", explode("salts").alias("salt")
    )
    return salted.join(_disable_broadcast(shared_keys), ["key", "salt"]).filter(
        "row.doc_id IS DISTINCT FROM keeper"
    )
