"""A compressed, ordered store of token ids that supports parallel reads and writes.

A store is a directory of three Parquet tables:

``frequencies``
    ``token`` and ``frequency``, counted over the whole corpus and shared by all blocks.
``blocks``
    One row per block of whole documents, ordered within its ``part``: the ``offset`` of its
    first token in the part, its ``doc_ids`` and their ``lengths``, and the ``stream`` and
    ``checkpoints`` documented in ``rans``.
``parts``
    The ``first_token`` of each ``part``. It is written last, so it serves as the commit marker.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from mailsluice.llm.support.arrays import lengths_to_bounds, pack_ragged, text_slices
from mailsluice.llm.support.frames import Workspace
from mailsluice.llm.tokens.encoder import Encoder, supports_per_word_encoding
from mailsluice.llm.tokens.rans import RansCoder, scaled_frequencies
from mailsluice.support.frames import broadcast_if_small

PART_BYTES = 64 * 2**20

# Small enough for the temporary arrays of one batch to fit in the CPU cache.
_ENCODE_BATCH_BYTES = 2**18

_INT64_LIST_TYPE = pa.list_(pa.int64())
_HEADER_FIELDS = {
    "part": pa.int32(),
    "offset": pa.int64(),
    "doc_ids": _INT64_LIST_TYPE,
    "lengths": _INT64_LIST_TYPE,
}
_CHECKPOINT_TYPE = pa.struct(
    {"states": pa.binary(), "position": pa.int64(), "crc32": pa.int64()}
)
_UNCOMPRESSED_BLOCKS_SCHEMA = pa.schema(
    _HEADER_FIELDS
    | {"ids": pa.binary(), "tokens": _INT64_LIST_TYPE, "counts": _INT64_LIST_TYPE}
)
_COMPRESSED_BLOCKS_SCHEMA = pa.schema(
    _HEADER_FIELDS | {"stream": pa.binary(), "checkpoints": pa.list_(_CHECKPOINT_TYPE)}
)

# Each block is a multi-megabyte row. By default, Parquet buffers 100 rows before checking their size
# and spends a long time compressing them for little gain.
_LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    docs: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int = 0,
    order: Sequence[str | Column] = ("doc_id",),
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize every text, append ``end_id`` to each, and write the ids in ascending ``order`` to a new store.

    ``tokenizer_path`` points to a ``tokenizers`` definition file, which is only needed on the
    driver. Each task processes about ``part_bytes`` of text, and every text is tokenized once.

    A null or empty text yields only the end id, and long texts are never truncated. Every row is
    stored, including duplicates and rows with a null id. Nulls sort first, and ties are broken by
    text. Empty input produces an empty store. Extra columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    sort_keys = [f"key_{position}" for position in range(len(order))]
    n_cores = spark.sparkContext.defaultParallelism
    keyed_df = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")), *order
    )
    n_bytes = docs.agg(F.sum(octet_length("text")) + count("*")).first()[0] or 0
    # Tasks are long-running, so use a multiple of the core count to avoid idle cores in the last wave.
    n_partitions = n_cores * max(round(n_bytes / part_bytes / n_cores), 1)
    partitioned_df = keyed_df.toDF("doc_id", "text", *sort_keys).repartitionByRange(
        n_partitions, *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys, "text").select(
        "doc_id", "text"
    )
    with Workspace(spark) as workspace:
        uncompressed_df = workspace.save(
            _tokenize_to_blocks(sorted_df, tokenizer_json, end_id),
            **_LARGE_ROW_PARQUET_OPTIONS,
        )
        token_counts_df = (
            uncompressed_df.selectExpr("inline(arrays_zip(tokens, counts))")
            .groupBy("tokens")
            .sum("counts")
        )
        tokens, counts = (
            column.to_numpy()
            for column in token_counts_df.toArrow().sort_by("tokens").columns
        )
        frequency_table = pa.table(
            {"token": tokens, "frequency": scaled_frequencies(counts)}
        )
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{store_path}/frequencies"
        )
        _compress_blocks(uncompressed_df, frequency_table).write.options(
            **_LARGE_ROW_PARQUET_OPTIONS
        ).parquet(f"{store_path}/blocks")
        part_sizes_df = uncompressed_df.groupBy("part").agg(
            expr("sum(aggregate(lengths, 0L, (sum, n) -> sum + n)) AS n")
        )
        first_token = F.sum("n").over(Window.orderBy("part")) - col("n")
        part_sizes_df.select("part", first_token.alias("first_token")).write.parquet(
            f"{store_path}/parts"
        )


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids include the end id and are packed as little-endian unsigned 32-bit integers. A corrupt
    block fails the job with ``CorruptBlockError``.
    """
    frequency_table = spark.read.parquet(f"{store_path}/frequencies").toArrow()
    parts_df = broadcast_if_small(spark.read.parquet(f"{store_path}/parts"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _build_coder(frequency_table)
        for block in _rows(batches):
            bounds = lengths_to_bounds(block["lengths"])
            ids = coder.decode(block["stream"], block["checkpoints"], bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["first_token"] + block["offset"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_ragged(ids, bounds),
                }
            )

    blocks_df = spark.read.schema(from_arrow_schema(_COMPRESSED_BLOCKS_SCHEMA)).parquet(
        f"{store_path}/blocks"
    )
    return blocks_df.join(parts_df, "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _build_coder(frequency_table: pa.Table) -> RansCoder:
    return RansCoder(
        frequency_table["token"].to_numpy(), frequency_table["frequency"].to_numpy()
    )


def _tokenize_to_blocks(
    texts_df: DataFrame, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize texts into blocks of ids in the narrowest integer type that fits, with per-block token counts."""
    per_word = supports_per_word_encoding(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json, per_word)
        offset = 0
        for batch in text_slices(batches):
            ids, lengths = _block_ids(batch, encoder, end_id)
            header = (
                TaskContext.get().partitionId(),
                offset,
                batch["doc_id"].to_pylist(),
                lengths,
            )
            block = (
                *header,
                ids.tobytes(),
                *(column.astype(np.int64) for column in np.unique_counts(ids)),
            )
            yield pa.record_batch(
                [[value] for value in block], schema=_UNCOMPRESSED_BLOCKS_SCHEMA
            )
            offset += len(ids)

    return texts_df.mapInArrow(tokenize, from_arrow_schema(_UNCOMPRESSED_BLOCKS_SCHEMA))


def _block_ids(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's token ids, with ``end_id`` after each text, and the resulting token count per text."""
    id_chunks, lengths = [], []
    for sub_batch in text_slices([batch], _ENCODE_BATCH_BYTES):
        ids, bounds = encoder.encode(sub_batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        id_chunks.append(ids.astype(np.min_scalar_type(ids.max())))
        lengths.append(np.diff(bounds) + 1)
    return np.concatenate(id_chunks), np.concatenate(lengths)


def _compress_blocks(
    uncompressed_df: DataFrame, frequency_table: pa.Table
) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _build_coder(frequency_table)
        for block in _rows(batches):
            ids = np.frombuffer(
                block["ids"], f"u{len(block['ids']) // sum(block['lengths'])}"
            )
            block["stream"], block["checkpoints"] = coder.encode(ids)
            yield pa.RecordBatch.from_pylist([block], _COMPRESSED_BLOCKS_SCHEMA)

    return uncompressed_df.drop("tokens", "counts").mapInArrow(
        compress, from_arrow_schema(_COMPRESSED_BLOCKS_SCHEMA)
    )
