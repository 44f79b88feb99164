"""Corpus-wide lookups for every word position, at a cost of a few bytes per position.

Documents are hash-partitioned into *parts* of bounded size. Each part hashes its words and sends
each distinct hash to the *bucket* that owns it, packed into one row (a *packet*) per bucket. The
bucket replies to each packet, and the replies are cogrouped with the part's texts. Positions are
never shuffled, and even a very frequent hash is sent to its bucket only once per part.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from mailsluice.llm.support.arrays import pack_ragged, find_run_bounds
from mailsluice.llm.support.frames import hash_bucket, get_shuffle_partitions

_MIN_PART_BYTES = 4 * 2**20
# Minimum bytes of text per packet, so that the hash payload outweighs the part and bucket id overhead.
_TEXT_PER_PACKET = 128
_ROW_OVERHEAD_BYTES = 64
_PARTS_PER_BUCKET = 3
_TASK_BYTES = 128 * 2**20


def fitting_part_bytes(corpus_bytes: int) -> int:
    """Return the smallest part size that still fills its packets: 4 MB up to 45 GB, 19 MB at 1 TB, 187 MB at 100 TB.

    Every part writes to every bucket, so the number of packets is quadratic in the number of parts.
    Scaling the part size with the square root of the corpus size keeps it linear in the corpus size.
    A task needs about 30 times the part size in memory.
    """
    return max(
        math.isqrt(_PARTS_PER_BUCKET * _TEXT_PER_PACKET * corpus_bytes), _MIN_PART_BYTES
    )


class Parts:
    """Rows of ``doc_id`` and ``text``, hash-partitioned into parts on all columns except ``text``.

    Those columns must uniquely identify each row, or duplicates can make a part too large. If
    ``part_bytes`` is None, the part size is derived from the corpus size.
    """

    def __init__(self, texts: DataFrame, part_bytes: int | None):
        self._spark = texts.sparkSession
        corpus_bytes = (
            texts.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        part_bytes = part_bytes or fitting_part_bytes(corpus_bytes)
        self._groups_per_task = max(_TASK_BYTES // part_bytes, 1)
        self.n_parts = max(math.ceil(corpus_bytes / part_bytes), n_cores)
        self.n_buckets = max(self.n_parts // _PARTS_PER_BUCKET, n_cores)
        part = hash_bucket(self.n_parts, *texts.drop("text").columns).alias("part")
        self._texts = self._grouped(
            texts.select("doc_id", "text", part), "part", self.n_parts
        )

    def read(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the texts of each part."""
        return self._texts.applyInArrow(func, schema)

    def answer(
        self, packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the packets of each bucket."""
        return self._grouped(packets, "bucket", self.n_buckets).applyInArrow(
            func, schema
        )

    def reread(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the texts of each part, cogrouped with that part's replies."""
        return self._texts.cogroup(
            self._grouped(replies, "part", self.n_parts)
        ).applyInArrow(func, schema)

    def _grouped(self, rows: DataFrame, key: str, n_groups: int) -> GroupedData:
        n_tasks = max(
            min(n_groups, get_shuffle_partitions(self._spark)),
            n_groups // self._groups_per_task,
        )
        return rows.repartitionById(n_tasks, key).groupBy(key)


def short_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Convert hashes to keys of a bucket id (upper 32 bits) and a tag (lower 32 bits). Only tags are shuffled."""
    buckets = ((hashes >> 32) * np.uint64(n_buckets)) >> 32
    return (buckets << 32) | (hashes & np.uint64(2**32 - 1))


def packets(texts: pa.Table, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Build one row of ``part``, ``bucket`` and packed columns for each bucket in a part's sorted keys."""
    buckets = (keys >> 32).astype(np.int32)
    bounds = find_run_bounds(buckets)
    routing_columns = {
        "part": pa.repeat(texts["part"][0], len(bounds) - 1),
        "bucket": buckets[bounds[:-1]],
    }
    return pa.table(
        routing_columns
        | {name: pack_ragged(values, bounds) for name, values in columns.items()}
    )


def replies(
    packets: pa.Table, name: str, values: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    """Build one packed reply per packet, keeping the packet's ``part`` and ``bucket``."""
    return packets.select(["part", "bucket"]).append_column(
        name, pack_ragged(values, bounds)
    )
