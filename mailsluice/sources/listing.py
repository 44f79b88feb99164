"""Paginated bucket listing, parallelized across tasks by key range.

A directory walk makes one request per message folder and gets all of a day's folders in one response.
A flat listing returns 1,000 objects per request regardless of folder, with sizes and timestamps, but
pagination is sequential. Each task therefore lists a bounded number of keys and splits the rest of its
range into subranges for the next pass. Splitting needs no knowledge of the key layout: split points
are derived from the characters at which the listed keys diverge.
"""

import functools
import itertools
import math
import os
import re
from collections.abc import Callable, Iterator
from datetime import date
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from mailsluice.sinks.files import map_requests
from mailsluice.support.scratch import Scratch

KEYS_PER_RANGE = 20_000

_MAX_SPLIT_POINTS = 256
_RANGES_PER_TASK = 64
# Each row is either a listed object or a remaining key range, from ``after`` (exclusive) to ``until`` (inclusive).
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "n_bytes": pa.int64(),
        "written_at": pa.timestamp("us", "UTC"),
        "after": pa.string(),
        "until": pa.string(),
    }
)


class S3Client(Protocol):
    """The minimal interface required of an S3 client, such as ``boto3.client("s3")``."""

    def list_objects_v2(self, **request: str) -> dict:
        """Return one page of a bucket's objects, sorted by key."""


def list_objects(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], S3Client],
    first_day: date | None = None,
    last_day: date | None = None,
    keys_per_range: int = KEYS_PER_RANGE,
) -> DataFrame:
    """Recursively list ``path``, ``n_bytes`` and ``written_at`` of the objects under ``s3://<bucket>[/<prefix>]``.

    Each task creates its client with ``client_factory``. When ``root`` is the root of a single export,
    ``first_day`` and ``last_day`` (both inclusive) restrict the listing to those date partitions. A range
    is split after the page that reaches ``keys_per_range``, which does not affect the result. Directory
    markers are excluded. A prefix with no objects returns no rows.
    """
    if not (
        uri_match := re.fullmatch(r"(?s)(s3a?://([^/]+)/)(.*)", root.rstrip("/") + "/")
    ):
        raise ValueError(f"Not a place in a bucket: {root!r}.")
    bucket_uri, bucket, prefix = uri_match.groups()

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()

        def list_range(_: str, start_after: str, end_key: str | None) -> pa.RecordBatch:
            entries = _list_key_range(
                _pages(client, bucket, prefix, start_after),
                prefix,
                end_key,
                keys_per_range,
            )
            return pa.RecordBatch.from_pylist(list(entries), _ENTRY_SCHEMA)

        for batch in batches:
            yield from map_requests(
                list_range, [root] * batch.num_rows, *batch.to_pydict().values()
            )

    # '0' sorts immediately after '/', so the upper bound covers every key in the last day's folder.
    bounds = {
        "after": f"{prefix}dt={first_day}" if first_day else "",
        "until": last_day and f"{prefix}dt={last_day}0",
    }
    ranges = spark.range(1).select(
        *(lit(bound).cast("string").alias(name) for name, bound in bounds.items())
    )
    scratch, object_dfs = Scratch(spark), []
    while n_ranges := ranges.count():
        n_tasks = max(
            min(n_ranges, spark.sparkContext.defaultParallelism),
            n_ranges // _RANGES_PER_TASK,
        )
        entries = scratch.save(
            ranges.repartition(n_tasks, "after").mapInArrow(
                list_ranges, from_arrow_schema(_ENTRY_SCHEMA)
            )
        )
        object_dfs.append(entries.where(~col("key").endswith("/")))
        ranges = entries.where("key IS NULL").select(*bounds)
    objects = functools.reduce(DataFrame.union, object_dfs)
    if first_day or last_day:
        objects = objects.where(col("key").startswith(f"{prefix}dt="))
    return objects.select(
        concat(lit(bucket_uri), "key").alias("path"), "n_bytes", "written_at"
    )


def _pages(
    client: S3Client, bucket: str, prefix: str, start_after: str
) -> Iterator[list[dict]]:
    """Yield pages of the objects after ``start_after``. A short or empty page is not necessarily the last."""
    pagination_args = {"StartAfter": start_after} if start_after else {}
    while True:
        page = client.list_objects_v2(Bucket=bucket, Prefix=prefix, **pagination_args)
        yield page.get("Contents", [])
        if not page["IsTruncated"]:
            return
        pagination_args = {"ContinuationToken": page["NextContinuationToken"]}


def _list_key_range(
    pages: Iterator[list[dict]], prefix: str, end_key: str | None, max_keys: int
) -> Iterator[dict]:
    """Yield the first objects in a key range, followed by subranges that cover the remainder."""
    keys = []
    for page in pages:
        for obj in page:
            if end_key is not None and obj["Key"] > end_key:
                return
            keys.append(obj["Key"])
            yield {
                "key": obj["Key"],
                "n_bytes": obj["Size"],
                "written_at": obj["LastModified"],
            }
        if keys and len(keys) >= max_keys:
            bounds = [keys[-1], *_cuts(keys, prefix, end_key), end_key]
            yield from (
                {"after": low, "until": high}
                for low, high in itertools.pairwise(bounds)
            )
            return


def _cuts(keys: list[str], prefix: str, end_key: str | None) -> list[str]:
    """Return sorted split points between the last listed key and ``end_key``.

    The listed keys fill one subtree of the prefix tree of all keys. Its later siblings are likely to be
    of similar size, and its ancestors' siblings larger, so each of them becomes a range.
    """

    def common_prefix_length(left: str, right: str) -> int:
        return len(os.path.commonprefix([left, right]))

    last_key = keys[-1]
    branch_chars = {
        key[common_prefix_length(previous, key)]
        for previous, key in itertools.pairwise(keys)
    }
    stems = (
        last_key[:length]
        for length in range(
            common_prefix_length(last_key, end_key or prefix),
            common_prefix_length(keys[0], last_key) + 1,
        )
    )
    siblings = {stem + char for stem in stems for char in branch_chars}
    split_points = sorted(
        point
        for point in siblings
        if point > last_key and (end_key is None or point < end_key)
    )
    return split_points[:: max(math.ceil(len(split_points) / _MAX_SPLIT_POINTS), 1)]
