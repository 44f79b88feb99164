"""Write, read and list individual files and objects on executors.

Spark's writers choose their own file names and its readers ignore names that start with an
underscore, so ``_manifest.json`` and its sibling files go through ``pyarrow.fs`` inside tasks. On local
disk, where per-file overhead outweighs the I/O for a small file, OS calls are used directly.
"""

import collections
import io
import itertools
import os
import re
import secrets
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from mailsluice.support.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# Per-task limits: in-flight requests to a remote store, and bytes buffered before a batch is emitted.
_MAX_CONCURRENT_REQUESTS = 16
_BATCH_BYTES = 32 * 2**20
_NO_ACCESS_TIME = getattr(os, "O_NOATIME", 0)


class FileSystems:
    """Resolves an absolute path or a URI to its file system. A URI's path component is used verbatim.

    Pass ``s3`` to override the endpoint or credentials from the environment.
    """

    def __init__(self, s3: fs.FileSystem | None = None):
        self._s3 = s3
        self._local = fs.LocalFileSystem()
        self._remote = {}

    def open(self, location: str) -> tuple[fs.FileSystem, str]:
        """Return the location's file system and the path within it."""
        location = location.removeprefix("file://").removeprefix("file:")
        if location.startswith("/"):
            return self._local, location
        scheme, host, path = re.fullmatch(
            r"(?s)(\w+):(?://)?([^/]*)(.*)", location
        ).groups()
        scheme = "s3" if scheme == "s3a" else scheme
        if scheme == "s3" and self._s3 is not None:
            return self._s3, host + path
        if (scheme, host) not in self._remote:
            self._remote[scheme, host] = fs.FileSystem.from_uri(f"{scheme}://{host}/")
        file_system, base_path = self._remote[scheme, host]
        return file_system, base_path.rstrip("/") + path

    def put(self, location: str, data: bytes) -> None:
        """Atomically create or overwrite a file."""
        file_system, target_path = self.open(location)
        if file_system is self._local:
            _write_local_file(target_path, data)
            return
        write_path = target_path
        if file_system.type_name not in ("s3", "gcs", "abfs"):
            file_system.create_dir(target_path.rpartition("/")[0])
            write_path = _make_temp_path(target_path)
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(data)
        if write_path != target_path:
            file_system.move(write_path, target_path)

    def get(self, location: str | None) -> bytes | None:
        """Return a file's bytes, or None if it does not exist. Any other error is raised."""
        if location is None:
            return None
        file_system, source_path = self.open(location)
        try:
            if file_system is self._local:
                return _read_local_file(source_path)
            with file_system.open_input_stream(source_path, compression=None) as stream:
                return stream.read()
        except FileNotFoundError:
            return None
        except OSError:
            if file_system.get_file_info(source_path).is_file:
                raise
            return None

    def entries(self, folder: str) -> Iterable[tuple[str, bool]]:
        """List a folder as ``(name, is_file)`` pairs. Local listings are streamed, not held in memory."""
        file_system, path = self.open(folder)
        if file_system is self._local:
            return ((entry.name, not entry.is_dir()) for entry in os.scandir(path))
        return [
            (info.base_name, info.is_file)
            for info in file_system.get_file_info(fs.FileSelector(path))
        ]


def _make_temp_path(path: str) -> str:
    return f"{path.rpartition('/')[0]}/.{secrets.token_hex(16)}.part"


def _write_local_file(path: str, data: bytes) -> None:
    """Write a local file atomically, creating the parent folder only if it turns out to be missing."""
    temp_path = _make_temp_path(path).encode()
    try:
        stream = open(temp_path, "wb", io.DEFAULT_BUFFER_SIZE)
    except FileNotFoundError:
        os.makedirs(os.path.dirname(temp_path), exist_ok=True)
        stream = open(temp_path, "wb", io.DEFAULT_BUFFER_SIZE)
    with stream:
        stream.write(data)
    os.replace(temp_path, path.encode())


def _read_local_file(path: str) -> bytes:
    with open(path.encode(), "rb", 0, opener=_open_noatime) as stream:
        return stream.read()


def _open_noatime(path: bytes, flags: int) -> int:
    """Open a file without updating atime, which costs a write on first read. Only its owner may use ``O_NOATIME``."""
    try:
        return os.open(path, flags | _NO_ACCESS_TIME)
    except PermissionError:
        return os.open(path, flags)


def map_requests(
    func: Callable, locations: list[str | None], *arg_lists: list
) -> Iterator:
    """Map ``func`` over locations. Remote requests are latency-bound and run concurrently; local ones gain nothing."""
    if all(location.startswith(("/", "file:")) for location in locations if location):
        yield from map(func, locations, *arg_lists)
        return
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for start in range(0, len(locations), _MAX_CONCURRENT_REQUESTS):
            chunk = slice(start, start + _MAX_CONCURRENT_REQUESTS)
            yield from pool.map(
                func, locations[chunk], *(values[chunk] for values in arg_lists)
            )


def write_files(
    df: DataFrame, location: Column, content: Column, resolver: FileSystems
) -> None:
    """Write one file per row without a shuffle. Writes are idempotent, so task retries are safe."""

    def write_batches(batches: Batches) -> Batches:
        for batch in batches:
            list(
                map_requests(
                    resolver.put,
                    batch["location"].to_pylist(),
                    batch["content"].to_pylist(),
                )
            )
        yield from ()

    objects_df = df.select(location.alias("location"), content.alias("content"))
    objects_df.mapInArrow(write_batches, "location string").write.format("noop").mode(
        "append"
    ).save()


def read_files(
    df: DataFrame, location: Column, output_column: str, resolver: FileSystems
) -> DataFrame:
    """Add the bytes of each row's file as ``output_column``, or null if the file does not exist."""

    def read_batches(batches: Batches) -> Batches:
        for batch in batches:
            start, contents, n_bytes = 0, [], 0
            for end, content in enumerate(
                map_requests(resolver.get, batch[output_column].to_pylist()), 1
            ):
                contents.append(content)
                n_bytes += len(content or b"")
                if n_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    yield batch[start:end].drop_columns(output_column).append_column(
                        output_column, pa.array(contents, pa.binary())
                    )
                    start, contents, n_bytes = end, [], 0

    schema = StructType([*df.schema.fields, StructField(output_column, BinaryType())])
    return df.withColumn(output_column, location).mapInArrow(read_batches, schema)


def find_files(
    spark: SparkSession, root: str, resolver: FileSystems, entries_per_task: int = 2000
) -> DataFrame:
    """Recursively list the files under ``root`` as a ``subpath`` column with a leading slash.

    Each task lists its assigned folders and stops descending once it has seen ``entries_per_task``
    entries. The next pass repartitions the remaining folders across all tasks, so a large day or
    export does not cause task skew. Raises an error if the root does not exist.
    """
    entry_schema = pa.schema([("subpath", pa.string()), ("is_file", pa.bool_())])

    def walk(batches: Batches) -> Iterator[dict]:
        assigned_folders = (
            subpath for batch in batches for subpath in batch["subpath"].to_pylist()
        )
        pending_folders, n_seen = collections.deque(), 0
        while True:
            folders = list(itertools.islice(assigned_folders, _MAX_CONCURRENT_REQUESTS))
            while (
                pending_folders
                and len(folders) < _MAX_CONCURRENT_REQUESTS
                and n_seen < entries_per_task
            ):
                folders.append(pending_folders.popleft())
            if not folders:
                break
            listings = map_requests(
                resolver.entries, [root + folder for folder in folders]
            )
            for folder, entries in zip(folders, listings):
                for name, is_file in entries:
                    n_seen += 1
                    if is_file or n_seen > entries_per_task:
                        yield {"subpath": f"{folder}/{name}", "is_file": is_file}
                    else:
                        pending_folders.append(f"{folder}/{name}")
        yield from ({"subpath": folder, "is_file": False} for folder in pending_folders)

    def walk_batches(batches: Batches) -> Batches:
        entries = walk(batches)
        while chunk := list(itertools.islice(entries, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, entry_schema)

    scratch = Scratch(spark)
    folders_df = spark.sql("SELECT '' AS subpath")
    files_df = folders_df.limit(0)
    while not folders_df.isEmpty():
        repartitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "subpath"
        )
        entries_df = scratch.save(
            repartitioned_df.mapInArrow(walk_batches, "subpath string, is_file boolean")
        )
        files_df = files_df.union(entries_df.filter("is_file").select("subpath"))
        folders_df = entries_df.filter("NOT is_file").select("subpath")
    return files_df
