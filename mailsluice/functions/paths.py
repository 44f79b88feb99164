"""Build and parse paths in the store layout, ``<root>/dt=<day>/<message id>/<name>``.

Paths are treated as literal strings, with no URL encoding, URL decoding or glob expansion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    split_part,
    substr,
    substring,
    substring_index,
    when,
)

from mailsluice.functions.times import parse_strict_date

MANIFEST_NAME = "_manifest.json"
S3_SCHEME = "s3://"
MAX_KEY_BYTES = 1024

# Characters excluded from object keys because they break URL parsers.
UNSAFE_KEY_CHARS = '?#%{}^[]<>~|"`'
UNSAFE_KEY_CHAR_CLASS = "[" + "".join("\\" + char for char in UNSAFE_KEY_CHARS) + "]"


def is_s3(path: Column) -> Column:
    """Return whether the path refers to an S3 object rather than a local file."""
    return path.startswith(S3_SCHEME)


def s3_bucket(path: Column) -> Column:
    """Return the bucket of an ``s3://`` path, or an empty string if it has none."""
    return substring_index(substr(path, lit(len(S3_SCHEME) + 1)), "/", 1)


def s3_key(path: Column) -> Column:
    """Return the object key of an ``s3://`` path verbatim, or an empty string if it has none."""
    return substr(path, length(s3_bucket(path)) + len(S3_SCHEME) + 2)


def without_stray_slashes(path: Column) -> Column:
    """Collapse repeated slashes and strip leading and trailing slashes."""
    return array_join(array_remove(split(path, "/"), ""), "/")


def join_path(folder: Column, name: Column) -> Column:
    """Join a folder path and a name with a slash."""
    return concat(folder, lit("/"), name)


def parent(path: Column) -> Column:
    """Return the path up to its last slash, or an empty string if it has no slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def build_message_folder(root: Column, day: Column, message_id: Column) -> Column:
    """Build the path of the folder that contains a message's files and manifest."""
    return join_path(concat(root, lit("/dt="), day.cast("string")), message_id)


def build_manifest_path(folder: Column) -> Column:
    """Build the path of the manifest in a folder."""
    return join_path(folder, lit(MANIFEST_NAME))


def layout_columns(path: Column) -> dict[str, Column]:
    """Parse ``root_path``, ``dt`` and ``folder_id`` from a path. All are null if it does not match the layout."""
    relative_path = substring_index(path, "/", -3)
    root_length = length(path) - length(relative_path) - 1
    matches_layout = relative_path.rlike(r"\Adt=[\d-]{10}/[^/]+/[^/]") & (
        root_length >= 0
    )
    partition_date = when(
        matches_layout, parse_strict_date(substring(relative_path, 4, 10))
    )
    return {
        "root_path": when(partition_date.isNotNull(), left(path, root_length)),
        "dt": partition_date,
        "folder_id": when(
            partition_date.isNotNull(), split_part(relative_path, lit("/"), lit(2))
        ),
    }


def resolve_listed_path(manifest_path: Column, listed_path: Column) -> Column:
    """Return the full path of a file listed in a manifest, or null if its S3 key is empty or too long.

    Keys are resolved against the manifest's current bucket, so folders copied to another bucket still work.
    """
    key = without_stray_slashes(listed_path)
    s3_path = concat(lit(S3_SCHEME), join_path(s3_bucket(manifest_path), key))
    return when(~is_s3(manifest_path), listed_path).when(
        octet_length(key).between(1, MAX_KEY_BYTES), s3_path
    )


def is_valid_path(path: Column) -> Column:
    """Return whether the path is absolute or has an S3 bucket and key, and contains no NUL characters."""
    return path.rlike(r"\A(?:s3://[^/\x00]+)?/[^\x00]+\z")


def to_local_subpath(path: Column) -> Column:
    """Map a full path to a subpath of a local directory that emulates all S3 buckets and the disk.

    The segments '', '.' and '..' are escaped with '%' to prevent path traversal and collisions.
    """
    relative_path = regexp_replace(
        regexp_replace(path, r"\A/", "disk/"), r"\As3://", "s3/"
    )
    return concat(
        lit("/"), regexp_replace(relative_path, r"/(%*\.{0,2})(?![^/])", "/%$1")
    )


def from_local_subpath(subpath: Column) -> Column:
    """Convert a local subpath back to its full path; the inverse of ``to_local_subpath``."""
    unescaped = regexp_replace(subpath, r"/%(%*\.{0,2})(?![^/])", "/$1")
    return regexp_replace(
        regexp_replace(unescaped, r"\A/s3/", S3_SCHEME), r"\A/disk/", "/"
    )
