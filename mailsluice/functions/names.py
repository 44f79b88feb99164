"""Tokenize, normalize, sanitize and deduplicate attachment file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_remove,
    concat,
    forall,
    is_valid_utf8,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from mailsluice.functions.columns import let
from mailsluice.functions.paths import MANIFEST_NAME, UNSAFE_KEY_CHAR_CLASS
from mailsluice.functions.text import trim_whitespace

# File systems allow 255 bytes per name; reserve eight for the numeric suffix added to duplicates.
MAX_NAME_BYTES = 247

# Runs of letters, numbers and safe punctuation, separated by single dots or spaces.
_SAFE_NAME_PATTERN = r"\A[\p{L}\p{N}_()-]++(?:[. ][\p{L}\p{N}_()-]++)*+\z"


def tokens(name: Column) -> Column:
    """Split a name into lowercase alphanumeric tokens."""
    normalized = regexp_replace(name, r"[^\p{L}\p{N}]+", " ")
    return array_remove(split(lower(normalized), " "), "")


def shape(name: Column) -> Column:
    """Replace each run of digits with ``#``, giving the name pattern shared by all instances of a report."""
    return regexp_replace(name, "[0-9]+", "#")


def _get_extension(name: Column) -> Column:
    has_extension = name.rlike(r"[^.]\.")
    return when(
        has_extension, concat(lit("."), substring_index(name, ".", -1))
    ).otherwise("")


def _get_stem(name: Column) -> Column:
    return left(name, length(name) - length(_get_extension(name)))


def _truncate_to_bytes(text: Column, max_bytes: Column) -> Column:
    """Truncate the text to at most ``max_bytes`` without splitting a multibyte character."""
    truncated = substr(text.cast("binary"), lit(1), max_bytes).cast("string")
    return when(is_valid_utf8(truncated), truncated).otherwise(
        left(text, length(truncated) - 1)
    )


def _sanitize_path_segment(name: Column) -> Column:
    segment = substring_index(substring_index(name, "/", -1), "\\", -1)
    return trim_whitespace(
        replace(regexp_replace(segment, r"\p{Cntrl}", ""), lit(".."))
    )


def _sanitize_for_s3_key(segment: Column, index: Column) -> Column:
    fallback_name = concat(lit("attachment_"), (index + 1).cast("string"))
    is_blank = segment.rlike(r"\A\.*\z")
    return when(is_blank, fallback_name).otherwise(
        regexp_replace(segment, UNSAFE_KEY_CHAR_CLASS, "_")
    )


def _truncate_filename(name: Column) -> Column:
    extension = _get_extension(name)
    max_stem_bytes = MAX_NAME_BYTES - octet_length(extension)
    return (
        when(octet_length(name) <= MAX_NAME_BYTES, name)
        .when(
            max_stem_bytes > 0,
            concat(_truncate_to_bytes(name, max_stem_bytes), extension),
        )
        .otherwise(_truncate_to_bytes(name, lit(MAX_NAME_BYTES)))
    )


def safe_names(names: Column) -> Column:
    """Sanitize an array of untrusted file names for use as path segments.

    Strips directories, control characters and ``..``, replaces characters that are unsafe in object
    keys with underscores, and truncates the stem of long names. A name that ends up blank falls back
    to one based on its array position. Arrays that are already safe, the common case, take a fast
    path with one check per name.
    """
    all_safe = forall(
        names,
        lambda name: (octet_length(name) <= MAX_NAME_BYTES)
        & name.rlike(_SAFE_NAME_PATTERN),
    )
    segments = transform(names, _sanitize_path_segment)
    return when(all_safe, names).otherwise(
        transform(transform(segments, _sanitize_for_s3_key), _truncate_filename)
    )


def distinct_names(names: Column) -> Column:
    """Add numeric suffixes to duplicates in an array of sanitized names so that no file overwrites another.

    Each name, in order, gets the first available of ``a.csv``, ``a_1.csv``, ``a_2.csv`` and so on;
    the manifest file name is reserved. This uses a fold rather than a rank because an original name
    may collide with a generated one. Arrays without duplicates, the common case, skip the fold.
    """

    def find_available_name(affixes: Column, used_names: Column) -> Column:
        numbers = sequence(lit(1), size(used_names)).cast("array<string>")
        candidates = transform(
            numbers, lambda number: concat(affixes[0], number, affixes[1])
        )
        return array_except(candidates, used_names)[0]

    def append_unique_name(used_names: Column, name: Column) -> Column:
        affixes = array(concat(_get_stem(name), lit("_")), _get_extension(name))
        numbered_name = let(
            affixes, lambda parts: find_available_name(parts, used_names)
        )
        return array_append(
            used_names,
            when(array_contains(used_names, name), numbered_name).otherwise(name),
        )

    reserved_names = array(lit(MANIFEST_NAME))
    all_unique = size(array_except(names, reserved_names)) == size(names)
    return when(all_unique, names).otherwise(
        F.slice(aggregate(names, reserved_names, append_unique_name), 2, size(names))
    )
