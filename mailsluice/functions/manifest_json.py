"""The manifest document: written, strictly checked and read with built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    equal_null,
    forall,
    from_json,
    is_valid_utf8,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

from mailsluice.functions.columns import let

# The text fields of a manifest, in the order in which they are written; "files" follows them.
TEXT_FIELDS = ("source", "message_id", "internal_date", "subject", "from", "run_id")

# Everything is read as text, which accepts any JSON value, so one odd field cannot derail the rest.
_MANIFEST_SCHEMA = ", ".join(f"`{field}` string" for field in (*TEXT_FIELDS, "files"))
_FILE_ENTRY_SCHEMA = "struct<name: string, size: string, path: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_FILE_ENTRY_PATTERN = rf'\{{"name": {_JSON_STRING_PATTERN}, "size": (?:0|[1-9]\d{{0,17}}), "path": {_JSON_STRING_PATTERN}\}}'
_CANONICAL_MANIFEST_PATTERN = (
    r"\A\{"
    + "".join(f'"{field}": {_JSON_STRING_PATTERN}, ' for field in TEXT_FIELDS)
    + rf'"files": \[(?:{_FILE_ENTRY_PATTERN}(?:, {_FILE_ENTRY_PATTERN})*+)?\]\}}\z'
)


def _lower_hex_escapes(text: Column) -> Column:
    for digit in "ABCDEF":
        text = regexp_replace(
            text, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return text


def to_manifest_json(value: Column) -> Column:
    """JSON spelt as consumers of manifests know it: a space after separators, and lower-case escapes."""
    up_to_separator = r'\G(?:[^",:]+|"(?:[^"\\]+|\\.)*+")*+[,:]'
    spaced = regexp_replace(to_json(value), up_to_separator, "$0 ")
    return let(
        spaced,
        lambda text: when(text.contains("\\u00"), _lower_hex_escapes(text)).otherwise(
            text
        ),
    )


def _is_single_json_value(text: Column) -> Column:
    """``from_json`` ignores trailing text, so a marker is put behind the value and must survive."""
    marker = xxhash64(text).cast("string")
    pair = concat(lit("["), text, lit(","), marker, lit("]"))
    rest = F.slice(from_json(pair, "array<string>", _STRICT_JSON_OPTIONS), 2, 2)
    return equal_null(rest, array(marker))


def _blank_string_values(text: Column) -> Column:
    """The JSON with its string values emptied: a field then reads as '' only if it is a string."""
    content = r'(?:[^"\\]++|\\.)*+'
    return regexp_replace(text, rf'("{content}"\s*+:)|("){content}(")', "$1$2$3")


def _is_file_entry(entry: Column) -> Column:
    typed = (concat(entry["name"], entry["path"]) == "") & entry["size"].rlike(
        r"\A-?\d+\z"
    )
    return coalesce(typed, lit(False))


def _get_type_error(fields: Column) -> Column:
    typed = (concat(*(fields[name] for name in TEXT_FIELDS)) == "") & fields[
        "files"
    ].startswith("[")
    entries = transform(
        from_json(fields["files"], "array<string>"),
        lambda text: from_json(text, _FILE_ENTRY_SCHEMA),
    )
    return when(typed, when(~forall(entries, _is_file_entry), "bad_file")).otherwise(
        "wrong_type"
    )


def _get_schema_error(skeleton: Column) -> Column:
    absent = array_except(lit([*TEXT_FIELDS, "files"]), json_object_keys(skeleton))
    return when(size(absent) > 0, "missing_key").otherwise(
        let(from_json(skeleton, _MANIFEST_SCHEMA), _get_type_error)
    )


def get_manifest_error(data: Column) -> Column:
    """The first thing wrong with a manifest's bytes; null if they are valid, or null themselves.

    A document spelt the way deliveries write it passes on one regular expression. Only
    the others are taken apart to see whether and how they are damaged.
    """
    text = data.cast("string")
    return (
        when(~is_valid_utf8(text), "encoding")
        .when(text.isNull() | text.rlike(_CANONICAL_MANIFEST_PATTERN), None)
        .when(~_is_single_json_value(text), "json")
        .when(~text.rlike(r"\A\s*+\{"), "not_object")
        .otherwise(let(_blank_string_values(text), _get_schema_error))
    )


def manifest_fields(data: Column) -> Column:
    """The fields of a valid manifest as a struct; ``files`` stays JSON until it is needed."""
    return from_json(data.cast("string"), _MANIFEST_SCHEMA)


def file_entries(files_json: Column) -> Column:
    """The ``files`` of a valid manifest as an array of ``name``, ``size`` (text) and ``path``."""
    return from_json(files_json, f"array<{_FILE_ENTRY_SCHEMA}>")
