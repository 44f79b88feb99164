"""Extract attachments from a message's JSON tree of MIME parts.

Spark schemas cannot represent arbitrarily nested trees, so a single Arrow UDF flattens the tree into
an array of parts. Built-in array expressions then determine which parts are attachments.
"""

import json
import re
import sys
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    startswith,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from mailsluice.functions.base64url import decode_base64url, decoded_length
from mailsluice.functions.encoded_words import decode_words

KeptParts = Literal["all", "named", "searched", "none"]

_PART_TYPE = pa.struct(
    [
        ("part_path", pa.string()),
        ("n_descendants", pa.int64()),
        ("mime_type", pa.string()),
        ("filename", pa.string()),
        ("decoded_name", pa.string()),
        ("disposition", pa.string()),
        ("attachment_id", pa.string()),
        ("has_data", pa.bool_()),
        ("data", pa.string()),
        ("declared_bytes", pa.int64()),
    ]
)
_MIME_TREE_TYPE = pa.struct(
    {
        "sender": pa.string(),
        "recipient": pa.string(),
        "subject": pa.string(),
        "parts": pa.list_(_PART_TYPE),
    }
)
_SEARCHABLE_MIME_TREE_TYPE = pa.struct(
    [
        *_MIME_TREE_TYPE,
        ("declared_total", pa.int64()),
        ("text_data", pa.list_(pa.string())),
    ]
)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _sanitize_text(value: object) -> str | None:
    if type(value) is not str:
        return None
    return value if value.isascii() else _LONE_SURROGATE.sub("\ufffd", value)


def _get_header(part: dict, header_name: str) -> str:
    headers = part.get("headers")
    for header in headers if type(headers) is list else ():
        if (
            type(header) is dict
            and type(name := header.get("name")) is str
            and name.lower() == header_name
        ):
            return _sanitize_text(header.get("value")) or ""
    return ""


def _build_part_record(path: str, part: dict, n_descendants: int) -> tuple:
    body = part.get("body")
    body = body if type(body) is dict else {}
    filename = _sanitize_text(part.get("filename")) or ""
    size = body.get("size")
    return (
        path,
        n_descendants,
        _sanitize_text(part.get("mimeType")) or "",
        filename,
        _sanitize_text(decode_words(filename)) if "=?" in filename else None,
        _get_header(part, "content-disposition"),
        _sanitize_text(body.get("attachmentId")) or None,
        "data" in body,
        _sanitize_text(body.get("data")) if filename else None,
        size if type(size) is int and abs(size) < 2**63 else None,
    )


def _parts(root: dict, named_only: bool) -> list[tuple]:
    """Flatten the MIME tree into part records in depth-first pre-order.

    Each selected part reserves its index on the first visit. Its record is built after its subtree
    has been traversed, when the descendant count is known.
    """
    records, stack = [], [("", root, None)]
    while stack:
        path, part, record_index = stack.pop()
        if record_index is not None:
            records[record_index] = _build_part_record(
                path[1:], part, len(records) - record_index - 1
            )
            continue
        if not named_only or _sanitize_text(part.get("filename")):
            stack.append((path, part, len(records)))
            records.append(None)
        children = part.get("parts")
        if type(children) is list:
            for child_index in reversed(range(len(children))):
                child = children[child_index]
                stack.append(
                    (
                        f"{path}.{child_index}",
                        child if type(child) is dict else {},
                        None,
                    )
                )
    return records


def _size_and_texts(root: dict) -> tuple[int, list[str]]:
    """Return the total declared size of all parts and the encoded data of text parts with no file name."""
    total_size, texts, stack = 0, [], [root]
    while stack:
        part = stack.pop()
        body, children = part.get("body"), part.get("parts")
        if type(children) is list:
            stack.extend(child for child in children if type(child) is dict)
        if type(body) is dict:
            total_size += size if type(size := body.get("size")) is int else 0
            is_text = (
                (_sanitize_text(part.get("mimeType")) or "").lower().startswith("text/")
            )
            if (
                is_text
                and not _sanitize_text(part.get("filename"))
                and (data := _sanitize_text(body.get("data")))
            ):
                texts.append(data)
    return max(-(2**63), min(total_size, 2**63 - 1)), texts


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_bounded_int(digits: str) -> int | None:
    """Parse an integer, or return None if it is longer than 20 characters.

    Python rejects integer strings with thousands of digits, and no field needs more than a long.
    """
    return int(digits) if len(digits) <= 20 else None


def _create_json_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_constant=_reject_json_constant, parse_int=_parse_bounded_int
    )


def _parse_nested_json(text: str) -> object:
    """Parse deeply nested JSON with the pure-Python scanner.

    The faster C scanner is limited by the C stack, whereas this one is limited only by memory.
    """
    decoder = _create_json_decoder()
    original_limit = sys.getrecursionlimit()
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    sys.setrecursionlimit(original_limit + 2 * (text.count("{") + text.count("[")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def flatten_mime_tree(payload: Column, part_selection: KeptParts) -> Column:
    """Return a struct of the decoded ``sender``, ``recipient`` and ``subject``, plus ``parts`` in pre-order.

    A null payload is treated as a tree with no parts. Any other payload that is not a single JSON
    object returns null. Fields with an unexpected type are treated as missing.

    Searches and deliveries need only the ``named`` parts, so containers and text bodies are usually
    filtered out inside the UDF and not counted as descendants. ``searched`` returns the named parts
    plus ``declared_total`` and ``text_data`` for evaluating search strings.
    """
    result_type = (
        _SEARCHABLE_MIME_TREE_TYPE if part_selection == "searched" else _MIME_TREE_TYPE
    )

    def flatten_payloads(payloads: pa.Array) -> pa.Array:
        fast_decode = _create_json_decoder().decode

        def decode_json(text: str) -> object:
            try:
                return fast_decode(text)
            except RecursionError:
                return _parse_nested_json(text)

        def parse_payload(text: str | None) -> tuple | None:
            try:
                root = {} if text is None else decode_json(text)
            except ValueError:
                return None
            if type(root) is not dict:
                return None
            return (
                _sanitize_text(decode_words(_get_header(root, "from"))),
                _sanitize_text(decode_words(_get_header(root, "to"))),
                _sanitize_text(decode_words(_get_header(root, "subject"))),
                (
                    []
                    if part_selection == "none" or text is None
                    else _parts(root, part_selection != "all")
                ),
                *(_size_and_texts(root) if part_selection == "searched" else ()),
            )

        return pa.array(
            [parse_payload(text) for text in payloads.to_pylist()], result_type
        )

    return arrow_udf(flatten_payloads, from_arrow_type(result_type))(payload)


def body_texts(text_data: Column) -> Column:
    """Decode the valid base64url bodies as UTF-8, substituting replacement characters for invalid bytes."""
    decodable = F.filter(text_data, lambda data: isnotnull(decoded_length(data)))
    return transform(
        decodable, lambda data: make_valid_utf8(decode_base64url(data).cast("string"))
    )


def _is_descendant(path: Column, ancestor_path: Column) -> Column:
    is_root_descendant = (ancestor_path == "") & (path != "")
    return is_root_descendant | startswith(path, concat(ancestor_path, lit(".")))


def _get_part_drop_reason(part: Column) -> Column:
    is_inline_image = part["mime_type"].rlike(r"(?i)\Aimage/") & part[
        "disposition"
    ].rlike(r"(?i)\A\p{IsWhite_Space}*+inline\p{IsWhite_Space}*+(;|\z)")
    is_missing_body = isnull(part["attachment_id"]) & ~part["has_data"]
    return when(is_missing_body, "no_body_source").when(is_inline_image, "inline_image")


def enclosing_paths(named_parts: Column) -> Column:
    """Return the part paths of attachments that contain nested parts, such as forwarded messages."""
    containers = F.filter(
        named_parts,
        lambda part: (part["n_descendants"] > 0) & isnull(_get_part_drop_reason(part)),
    )
    return containers["part_path"]


def get_drop_reason(named_part: Column, container_paths: Column) -> Column:
    """Return the reason a named part is dropped, or null if it is an attachment.

    Parts nested in an attachment are dropped because the parent is delivered whole. Parts without
    a body have no content to deliver, and inline images are assumed to be logos rather than reports.
    """
    is_nested = exists(
        container_paths, lambda path: _is_descendant(named_part["part_path"], path)
    )
    return when(is_nested, "inside_attachment").otherwise(
        _get_part_drop_reason(named_part)
    )
