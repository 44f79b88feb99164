"""Builders for test input rows. All messages, names and contents are synthetic."""

import base64
import itertools
import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mailsluice.sources.schemas import SCHEMAS

NOON = datetime(2026, 3, 20, 12, tzinfo=UTC)
ROOT = "s3://bucket/in"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_numbers = itertools.count(1)


def epoch_ms(timestamp):
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def encode_base64url(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def attached(name, data=b"content", mime_type="text/csv", disposition=None, **fields):
    """Build a MIME attachment part with inline data, unless ``body`` is overridden."""
    headers = (
        [{"name": "Content-Disposition", "value": disposition}] if disposition else []
    )
    body = {"size": len(data), "data": encode_base64url(data)}
    return {
        "mimeType": mime_type,
        "filename": name,
        "headers": headers,
        "body": body,
        **fields,
    }


def make_attachment_ref(name, attachment_id):
    """Build a MIME attachment part that references a separately ingested body."""
    return attached(name, body={"size": 1, "attachmentId": attachment_id})


def make_fetch(
    message_id,
    *parts,
    arrival=NOON,
    sender="feeds@shop.example",
    subject="Stock",
    **overrides,
):
    headers = [{"name": "From", "value": sender}, {"name": "Subject", "value": subject}]
    return {
        "fetch_id": next(_numbers),
        "mailbox_id": 1,
        "message_id": message_id,
        "fetched_at": arrival + timedelta(minutes=5),
        "internal_date": str(epoch_ms(arrival)),
        "label_ids": ["INBOX"],
        "payload": json.dumps(
            {"mimeType": "multipart/mixed", "headers": headers, "parts": parts}
        ),
        **overrides,
    }


def body(message_id, attachment_id, data=b"fetched", **overrides):
    defaults = {
        "mailbox_id": 1,
        "fetched_at": NOON + timedelta(minutes=6),
        "body_data": encode_base64url(data),
    }
    return {
        **defaults,
        "message_id": message_id,
        "attachment_id": attachment_id,
        **overrides,
    }


def export(export_id, **overrides):
    defaults = {
        "mailbox_id": 1,
        "source_name": "shop",
        "sink": "s3",
        "bucket_name": "bucket",
        "base_path": "in",
    }
    return {**defaults, "export_id": export_id, **overrides}


def run(run_key, export_id, **overrides):
    defaults = {
        "run_id": "today",
        "run_type": "scheduled",
        "run_state": "due",
        "try_number": 1,
        "interval_end": NOON,
    }
    return {**defaults, "run_key": run_key, "export_id": export_id, **overrides}


def make_file_path(message_id, name="_manifest.json", day="2026-03-20", root=ROOT):
    return f"{root}/dt={day}/{message_id}/{name}"


def document(message_id, **fields):
    """Return the JSON bytes of a manifest that lists one file."""
    file_entry = {
        "name": "a.csv",
        "size": 7,
        "path": f"in/dt=2026-03-20/{message_id}/a.csv",
    }
    defaults = {
        "source": "shop",
        "message_id": message_id,
        "internal_date": "2026-03-20T15:00:00+03:00",
        "subject": "Stock",
        "from": "feeds@shop.example",
        "run_id": "yesterday",
        "files": [file_entry],
    }
    return json.dumps({**defaults, **fields}, ensure_ascii=False).encode()


def manifest(message_id, path=None, data=None, written_at=NOON, **fields):
    data = document(message_id, **fields) if data is None else data
    return {
        "manifest_path": path or make_file_path(message_id),
        "written_at": written_at,
        "manifest_bytes": data,
    }


def make_stored_file(path, data=b"content", written_at=NOON):
    return {"file_path": path, "written_at": written_at, "file_bytes": data}


def make_handoff_entries(run_key, *paths):
    return [
        {"entry_id": next(_numbers) * 3, "run_key": run_key, "manifest_path": path}
        for path in paths
    ]


def make_arrow_table(name, rows):
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write all input tables as Parquet and return the folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder, name, rows):
    """Write the rows to a new Parquet file in a landing folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), f"{folder}/{uuid.uuid4().hex}.parquet")
