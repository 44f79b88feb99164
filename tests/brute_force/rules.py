"""Record-level parsing and validation rules for fetches, filenames, settings and manifests."""

import base64
import codecs
import email.header
import itertools
import json
import re
import string
import zoneinfo
from datetime import UTC, date, datetime, time, timedelta
from types import SimpleNamespace as Record

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
UNSAFE_CHARS = set('?#%{}^[]<>~|"`')
CONTROL_CHARS = {chr(code) for code in [*range(32), 127]}
MANIFEST_STRING_FIELDS = [
    "source",
    "message_id",
    "internal_date",
    "subject",
    "from",
    "run_id",
]
TIME_ZONES = zoneinfo.available_timezones()


def from_epoch_ms(epoch_ms):
    return EPOCH + timedelta(milliseconds=epoch_ms)


def micros(timestamp):
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def real_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def load_json(text):
    return json.loads(text, parse_constant=int)


def field(node, key, expected_type):
    value = node.get(key) if isinstance(node, dict) else None
    return value if type(value) is expected_type else None


def decode_header(text):
    def decode_encoded_words(match):
        chunks = []
        for data, charset in email.header.decode_header(" ".join(match[0].split())):
            try:
                codecs.lookup(charset)
            except LookupError:
                charset = "utf-8"
            chunks.append(data.decode(charset, "replace"))
        return "".join(chunks)

    encoded_word = r"=\?[^?]+\?[bBqQ]\?[^?]*\?="
    return re.sub(rf"{encoded_word}(\s*{encoded_word})*", decode_encoded_words, text)


def header(part, name):
    values = [
        field(entry, "value", str)
        for entry in field(part, "headers", list) or []
        if (field(entry, "name", str) or "").lower() == name
    ]
    return (values and values[0]) or ""


def body_bytes(text):
    """Decode a base64url body into ``(status, data)``, where data is None unless the status is "ok"."""
    if text is None:
        return "no_data", None
    unpadded = text.rstrip("=")
    if len(unpadded) % 4 == 1 or not set(unpadded) <= set(
        string.ascii_letters + string.digits + "-_"
    ):
        return "undecodable", None
    return "ok", base64.urlsafe_b64decode(unpadded + "==")


def walk_mime_parts(node, path=(), inside_attachment=False):
    """Flatten a MIME tree in pre-order, recording an exclusion reason on each part that is not an attachment."""
    body = field(node, "body", dict) or {}
    part = Record(
        path=".".join(map(str, path)),
        depth=len(path),
        filename=field(node, "filename", str) or "",
        mime_type=field(node, "mimeType", str) or "",
        attachment_id=field(body, "attachmentId", str) or None,
        data=field(body, "data", str),
        size=field(body, "size", int),
    )
    is_inline = (
        header(node, "content-disposition").partition(";")[0].strip().lower()
        == "inline"
    )
    exclusion_reasons = {
        "unnamed": not part.filename,
        "inside_attachment": inside_attachment,
        "no_body_source": not part.attachment_id and "data" not in body,
        "inline_image": is_inline and part.mime_type[:6].lower() == "image/",
    }
    part.reason = first_true_key(exclusion_reasons)
    descendants = [
        descendant
        for index, child in enumerate(field(node, "parts", list) or [])
        for descendant in walk_mime_parts(
            child, (*path, index), inside_attachment or part.reason is None
        )
    ]
    part.n_descendants = len(descendants)
    return [part, *descendants]


def first_true_key(conditions):
    return next((name for name, condition in conditions.items() if condition), None)


def read_fetch(row):
    """Parse a raw fetch into a record with MIME parts and decoded headers, or return None if it is invalid."""
    try:
        root = {} if row.payload is None else load_json(row.payload)
    except ValueError:
        return None
    if not isinstance(root, dict) or not re.fullmatch(
        "[0-9]{1,13}", row.internal_date or ""
    ):
        return None
    parts = [] if row.payload is None else walk_mime_parts(root)
    attachments = [part for part in parts if part.reason is None]
    for att_no, attachment in enumerate(attachments, 1):
        attachment.att_no = att_no
    return Record(
        **{**vars(row), "label_ids": row.label_ids or []},
        key=(row.mailbox_id, row.message_id),
        arrival_ms=int(row.internal_date),
        sender=decode_header(header(root, "from")),
        recipient=decode_header(header(root, "to")),
        subject=decode_header(header(root, "subject")),
        parts=parts,
        attachments=attachments,
    )


def one_line(text):
    """Collapse and trim whitespace, except U+001C to U+001F, which Python treats as whitespace but Unicode does not."""
    return re.sub(r"[^\S\x1c-\x1f]+", " ", text).strip(" ")


def name_tokens(name):
    groups = itertools.groupby(name, str.isalnum)
    return {"".join(chars).lower() for is_word, chars in groups if is_word}


def split_extension(name):
    stem, dot, suffix = name.rpartition(".")
    return (stem, dot + suffix) if stem.strip(".") else (name, "")


def safe_name(name, att_no):
    basename = decode_header(name).replace("\\", "/").rpartition("/")[2]
    sanitized = "".join(
        basename.translate(dict.fromkeys(map(ord, CONTROL_CHARS))).split("..")
    ).strip()
    if not sanitized.strip("."):
        return f"attachment_{att_no}"
    stem, extension = split_extension(
        sanitized.translate(dict.fromkeys(map(ord, UNSAFE_CHARS), "_"))
    )
    if len(extension.encode()) >= 247:
        stem, extension = stem + extension, ""
    while len((stem + extension).encode()) > 247:
        stem = stem[:-1]
    return stem + extension


def stored_names(safe_names):
    used_names = ["_manifest.json"]
    for name in safe_names:
        candidates = [name] + [
            "{0}_{2}{1}".format(*split_extension(name), n) for n in range(1, 999)
        ]
        used_names.append(
            next(candidate for candidate in candidates if candidate not in used_names)
        )
    return used_names[1:]


def compiles(pattern):
    try:
        return bool(re.compile(pattern))
    except re.error:
        return False


def parse_export(row):
    export = Record(**vars(row))
    base_path = row.base_path or ""
    export.zone_name = "Europe/Moscow" if row.zone_name is None else row.zone_name
    export.problem = first_true_key(
        {
            "zone": export.zone_name not in TIME_ZONES,
            "pattern": not compiles(row.attachment_pattern or ""),
            "location": not {
                "s3": row.bucket_name,
                "local": base_path.startswith("/"),
            }.get(row.sink),
            "prefix": row.sink == "s3"
            and set(base_path) & (UNSAFE_CHARS | CONTROL_CHARS | {"\\"}),
        }
    )
    export.bucket = f"s3://{row.bucket_name}" if row.sink == "s3" else ""
    export.root = "/".join([export.bucket, *filter(None, base_path.split("/"))])
    export.label = "/".join(filter(None, ["workflow/processed", row.label_suffix]))
    export.zone = None if export.problem else zoneinfo.ZoneInfo(export.zone_name)
    return export


def parse_run(row, export):
    run = Record(**vars(row), export=export)
    default_lookback = 0 if export and export.sink == "local" else 7
    lookback_days = (
        str(default_lookback)
        if row.lookback_days is None
        else row.lookback_days.strip()
    )
    overwrite_flag = (
        "0" if row.overwrite_flag is None else row.overwrite_flag.strip().lower()
    )
    dates = [text for text in (row.date_from, row.date_to) if text is not None]
    run.problem = first_true_key(
        {
            "export": export is None,
            "lookback": not re.fullmatch("[0-9]{1,5}", lookback_days),
            "overwrite": overwrite_flag not in ("true", "1", "false", "0"),
            "date": not all(map(real_date, dates)),
            "reversed": dates != sorted(dates),
        }
    )
    if run.problem is None:
        run.lookback, run.overwrite = int(lookback_days), overwrite_flag in (
            "true",
            "1",
        )
        run.warned = bool(dates) and run.lookback != default_lookback
        run.window = window(run, run.lookback)
        run.probe_window = window(run, 7 if row.lookback_days is None else run.lookback)
    return run


def window(run, lookback_days):
    def get_day_start(day, offset_days):
        return int(
            datetime.combine(
                day + timedelta(offset_days), time(), run.export.zone
            ).timestamp()
        )

    if run.date_from is None and run.date_to is None:
        return (
            get_day_start(
                run.interval_end.astimezone(run.export.zone).date(), -lookback_days
            ),
            None,
        )
    return (
        run.date_from and get_day_start(real_date(run.date_from), 0),
        run.date_to and get_day_start(real_date(run.date_to), 1),
    )


def inside(bounds, epoch_ms):
    start_s, end_s = bounds
    return (start_s is None or start_s * 1000 <= epoch_ms) and (
        end_s is None or epoch_ms < end_s * 1000
    )


def get_manifest_error(data):
    try:
        document = load_json(data.decode())
    except UnicodeDecodeError:
        return "encoding"
    except ValueError:
        return "json"
    if not isinstance(document, dict):
        return "not_object"
    schema = {**dict.fromkeys(MANIFEST_STRING_FIELDS, str), "files": list}
    if schema.keys() - document.keys():
        return "missing_key"
    if any(
        field(document, key, expected_type) is None
        for key, expected_type in schema.items()
    ):
        return "wrong_type"
    for entry in document["files"]:
        if None in (
            field(entry, "name", str),
            field(entry, "size", int),
            field(entry, "path", str),
        ):
            return "bad_file"
    return None


def parse_layout_path(path):
    """Return the root, partition date and folder ID, or three Nones if the path does not match the storage layout."""
    segments = path.rsplit("/", 3)
    if (
        len(segments) == 4
        and all(segments[2:])
        and segments[1][:3] == "dt="
        and real_date(segments[1][3:])
    ):
        return segments[0], real_date(segments[1][3:]), segments[2]
    return None, None, None


def iso_micros(text):
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    try:
        return (
            micros(datetime.fromisoformat(text))
            if re.fullmatch(pattern, text, re.A)
            else None
        )
    except ValueError:
        return None


def full_path(manifest_path, listed_path):
    if not manifest_path.startswith("s3://"):
        return listed_path
    key = "/".join(filter(None, listed_path.split("/")))
    return (
        f"s3://{manifest_path.split('/')[2]}/{key}"
        if 0 < len(key.encode()) <= 1024
        else None
    )


def parse_manifest(row):
    path = row.manifest_path
    manifest = Record(
        **vars(row),
        path=path,
        problem=get_manifest_error(row.manifest_bytes),
        run_id=None,
    )
    if manifest.problem is None:
        document = load_json(row.manifest_bytes.decode())
        manifest.document, manifest.files = document, document["files"]
        manifest.run_id, manifest.message_id = (
            document["run_id"],
            document["message_id"],
        )
        manifest.root, manifest.dt, manifest.folder_id = parse_layout_path(path)
        manifest.instant_us = iso_micros(document["internal_date"])
        manifest.full_paths = [
            full_path(path, entry["path"]) for entry in manifest.files
        ]
        manifest.n_bytes = sum(entry["size"] for entry in manifest.files)
    return manifest
