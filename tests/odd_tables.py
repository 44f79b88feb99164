"""Small input tables of edge-case and malformed rows.

All data is synthetic, and the corrupt payloads and manifests are intentional.
"""

import functools
import json
from datetime import UTC, datetime, timedelta

from tests.builders import (
    NOON,
    ROOT,
    attached,
    body,
    make_attachment_ref,
    document,
    export,
    make_fetch,
    make_handoff_entries,
    manifest,
    make_file_path,
    run,
    make_stored_file,
    write_tables,
)

MS, MINUTE, HOUR, DAY = (
    timedelta(milliseconds=n) for n in (1, 60_000, 3_600_000, 86_400_000)
)
REPORT_ATTACHMENT = attached("a.csv")
REPAIR_ROOT = "s3://bucket/mend"

UNSAFE_NAMES = [
    "../../etc/list.csv",
    "D:\\scans\\a.csv",
    "folder/",
    ".....",
    " \xa0 ",
    "v1..2...csv",
    ".\x00.",
    "line\r\nbreak\x1f\x7f.csv",
    "tail.csv\n",
    'q"uo\\u001Fte?#%{}^[]<>~|`.csv',
    "=?UTF-8?Q?m=C3=A4rz=2Fliste.csv?=",
    "ы" * 200 + ".csv",
    "📦" * 70,
    "a." + "x" * 245,
    "a." + "я" * 200,
    "x" * 242 + "\ufffd\ufffd.c",
    "at 10:30 a+b=c*.tar.gz",
]
CLASHING_NAMES = [
    "a.csv",
    "a.csv",
    "a_1.csv",
    "a_3.csv",
    "a.csv",
    "a.csv",
    "A.csv",
    "a?.csv",
    "a#.csv",
]
CLASHING_NAMES += [
    "_manifest.json",
    "_manifest_1.json",
    ".hidden",
    ".hidden",
    "/",
    "attachment_14",
    "x.",
    "x.",
]

MALFORMED_MANIFESTS = {
    "utf16": document("x").decode().encode("utf-16"),
    "latin1": document("x", subject="é").decode().encode("latin-1"),
    "bom": b"\xef\xbb\xbf" + document("x"),
    "empty": b"",
    "cut": document("x")[:-5],
    "trailing": document("x") + b" x",
    "twice": document("x") + b"," + document("x"),
    "closing": document("x") + b"]",
    "quotes": document("x").replace(b'"', b"'"),
    "nan": document("x", extra=float("nan")),
    "raw_break": document("x", subject="a@b").replace(b"a@b", b"a\nb"),
    "zero_led": document("x").replace(b'"size": 7', b'"size": 07'),
    "array": b"[" + document("x") + b"]",
    "null": b"null",
    "text": json.dumps(document("x").decode()).encode(),
    "no_run": document("x").replace(b"run_id", b"Run_id"),
    "number": document("x", source=5),
    "null_subject": document("x", subject=None),
    "files_object": document("x", files={}),
    "files_text": document("x", files="[]"),
    "last_wrong": document("x")[:-1] + b', "run_id": null}',
    "null_file": document("x", files=[None]),
    "text_file": document("x", files=['{"name": "", "size": 1, "path": ""}']),
    "no_path": document("x", files=[{"name": "a", "size": 1}]),
    **{
        f"size_{n}": document("x", files=[{"name": "a", "size": size, "path": "p"}])
        for n, size in enumerate([5.0, "5", True, None])
    },
}
EDGE_CASE_MANIFESTS = {
    "padded": b" \n"
    + json.dumps(json.loads(document("padded", subject='é\\":')), indent=2).encode()
    + b"\r\n",
    "repeated": b'{"files": 5, "run_id": {"a": 1, "a": 2}, '
    + document("repeated", run_id="today")[1:],
    "extra": document(
        "extra",
        files=[{"path": "/in//x/", "size": -0, "name": "", "sheet": [1]}],
        more={"a": "b"},
    ),
    "escaped_key": document("escaped_key").replace(b"run_id", b"run\\u005fid"),
    "size_twice": document("size_twice").replace(b'"size"', b'"size": "many", "size"'),
}
SEARCH_STRINGS = [
    "{subject:сводка filename:a.csv} -label:workflow/processed",
    None,
    "\u3000",
    "(open",
    "larger:7 OR older_than:0d",
    "",
    "a\x1cb",
]
TIMESTAMP_STRINGS = [
    "2026-03-20T12:00:00Z",
    "2026-03-20T02:30:00-09:30",
    "2026-03-21T11:00:00.5+23:00",
    "1969-12-31T23:59:59.999999Z",
    "2026-03-20T12:00:00",
    "2026-03-20T12:00:00z",
    "2026-02-30T12:00:00Z",
    "2026-03-20T24:00:00Z",
    "2026-03-20T12:00:60Z",
    "2026-03-20T12:00:00.1234567Z",
    "2026-03-20T12:00:00Z\n",
    "soon",
]


def _trees():
    nested_part = functools.reduce(
        lambda acc, _: {"parts": [{}, acc]}, range(40), REPORT_ATTACHMENT
    )
    logo = attached("logo.png", mime_type="IMAGE/png", disposition=" Inline ; x=1")
    yield make_fetch("deep", nested_part)
    yield make_fetch("wide", *[{"parts": [attached(f"p{n}.csv")]} for n in range(12)])
    yield make_fetch(
        "forwarded",
        attached("fw.eml", parts=[attached("in.eml", parts=[REPORT_ATTACHMENT]), logo]),
        *[{}] * 9,
        REPORT_ATTACHMENT,
    )
    yield make_fetch(
        "hollow",
        attached("fw.eml", body={"attachmentId": ""}, parts=[REPORT_ATTACHMENT]),
        {**logo, "parts": [REPORT_ATTACHMENT]},
    )
    yield make_fetch("logo_only", logo)
    photo = attached("b.png", mime_type="image/png", disposition="inlined")
    yield make_fetch("shown", attached("a.pdf", disposition="inline"), photo)
    yield make_fetch(
        "root_file", payload=json.dumps(attached("a.csv", parts=[REPORT_ATTACHMENT]))
    )
    yield make_fetch("no_payload", payload=None, label_ids=None)
    yield make_fetch(
        "mistyped",
        5,
        None,
        attached(7),
        attached("t.csv", mimeType=3, headers="x", parts={"a": 1}),
    )
    mistyped_body = {"size": "9", "data": 4, "attachmentId": 1}
    yield make_fetch(
        "odd_bodies", attached("a.csv", body="x"), attached("b.csv", body=mistyped_body)
    )
    yield make_fetch(
        "unsafe", *map(attached, UNSAFE_NAMES), subject='say "hi"\\ \x0b\x1b\u2003now\n'
    )
    colliding_attachments = [
        attached(name, name.encode() * n) for n, name in enumerate(CLASHING_NAMES)
    ]
    yield make_fetch("clashing", *colliding_attachments, subject=" \xa0")
    for index, payload in enumerate(
        ["", "[]", "null", '{"parts": [', "{} {}", '{"a": NaN}']
    ):
        yield make_fetch(f"broken{index}", payload=payload)
    for index, raw_date in enumerate(
        [None, "", "12.5", "-5", "1" * 14, "١٢٣", "17\n", "0", "0000000000017"]
    ):
        yield make_fetch(f"dated{index}", REPORT_ATTACHMENT, internal_date=raw_date)


def _headers():
    subjects = [
        "=?UTF-8?B?0KHQstC+0A==?=\r\n =?utf-8?b?tNC60LA=?= за март",
        "=?koi8-r?Q?=F3=D7=CF=C4=CB=C1?= =?windows-1251?B?IOTt/w==?=",
        "a =?x-unknown?Q?caf=C3=A9_=FF?= b",
        "Re: INVOICE İ ΟΔΟΣ",
    ]
    report = attached("Сводка_ΟΔΟΣ.cafe\u0301-2.CSV")
    for index, subject in enumerate(subjects):
        yield make_fetch(
            f"header{index}", report, subject=subject, sender="billing@x.example"
        )
    headers = [{"name": "SUBJECT"}, {"name": "Subject", "value": "second"}]
    headers += [{"value": "x"}, {"name": "fRoM", "value": " A "}]
    yield make_fetch(
        "repeated_headers",
        payload=json.dumps({"headers": headers, "parts": [REPORT_ATTACHMENT]}),
    )


def _histories():
    duplicate_fetch = make_fetch(
        "refetched", make_attachment_ref("a.csv", "old"), label_ids=[None, "L1"]
    )
    yield from [duplicate_fetch, duplicate_fetch, duplicate_fetch]
    yield make_fetch("refetched", make_attachment_ref("a.csv", "tie"), label_ids=[])
    yield make_fetch("refetched", payload="{", fetched_at=NOON + DAY)
    yield make_fetch("moved_out", REPORT_ATTACHMENT)
    yield make_fetch(
        "moved_out", REPORT_ATTACHMENT, arrival=NOON - 400 * DAY, fetched_at=NOON + DAY
    )
    yield make_fetch("moved_in", REPORT_ATTACHMENT, arrival=NOON - 400 * DAY)
    yield make_fetch("moved_in", REPORT_ATTACHMENT, fetched_at=NOON + 3 * DAY)
    yield make_fetch("labelled", REPORT_ATTACHMENT, label_ids=["L1"])
    yield make_fetch("namesake", REPORT_ATTACHMENT, label_ids=["L2", None])
    yield make_fetch("ledgered", REPORT_ATTACHMENT)
    for name in ["missing", "null", "undecodable", "padded", "empty", "early", "tardy"]:
        yield make_fetch(
            f"body_{name}", make_attachment_ref("a.dat", name), attached("b.dat", b"")
        )
    yield make_fetch(
        "id_wins", attached("a.dat", body={"attachmentId": "missing", "data": "YQ"})
    )
    yield make_fetch("null_data", attached("a.dat", body={"data": None}))
    for name in ["done", "retried", "cut", "repeated", "expired"]:
        yield make_fetch(
            name,
            REPORT_ATTACHMENT,
            arrival=NOON - (30 * DAY if name == "expired" else HOUR),
        )


def _times():
    """Yield fetches for mailbox 2 that fall on day, hour, poll and burst boundaries."""
    dst_gap_at_midnight = datetime(2026, 3, 29, 1, tzinfo=UTC)
    dst_overlap_across_midnight = datetime(2006, 10, 29, 2, 45, tzinfo=UTC)
    dst_gap_in_session_zone = datetime(2026, 3, 8, 3, 30, tzinfo=UTC)
    arrivals = [
        dst_gap_at_midnight - MS,
        dst_gap_at_midnight,
        dst_overlap_across_midnight,
        dst_gap_in_session_zone,
    ]
    arrivals += [NOON, NOON, NOON + 30 * MINUTE, NOON + HOUR + MS, NOON + 80 * MINUTE]
    for index, arrival in enumerate(arrivals):
        fetched_at = arrival + (2 * HOUR if index % 2 else 30 * MINUTE)
        yield make_fetch(
            "deep" if index == 4 else f"t{index}",
            REPORT_ATTACHMENT,
            arrival=arrival,
            mailbox_id=2,
            fetched_at=fetched_at,
        )


def _make_repair_fetches():
    """Yield fetches for mailbox 3, whose stored copies are intact, corrupt, missing or modified."""
    yield from (
        make_fetch(name, REPORT_ATTACHMENT, attached("я.csv"), mailbox_id=3)
        for name in ["sound", "torn", "bare", "changed"]
    )
    yield make_fetch(
        "hopeless",
        REPORT_ATTACHMENT,
        make_attachment_ref("b.csv", "never"),
        mailbox_id=3,
    )


def _bodies():
    message_fetched_at = NOON + 5 * MINUTE
    return [
        *[body("refetched", "old")] * 2,
        *[body("refetched", "tie", b"\xfb\xff\xfe")] * 3,
        body("body_null", "null", body_data=None),
        body("body_undecodable", "undecodable", body_data="YWJj+"),
        body("body_padded", "padded", body_data="Y29udGVudA===="),
        body("body_empty", "empty", b""),
        body("body_early", "early", fetched_at=message_fetched_at - HOUR),
        body(
            "body_tardy",
            "tardy",
            fetched_at=message_fetched_at + HOUR + timedelta(microseconds=1),
        ),
        body("body_missing", "missing", mailbox_id=2),
        *(
            body("stray", f"s{n}", body_data=text)
            for n, text in enumerate(["A", "YQ\n", "Y=Q", "=", "Yé", "YR"])
        ),
    ]


def _exports():
    local_sink = {"sink": "local", "bucket_name": None}
    mark_options = {"mark_processed": True}
    uppercase_filters = {"subject_contains": "СВОДКА", "filename_contains": "ΟΔΟΣ"}
    return [
        export(1, attachment_pattern=r"\.csv$", **mark_options),
        export(
            2,
            base_path="/in//",
            from_email="SHOP.example",
            has_attachment=True,
            attachment_pattern="",
        ),
        export(
            3, base_path=None, **uppercase_filters, attachment_pattern=r"(?i)^\w+\."
        ),
        export(4, base_path="/".join(["k" * 190] * 5), zone_name="Asia/Kathmandu"),
        export(
            5,
            **local_sink,
            base_path="/srv//drop/",
            attachment_pattern=r"(?P<not_data>.)(?<!\.dat)\Z",
            **mark_options,
        ),
        export(6, **local_sink, base_path="/", label_suffix="six", **mark_options),
        export(
            7,
            mailbox_id=2,
            base_path="azores",
            zone_name="Atlantic/Azores",
            **mark_options,
            label_suffix="new",
        ),
        export(
            8,
            mailbox_id=2,
            base_path="island",
            zone_name="America/St_Johns",
            attachment_pattern="csv",
        ),
        export(9, **local_sink, mailbox_id=2, base_path="/srv/../late"),
        export(10, mailbox_id=99, base_path="nobody"),
        export(11, base_path="single", attachment_pattern=r"^p\d\.csv$"),
        export(
            12,
            mailbox_id=3,
            base_path="mend",
            attachment_pattern=r"(?a)^\w(x)?(?(1)y|\.)",
        ),
        *(
            export(20 + n, zone_name=zone)
            for n, zone in enumerate(
                ["", "+03:00", "PST", "europe/berlin", "Mars/Base"]
            )
        ),
        export(30, attachment_pattern="(a"),
        export(35, attachment_pattern=r"\p{L}"),
        export(31, sink="ftp"),
        export(32, bucket_name=""),
        export(33, **local_sink, base_path="relative"),
        export(34, **local_sink, base_path=None),
        *(export(40 + n, base_path=f"in{char}") for n, char in enumerate("#\\\n\x7f`")),
    ]


def _runs():
    replay_options = {
        "run_type": "manual",
        "run_id": "replay",
        "interval_end": NOON + HOUR,
    }
    invalid_options = [
        *({"lookback_days": text} for text in ["", "None", "-1", "2.5", "123456", "٣"]),
        *({"overwrite_flag": text} for text in ["", "yes", "2"]),
        *(
            {"date_to": text}
            for text in ["", "2026-3-5", "2026-02-30", " 2026-03-05", "0000-01-01"]
        ),
        {"date_from": "2026-03-02", "date_to": "2026-03-01"},
        {"date_from": "2026-03-01", "lookback_days": "x"},
    ]
    pick_modes = {3: "latest", 8: "latest", 11: "ALL"}
    return [
        *(
            run(n, n, pick_mode=pick_modes.get(n))
            for n in [1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 30, 77]
        ),
        run(9, 9, interval_end=NOON + 11 * DAY),
        run(
            101,
            1,
            **replay_options,
            overwrite_flag=" TRUE\t",
            date_from="2026-03-20",
            lookback_days="\xa03 ",
        ),
        run(
            102,
            2,
            **replay_options,
            overwrite_flag="1",
            date_from="2026-01-01",
            date_to="2026-03-20",
        ),
        run(
            103,
            7,
            **replay_options,
            overwrite_flag="0",
            date_from="2026-03-29",
            date_to="2026-03-29",
        ),
        run(104, 8, **replay_options, date_from="2006-10-29", date_to="2006-10-29"),
        run(
            105,
            1,
            run_id="crashed",
            run_state="failed",
            interval_end=NOON - DAY,
            lookback_days="99999",
        ),
        run(
            106,
            2,
            run_id="crashed",
            run_state="failed",
            interval_end=NOON - 6 * HOUR + 5 * MINUTE,
        ),
        *(
            run(200 + n, 1, run_id=f"bad{n}", **options)
            for n, options in enumerate(invalid_options)
        ),
        *(
            run(
                300 + n,
                1,
                run_id=f"d{n}",
                run_state="done",
                pick_mode=[None, "latest", "x"][n % 3],
            )
            for n in range(14)
        ),
    ]


def _manifests():
    keyless_files = [{"name": "a", "size": 1, "path": "//"}]
    yield manifest("done")
    yield from (
        manifest(name, make_file_path(name, root=REPAIR_ROOT))
        for name in ["sound", "bare", "changed", "hopeless"]
    )
    yield manifest("torn", make_file_path("torn", root=REPAIR_ROOT), b"{")
    blank_name_duplicates = [{"name": "\t", "size": 2, "path": "k"}] * 2
    yield manifest(
        "retried", run_id="today", subject=" two\n lines ", files=blank_name_duplicates
    )
    yield manifest("lost", run_id="crashed", written_at=NOON + 2 * DAY)
    yield manifest(
        "no_files",
        files=[],
        internal_date="2026-03-20T13:00:00Z",
        written_at=NOON + HOUR,
    )
    yield manifest("keyless", files=keyless_files, internal_date="2026-03-20T11:00:00Z")
    yield manifest("long_key", files=[{"name": "a", "size": 1, "path": "я" * 513}])
    yield manifest(
        "no_files", make_file_path("twin"), internal_date="2026-03-20T16:00:00+03:00"
    )
    yield manifest("done", make_file_path("done", root="s3://other/входящие 1"))
    yield manifest("done", make_file_path("done", day="2026-03-19"))
    yield manifest("done", make_file_path("done", day="2026-02-30"))
    yield manifest("done", f"{ROOT}//by hand/../_manifest.json")
    yield manifest(
        "local",
        make_file_path("local", root=""),
        files=keyless_files + [{"name": "a", "size": 0, "path": "/x/a *.csv"}],
    )
    yield from (
        manifest(name, data=data)
        for name, data in {**MALFORMED_MANIFESTS, **EDGE_CASE_MANIFESTS}.items()
    )
    yield from (
        manifest(f"at{n}", internal_date=text, written_at=NOON - MS)
        for n, text in enumerate(TIMESTAMP_STRINGS)
    )


def _files():
    return [
        make_stored_file(make_file_path("done", "a.csv")),
        make_stored_file(make_file_path("retried", "a.csv"), b"cont", NOON - HOUR),
        make_stored_file(make_file_path("cut", "a.csv"), b"", NOON - HOUR - MS),
        make_stored_file(make_file_path("repeated", "a.csv"), b"CONTENT", NOON + MS),
        make_stored_file(make_file_path("deep", "a.csv"), b"content and more"),
        make_stored_file(make_file_path("refetched", "a.csv"), b"\xfb"),
        make_stored_file(make_file_path("body_null", "a.dat")),
        make_stored_file(make_file_path("lost", "a.csv"), b"short"),
        make_stored_file("/x/a *.csv", b""),
        make_stored_file("/x/a b.csv"),
        make_stored_file("/top"),
        make_stored_file(make_file_path("sound", "a.csv", root=REPAIR_ROOT)),
        make_stored_file(
            make_file_path("changed", "a.csv", root=REPAIR_ROOT), b"Content"
        ),
        make_stored_file(
            make_file_path("hopeless", "a.csv", root=REPAIR_ROOT), b"stays"
        ),
    ]


def _handoffs():
    done_path = make_file_path("done")
    local_path = make_file_path("local", root="")
    path_lists = [
        [
            make_file_path("at2"),
            done_path,
            local_path,
            done_path,
            make_file_path("at3"),
            make_file_path("no_files"),
            make_file_path("retried"),
        ],
        [done_path, make_file_path("keyless")],
        [done_path],
        [make_file_path("keyless")],
        [make_file_path("at0"), make_file_path("at1"), make_file_path("at1")],
        [done_path, make_file_path("no_files"), make_file_path("twin")],
        [done_path, None],
        [done_path, make_file_path("at4")],
        [
            "s3://",
            "s3:///key",
            "s3://bucket",
            "s3://bucket/",
            "S3://bucket/key",
            "",
            "s3://b//k?x#y",
        ],
        [make_file_path(name) for name in EDGE_CASE_MANIFESTS],
        [done_path, make_file_path("cut"), make_file_path("long_key")],
    ]
    return [
        entry
        for n, paths in enumerate(path_lists)
        for entry in make_handoff_entries(300 + n, *paths)
    ] + [
        *make_handoff_entries(101, done_path, done_path),
        *make_handoff_entries(999, local_path),
    ]


def write(folder):
    """Write the tables into a folder and return its path."""
    processed_mark = {
        "mailbox_id": 1,
        "label_name": "workflow/processed",
        "run_key": 300,
        "marked_at": NOON,
    }
    label_names = {
        "L1": "workflow/processed",
        "L2": "workflow/processed",
        "L3": "Workflow/Processed/six",
    }
    return write_tables(
        folder,
        mail_messages=[
            *_trees(),
            *_headers(),
            *_histories(),
            *_times(),
            *_make_repair_fetches(),
        ],
        attachment_bodies=_bodies(),
        export_configs=_exports(),
        export_runs=_runs(),
        export_searches=[
            {"export_id": n, "search_string": text}
            for n, text in enumerate(SEARCH_STRINGS, 1)
        ],
        stored_manifests=list(_manifests()),
        stored_files=_files(),
        handoff_lists=_handoffs(),
        processed_marks=[
            {**processed_mark, "message_id": name}
            for name in ["ledgered", "ledgered", "gone"]
        ],
        mailbox_labels=[
            {
                "label_key": key,
                "mailbox_id": 1,
                "label_id": label_id,
                "label_name": name,
            }
            for key, (label_id, name) in enumerate(label_names.items())
        ],
    )
