"""Tests for search string validation and matching against a small set of synthetic messages."""

import json
import random
from datetime import timedelta

import pytest

from mailsluice.operators.search_string import check_search_strings
from mailsluice.plans.search import mail_search_string
from tests.brute_force.searches import ParsedSearch
from tests.builders import (
    NOON,
    attached,
    export,
    make_fetch,
    make_dataframe,
    run,
    write_tables,
)

EXPECTED_MATCHES = {
    "from:SHOP.example": "ac",
    "to:desk@": "c",
    "has:attachment -from:billing@": "ac",
    "-has:attachment": "",
    "filename:stock": "a",
    "filename:stock_7.CSV": "a",
    "filename:csv.7": "",
    'filename:"..."': "",
    "stock": "a",
    "restock": "b",
    "ПРИВЕТ": "c",
    "content": "",
    r'subject:"daily \"stock\""': "a",
    'subject:"re:" OR subject:сводка': "bc",
    "filename:csv from:billing OR subject:сводка": "b",
    "filename:csv AND from:shop": "a",
    "subject:(sheet daily)": "a",
    "subject:{invoice from:nobody сводка}": "bc",
    "-( from:shop -{in:inbox} )": "ab",
    '"OR not"': "c",
    "label:Seen/It": "a",
    "-label:seen -label:seen/it": "bc",
    "in:anywhere": "",
    "label:BOOKED": "b",
    f"before:{int(NOON.timestamp())}": "c",
    f"after:{int(NOON.timestamp())}": "ab",
    "newer_than:2d": "ab",
    "older_than:2D": "c",
    "larger:1k": "b",
    "smaller:8": "a",
    "smaller:20": "ac",
    " ": "abc",
    "(" * 2000 + "sheet" + ")" * 2000: "a",
}
REJECTED_SEARCHES = [
    *[
        "OR a",
        "a OR",
        "a AND OR b",
        "{a OR b}",
        "(a",
        "a)",
        "{a)",
        "()",
        "(a)(b)",
        "--a",
        "a - b",
        "from:AND",
    ],
    *[
        'subject:"open',
        'subject:""',
        '"a"b',
        "from:",
        "a:b:c",
        "is:unread",
        "has:drive",
        "newer_than:7",
    ],
    *["after:soon", "before:2026/03/20", "after:12345678901", "larger:٣"],
]


def strings(search_strings):
    return [
        {"export_id": n, "search_string": text} for n, text in enumerate(search_strings)
    ]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    """Map each search string to its matching message IDs, running each as an export of the same mailbox."""
    headers = {
        "From": "feeds@shop.example",
        "Subject": "Сводка OR not",
        "To": "desk@house.example",
    }
    parts = [attached("c.pdf"), attached("", "Привет".encode(), "Text/plain")]
    payload = {
        "headers": [{"name": n, "value": v} for n, v in headers.items()],
        "parts": parts,
    }
    folder = write_tables(
        tmp_path_factory.mktemp("searches"),
        mail_messages=[
            make_fetch(
                "a",
                attached("old-stock_7.csv"),
                subject='Daily "stock" sheet',
                label_ids=["L1", "INBOX"],
            ),
            make_fetch(
                "b",
                attached("restock.csv", bytes(1025)),
                sender="billing@bank.example",
                subject="Re: invoice",
            ),
            make_fetch(
                "c",
                payload=json.dumps(payload),
                arrival=NOON - timedelta(days=3),
                label_ids=[None, "L2"],
            ),
        ],
        mailbox_labels=[
            *(
                {
                    "label_key": n,
                    "mailbox_id": n,
                    "label_id": f"L{n}",
                    "label_name": "seen/it",
                }
                for n in (1, 2)
            ),
            {
                "label_key": 3,
                "mailbox_id": 1,
                "label_id": "INBOX",
                "label_name": "INBOX",
            },
        ],
        processed_marks=[
            {
                "mailbox_id": 1,
                "message_id": "b",
                "label_name": "booked",
                "run_key": 0,
                "marked_at": NOON,
            }
        ],
        export_configs=[
            export(n, from_email="overridden") for n in range(len(EXPECTED_MATCHES))
        ],
        export_runs=[run(n, n) for n in range(len(EXPECTED_MATCHES))],
        export_searches=strings(EXPECTED_MATCHES),
    )
    rows = mail_search_string(spark, folder).collect()
    return {
        text: "".join(sorted(row.message_id for row in rows if row.run_key == n))
        for n, text in enumerate(EXPECTED_MATCHES)
    }


@pytest.mark.parametrize("text", EXPECTED_MATCHES, ids=lambda text: text[:50])
def test_search_matches_expected_messages(found, text):
    assert found[text] == EXPECTED_MATCHES[text]


def test_invalid_searches_are_rejected_with_reason(spark):
    results = check_search_strings(
        make_dataframe(spark, "export_searches", strings(REJECTED_SEARCHES))
    ).collect()
    assert [
        row.search_string
        for row in results
        if row.status != "invalid" or not row.reason
    ] == []


def test_validation_matches_reference_parser_on_random_strings(spark):
    rng = random.Random(0)
    fragments = [*'    aaa(){}-"\\:\xa0', "AND", " OR ", "to:", "larger:", "7", "k"]
    search_strings = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    result_df = check_search_strings(
        make_dataframe(spark, "export_searches", strings(search_strings))
    )
    for text, status, n_terms in result_df.select(
        "search_string", "status", "n_terms"
    ).collect():
        expected = ParsedSearch(text)
        assert (status, n_terms) == (
            expected.status,
            len(expected.terms) if expected.status == "ok" else None,
        ), text
