"""Tests that point lookups find keys in any day partition and scale with key count, not history size."""

import dataclasses
from datetime import timedelta

import pytest

from mailsluice import Export, Exporter, LandedMail, Run, file_store
from mailsluice.jobs.ledger import Ledger
from mailsluice.operators.contents import decode_bodies
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.sinks.day_index import DayIndex
from mailsluice.support.spans import KEY_HASH_LAYOUT, near_hashes, with_key_hash
from tests.builders import NOON, attached, make_fetch, make_dataframe
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, corrupt_files

N_ENTRIES = 1_500_000


def messages(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id % 7 AS mailbox_id",
        "hex(id) AS message_id",
        "date_from_unix_date(int(id % 1000)) AS day",
    )


def get_rows_read_per_scan(df):
    """Return the number of rows read by each file scan of an already executed DataFrame."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index = DayIndex(spark, str(tmp_path_factory.mktemp("index")), MESSAGE_KEY)
    index.add(messages(spark, N_ENTRIES))
    assert len(index.table.versions().inputFiles()) > 1
    return index


@pytest.mark.parametrize("n_keys, n_scans", [(5, 1), (300, 3), (2000, 1)])
def test_lookup_reads_at_most_one_page_per_key(
    spark, index, configure, n_keys, n_scans
):
    configure({"spark.sql.adaptive.enabled": False})
    keys_df = with_key_hash(messages(spark, n_keys), MESSAGE_KEY)
    pruned_df = near_hashes(index.table.versions(), keys_df)
    assert (
        keys_df.join(pruned_df, "key_hash").filter("day_no = unix_date(day)").count()
        == n_keys
    )
    (sum_df := pruned_df.groupBy().sum("day_no")).collect()
    assert (
        len(get_rows_read_per_scan(sum_df)) == n_scans
        and sum(get_rows_read_per_scan(sum_df)) <= n_keys * KEY_HASH_LAYOUT["page_rows"]
    )


def test_handles_unknown_undated_and_duplicate_keys_and_empty_input(spark, tmp_path):
    index = DayIndex(spark, str(tmp_path), MESSAGE_KEY)
    assert not index.days_of(messages(spark, 3))
    index.add(messages(spark, 3).union(messages(spark, 3)))
    index.add(
        messages(spark, 2, 5).selectExpr(
            *MESSAGE_KEY, "if(mailbox_id = 2, day + 50, NULL) AS day"
        )
    )
    for _ in range(2):
        assert index.days_of(messages(spark, 1, 9)).ranges() == [(1, 2), (52, 52)]
        index.compact()
    assert not index.days_of(messages(spark, 0))


def test_retrying_failed_mark_updates_index(spark, tmp_path, monkeypatch):
    def raise_failure(_):
        raise InjectedFailure

    ledger = Ledger(spark, str(tmp_path))
    marks_df = messages(spark, 1).selectExpr(
        *MESSAGE_KEY, "'done' AS label_name", "1L AS run_key", "5L AS arrival_ms"
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(ledger.index, "add", raise_failure)
        ledger.mark(marks_df)
    assert ledger.mark(marks_df).isEmpty() and ledger.index.days_of(
        marks_df
    ).ranges() == [(0, 0)]


def test_marked_message_is_skipped_after_refetch_changes_its_day(spark, tmp_path):
    def make_exporter(fetches):
        mail = LandedMail(make_dataframe(spark, "mail_messages", fetches))
        bodies = make_dataframe(spark, "attachment_bodies", [])
        return Exporter(
            spark,
            mail,
            lambda: decode_bodies(bodies),
            file_store(),
            f"{tmp_path}/state",
        )

    export = Export(
        "shop", 1, sink="local", base_path=f"{tmp_path}/drop", mark_processed=True
    )
    ages = {"moves": 8, "stays": 9}
    initial_fetches = [
        make_fetch(name, attached("a.csv"), arrival=NOON - timedelta(days=age))
        for name, age in ages.items()
    ]
    assert (
        make_exporter(initial_fetches)
        .deliver(export, Run("early", NOON - timedelta(days=8), 1))
        .count()
        == 2
    )
    corrupt_files(tmp_path.glob("state/marks/*/day=2026-03-11/*.parquet"))

    exporter = make_exporter(
        [
            *initial_fetches,
            *(make_fetch(name, attached("a.csv")) for name in ("moves", "new")),
        ]
    )
    today = Run("today", NOON)
    unlabelled_export = dataclasses.replace(
        export, mark_processed=False, search_string="-label:workflow/processed"
    )
    assert_same_rows(
        exporter.find_messages(unlabelled_export, today).select("message_id"),
        [("new",)],
    )
    handoffs_df = exporter.deliver(export, today).select("manifest_path")
    assert_same_rows(
        handoffs_df, [(f"{tmp_path}/drop/dt=2026-03-20/new/_manifest.json",)]
    )
    assert_same_rows(
        exporter.journal.dropped.read().select("message_id", "reason"),
        [("moves", "labelled")],
    )
