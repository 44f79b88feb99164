"""Tests that state tables stay cheap to read as history grows and that compaction preserves their rows."""

import random
import threading
from datetime import date, timedelta

import pytest

from mailsluice import BodyTable, MessageTable, Tables
from mailsluice.jobs.ledger import Ledger
from mailsluice.operators.decisions import located_matches, with_sized_files
from mailsluice.sinks import table as tables
from mailsluice.sinks.table import Lists, Table
from mailsluice.sources.bodies import days_of_windows, compute_file_sizes
from mailsluice.support import hadoop
from mailsluice.support.scratch import Scratch
from tests.builders import (
    NOON,
    attached,
    body,
    make_attachment_ref,
    epoch_ms,
    export,
    make_fetch,
    make_dataframe,
    run,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, corrupt_files


def table_of_days(spark, folder):
    return Table(
        spark, str(folder), "key int, value int, day date", ["key"], partition_by="day"
    )


def rows(spark, *records):
    """Build a single-partition DataFrame from (key, value, days since epoch) tuples."""
    values = ", ".join(
        f"({key}, {value}, date_from_unix_date({day}))" for key, value, day in records
    )
    return spark.sql(f"VALUES {values} AS rows(key, value, day)").coalesce(1)


def get_input_folders(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


@pytest.fixture
def daily_run(spark, tmp_path):
    input_tables = {
        "export_configs": [export(1)],
        "export_runs": [run(1, 1, lookback_days="1")],
    }
    return Tables(spark, write_tables(tmp_path, **input_tables)).due_runs()


def test_auto_compaction_rewrites_only_hot_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUNDLE_SIZE", 3)
    monkeypatch.setattr(tables, "KEEP_REPLACED", timedelta(0))
    table = table_of_days(spark, tmp_path)
    rng = random.Random(0)
    expected = {}
    table.commit(rows(spark, (-1, 0, 1)))
    cold_partition_folders = get_input_folders(table.read(within=[(1, 1)]))
    for value in range(28):
        expected[key := rng.randrange(9)] = value
        assert_same_rows(
            table.commit(rows(spark, (key, value, 2)), f"batch{value}").drop("day"),
            [(key, value)],
        )
        assert len(get_input_folders(table.read(within=[(2, 2)]))) <= 6
    assert_same_rows(table.read(within=[(2, 5)]).drop("day"), expected.items())
    assert (
        len(get_input_folders(table.read()))
        == len(list(tmp_path.glob("commit=*")))
        == 3
    )
    assert get_input_folders(table.read(within=[(1, 1)])) == cold_partition_folders


def test_per_partition_filesystem_calls_run_concurrently(spark, tmp_path, monkeypatch):
    def with_barrier(func):
        def wrapper(session, location):
            if "_partitions/day=" in location:
                barrier.wait()
            return func(session, location)

        return wrapper

    barrier = threading.Barrier(4, timeout=20)
    table = table_of_days(spark, tmp_path)
    for name in ("touch", "names_in"):
        monkeypatch.setattr(hadoop, name, with_barrier(getattr(hadoop, name)))
    table.commit(rows(spark, *((day, 0, day) for day in range(20))))
    assert table.read().count() == 20


@pytest.mark.parametrize(
    "step, place",
    [("touch", "_partitions"), ("touch", "_COMMITTED"), ("delete_tree", "_part")],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, step, place
):
    def fail_on_matching_path(session, location, original=getattr(hadoop, step)):
        if place in location.removeprefix(str(tmp_path)):
            raise InjectedFailure
        original(session, location)

    list_table = Lists(
        spark, str(tmp_path), "key int, value int", owner=["key"], n_buckets=2
    )
    for entries in (
        rows(spark, (1, 7, 0), (1, 7, 0), (2, 7, 0)),
        rows(spark, (2, 8, 0), (3, 9, 0)),
    ):
        list_table.commit(entries, entries)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(hadoop, step, fail_on_matching_path)
        list_table.compact()
    for _ in range(2):
        assert_same_rows(list_table.read(), [(1, 7), (1, 7), (2, 8), (3, 9)])
        list_table.compact()
    single_list_df = list_table.of(rows(spark, (2, 0, 0)))
    assert_same_rows(single_list_df, [(2, 8)])
    assert len(single_list_df.inputFiles()) == 1


def test_compaction_removes_only_commits_written_by_same_instance(spark, tmp_path):
    previous_table = table_of_days(spark, tmp_path)
    table = table_of_days(spark, tmp_path)
    previous_df = previous_table.commit(rows(spark, (1, 1, 1)))
    for value in (2, 3):
        table.commit(rows(spark, (value, value, 1)), f"batch{value}")
    table.compact()
    table.drop_replaced()
    assert previous_df.count() == 1 and table.read().count() == 3
    assert table.committed("batch2") is None and table.committed("batch3").count() == 1
    assert {
        f"file://{folder}" for folder in table.unread_folders()
    } > get_input_folders(previous_df)


def test_partition_can_be_emptied(spark, tmp_path):
    table = table_of_days(spark, tmp_path)
    table.commit(rows(spark, (1, 1, 1), (2, 2, 2), (3, 3, 2), (4, 4, 3)))
    table.retain(lambda df: df.filter("key = 3"), [(1, 2)])
    table.drop_replaced()
    assert table.read(within=[(1, 1)]).isEmpty()
    assert_same_rows(table.read(), [(3, 3, date(1970, 1, 3)), (4, 4, date(1970, 1, 4))])


def test_missing_body_does_not_scan_unrelated_partitions(spark, daily_run, tmp_path):
    body_table = BodyTable(spark, f"{tmp_path}/bodies")
    old_bodies = [
        body(message_id, "x", fetched_at=NOON - timedelta(days=age))
        for message_id, age in [("stray", 90), ("old", 60)]
    ]
    body_table.load(
        make_dataframe(spark, "attachment_bodies", [body("usual", "x"), *old_bodies])
    )
    corrupt_files(
        tmp_path.glob(
            f"bodies/bodies/*/day={NOON.date() - timedelta(days=60)}/*.parquet"
        )
    )
    message_table = MessageTable(spark, f"{tmp_path}/mail")
    message_table.load(
        make_dataframe(
            spark,
            "mail_messages",
            [
                make_fetch(message_id, make_attachment_ref("a", "x"))
                for message_id in ("usual", "stray", "never")
            ],
        )
    )
    matches = located_matches(message_table.messages(daily_run), daily_run)
    landing_days = days_of_windows(daily_run)
    sized_rows = compute_file_sizes(
        lambda bodies: with_sized_files(matches, bodies, ["message_id"]),
        body_table.bodies,
        landing_days,
        Scratch(spark),
    )
    expected_rows = [("usual", None), ("stray", None), ("never", "missing_body")]
    assert_same_rows(sized_rows.rows.select("message_id", "obstacle"), expected_rows)


def test_run_reads_partitions_outside_window_only_for_moved_messages(
    spark, daily_run, tmp_path
):
    message_table = MessageTable(spark, str(tmp_path / "mail"))
    initial_fetches = [
        make_fetch("stays"),
        make_fetch("moves"),
        make_fetch("old", arrival=NOON - timedelta(days=9)),
    ]
    refetch = make_fetch(
        "moves",
        attached("a"),
        arrival=NOON - timedelta(days=5),
        fetched_at=NOON + timedelta(days=1),
    )
    for batch in (initial_fetches, [refetch]):
        message_table.load(make_dataframe(spark, "mail_messages", batch))
    result_df = message_table.messages(daily_run)
    assert {folder.rpartition("=")[2] for folder in get_input_folders(result_df)} == {
        "2026-03-15",
        "2026-03-20",
    }
    assert_same_rows(
        result_df.select("fetch_id"),
        [(initial_fetches[0]["fetch_id"],), (refetch["fetch_id"],)],
    )


def test_run_reads_only_in_window_and_undated_marks(spark, daily_run, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    arrivals = {
        "today": epoch_ms(NOON),
        "old": epoch_ms(NOON - timedelta(days=9)),
        "undated": None,
    }
    schema = "mailbox_id long, message_id string, label_name string, run_key long, arrival_ms long"
    ledger.mark(
        spark.createDataFrame(
            [
                (1, message_id, "done", 1, arrival_ms)
                for message_id, arrival_ms in arrivals.items()
            ],
            schema,
        )
    )
    corrupt_files(tmp_path.glob("ledger/marks/*/day=2026-03-11/*.parquet"))
    assert_same_rows(
        ledger.marks(daily_run).ledger.select("message_id"), [("today",), ("undated",)]
    )
