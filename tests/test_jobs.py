"""Tests for batch job outputs, failure recovery and idempotency."""

import dataclasses
import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import count, lit

from mailsluice import BodyTable, MessageTable, Tables, file_store, read_landing
from mailsluice.jobs.catalog import Catalog, quarantine_invalid
from mailsluice.jobs.daily import DailyFlow
from mailsluice.jobs.ledger import Ledger
from mailsluice.jobs.repair import Repair
from mailsluice.jobs.resolution import FileInbox, FileListResolver
from mailsluice.jobs.serial import deliver_in_turns
from mailsluice.operators.labels import MARK_KEY
from mailsluice.plans.deliveries import create_store_delivery
from mailsluice.sources.manifest_tree import inspect_manifest_tree
from mailsluice.support.scratch import Scratch
from tests.brute_force import expected
from tests.brute_force.world import get_size_and_hash
from tests.builders import (
    NOON,
    body,
    make_dataframe,
    manifest,
    make_file_path,
    make_stored_file,
)
from tests.compare import assert_same_rows, collect_rows
from tests.faults import InjectedFailure, fail_after_commit, make_failing_store


@pytest.fixture
def tables(spark, odd_folder):
    return Tables(spark, odd_folder)


def write_json_landing_files(tables, table_name, landing_dir):
    """Split a table into three JSON files, each ending in two malformed lines, and yield each as a DataFrame."""
    rows = tables.read(table_name).toArrow().to_pylist()
    for i in range(3):
        lines = [
            json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows[i::3]
        ]
        path = landing_dir / f"{table_name}{i}.json"
        path.write_text("\n".join([*lines, '{"mailbox_id": "one"}', '{"cut off']))
        yield read_landing(tables.spark, str(path), table_name)


def test_message_loads_are_idempotent_and_order_independent(
    spark, tables, odd_world, tmp_path
):
    first, second, third = write_json_landing_files(tables, "mail_messages", tmp_path)
    table = MessageTable(spark, f"{tmp_path}/messages")
    table.load(third)
    table.load(first)
    table.compact()
    table.load(second)
    table.load(first)
    columns = [
        "mailbox_id",
        "message_id",
        "fetch_id",
        "arrival_ms",
        "label_ids",
        "n_fetches",
        "first_seen",
    ]
    assert_same_rows(
        table.with_fetch_counts().select(columns), expected.ingest_messages(odd_world)
    )
    payloads = table.messages().select("fetch_id", "payload")
    assert_same_rows(payloads, [(m.fetch_id, m.payload) for m in odd_world.messages])
    reason_counts = table.quarantine.read().groupBy("reason").count()
    assert_same_rows(reason_counts, [("date", 7), ("payload", 7), ("unreadable", 2)])


def test_body_loads_are_idempotent(spark, tables, odd_world, tmp_path):
    batches = list(write_json_landing_files(tables, "attachment_bodies", tmp_path))
    table = BodyTable(spark, f"{tmp_path}/bodies")
    for batch in [*batches, batches[0]]:
        table.load(batch)
    assert_same_rows(
        table.bodies().drop("landed_at", "content", "day"),
        expected.ingest_attachment_bodies(odd_world),
    )
    assert table.bodies().filter("sha256 IS DISTINCT FROM sha2(content, 256)").isEmpty()
    reason_counts = (
        table.quarantine.read().groupBy("reason").agg(count("*"), count("body_data"))
    )
    assert_same_rows(
        reason_counts, [("no_data", 1, 0), ("undecodable", 5, 5), ("unreadable", 2, 0)]
    )


def test_max_size_body_loads_from_json(spark, tmp_path):
    row = {**body("m", "x", bytes(25 * 2**20)), "fetched_at": NOON.isoformat()}
    (tmp_path / "large.json").write_text(json.dumps(row))
    table = BodyTable(spark, f"{tmp_path}/bodies")
    table.load(read_landing(spark, f"{tmp_path}/large.json", "attachment_bodies"))
    assert_same_rows(
        table.bodies().selectExpr("n_bytes", "length(content)"),
        [(25 * 2**20, 25 * 2**20)],
    )


def test_delivery_from_loaded_tables_writes_expected_outputs(
    spark, tables, odd_world, tmp_path
):
    mail = MessageTable(spark, f"{tmp_path}/messages")
    bodies = BodyTable(spark, f"{tmp_path}/bodies")
    for predicate in ("fetch_id % 2 = 0", "fetch_id % 2 = 1"):
        mail.load(tables.read("mail_messages").filter(predicate))
    bodies.load(tables.read("attachment_bodies"))
    runs = tables.due_runs("sink = 's3'")
    delivery = dataclasses.replace(
        create_store_delivery(tables, str(tmp_path), "tables"), bodies=bodies.bodies
    )
    summaries = delivery.run(mail.messages(runs), runs)

    executed = list(odd_world.executed("s3"))
    downloads = [
        (run, hit)
        for run, hit, outcome, _ in executed
        if outcome == "download_and_deliver"
    ]
    assert_same_rows(
        delivery.store.manifests.own.table.read().drop("written_at", "dt"),
        [
            (run.run_key, hit.path, odd_world.manifest_text(hit, run.run_id).encode())
            for run, hit in downloads
        ],
    )
    assert_same_rows(
        delivery.store.files.own.table.read().drop("written_at", "dt"),
        [
            (run.run_key, file.file_path, file.bytes)
            for run, hit in downloads
            for file in hit.files
        ],
    )
    expected_handoffs = [
        (run.run_key, hit.path)
        for run, hit, _, is_handed_off in executed
        if is_handed_off
    ]
    handoffs_df = (
        delivery.journal.handoffs.read().orderBy("run_key", "entry_id").drop("entry_id")
    )
    assert collect_rows(handoffs_df) == sorted(
        expected_handoffs, key=lambda entry: entry[0]
    )
    run_keys = {run.run_key for run in odd_world.due("s3")}
    assert_same_rows(
        summaries,
        [row for row in expected.run_summary(odd_world) if row[0] in run_keys],
    )
    failed_keys = {
        run.run_key for run, _, outcome, _ in executed if outcome == "failed"
    }
    marked = [
        (run, hit)
        for run, hit, *_ in executed
        if run.export.mark_processed and run.run_key not in failed_keys
    ]
    assert_same_rows(
        delivery.ledger.mark_table.read().select(
            "mailbox_id", "message_id", "label_name"
        ),
        {(*hit.message.key, run.export.label) for run, hit in marked} - odd_world.marks,
    )
    assert_same_rows(
        delivery.ledger.label_table.read().select("label_name"),
        [("workflow/processed/new",)],
    )
    assert_same_rows(
        delivery.journal.log(),
        [row for row in expected.delivery_log(odd_world) if row[0] in run_keys],
    )
    reasons = {row.reason for row in delivery.journal.failures().collect()}
    assert reasons == {
        "manifest_json",
        "key_too_long",
        "missing_body",
        "no_data",
        "undecodable",
    }


def test_concurrent_runs_with_shared_root_are_rejected(tables, tmp_path):
    runs = tables.due_runs("sink = 's3'")
    with pytest.raises(ValueError, match="one after another"):
        create_store_delivery(tables, str(tmp_path), isolate_by=None).run(
            tables.messages(runs), runs
        )
    assert not list(tmp_path.iterdir())


def test_serial_delivery_resumes_unfinished_runs_after_failure(
    tables, odd_world, tmp_path
):
    runs = tables.due_runs("sink = 's3'")
    first, second, third = (
        create_store_delivery(tables, str(tmp_path), isolate_by=None) for _ in range(3)
    )
    fail_after_commit(first.journal.summaries)
    for failing_delivery in (
        first,
        dataclasses.replace(
            second, store=make_failing_store(second.store, "files", "true")
        ),
    ):
        with pytest.raises(InjectedFailure):
            deliver_in_turns(failing_delivery, tables.messages(runs), runs)
    assert 0 < third.journal.summaries.read().count() < runs.count()
    deliver_in_turns(third, tables.messages(runs), runs)
    outcomes = third.journal.outcomes.read().select(
        "run_key", "message_id", "manifest_path", "outcome"
    )
    expected_rows = expected.serial_due_runs(odd_world)
    assert_same_rows(outcomes, [row[:4] for row in expected_rows])
    failed_keys = {row[0] for row in expected_rows if row[3] == "failed"}
    marking_exports = {
        r.run_key: r.export
        for r in odd_world.due("s3")
        if r.export.mark_processed and r.run_key not in failed_keys
    }
    marks = {
        (marking_exports[key].mailbox_id, message_id, marking_exports[key].label)
        for key, message_id, *_ in expected_rows
        if key in marking_exports
    }
    assert_same_rows(
        third.ledger.mark_table.read().select(MARK_KEY), marks - odd_world.marks
    )


@pytest.mark.parametrize("kind", ["files", "tables"])
def test_backfill_preserves_unrelated_files(tables, odd_world, tmp_path, kind):
    runs = tables.due_runs("run_key = 101")
    delivery = create_store_delivery(tables, str(tmp_path), kind)
    delivery.run(tables.messages(runs), runs)
    new_hashes = {
        row[4]: row[6]
        for row in expected.backfill_date_range(odd_world)
        if row[0] == 101
    }
    paths_df = tables.read("stored_files").selectExpr("101L AS run_key", "file_path")
    assert_same_rows(
        delivery.store.files.get(paths_df).selectExpr(
            "file_path", "sha2(file_bytes, 256)"
        ),
        [
            (path, new_hashes.get(path, get_size_and_hash(file.file_bytes)[1]))
            for path, file in odd_world.files.items()
        ],
    )


def test_second_repair_reports_only_unrepairable_messages(spark, tables, tmp_path):
    exports = tables.exports("export_id = 12")
    store = tables.store(f"{tmp_path}/store", kind="files")
    repair = Repair(spark, tables.bodies, store, str(tmp_path))
    repair.run(tables.messages(exports), exports, "mending")
    partition_dir = tmp_path / "store/s3/bucket/mend/dt=2026-03-20"
    repaired = sorted(folder.name for folder in partition_dir.iterdir())
    assert (
        repaired == ["bare", "changed", "torn"]
        and (partition_dir / "changed/a.csv").read_bytes() == b"content"
    )
    assert (
        json.loads((partition_dir / "torn/_manifest.json").read_text())["run_id"]
        == "mending"
    )
    paths = [(make_file_path(name, root="s3://bucket/mend"),) for name in repaired]
    assert (
        collect_rows(
            repair.journal.handoffs.read().orderBy("entry_id").select("manifest_path")
        )
        == paths
    )
    assert_same_rows(
        repair.journal.log().select("subject_line", "name_lines"),
        [("Stock", ["a.csv"])] * 3,
    )
    repair.run(tables.messages(exports), exports, "again")
    assert_same_rows(
        repair.findings.read().select("message_id", "reason"),
        [("hopeless", "missing_body")],
    )
    assert repair.journal.handoffs.read().isEmpty()


def test_daily_flow_records_status_and_last_stage_per_run(spark, tables, tmp_path):
    runs = tables.due_runs("run_key IN (1, 4, 7, 10, 11)")
    delivery = create_store_delivery(tables, str(tmp_path))
    flow = DailyFlow(spark, delivery, str(tmp_path))
    for _ in range(2):
        result_df = flow.run(tables.messages(runs), runs)
        assert_same_rows(flow.file_lists.read(), collect_rows(result_df))
    assert_same_rows(
        flow.statuses.read(),
        [
            (1, "failed", "probe"),
            (4, "failed", "delivery"),
            (7, "delivered", "resolving"),
            (10, "skipped", "probe"),
            (11, "failed", "resolving"),
        ],
    )
    flow.run(tables.messages(runs).limit(0), runs)
    for table in (flow.file_lists, flow.resolution.failures, delivery.journal.handoffs):
        assert table.read().isEmpty()


def test_resolution_failures_and_missing_files_are_reported(
    spark, tables, odd_world, tmp_path
):
    store = tables.store(f"{tmp_path}/store")
    resolver = FileListResolver(spark, store, str(tmp_path))
    inbox = FileInbox(spark, str(tmp_path))
    entries = tables.read("handoff_lists").withColumn("pick_mode", lit("all"))
    inbox.load(resolver.resolve(entries, Scratch(spark)).files, store)
    invalid_entries = [
        e
        for e in reversed(odd_world.entries)
        if odd_world.entry_status(e.manifest_path) != "ok"
    ]
    first_invalid_per_run = {entry.run_key: entry for entry in invalid_entries}.values()
    assert_same_rows(
        resolver.failures.read(),
        [
            (
                e.run_key,
                odd_world.entry_status(e.manifest_path),
                e.entry_id,
                e.manifest_path,
            )
            for e in first_invalid_per_run
        ],
    )
    assert_same_rows(
        inbox.missing.read(),
        [row[:3] for row in expected.read_resolved_files(odd_world) if not row[3]],
    )

    store.manifests.put(
        make_dataframe(spark, "stored_manifests", [manifest("keyless")])
    )
    resolver.resolve(entries, Scratch(spark))
    assert {row.run_key for row in resolver.failures.read().collect()} == {
        e.run_key for e in invalid_entries
    } - {301, 303}


def test_ledger_deduplicates_marks_and_labels(spark, tables, tmp_path):
    ledger = Ledger(spark, str(tmp_path), tables.marks())
    marks = [
        (1, "ledgered", "workflow/processed", 1),
        (1, "m", "new", 1),
        (1, "m", "new", 2),
        (2, "m", "new", 3),
    ]
    marks_df = spark.createDataFrame(
        marks, "mailbox_id long, message_id string, label_name string, run_key long"
    )
    assert [ledger.mark(marks_df).count() for _ in range(2)] == [2, 0]
    assert_same_rows(
        ledger.label_table.read().select("mailbox_id", "label_name"),
        [(1, "new"), (2, "new")],
    )
    assert ledger.mark_table.read().count() == 2


def test_catalog_merges_are_idempotent_and_order_independent(spark, tmp_path):
    def make_replay(run_key, hours, *message_ids):
        df = make_dataframe(
            spark,
            "stored_manifests",
            [manifest(m, run_id=f"replay{run_key}") for m in message_ids],
        )
        interval_end = lit(NOON + timedelta(hours=hours))
        return df.withColumns(
            {"run_key": lit(run_key).cast("long"), "interval_end": interval_end}
        )

    catalog = Catalog(spark, str(tmp_path))
    catalog.add_stored(
        make_dataframe(
            spark,
            "stored_manifests",
            [manifest("a"), manifest("b"), manifest("c", data=b"")],
        )
    )
    later = make_replay(1, 2, "b")
    earlier = make_replay(2, 1, "b", "c")
    for changes in (later, earlier, earlier):
        catalog.merge_replays(changes)
        catalog.table.compact()
    assert_same_rows(
        catalog.read().select("message_id", "merge_result", "run_id"),
        [
            ("a", "kept", "yesterday"),
            ("b", "replaced", "replay1"),
            ("c", "inserted", "replay2"),
        ],
    )


def test_invalid_manifests_are_quarantined_with_their_bytes(
    tables, odd_world, tmp_path
):
    assert_same_rows(
        quarantine_invalid(tables.manifests(), str(tmp_path)).drop("written_at"),
        [
            (m.path, m.manifest_bytes, m.problem)
            for m in odd_world.manifests.values()
            if m.problem
        ],
    )


def test_manifests_round_trip_through_file_store(spark, tables, odd_world, tmp_path):
    store = file_store(f"file:{tmp_path}/a tree")
    store.manifests.put(tables.manifests())
    store.files.put(
        make_dataframe(
            spark,
            "stored_files",
            [make_stored_file(make_file_path("done", "not_manifest.json"))],
        )
    )
    manifests_df = inspect_manifest_tree(spark, f"{tmp_path}/a tree/", stands_in=True)
    assert_same_rows(manifests_df, expected.scan_manifest_folders(odd_world))
