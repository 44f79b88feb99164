"""Single-run tests of the public API against each store backend."""

import dataclasses
import gzip
import json
import logging
import operator
from datetime import date, timedelta

import pytest
from pyarrow import fs

from mailsluice import (
    BodyTable,
    DeliveryError,
    Export,
    Exporter,
    LandedMail,
    ManifestError,
    MessageTable,
    Run,
    SettingsError,
    file_store,
    resolve_attachments,
    table_store,
)
from mailsluice.operators.contents import decode_bodies
from tests.builders import (
    NOON,
    attached,
    body,
    make_attachment_ref,
    make_fetch,
    make_dataframe,
    manifest,
    make_file_path,
)
from tests.compare import assert_same_rows
from tests.faults import (
    InjectedFailure,
    fail_after_commit,
    make_failing_store,
    corrupt_files,
)

SHOP = Export("shop", 1, bucket_name="bucket", base_path="in")
TODAY = Run("today", NOON)
TOMORROW = Run("tomorrow", NOON + timedelta(days=1))
FETCHES = [
    make_fetch(
        "newer",
        make_attachment_ref("a.csv", "x"),
        attached("a.csv", b""),
        subject="Отчёт",
    ),
    make_fetch("older", attached("b.csv", b"older"), arrival=NOON - timedelta(days=2)),
]
NEWER = make_file_path("newer")
OLDER = make_file_path("older", day="2026-03-18")


@pytest.fixture(params=["tables", "files"])
def store(request, spark, tmp_path):
    return (
        table_store(spark, f"{tmp_path}/store")
        if request.param == "tables"
        else file_store(f"{tmp_path}/store")
    )


@pytest.fixture
def exporter_for(spark, tmp_path):
    def make_exporter(store, mail=FETCHES):
        bodies = decode_bodies(
            make_dataframe(spark, "attachment_bodies", [body("newer", "x", b"newer")])
        )
        landed_mail = LandedMail(make_dataframe(spark, "mail_messages", mail))
        return Exporter(spark, landed_mail, lambda: bodies, store, f"{tmp_path}/state")

    return make_exporter


def collect_listed_values(df):
    return [row[1] for row in df.collect()]


def read_stored_bytes(spark, store, path):
    kind = "manifest" if path.endswith("/_manifest.json") else "file"
    path_df = spark.sql(f"SELECT :path AS {kind}_path", {"path": path})
    return getattr(store, f"{kind}s").get(path_df).first()[f"{kind}_bytes"]


def test_message_is_delivered_by_only_one_run(spark, store, exporter_for):
    exporter = exporter_for(store)
    assert collect_listed_values(exporter.deliver(SHOP, TODAY)) == [OLDER, NEWER]
    assert read_stored_bytes(spark, store, make_file_path("newer", "a.csv")) == b"newer"
    assert read_stored_bytes(spark, store, make_file_path("newer", "a_1.csv")) == b""
    assert read_stored_bytes(spark, store, NEWER).decode() == (
        '{"source": "shop", "message_id": "newer", "internal_date": "2026-03-20T15:00:00+03:00", '
        '"subject": "Отчёт", "from": "feeds@shop.example", "run_id": "today", "files": ['
        '{"name": "a.csv", "size": 5, "path": "in/dt=2026-03-20/newer/a.csv"}, '
        '{"name": "a.csv", "size": 0, "path": "in/dt=2026-03-20/newer/a_1.csv"}]}'
    )
    assert exporter.has_new_work(SHOP, TODAY)
    assert exporter.has_mail(SHOP, TOMORROW) and not exporter.has_new_work(
        SHOP, TOMORROW
    )
    assert collect_listed_values(exporter.deliver(SHOP, TOMORROW)) == []
    assert {row.status for row in exporter.journal.summaries.read().collect()} == {
        "delivered",
        "skipped",
    }


def test_manifest_is_not_written_before_its_files(spark, store, exporter_for):
    exporter = exporter_for(make_failing_store(store, "files", "message_id = 'older'"))
    with pytest.raises(InjectedFailure):
        exporter.deliver(dataclasses.replace(SHOP, mark_processed=True), TODAY)
    assert (
        read_stored_bytes(spark, store, OLDER) is None
        and read_stored_bytes(spark, store, NEWER) is None
    )
    assert (
        exporter.journal.handoffs.read().isEmpty()
        and exporter.ledger.marks().ledger.isEmpty()
    )


def test_retry_redelivers_messages_completed_by_failed_attempt(store, exporter_for):
    with pytest.raises(InjectedFailure):
        exporter_for(
            make_failing_store(store, "manifests", "message_id = 'older'")
        ).deliver(SHOP, TODAY)
    exporter = exporter_for(store)
    assert exporter.journal.handoffs.read().isEmpty()
    for expected_downloads in (1, 0):
        assert collect_listed_values(exporter.deliver(SHOP, TODAY)) == [OLDER, NEWER]
        [summary] = exporter.journal.summaries.read().collect()
        assert (summary.n_downloaded, summary.n_redelivered) == (
            expected_downloads,
            2 - expected_downloads,
        )


def test_corrupt_manifest_fails_run_until_repaired_by_backfill(
    spark, store, exporter_for
):
    store.manifests.put(
        make_dataframe(spark, "stored_manifests", [manifest("newer", data=b"{")])
    )
    exporter = exporter_for(store)
    with pytest.raises(DeliveryError, match="newer: manifest_json"):
        exporter.deliver(SHOP, TODAY)
    with pytest.raises(ManifestError, match="newer"):
        exporter.has_new_work(SHOP, TOMORROW)
    assert collect_listed_values(
        exporter.backfill(SHOP, "repair", NOON, date(2026, 3, 20), "2026-03-20")
    ) == [NEWER]
    assert [
        json.loads(read_stored_bytes(spark, store, path))["run_id"]
        for path in (OLDER, NEWER)
    ] == ["today", "repair"]


def test_retry_overwrites_previous_handoff_list(spark, tmp_path, exporter_for):
    store = file_store(f"{tmp_path}/store")
    exporter = exporter_for(store)
    assert collect_listed_values(exporter.deliver(SHOP, TODAY)) == [OLDER, NEWER]
    assert collect_listed_values(
        exporter.deliver(SHOP, dataclasses.replace(TODAY, lookback_days=0))
    ) == [NEWER]
    store.manifests.put(
        make_dataframe(spark, "stored_manifests", [manifest("newer", data=b"{")])
    )
    with pytest.raises(DeliveryError):
        exporter.deliver(SHOP, TODAY)
    assert exporter.journal.handoffs.read().isEmpty()


@pytest.mark.parametrize(
    "last_write", ["journal.handoffs", "ledger.mark_table", "journal.summaries"]
)
def test_retry_recovers_handoffs_and_marks_from_failure_after_any_write(
    tmp_path, exporter_for, last_write
):
    export = Export(
        "shop", 1, sink="local", base_path=f"{tmp_path}/drop", mark_processed=True
    )
    failing_exporter = exporter_for(file_store())
    exporter = exporter_for(file_store())
    fail_after_commit(operator.attrgetter(last_write)(failing_exporter))
    with pytest.raises(InjectedFailure):
        failing_exporter.deliver(export, TODAY)
    assert (
        exporter.journal.summaries.read().count()
        <= exporter.ledger.mark_table.read().count()
    )
    assert (
        exporter.deliver(export, TODAY).count()
        == exporter.ledger.mark_table.read().count()
        == 1
    )


def test_backfill_uses_own_reference_time_and_skips_files_of_other_runs(
    tmp_path, exporter_for
):
    exporter = exporter_for(file_store(f"{tmp_path}/store"))
    export = dataclasses.replace(SHOP, search_string="newer_than:1d")
    assert collect_listed_values(
        exporter.backfill(export, "first", NOON, "2026-03-01", None)
    ) == [NEWER]
    corrupt_files(tmp_path.glob("state/**/*.parquet"))
    assert collect_listed_values(
        exporter.backfill(
            export, "second", NOON - timedelta(days=2), "2026-03-01", None
        )
    ) == [OLDER, NEWER]


def test_dropped_messages_are_recorded_once_per_run(tmp_path, exporter_for):
    mail = [
        make_fetch("usual", attached("a.csv")),
        make_fetch("renamed", attached("a.ods"), attached("a.ods")),
        make_fetch("bare"),
    ]
    export = Export(
        "shop",
        1,
        "local",
        base_path=f"{tmp_path}/drop",
        attachment_pattern="csv$",
        mark_processed=True,
    )
    exporter = exporter_for(file_store(), mail)
    with pytest.raises(DeliveryError):
        exporter_for(
            file_store(),
            [*mail, make_fetch("torn", make_attachment_ref("a.csv", "lost"))],
        ).deliver(export, TODAY)

    def assert_dropped_rows(expected_rows):
        assert_same_rows(
            exporter.journal.dropped.read().drop("run_key", "arrival_ms"), expected_rows
        )

    rejected = [
        ("renamed", "no_match", None, "csv$", ["a.ods"] * 2),
        ("bare", "no_match", None, "csv$", []),
    ]
    assert_dropped_rows(rejected)
    exporter.deliver(export, TODAY)
    exporter.dropped_mail(export, TODAY)
    assert_dropped_rows(rejected)
    assert exporter.daily_export(export, Run("idle", NOON)).isEmpty()
    exporter.compact()
    assert_dropped_rows(
        [*rejected, *rejected, ("usual", "labelled", "workflow/processed", None, None)]
    )


def test_search_string_only_matches_marks_from_other_runs(tmp_path, exporter_for):
    exporter = exporter_for(file_store(f"{tmp_path}/store"))
    export = dataclasses.replace(
        SHOP, search_string="-label:workflow/processed", mark_processed=True
    )
    assert collect_listed_values(exporter.deliver(export, TODAY)) == [OLDER, NEWER]
    assert [
        exporter.find_messages(export, run).count() for run in (TODAY, TOMORROW)
    ] == [2, 0]


def test_exporter_reads_data_loaded_after_its_creation(spark, tmp_path):
    mail = MessageTable(spark, f"{tmp_path}/mail")
    bodies = BodyTable(spark, f"{tmp_path}/bodies")
    exporter = Exporter(
        spark, mail, bodies.bodies, file_store(f"{tmp_path}/store"), f"{tmp_path}/state"
    )
    assert not exporter.has_mail(SHOP, TODAY)
    mail.load(make_dataframe(spark, "mail_messages", FETCHES))
    bodies.load(
        make_dataframe(
            spark,
            "attachment_bodies",
            [body("newer", "x", fetched_at=NOON - timedelta(days=400))],
        )
    )
    assert collect_listed_values(exporter.deliver(SHOP, TODAY)) == [OLDER, NEWER]


def test_daily_export_resolves_delivered_attachments(store, exporter_for):
    exporter = exporter_for(store)
    latest_paths = [
        make_file_path("newer", "a.csv"),
        make_file_path("newer", "a_1.csv"),
    ]
    assert (
        collect_listed_values(exporter.daily_export(SHOP, TODAY, pick="latest"))
        == latest_paths
    )
    assert collect_listed_values(exporter.daily_export(SHOP, TOMORROW)) == []
    assert exporter.journal.summaries.read().count() == 1


def test_local_export_writes_files_and_deduplicates_only_by_marks(
    tmp_path, exporter_for
):
    compressed = gzip.compress(b"rows")
    exporter = exporter_for(
        file_store(), [make_fetch("m", attached("10:30 *.tar.gz", compressed))]
    )
    plain_export = Export("shop", 1, sink="local", base_path=f"{tmp_path}/drop")
    marking_export = dataclasses.replace(
        plain_export, mark_processed=True, label_suffix="shop"
    )
    message_dir = tmp_path / "drop/dt=2026-03-20/m"
    for i, (export, n_delivered) in enumerate(
        [(plain_export, 1), (marking_export, 1), (marking_export, 0), (plain_export, 1)]
    ):
        assert exporter.deliver(export, Run(f"run{i}", NOON)).count() == n_delivered
    assert sorted(path.name for path in message_dir.iterdir()) == [
        "10:30 *.tar.gz",
        "_manifest.json",
    ]
    assert (message_dir / "10:30 *.tar.gz").read_bytes() == compressed
    assert [label.label_name for label in exporter.ledger.marks().labels.collect()] == [
        "workflow/processed/shop"
    ]
    assert not exporter.has_mail(marking_export, TODAY)


def test_resolver_accepts_mixed_s3_and_local_paths(spark, tmp_path):
    store = file_store(s3=fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()))
    local_path = f"{tmp_path}/drop/_manifest.json"
    older_fields = {
        "internal_date": "2026-03-20T16:00:00+09:00",
        "files": [{"name": "d", "size": 1, "path": "/drop/d"}],
    }
    store.manifests.put(
        make_dataframe(
            spark,
            "stored_manifests",
            [manifest("m"), manifest("d", local_path, **older_fields)],
        )
    )
    assert (tmp_path / "bucket/in/dt=2026-03-20/m/_manifest.json").exists()
    resolved_df = resolve_attachments(
        spark, store, [local_path, make_file_path("m"), local_path]
    )
    assert collect_listed_values(resolved_df) == [
        "/drop/d",
        "/drop/d",
        make_file_path("m", "a.csv"),
    ]
    for missing_path in (
        make_file_path("gone"),
        f"{tmp_path}/drop",
        f"{local_path}/below",
        "relative",
    ):
        with pytest.raises(ManifestError, match="missing"):
            resolve_attachments(spark, store, [local_path, missing_path])


def test_resolver_validates_arguments_before_reading(spark):
    with pytest.raises(SettingsError, match="pick"):
        resolve_attachments(spark, None, [], pick="newest")
    with pytest.raises(TypeError):
        resolve_attachments(spark, None, None)


@pytest.mark.parametrize(
    "settings, options, complaint",
    [
        ({"zone_name": "Mars/Base"}, {}, "zone_name"),
        ({"attachment_pattern": "("}, {}, "attachment_pattern"),
        ({"base_path": "in/{{ day }}"}, {}, "base_path"),
        ({"search_string": "is:unread"}, {}, "is: is not a field"),
        ({}, {"lookback_days": True}, "lookback_days"),
        ({}, {"lookback_days": "None"}, "lookback_days"),
        ({}, {"overwrite": "yes"}, "overwrite"),
        ({}, {"date_from": "2026-03-02", "date_to": "2026-03-01"}, "after date_to"),
        ({}, {"interval_end": NOON.replace(tzinfo=None)}, "time zone"),
    ],
)
def test_invalid_settings_are_rejected_before_reading_mail(
    spark, tmp_path, settings, options, complaint
):
    exporter = Exporter(spark, mail=None, bodies=None, store=None, folder=str(tmp_path))
    with pytest.raises(SettingsError, match=complaint):
        exporter.deliver(
            dataclasses.replace(SHOP, **settings), dataclasses.replace(TODAY, **options)
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "raw", [{"condition": "subject = 'Отчёт'"}, {"search_string": "subject:отчёт"}]
)
def test_raw_condition_overrides_filters_with_warning(
    tmp_path, exporter_for, caplog, raw
):
    export = dataclasses.replace(SHOP, from_email="nobody", **raw)
    with caplog.at_level(logging.WARNING, "mailsluice"):
        matched_df = exporter_for(file_store()).find_messages(export, TODAY)
    assert [row.message_id for row in matched_df.collect()] == ["newer"]
    assert "filters are ignored" in caplog.text
    assert not list(tmp_path.iterdir())
