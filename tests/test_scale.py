"""Tests for query plan properties that affect cluster performance but are not visible in the results."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from mailsluice import BodyTable, MessageTable, Tables, resolve_attachments, table_store
from mailsluice.__main__ import ready_made_queries
from mailsluice.jobs.delivery import Delivery, store_messages
from mailsluice.jobs.journal import Journal
from mailsluice.jobs.ledger import Ledger
from mailsluice.jobs.resolution import FileInbox
from mailsluice.operators.decisions import located_matches, plan_delivery
from mailsluice.operators.messages import current_messages
from mailsluice.operators.probes import probe_mail, probe_store
from mailsluice.operators.settings import as_mail_probes
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.stores import Store
from mailsluice.sources import mail
from mailsluice.sources.bodies import SizedRows
from mailsluice.support import frames
from mailsluice.support.scratch import Scratch
from mailsluice.support.spans import MailboxSpans, number_range_predicate
from tests.brute_force import expected
from tests.brute_force.world import ReferenceModel
from tests.builders import (
    NOON,
    attached,
    body,
    make_attachment_ref,
    export,
    make_fetch,
    make_dataframe,
    make_handoff_entries,
    manifest,
    make_file_path,
    run,
    make_stored_file,
    write_tables,
)
from tests.compare import assert_same_rows

QUERIES = ready_made_queries()

# Simulate large tables on a cluster: many shuffle partitions and no automatic broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 12,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def plan_of(configure, capsys, monkeypatch):
    """Return a function that captures the plans of a DataFrame and all its intermediate scratch tables."""
    configure(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )
    original_save = Scratch.save

    def explain_and_save(scratch, df):
        df.explain("formatted")
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", explain_and_save)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "attachment_contents",
        "run_windows",
        "run_summary",
        "missed_messages",
        "resent_reports",
        "export_volume_totals",
        "approx_unclaimed_names",
        "approx_export_overlap",
    ],
)
def test_mail_is_parsed_once_and_no_bytes_are_shuffled(
    spark, sample_folder, plan_of, name
):
    assert_parses_once_and_shuffles_no_bytes(
        plan_of(QUERIES[name](spark, sample_folder))
    )


def test_each_probe_step_parses_once_and_shuffles_no_bytes(
    spark, sample_folder, plan_of, monkeypatch
):
    plans = []

    def explain_and_compute(df):
        plans.append(plan_of(df))
        return frames.computed(df)

    monkeypatch.setattr("mailsluice.operators.probes.computed", explain_and_compute)
    QUERIES["probe_new_work"](spark, sample_folder)
    assert len(plans) == 2
    for plan in plans:
        assert_parses_once_and_shuffles_no_bytes(plan)


def assert_parses_once_and_shuffles_no_bytes(plan):
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert "message_id#" in shuffle_inputs and not re.search(
        r"\b(payload|body_data|content)#", shuffle_inputs
    )


def test_run_windows_are_pushed_down_to_scan(spark, sample_folder, plan_of, tmp_path):
    tables = Tables(spark, sample_folder)
    message_table = MessageTable(spark, str(tmp_path))
    runs = tables.due_runs("run_type = 'scheduled'")
    for predicate in ("fetch_id % 2 = 0", "fetch_id % 2 = 1"):
        message_table.load(tables.read("mail_messages").filter(predicate))
    assert "GreaterThanOrEqual(internal_date," in plan_of(tables.messages(runs))
    plan = plan_of(message_table.messages(runs).select("subject"))
    assert "GreaterThanOrEqual(arrival_ms," in plan and "payload" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "run_candidates",
        "probe_matching_mail",
        "probe_new_work",
        "missed_messages",
        "daily_export",
    ],
)
def test_settings_too_large_to_broadcast_still_work(
    spark, odd_folder, odd_world, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        QUERIES[name](spark, odd_folder), getattr(expected, name)(odd_world)
    )


def test_row_numbering_distributes_skewed_group_across_tasks(spark, configure):
    configure(LARGE_SCALE_CONF)
    df = (
        spark.range(60_000)
        .selectExpr("if(id < 50000, 0, id div 10) AS list", "0 AS tied", "id")
        .repartition(5)
    )
    numbered_df = frames.number_rows(df, "list", ["tied", "id"], Scratch(spark))
    assert numbered_df.filter("seq = if(list = 0, id, id % 10) + 1").count() == 60_000
    slice_counts = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("slice").count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 10_000


def test_load_distributes_skewed_path_across_tasks(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 12})
    store = table_store(spark, f"{tmp_path}/store").over(
        files=make_dataframe(spark, "stored_files", [make_stored_file("/hot")])
    )
    resolved_df = spark.range(0, 6000, 1, 1).selectExpr(
        "1L AS run_key", "id AS seq", "'/hot' AS full_path"
    )
    loaded_df = (
        FileInbox(spark, str(tmp_path))
        .load(resolved_df, store)
        .filter("file_bytes IS NOT NULL")
    )
    rows_per_task = [
        row["count"] for row in loaded_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 6000 and max(rows_per_task) < 1500


def test_ranges_over_limit_are_coarsened_without_dropping_rows(spark):
    df = spark.range(3000).selectExpr("id % 300 AS mailbox_id", "id * 7 AS n")
    for expected_df in (
        df.limit(50),
        df.filter("mailbox_id < 20"),
        df.filter("n < 9000"),
    ):
        spans = MailboxSpans(expected_df.select("mailbox_id", "n", "n"))
        assert expected_df.filter(~spans.hold(number_range_predicate("n"))).isEmpty()
        assert_same_rows(spans.inside(df, "n"), expected_df.collect())
        assert_same_rows(spans.outside(df, "n"), df.exceptAll(expected_df).collect())


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Build a month of mail in two mailboxes, with a daily run for one and an open-ended backfill for the other."""
    arrivals = [
        (mailbox_id, f"m{n}", NOON - timedelta(days=n))
        for mailbox_id in (1, 2)
        for n in range(30)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("history"),
        mail_messages=[
            make_fetch(
                message_id,
                make_attachment_ref("a.csv", "x"),
                arrival=ts,
                mailbox_id=mailbox_id,
            )
            for mailbox_id, message_id, ts in arrivals
        ],
        attachment_bodies=[
            body(message_id, "x", fetched_at=ts, mailbox_id=mailbox_id)
            for mailbox_id, message_id, ts in arrivals
        ],
        stored_manifests=[
            manifest(message_id, make_file_path(message_id, day=ts.date()))
            for _, message_id, ts in arrivals[:30]
        ],
        export_configs=[export(1), export(2, mailbox_id=2, base_path="other")],
        export_runs=[
            run(1, 1, lookback_days="2"),
            run(2, 2, run_type="manual", date_to="2026-03-31"),
        ],
    )
    return Tables(spark, folder)


@pytest.fixture
def parsed(monkeypatch):
    """Record the (mailbox_id, message_id) of every raw fetch that reaches the parser."""
    parsed_keys = set()

    def record_and_parse(fetches, keep):
        parsed_keys.update(
            map(tuple, fetches.select("mailbox_id", "message_id").collect())
        )
        return current_messages(fetches, keep)

    monkeypatch.setattr(mail, "current_messages", record_and_parse)
    return parsed_keys


def test_payloads_outside_mailbox_windows_are_not_parsed(history, parsed):
    history.messages(history.due_runs())
    assert parsed == {(1, f"m{n}") for n in range(3)} | {
        (2, f"m{n}") for n in range(30)
    }


def test_filters_messages_with_many_windows_and_open_ended_backfill(
    spark, tmp_path, parsed
):
    arrivals = {
        mailbox_id: NOON - timedelta(days=mailbox_id) for mailbox_id in range(1001)
    }
    bounded_runs = [
        run(mailbox_id, mailbox_id, date_from=str(ts.date()), date_to=str(ts.date()))
        for mailbox_id, ts in arrivals.items()
        if mailbox_id
    ]
    day_offsets = {"long_ago": -400, "before": -1, "inside": 0, "after": 1}
    folder = write_tables(
        tmp_path,
        mail_messages=[
            make_fetch(
                message_id, arrival=ts + timedelta(days=offset), mailbox_id=mailbox_id
            )
            for mailbox_id, ts in arrivals.items()
            for message_id, offset in day_offsets.items()
        ],
        export_configs=[
            export(mailbox_id, mailbox_id=mailbox_id) for mailbox_id in arrivals
        ],
        export_runs=[run(0, 0, date_to="2026-03-31"), *bounded_runs],
    )
    tables = Tables(spark, folder)
    tables.messages(runs := tables.due_runs())
    assert parsed == {(mailbox_id, "inside") for mailbox_id in arrivals} | {
        (0, message_id) for message_id in day_offsets
    }
    scan_filter = MailboxSpans(mail.windows_ms(runs)).hold(
        number_range_predicate("bigint(internal_date)")
    )
    assert (
        tables.fetches().filter(scan_filter).filter("message_id = 'long_ago'").count()
        == 1
    )


def test_prunes_days_per_root_with_many_roots_and_open_ended_backfill(spark, tmp_path):
    roots = {n: f"in{n}" if n % 2 else f"shared/dt=old/{n}" for n in range(1001)}
    days = ("2025-01-01", "2026-03-20")
    paths = {
        (n, day): make_file_path("m", day=day, root=f"s3://bucket/{root}")
        for n, root in roots.items()
        for day in days
    }
    folder = write_tables(
        tmp_path,
        stored_manifests=[manifest("m", path) for path in [*paths.values(), "/loose"]],
        export_configs=[export(n, base_path=root) for n, root in roots.items()],
        export_runs=[run(n, n, date_to=None if n else "2026-03-31") for n in roots],
    )
    tables = Tables(spark, folder)
    stored_df = tables.manifests().select("manifest_path")
    expected_rows = [
        (path,) for (n, day), path in paths.items() if day == days[1] or not n
    ]
    assert_same_rows(
        Shelves.of_runs(tables.due_runs()).narrow(stored_df, "manifest_path"),
        expected_rows,
    )
    lookup_df = spark.createDataFrame(
        [*expected_rows, ("/loose",)], "manifest_path string"
    )
    result_df = (
        tables.store()
        .on(Shelves.of_paths(lookup_df, "manifest_path"))
        .manifests.get(stored_df)
    )
    assert_same_rows(
        result_df.filter("manifest_bytes IS NOT NULL").select("manifest_path"),
        lookup_df.collect(),
    )


def test_mail_probe_stops_at_recent_match(history, parsed):
    assert (
        probe_mail(
            history.messages, as_mail_probes(history.due_runs("run_key = 2")), None
        )
        .first()
        .has_mail
    )
    assert parsed == {(2, "m0"), (2, "m1")}


def test_store_probe_stops_at_oldest_pending_message(spark, history, parsed, tmp_path):
    runs = history.due_runs("run_key = 1")
    assert_same_rows(
        probe_store(history.messages, runs, table_store(spark, str(tmp_path))),
        [(1, "work", "m2")],
    )
    assert parsed == {(1, "m2")}
    assert_same_rows(
        probe_store(history.messages, runs, history.store()), [(1, "none", None)]
    )
    assert parsed == {(1, f"m{n}") for n in range(3)}


def test_run_prunes_day_partitions_of_loaded_tables(spark, history, plan_of, tmp_path):
    messages = MessageTable(spark, f"{tmp_path}/mail")
    bodies = BodyTable(spark, f"{tmp_path}/bodies")
    store = table_store(spark, f"{tmp_path}/store")
    runs = history.due_runs("run_key = 1")
    messages.load(history.fetches())
    bodies.load(history.read("attachment_bodies"))
    store.manifests.put(history.manifests())
    delivery = Delivery(
        bodies.bodies,
        store,
        Journal(spark, str(tmp_path)),
        Ledger(spark, str(tmp_path)),
    )
    decisions = delivery.decide(located_matches(messages.messages(runs), runs), runs)
    plan = plan_of(delivery.plan(decisions, runs, Scratch(spark)).rows)
    for table, first_day in [
        ("messages", "03-17"),
        ("bodies", "03-16"),
        ("manifests", "03-17"),
    ]:
        assert re.search(
            rf"/{table}/commit=.*\nPartitionFilters: .* >= 2026-{first_day}", plan
        )


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_bytes_are_shuffled_once_and_partition_count_scales_with_volume(
    spark, history, plan_of, monkeypatch, max_keys
):
    monkeypatch.setattr("mailsluice.operators.contents.MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr("mailsluice.sinks.stores.TASK_BYTES", 10)
    written_dfs = []
    runs = history.due_runs("run_key = 2")
    planned_df = Scratch(spark).save(
        plan_delivery(history.decisions(runs), history.bodies())
    )
    spy_sink = SimpleNamespace(put=written_dfs.append)
    store_messages(
        SizedRows(planned_df, history.bodies().union(history.bodies())),
        Store(spy_sink, spy_sink, objects_per_task=6),
    )
    files, manifests = written_dfs
    plan_of(planned_df)
    shuffles = re.findall(
        r"\) Exchange\nInput .*", plan_of(files.select("file_path", "file_bytes"))
    )
    assert (
        len(shuffles) == 2
        and sum(bool(re.search(r"\b(fetched|body_data)#", text)) for text in shuffles)
        == 1
    )
    assert (files.rdd.getNumPartitions(), manifests.rdd.getNumPartitions()) == (21, 5)
    assert_same_rows(files.select("file_bytes"), [(b"fetched",)] * 30)


def test_dry_runs_and_single_lists_push_filters_to_input_tables(
    spark, history, plan_of
):
    plan = plan_of(history.outcomes(history.due_runs("run_key = 1"), "outcome"))
    assert "GreaterThanOrEqual(manifest_path,s3://bucket/in/dt=2026-03-17)" in plan
    assert re.search(
        r"attachment_bodies.*\nPushedFilters: .*GreaterThanOrEqual\(fetched_at,2026-03-1",
        plan,
    )
    plan = plan_of(resolve_attachments(spark, history.store(), [make_file_path("m0")]))
    assert f"GreaterThanOrEqual(manifest_path,{make_file_path('m0')})" in plan


@pytest.fixture(scope="module")
def lopsided_folder(tmp_path_factory):
    """Write data skewed to one run, list, path, content and timestamp; one message has 400 identical filenames."""
    fetches = [make_fetch(f"m{n}", attached("a.csv")) for n in range(2000)]
    manifests = [
        manifest(f"m{n}", written_at=NOON + timedelta(seconds=n * n // 7 - 5000))
        for n in range(1000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        mail_messages=[
            *fetches,
            *fetches[:1] * 1000,
            make_fetch("many", *[attached("a.csv")] * 400),
        ],
        stored_manifests=manifests,
        handoff_lists=make_handoff_entries(
            1,
            *[make_file_path("m7")] * 2000,
            *(row["manifest_path"] for row in manifests),
        ),
        export_configs=[export(1)],
        export_runs=[run(1, 1)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "run_candidates",
        "resolve_all",
        "delivery_latency",
        "resent_reports",
        "manifest_documents",
    ],
)
def test_skewed_input_produces_complete_results(
    spark, lopsided_folder, configure, name
):
    configure(LARGE_SCALE_CONF)
    assert_same_rows(
        QUERIES[name](spark, lopsided_folder),
        getattr(expected, name)(ReferenceModel(lopsided_folder)),
    )
