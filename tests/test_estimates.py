"""Tests that compare sketches with exact counts and evaluate models on held-out mail."""

import bisect
import math
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mailsluice.operators.estimates import (
    daily_summaries,
    estimate_distinct_per_mailbox,
    estimate_export_overlap,
)
from mailsluice.plans import estimates
from tests.brute_force.world import ReferenceModel, group_by
from tests.builders import NOON, attached, epoch_ms, export, make_fetch, write_tables
from tests.compare import assert_same_rows, collect_rows

SPLIT_MS = epoch_ms(estimates.TRAINING_END)


@pytest.fixture(scope="module")
def sample_world(sample_folder):
    return ReferenceModel(sample_folder)


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(3, 0.05 * (exact if scale is None else scale))


def test_approx_distinct_senders_and_filenames(spark, folder, world):
    messages_by_mailbox = group_by(world.messages, lambda m: m.mailbox_id)
    rows = collect_rows(estimates.approx_distinct_senders(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(group)) for key, group in messages_by_mailbox.items()
    )
    for mailbox_id, _, n_senders, n_names in rows:
        assert is_close(
            n_senders,
            len(
                {m.sender.lower() for m in messages_by_mailbox[mailbox_id] if m.sender}
            ),
        )
        assert is_close(
            n_names,
            len(
                {
                    a.filename
                    for m in messages_by_mailbox[mailbox_id]
                    for a in m.attachments
                }
            ),
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    large_df = spark.range(300_000).selectExpr(
        "1L AS mailbox_id",
        "id * 10000 AS arrival_ms",
        "string(id % 100000) AS sender",
        "array(named_struct('filename', string(id))) AS attachments",
        "id div 200000 AS export_id",
        "string(if(id < 200000, id, id - 40000)) AS message_id",
    )
    [(_, n_messages, n_senders, n_names)] = collect_rows(
        estimate_distinct_per_mailbox(daily_summaries(large_df))
    )
    assert (
        n_messages == 300_000
        and is_close(n_senders, 100_000)
        and is_close(n_names, 300_000)
    )
    [(*_, n_union, n_intersection)] = collect_rows(estimate_export_overlap(large_df))
    assert is_close(n_union, 260_000) and is_close(
        n_intersection, 40_000, scale=260_000
    )
    empty_fields_df = large_df.limit(5).withColumns(
        {"sender": lit(""), "attachments": F.slice("attachments", 1, 0)}
    )
    assert_same_rows(
        estimate_distinct_per_mailbox(daily_summaries(empty_fields_df)), [(1, 5, 0, 0)]
    )


def test_size_quantiles(spark, folder, world):
    files = [
        (h.export_id, len(f.bytes))
        for h in world.matches
        for f in h.files
        if f.bytes is not None
    ]
    sizes = {
        key: sorted(size for _, size in group)
        for key, group in group_by(files, lambda file: file[0]).items()
    }
    rows = collect_rows(estimates.approx_attachment_sizes(spark, folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (key, len(values), values[-1]) for key, values in sizes.items()
    )
    for export_id, n, _, *quantiles in rows:
        for q, size in zip([0.5, 0.9, 0.99], quantiles):
            assert (
                size
                in sizes[export_id][
                    max(math.floor((q - 0.005) * n), 1) - 1 : math.ceil((q + 0.005) * n)
                ]
            )


def test_frequent_unmatched_filename_templates(spark, folder, world):
    matched_keys = {(h.message.key, f.att_no) for h in world.matches for f in h.files}
    names = [
        a.filename
        for m in world.messages
        for a in m.attachments
        if (m.key, a.att_no) not in matched_keys
    ]
    exact_counts, n = Counter(re.sub("[0-9]+", "#", name) for name in names), len(names)
    rows = collect_rows(estimates.approx_unclaimed_names(spark, folder))
    assert {
        template for template, count in exact_counts.items() if count >= 0.01 * n
    } <= {row[0] for row in rows}
    for template, count, n_total in rows:
        assert (
            n_total == n
            and exact_counts[template] >= 0.005 * n
            and abs(count - exact_counts[template]) <= 0.005 * n
        )


def test_export_overlap(spark, folder, world):
    matched_ids = {
        key: {h.message_id for h in group}
        for key, group in group_by(world.matches, lambda h: h.export_id).items()
    }
    mailbox_by_export = {
        key: export.mailbox_id for key, export in world.exports.items()
    }
    pairs = [
        (a, b)
        for a in matched_ids
        for b in matched_ids
        if a < b and mailbox_by_export[a] == mailbox_by_export[b]
    ]
    rows = collect_rows(estimates.approx_export_overlap(spark, folder))
    assert sorted(row[:4] for row in rows) == sorted(
        (a, b, len(matched_ids[a]), len(matched_ids[b])) for a, b in pairs
    )
    for a, b, _, _, n_union, n_intersection in rows:
        exact_union = len(matched_ids[a] | matched_ids[b])
        assert is_close(n_union, exact_union) and is_close(
            n_intersection, len(matched_ids[a] & matched_ids[b]), scale=exact_union
        )


def test_classifier_has_high_holdout_auc_and_is_deterministic(
    spark, sample_folder, sample_world, configure
):
    rows = collect_rows(estimates.renamed_report_classifier(spark, sample_folder))
    holdout_hits = [
        h
        for h in sample_world.hits
        if h.export.attachment_pattern and h.arrival_ms >= SPLIT_MS
    ]
    assert sorted(row[:4] for row in rows) == sorted(
        (h.export_id, h.message_id, a.att_no, a.att_no in [f.att_no for f in h.files])
        for h in holdout_hits
        for a in h.message.attachments
    )
    assert all(0 <= row[4] <= 1 for row in rows)
    positives = [row[4] for row in rows if row[3]]
    negatives = sorted(row[4] for row in rows if not row[3])
    u_statistic = (
        sum(
            bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    assert u_statistic / len(positives) / len(negatives) >= 0.8
    configure({"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False})
    assert_same_rows(estimates.renamed_report_classifier(spark, sample_folder), rows)


def test_arrival_windows_are_narrow_and_cover_holdout_mail(
    spark, sample_folder, sample_world
):
    by_export = group_by(sample_world.matches, lambda h: h.export_id)
    n_evaluated = 0
    n_covered = 0
    rows = collect_rows(estimates.arrival_time_model(spark, sample_folder))
    trained_export_ids = {
        h.export_id for h in sample_world.matches if h.arrival_ms < SPLIT_MS
    }
    assert sorted(row[0] for row in rows) == sorted(trained_export_ids)
    for export_id, n_train, n_test, start, length, n_inside in rows:
        splits = group_by(by_export[export_id], lambda h: h.arrival_ms < SPLIT_MS)
        train, test = (
            [h.arrival_ms // 60_000 % 1440 for h in splits[is_train]]
            for is_train in (True, False)
        )
        assert (n_train, n_test, n_inside) == (
            len(train),
            len(test),
            sum((m - start) % 1440 < length for m in test),
        )
        n_required = -(-4 * n_train // 5)
        min_length = min(
            sorted((m - first) % 1440 for m in train)[n_required - 1] + 1
            for first in train
        )
        assert 0 <= start < 1440 and min_length <= length <= min(
            1440, 30 + 1.5 * min_length
        )
        if n_train >= 15:
            n_evaluated = n_evaluated + n_test
            n_covered = n_covered + n_inside
    assert n_evaluated >= 300 and n_covered / n_evaluated >= 0.75


def test_arrival_window_can_cross_midnight(spark, tmp_path):
    midnight = NOON - timedelta(hours=12)
    mail = [
        make_fetch(f"m{n}", attached("a.csv"), arrival=midnight + timedelta(minutes=n))
        for n in (-20, -10, 5, 10, 600)
    ]
    folder = write_tables(tmp_path, mail_messages=mail, export_configs=[export(1)])
    [(_, _, _, start, length, _)] = collect_rows(
        estimates.arrival_time_model(spark, folder)
    )
    assert start <= 1420 and 1450 < start + length < 1500


def test_proposed_pattern_matches_renamed_file_but_not_unrelated_attachments(
    spark, tmp_path
):
    terms = attached("terms.csv")
    mail = [make_fetch(f"old{n}", attached(f"stock_{n}.csv"), terms) for n in range(4)]
    mail += [
        make_fetch(f"new{n}", attached(f"Stock (new) {n}.csv"), terms) for n in range(3)
    ]
    mail += [
        make_fetch(f"ad{n}", attached("offer.pdf", mime_type="application/pdf"), terms)
        for n in range(9)
    ]
    exports = [
        export(1, attachment_pattern=r"(?i)^stock_\d+\.csv$"),
        export(2, attachment_pattern="tock"),
    ]
    folder = write_tables(tmp_path, mail_messages=mail, export_configs=exports)
    [proposal] = estimates.attachment_pattern_proposal(spark, folder).collect()
    assert (proposal.export_id, proposal.n_recovered) == (1, 3)
    names = [
        "STOCK_77.csv",
        "Stock (new) 2027.csv",
        "terms.csv",
        "offer.pdf",
        "Stock new 1.csv",
    ]
    assert [
        name for name in names if re.search(proposal.proposed_pattern, name)
    ] == names[:2]


def test_proposals_report_correct_recovered_counts(spark, sample_folder, sample_world):
    proposals = estimates.attachment_pattern_proposal(spark, sample_folder).collect()
    assert proposals
    for proposal in proposals:
        rejected = [
            h.message
            for h in sample_world.hits
            if h.export_id == proposal.export_id and not h.files
        ]
        pattern = re.compile(proposal.proposed_pattern)
        recovered = [
            m
            for m in rejected
            if any(pattern.search(a.filename) for a in m.attachments)
        ]
        assert len(recovered) == proposal.n_recovered


def test_rename_is_detected_despite_long_history(spark, tmp_path):
    names = [f"stock_{n}.csv" for n in range(1000)] + [
        f"inventory_{n}.csv" for n in range(7)
    ]
    mail = [
        make_fetch(f"m{n}", attached(name), arrival=NOON + timedelta(days=n))
        for n, name in enumerate(names)
    ]
    folder = write_tables(
        tmp_path,
        mail_messages=mail,
        export_configs=[export(1, attachment_pattern="^stock_")],
    )
    [proposal] = estimates.attachment_pattern_proposal(spark, folder).collect()
    assert proposal.n_recovered == 7 and re.search(
        proposal.proposed_pattern, "inventory_8.csv"
    )
