"""Tests for the positive-unlabelled toxicity model, evaluated on held-out labels. The insults are made-up words."""

import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from mailsluice.llm.queries import read_table, toxicity_scores
from mailsluice.llm.toxicity import (
    compute_risk_gradient,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_words, table


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def test_learns_from_positive_labels_and_class_prior(spark):
    insults = ["Grumbix!", "grumbixes", "snarvel", "SNARVELS"]
    rows = [
        (
            n,
            " ".join(
                generate_words(n, 30, 400) + [insults[n // 10 % 4]] * (n % 10 == 0)
            ),
        )
        for n in range(1500)
    ]
    docs_df = documents(
        spark, [*rows, *rows[:9], (2000, None), (2001, ""), (None, "no id")]
    )
    labels_df = make_labels_df(
        spark,
        [
            *((n, 1) for n in range(0, 1500, 30)),
            (0, 1),
            (1, None),
            (None, 1),
            (9999, 1),
        ],
    )
    model = train_toxicity_model(docs_df, labels_df, prior=0.1)
    scores = dict(collect_rows(score_toxicity(docs_df, model)))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == set(
        range(0, 1500, 10)
    )
    assert 0 < scores[2000] == scores[2001] == scores[None] < 0.1
    long_text = " ".join(generate_words("long", 200_000, 400))
    clean_row, toxic_row = sorted(
        collect_rows(
            score_toxicity(
                documents(spark, [(1, long_text), (2, f"{long_text} snarvel")]), model
            )
        )
    )
    assert clean_row[1] < 0.3 < toxic_row[1] <= 1
    assert np.array_equal(
        train_toxicity_model(docs_df.repartition(3), labels_df, prior=0.1).weights,
        model.weights,
    )


def test_detects_single_insult_when_training_examples_contain_several(spark):
    insults = [f"{prefix}umbix" for prefix in ("gr", "sn", "fl", "kr", "zw", "pl")]
    rng = random.Random(0)
    rows = [
        (
            n,
            " ".join(
                generate_words(n, 30, 400) + rng.sample(insults, 4 * (n % 10 == 0))
            ),
        )
        for n in range(1500)
    ]
    model = train_toxicity_model(
        documents(spark, rows),
        make_labels_df(spark, [(n, 1) for n in range(0, 1500, 30)]),
        0.1,
    )
    test_rows = [
        (n, " ".join([*generate_words(~n, 30, 400), word]))
        for n, word in enumerate(["harmless", *insults])
    ]
    clean_score, *toxic_scores = (
        score
        for _, score in sorted(
            collect_rows(score_toxicity(documents(spark, test_rows), model))
        )
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.9


def test_learns_large_insult_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1000)]
    rows = [
        (n, " ".join(generate_words(n, 8, 400) + [insults[n % 1000]] * (n < 5000)))
        for n in range(50_000)
    ]
    model = train_toxicity_model(
        documents(spark, rows),
        make_labels_df(spark, [(n, 1) for n in range(5000)]),
        prior=0.1,
    )
    test_rows = [
        (n, " ".join(generate_words(~n, 8, 400) + insults[n : n + 1]))
        for n in range(2000)
    ]
    flagged_ids = {
        doc_id
        for doc_id, score in collect_rows(
            score_toxicity(documents(spark, test_rows), model)
        )
        if score >= 0.3
    }
    assert len(flagged_ids) > 950 and max(flagged_ids) < 1000


def test_risk_gradient_matches_finite_differences():
    is_toxic, prior = np.arange(30) < 8, 0.2

    def compute_risk(logits):
        scores = 1 / (1 + np.exp(-logits))
        negative_class_risk = scores[~is_toxic].mean() - prior * scores[is_toxic].mean()
        return prior * (1 - scores[is_toxic]).mean() + max(negative_class_risk, 0)

    logits = np.random.default_rng(0).normal(size=30)
    numerical_gradient = [
        (compute_risk(logits + step) - compute_risk(logits - step)) / 2e-6
        for step in np.eye(30) * 1e-6
    ]
    assert compute_risk_gradient(logits, is_toxic, prior) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_gradient_reverses_when_risk_estimate_is_negative():
    is_toxic = np.array([True, False])
    assert np.sign(
        compute_risk_gradient(np.array([0.0, 0.0]), is_toxic, 0.3)
    ).tolist() == [-1, 1]
    assert np.sign(
        compute_risk_gradient(np.array([5.0, -5.0]), is_toxic, 0.3)
    ).tolist() == [1, -1]


def test_score_equals_prior_without_training_data(spark):
    model = train_toxicity_model(
        documents(spark, []), make_labels_df(spark, []), prior=0.2
    )
    assert score_toxicity(documents(spark, []), model).count() == 0
    assert score_toxicity(
        documents(spark, [(1, "any text")]), model
    ).first().score == pytest.approx(0.2)


def test_four_fold_cross_validation_precision_and_recall(spark, large_folder):
    docs_df, labels_df = (
        read_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    predictions_and_labels = []
    for fold in range(4):
        is_held_out = expr(f"crc32(string(doc_id)) % 4 = {fold}")
        scores_df = score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels_df.filter(~is_held_out))
        )
        predictions_and_labels += (
            scores_df.join(labels_df.filter(is_held_out), "doc_id")
            .selectExpr("score >= 0.3", "toxic = 1")
            .collect()
        )
    predicted, is_toxic = np.array(predictions_and_labels).T
    precision = is_toxic[predicted].mean()
    recall = predicted[is_toxic].mean()
    assert precision > 0.9 and recall > 0.9


def test_query_precision_and_recall_on_held_out_fold(spark, large_folder):
    """Recall is 0.84 on this fold, below the 0.9 across all four. The threshold only guards against regressions."""
    scores_df = toxicity_scores(spark, large_folder).join(
        read_table(spark, large_folder, "labels"), "doc_id"
    )
    rows = scores_df.filter("toxic IS NOT NULL").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    predicted, is_toxic = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out], bool
    ).T
    precision = is_toxic[predicted].mean()
    recall = predicted[is_toxic].mean()
    assert precision > 0.9 and recall > 0.83


def test_held_out_labels_do_not_leak_into_scores(spark, sample_folder, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    read_table(spark, sample_folder, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, sample_folder, "documents").select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)),
        collect_rows(toxicity_scores(spark, sample_folder)),
    )
