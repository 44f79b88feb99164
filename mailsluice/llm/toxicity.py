"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Abuse reports provide positive (toxic) examples, but there are no confirmed negatives. Unlabelled
text is a mixture of both classes with a known toxic fraction, the class *prior*. The risk on
negatives is therefore the risk on unlabelled text minus the prior times the risk on positives.
Overfitting drives this estimate below zero, so it is kept non-negative (Kiryo et al., 2017).

The model is linear in its features (``cues``): words and word prefixes that are significantly more
frequent in toxic text. Spark draws the samples, counts and selects the features, and scores the corpus
without a shuffle. Only the fit on the samples' feature counts runs on the driver.

Most toxic examples contain several features, so minimising the risk alone would spread the weight
across them and miss texts that contain only one. The weight of a highly significant feature is
therefore regularised towards an *anchor* weight large enough to flag a text, rather than towards zero.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, when, xxhash64

from mailsluice.llm.support.arrays import (
    Words,
    isin_sorted,
    distinct,
    hash_strings,
    text_slices,
    strip_punctuation,
)
from mailsluice.llm.support.frames import Workspace, ids_and_texts

_PREFIX_LENGTHS = range(3, 9)
# A feature must occur in this many toxic texts and reach this significance (log-likelihood ratio, in nats).
_MIN_EXAMPLES = 2
_MIN_SIGNIFICANCE = 4.0
# Features at or above this significance get an anchor weight: the full weight below if only toxic texts contain them.
_HIGH_SIGNIFICANCE = 10.0
_HIGH_CONFIDENCE_WEIGHT = 8.0
# Weight decay, relative to the cost of one false negative.
_DECAY = 0.05
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.2


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the bias (the logit of a text with no features)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_toxic: int = 5_000,
    max_unlabelled: int = 40_000,
) -> ToxicityModel:
    """Train with documents marked 1 in ``labels`` (``doc_id``, ``toxic``) as positives and all documents as unlabelled.

    Other labels are never used as training examples. They only serve to estimate ``prior`` if it is
    not given, which assumes the labelled documents are a random sample. Training uses at most
    ``max_toxic`` and ``max_unlabelled`` full texts, sampled by hash. The number of features is not
    capped. They are rare outside the toxic examples, so memory scales with those examples' word count.

    Duplicate texts count once, as toxic if any copy is labelled toxic. Labels with a null value or id
    are ignored, and a null text is treated as empty. Without toxic examples, every score is the prior.
    """
    texts_df = ids_and_texts(docs).withColumn("key", xxhash64("text"))
    with Workspace(docs.sparkSession) as workspace:
        keys_df = workspace.save(texts_df.select("doc_id", "key"))
        valid_labels_df = labels.selectExpr("doc_id", "int(toxic) = 1 AS toxic").filter(
            "toxic IS NOT NULL"
        )
        labelled_df = workspace.save(
            keys_df.join(valid_labels_df, "doc_id")
            .groupBy("key")
            .agg(F.max("toxic").alias("toxic"))
        )
        if prior is None:
            prior = labelled_df.selectExpr(
                "double(count_if(toxic) + 0.1) / (count(*) + 1)"
            ).first()[0]
        if not 0 < prior < 1:
            raise ValueError("The prior must lie between 0 and 1.")
        toxic_keys_df = _first_keys(
            labelled_df.filter("toxic"), max_toxic, is_toxic=True
        )
        sampled_keys_df = workspace.save(
            toxic_keys_df.unionByName(
                _first_keys(keys_df, max_unlabelled, is_toxic=False)
            )
        )
        examples = sampled_keys_df.toArrow().sort_by(
            [("is_toxic", "ascending"), ("key", "ascending")]
        )
        is_toxic = examples["is_toxic"].to_numpy()
        if not is_toxic.any() or is_toxic.all():
            return ToxicityModel(
                np.zeros(0, np.uint64), np.zeros(0), math.log(prior / (1 - prior))
            )
        sample_df = (
            texts_df.drop("doc_id")
            .join(broadcast(sampled_keys_df), "key")
            .dropDuplicates(["key", "is_toxic"])
        )
        sample_df = workspace.save(sample_df)
        feature_hashes, anchor_weights = _pick_cues(
            sample_df, int(is_toxic.sum()), int((~is_toxic).sum()), prior
        )
        counts = _count_cues(sample_df, feature_hashes).toArrow()
    indexed_examples = examples.append_column(
        "example", pa.array(np.arange(examples.num_rows))
    )
    counts = counts.join(indexed_examples, ["key", "is_toxic"]).sort_by(
        [("example", "ascending"), ("cue", "ascending")]
    )
    coo_arrays = (counts[name].to_numpy() for name in ("example", "cue", "strength"))
    return ToxicityModel(
        feature_hashes, *_fit(*coo_arrays, is_toxic, anchor_weights, prior)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for every row, based only on its full text.

    A null or empty text gets the same score as any text with no features. Ids are passed through
    unchanged, so null ids and duplicate rows are scored like any other row.
    Extra columns are ignored regardless of their names, and empty input returns no rows.
    """
    feature_hashes, weights, bias = model

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, columns, values = _cue_strengths(batch["text"], feature_hashes)
            logits = bias + np.bincount(rows, weights[columns] * values, batch.num_rows)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}
            )

    return ids_and_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _first_keys(df: DataFrame, n: int, is_toxic: bool) -> DataFrame:
    return (
        df.select("key")
        .distinct()
        .orderBy("key")
        .limit(n)
        .withColumn("is_toxic", lit(is_toxic))
    )


def _features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, each word's row index, and the word and prefix hashes of each vocabulary entry."""
    words = Words(strip_punctuation(texts))
    prefix_hashes = (
        hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, n), seed=n)
        for n in _PREFIX_LENGTHS
    )
    rows = np.repeat(np.arange(len(texts)), words.counts)
    return (
        words,
        rows,
        np.column_stack([hash_strings(words.vocabulary), *prefix_hashes]),
    )


def _cue_strengths(
    texts: pa.Array, feature_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-feature matrix in COO format (rows, columns, values) with log-scaled counts."""
    words, rows, vocab_hashes = _features(texts)
    is_selected = isin_sorted(vocab_hashes.ravel(), feature_hashes).reshape(
        vocab_hashes.shape
    )
    positions = np.flatnonzero(is_selected.any(axis=1)[words.codes])
    match_indices, feature_types = np.nonzero(is_selected[words.codes[positions]])
    columns = np.searchsorted(
        feature_hashes,
        vocab_hashes[words.codes[positions[match_indices]], feature_types],
    )
    flat_indices, counts = np.unique(
        rows[positions[match_indices]] * len(feature_hashes) + columns,
        return_counts=True,
    )
    return *np.divmod(flat_indices, len(feature_hashes)), 1 + np.log(counts)


def _pick_cues(
    sample_df: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the significant features that make a text more likely toxic than not, and their anchor weights."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, rows, vocab_hashes = _features(batch["text"])
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            for hash_column in vocab_hashes.T:
                unique_hashes, codes = np.unique(hash_column, return_inverse=True)
                text_indices, columns = np.divmod(
                    distinct(rows * len(unique_hashes) + codes[words.codes]),
                    len(unique_hashes),
                )
                counts = (
                    np.bincount(
                        columns[mask[text_indices]], minlength=len(unique_hashes)
                    )
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch(
                    [unique_hashes.view(np.int64), *counts],
                    ["feature", "toxic", "unlabelled"],
                )

    grouped_counts = sample_df.mapInArrow(
        count_doc_frequencies, "feature long, toxic long, unlabelled long"
    ).groupBy("feature")
    expected_count = (F.sum("unlabelled") + 1) * (n_toxic / n_unlabelled)
    toxic_probability = least(prior * col("seen") / col("expected"), lit(1.0))
    anchor_weight = when(
        col("surprise") >= _HIGH_SIGNIFICANCE,
        _HIGH_CONFIDENCE_WEIGHT * (2 * toxic_probability - 1),
    ).otherwise(0.0)
    selected_df = (
        grouped_counts.agg(
            F.sum("toxic").alias("seen"), expected_count.alias("expected")
        )
        .filter(
            (col("seen") >= _MIN_EXAMPLES)
            & (col("seen") > col("expected") * max(0.5 / prior, 1))
        )
        .selectExpr("*", "seen * ln(seen / expected) - seen + expected AS surprise")
        .filter(col("surprise") >= _MIN_SIGNIFICANCE)
    )
    feature_hashes, anchor_weights = (
        column.to_numpy()
        for column in selected_df.select("feature", anchor_weight).toArrow().columns
    )
    order = np.argsort(feature_hashes.view(np.uint64))
    return feature_hashes.view(np.uint64)[order], anchor_weights[order]


def _count_cues(sample_df: DataFrame, feature_hashes: np.ndarray) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, columns, values = _cue_strengths(batch["text"], feature_hashes)
            example_keys = batch.select(["key", "is_toxic"]).take(rows)
            yield example_keys.append_column("cue", pa.array(columns)).append_column(
                "strength", pa.array(values)
            )

    return sample_df.mapInArrow(
        count_batches, "key long, is_toxic boolean, cue long, strength double"
    )


def compute_risk_gradient(
    logits: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under sigmoid loss with respect to each logit.

    While the estimated risk on the negative class is below zero, the step only raises that estimate.
    """
    scores = _sigmoid(logits)
    positive_weights = is_toxic * prior / is_toxic.sum()
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    weights = (
        negative_weights - positive_weights
        if (negative_weights * scores).sum() >= 0
        else -negative_weights
    )
    return weights * scores * (1 - scores)


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    is_toxic: np.ndarray,
    anchor_weights: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with Adam. Weights are clipped at zero so benign words cannot mask a toxic one."""
    parameters = np.append(anchor_weights, math.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    decay = _DECAY * prior / is_toxic.sum()
    for step in range(1, _TRAINING_STEPS + 1):
        logits = parameters[-1] + np.bincount(
            rows, parameters[columns] * values, len(is_toxic)
        )
        logit_gradient = compute_risk_gradient(logits, is_toxic, prior)
        weight_gradient = np.bincount(
            columns, logit_gradient[rows] * values, len(anchor_weights)
        ) + decay * (parameters[:-1] - anchor_weights)
        gradient = np.append(weight_gradient, logit_gradient.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
