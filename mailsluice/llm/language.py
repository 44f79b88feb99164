"""Language identification that combines the text with metadata about its source.

The posterior of a language is the product of

* the likelihood of the text under a naive Bayes model of byte n-grams,
* the odds implied by the language declared in the markup, and
* a hierarchical prior, refined from the whole corpus to the top-level domain, the domain and the host.

The last two are estimated from the input itself. Each row casts a vote based only on its text, and
votes are summed by grouped aggregation. Each level is smoothed towards its parent and excludes the
row's own vote, so a new host inherits its domain's prior and an unreliable tag gets little weight.

A model that will score its own training rows is *cross-fitted*: texts are assigned to folds by hash,
and each is scored with the counts from the other folds, which prevents label leakage.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    floor,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from mailsluice.llm.support.arrays import ranges, text_slices, unpack_ragged
from mailsluice.llm.support.frames import (
    Workspace,
    hash_bucket,
    kept,
    sanitize_utf8,
    with_totals,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_FEATURE_BITS = 17
# The n-grams of a text slice take about 30 times as much memory as the slice itself.
_SLICE_BYTES = 2**20
# Weight of the uniform distribution mixed into each language's model to cover n-grams unseen in training.
_UNSEEN_SHARE = 0.01
# Votes are scaled to integers so that their sums do not depend on summation order.
_VOTE_SCALE = 10**6
# The parent level's weight as a pseudo-count of votes, and the prior reliability of a declared language.
_SMOOTHING = 5.0
_DECLARED_TAG_RELIABILITY = 0.9


class LanguageModel(NamedTuple):
    """Log-likelihood ratios relative to random bytes, indexed by fold, language and hashed n-gram."""

    languages: list[str]
    log_odds: np.ndarray


def extract_primary_subtag(tag: str | Column) -> Column:
    """Return the lowercase primary subtag of a tag such as ``pt-BR``, or an empty string if there is none."""
    return regexp_extract(
        lower(coalesce(tag, lit(""))), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )


def train_language_model(labelled: DataFrame, n_folds: int = 1) -> LanguageModel:
    """Train an n-gram model on ``text`` and ``lang``; rows without letters or a tag contribute no counts.

    With multiple folds, a text is never scored with counts from itself or an exact duplicate. A language
    that occurs only in the text's own fold is then unknown when scoring it. The model uses half a
    megabyte per fold and language, for up to ``MAX_LANGUAGES`` languages.
    """
    if n_folds < 1:
        raise ValueError("A model needs a fold.")
    rows = labelled.select(
        sanitize_utf8("text").alias("text"),
        extract_primary_subtag("lang").alias("lang"),
    )
    rows = rows.filter(~col("lang").isin("", UNDETERMINED))
    if rows.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    with Workspace(labelled.sparkSession) as workspace:
        table = workspace.save(_gram_counts(rows, n_folds)).toArrow().sort_by("lang")
    odds = np.zeros((n_folds, table.num_rows, 2**_FEATURE_BITS), np.float32)
    for lang_index, entries in enumerate(table["entries"]):
        counts = np.zeros((n_folds, 2**_FEATURE_BITS))
        counts.put(*(column.to_numpy() for column in entries.values.flatten()))
        train_counts = counts.sum(axis=0) - counts if n_folds > 1 else counts
        np.divide(
            train_counts,
            train_counts.mean(axis=1, keepdims=True),
            out=odds[:, lang_index],
            where=train_counts > 0,
        )
    return LanguageModel(
        table["lang"].to_pylist(), np.log((1 - _UNSEEN_SHARE) * odds + _UNSEEN_SHARE)
    )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, visible ``text``, ``declared`` language and ``host`` from pages with ``url`` and ``html``.

    Navigation menus and footers are stripped from the text, as they are often in the site's language.
    Unclosed ones are kept, since stripping them would remove the rest of the page.
    """
    hidden_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
        r"|<(nav|footer)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>|<[^<>]*+>|&#?\w++;"
    )
    lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
    host_pattern = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return pages.select(
        "page_id",
        regexp_replace("html", hidden_pattern, " ").alias("text"),
        regexp_extract("html", lang_pattern, 1).alias("declared"),
        regexp_extract("url", host_pattern, 1).alias("host"),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text``, an empty ``declared`` and ``source`` as ``host`` from plain-text documents."""
    return docs.selectExpr("doc_id", "text", "'' AS declared", "string(source) AS host")


def identify_languages(
    signals: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Identify each row's language from its ``text``, ``declared`` and ``host`` columns.

    Returns the key columns, ``language``, ``confidence`` and ``accepted``. A text that is null, has no
    letters, or fits random bytes better than any known language is labelled ``und``. A row is accepted
    if its language is known and its posterior is at least ``min_confidence``. Ties are broken alphabetically.

    Missing or unknown tags and hosts have no effect. Each row is scored on its full text and produces
    one output row regardless of its keys, so duplicate rows each cast a vote.
    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    labels = [*model.languages, UNDETERMINED]
    declared = extract_primary_subtag("declared")
    host = rtrim(lower(coalesce("host", lit(""))), lit("."))
    rows = signals.select(
        struct(*keys).alias("key"),
        when(declared.isin(model.languages), declared).otherwise("").alias("declared"),
        regexp_extract(host, r"\.([a-z]{2,3})$", 1).alias("suffix"),
        substring_index(host, ".", -2).alias("domain"),
        host.alias("host"),
        sanitize_utf8("text").alias("text"),
    )
    with Workspace(signals.sparkSession) as workspace:
        vote = transform(
            "likelihood",
            lambda prob: floor(prob * _VOTE_SCALE * col("has_letters").cast("int")),
        )
        scored = workspace.save(_with_likelihood(rows, model).withColumn("vote", vote))
        posteriors = _with_posterior(_with_tallies(scored, len(labels)), labels)
        best_label = element_at(
            lit(labels), array_position("posterior", array_max("posterior")).cast("int")
        )
        predictions = posteriors.select(
            "key",
            when(col("has_letters"), best_label)
            .otherwise(UNDETERMINED)
            .alias("language"),
            when(col("has_letters"), array_max("posterior"))
            .otherwise(0.0)
            .alias("confidence"),
        )
        accepted = (col("language") != UNDETERMINED) & (
            col("confidence") >= min_confidence
        )
        return kept(
            predictions.select(
                "key.*", "language", "confidence", accepted.alias("accepted")
            )
        )


def _letters(texts: pa.Array) -> pa.Array:
    """Reduce each text to lowercase words separated by single spaces, with a space at each end."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


def _grams(normalized_texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hashed feature starting at every byte, along with the text bounds.

    N-grams that would run past the end of their text get a sentinel index, one past the last real feature.
    """
    data, bounds = unpack_ragged(normalized_texts, np.uint8)
    byte_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    for order in _NGRAM_ORDERS:
        hashes = (byte_windows & np.uint32(256**order - 1)) * np.uint32(0x9E3779B1)
        features = (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)
        n_incomplete = np.minimum(order - 1, np.diff(bounds))
        features[ranges(bounds[1:] - n_incomplete, n_incomplete)] = 2**_FEATURE_BITS
        yield features, bounds


def _with_fold(rows: DataFrame, n_folds: int) -> DataFrame:
    return rows.withColumn("fold", hash_bucket(n_folds, "text"))


def _iter_slices_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield slices by fold with ``text`` normalized. Whole batches are normalized, as the regex is costly to compile."""
    normalized = (
        batch.drop_columns("text").append_column("text", _letters(batch["text"]))
        for batch in batches
    )
    for batch in text_slices(normalized, _SLICE_BYTES):
        for fold in batch["fold"].unique().to_pylist():
            yield fold, batch.filter(pc.equal(batch["fold"], fold)).drop_columns("fold")


def _gram_counts(rows: DataFrame, n_folds: int) -> DataFrame:
    """Count n-grams per ``lang``, returned as the sparse ``entries`` of a fold-by-feature matrix."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for fold, batch in _iter_slices_by_fold(batches):
            for lang in batch["lang"].unique().to_pylist():
                for features, _ in _grams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    totals[lang, fold] += np.bincount(
                        features, minlength=2**_FEATURE_BITS + 1
                    )
        for (lang, fold), counts in totals.items():
            seen = np.flatnonzero(counts[:-1])
            cells = fold << _FEATURE_BITS | seen
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(seen)), "cell": cells, "n": counts[seen]}
            )

    partial_counts = _with_fold(rows, n_folds).mapInArrow(
        count_partition, "lang string, cell long, n long"
    )
    total_counts = partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    return total_counts.groupBy("lang").agg(
        expr("collect_list(struct(int(cell), float(n))) AS entries")
    )


def _with_likelihood(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``has_letters`` and its ``likelihood`` per language and ``und``, normalized to sum to 1."""
    broadcast_log_odds = rows.sparkSession.sparkContext.broadcast(
        np.pad(model.log_odds, ((0, 0), (0, 0), (0, 1)))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in _iter_slices_by_fold(batches):
            scores = np.zeros((batch.num_rows, len(broadcast_log_odds.value[fold]) + 1))
            for features, bounds in _grams(batch["text"]):
                for lang_index, log_odds in enumerate(broadcast_log_odds.value[fold]):
                    scores[:, lang_index] += np.add.reduceat(
                        log_odds.take(features), bounds[:-1]
                    )
            # Each byte occurs in several n-grams, so scale the scores to count it only once.
            odds = np.exp(
                (scores - scores.max(axis=1, keepdims=True)) / sum(_NGRAM_ORDERS)
            )
            likelihood = pa.array(list(odds / odds.sum(axis=1, keepdims=True)))
            scored = batch.drop_columns("text").append_column(
                "has_letters", pa.array(np.diff(bounds) > 1)
            )
            yield scored.append_column("likelihood", likelihood)

    new_columns = {
        "has_letters": lit(None).cast("boolean"),
        "likelihood": lit(None).cast("array<double>"),
    }
    return _with_fold(rows, len(model.log_odds)).mapInArrow(
        score_partition, rows.drop("text").withColumns(new_columns).schema
    )


def _with_tallies(scored: DataFrame, n_classes: int) -> DataFrame:
    """Add the vote totals for each row's host, domain, suffix and declared tag, and for the whole corpus.

    Hosts and domains have high cardinality and can be skewed, so they are salted. The other totals are
    broadcast: there are fewer than 20,000 two- or three-letter suffixes, and no more tags than languages.
    """
    votes = {
        f"votes_{position}": col("vote")[position] for position in range(n_classes)
    }
    rows = scored
    for level in ("host", "domain"):
        rows = with_totals(
            rows,
            [level],
            "key",
            **{name: (F.sum, vote) for name, vote in votes.items()},
        )
        rows = rows.withColumn(f"{level}_votes", array(*votes)).drop(*votes)
    vote_totals = array(*(coalesce(F.sum(vote), lit(0)) for vote in votes.values()))
    for level in ("suffix", "declared"):
        rows = rows.join(
            broadcast(scored.groupBy(level).agg(vote_totals.alias(f"{level}_votes"))),
            level,
        )
    return rows.withColumn(
        "corpus_votes", lit(scored.agg(vote_totals).first()[0]).cast("array<long>")
    )


def _with_posterior(rows: DataFrame, labels: list[str]) -> DataFrame:
    def with_normalized(rows: DataFrame, name: str, weights: Column) -> DataFrame:
        weighted = rows.withColumn(name, weights).withColumn(
            "total", aggregate(name, lit(0.0), lambda acc, x: acc + x)
        )
        return weighted.withColumn(
            name, transform(name, lambda weight: weight / col("total"))
        )

    def smooth_votes(level: str, parent_prior: Column) -> Column:
        other_votes = zip_with(
            f"{level}_votes", "vote", lambda total, own: (total - own) / _VOTE_SCALE
        )
        return zip_with(
            other_votes, parent_prior, lambda votes, prob: votes + _SMOOTHING * prob
        )

    rows = with_normalized(
        rows, "overall", smooth_votes("corpus", lit([1 / len(labels)] * len(labels)))
    )
    rows, prior = rows.withColumn("prior", col("overall")), col("prior")
    for level in ("suffix", "domain", "host"):
        rows = with_normalized(
            rows,
            "prior",
            when(col(level) != "", smooth_votes(level, prior)).otherwise(prior),
        )
    tag_one_hot = transform(
        lit(labels), lambda label: (label == col("declared")).cast("int")
    )
    tag_prior = zip_with(
        tag_one_hot,
        "overall",
        lambda is_tag, prob: _DECLARED_TAG_RELIABILITY * is_tag
        + (1 - _DECLARED_TAG_RELIABILITY) * prob,
    )
    given_tag = when(
        col("declared") != "", smooth_votes("declared", tag_prior)
    ).otherwise(col("overall"))
    tag_odds = zip_with(
        given_tag, "overall", lambda conditional, marginal: conditional / marginal
    )
    joint = zip_with(
        "likelihood", "prior", lambda likelihood, prior_prob: likelihood * prior_prob
    )
    return with_normalized(
        rows, "posterior", zip_with(joint, tag_odds, lambda prob, odds: prob * odds)
    )
