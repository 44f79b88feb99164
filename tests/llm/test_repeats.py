"""Test repeated passage removal against a brute-force reference that counts every n-gram."""

import random
from collections import Counter

import pytest

from mailsluice.llm.repeats import remove_repeats
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_words, words


def reference_remove_repeats(rows, window):
    tokenized_docs = [words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), tokens, doc_ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed = {
            start + i
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        yield doc_id, len(tokens), len(removed), sorted(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (6, 4), (35, 1000)])
def test_matches_brute_force_reference(spark, window, vocabulary):
    rng = random.Random(window)
    shared_words = generate_words("shared", 90, vocabulary)
    texts = [
        generate_words(n, n % 23, vocabulary)
        + shared_words[n % 19 :][: rng.choice([0, 34, 35, 36, 70])]
        + generate_words(~n, 9, vocabulary)
        for n in range(80)
    ]
    long_doc = generate_words("long", 60_000)
    texts += [
        long_doc + long_doc[1000:1035],
        ["again"] * 36,
        ["alone"] * 35,
        ["a", "b\xa0c", "é"] * 30,
    ]
    rows = [
        (n, "".join(rng.choice(" \n\t\x0b") + word for word in text))
        for n, text in enumerate(texts)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, " \r\n"),
        (None, "no id"),
        *[(103, " ".join(generate_words("twice", 40)))] * 2,
    ]
    actual = [
        (
            doc_id,
            n,
            n_removed,
            [r["start"] + i for r in repeats for i in range(r["length"])],
            words(text),
        )
        for doc_id, n, n_removed, repeats, text in collect_rows(
            remove_repeats(documents(spark, rows), window, 30_000)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(rows, window), key=repr
    )


def test_repeat_spans_are_maximal_and_whitespace_is_preserved(spark):
    rows = [(1, "Head\n\na b c  d e f\n\ttail"), (2, "a b c x d e f"), (3, "A b c")]
    cleaned_df = remove_repeats(documents(spark, rows), window=3).select(
        "repeats.start", "repeats.length", "text"
    )
    assert_same_rows(
        cleaned_df,
        [([1], [6], "Head\n\ntail"), ([0, 4], [3, 3], "x "), ([], [], "A b c")],
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
