"""Test spelling variant grouping against a brute-force enumeration of single edits. All words are synthetic."""

import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mailsluice.llm import spelling
from mailsluice.llm.spelling import group_variants, word_occurrences
from mailsluice.llm.support.automata import Acceptor, one_edit_pairs
from mailsluice.llm.support.frames import Workspace
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, table


def is_one_edit_apart(left, right):
    prefix_len = len(os.path.commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in [(1, 1), (1, 0), (0, 1)]
    )


def reference_spelling_corrections(words, min_length, min_count, min_ratio):
    counts = {
        word: count
        for word, count in Counter(words).items()
        if len(word) >= min_length and count >= min_count
    }
    alphabet = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, count in counts.items():
        edits = itertools.product(range(len(word) + 1), alphabet, (0, 1))
        neighbours[word] = {
            word[:i] + char + word[i + n_deleted :] for i, char, n_deleted in edits
        } - {word} & counts.keys()
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if counts.get(best, 0) >= min_ratio * count else None
    for word, count in counts.items():
        root = word
        while corrections[root] is not None:
            root = corrections[root]
        yield word, corrections[word], root, count, len(neighbours[word]), counts.get(
            corrections[word]
        )


def random_words(seed, n_samples, alphabet="ab📦"):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(n_samples)}
    )


@pytest.mark.parametrize("seed", range(20))
def test_acceptor_is_minimal_and_each_one_edit_pair_is_found_once(seed):
    words = random_words(seed, 1 + 15 * seed)
    acceptor = Acceptor(words)
    prefixes = {word[:i] for word in words for i in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(acceptor.arcs) == len(suffix_sets)
    expected = [
        [i, j]
        for i, j in itertools.combinations(range(len(words)), 2)
        if is_one_edit_apart(words[i], words[j])
    ]
    assert sorted(map(sorted, one_edit_pairs(acceptor))) == expected


@pytest.mark.parametrize("min_length, partition_words", [(0, 4), (3, 20_000)])
def test_group_variants_matches_brute_force(spark, min_length, partition_words):
    rng = random.Random(1)
    vocabulary = random_words(0, 700, "a:1📦") + [
        f"commonstart{word}end" for word in random_words(1, 100)
    ]
    words = [
        word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 4, 8, 16]))
    ]
    occurrences_df = table(
        spark, "word string", [(word,) for word in [*words, None, None]]
    )
    expected = list(reference_spelling_corrections(words, min_length, 2, 2))
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    conflicting_columns_df = occurrences_df.withColumns(
        {name: lit(0) for name in ("n", "state", "form", "root")}
    )
    assert_same_rows(
        group_variants(conflicting_columns_df, min_length, 2, 2, partition_words),
        expected,
    )


def test_shared_prefix_and_suffix_do_not_skew_partitions(spark):
    vocabulary_df = spark.range(3000).selectExpr(
        "repeat('a', 40) || id || 'ing' AS word", "1L AS n"
    )
    with Workspace(spark) as workspace:
        partition_sizes_df = (
            spelling._partitions(vocabulary_df, 200, workspace).groupBy("state").count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] <= 200


def test_extracts_and_groups_words_from_edge_case_texts(spark):
    long_word = "a" * 50_000
    rows = [
        (1, "Éclair,ÉCLAIR2éclair Āb"),
        *[(None, "b")] * 2,
        (2, None),
        (3, ""),
        (4, f"{long_word} {long_word} {long_word}A"),
    ]
    assert_same_rows(
        group_variants(word_occurrences(documents(spark, rows)), 1, 1, 2),
        [
            ("Éclair", None, "Éclair", 2, 1, None),
            ("éclair", "Éclair", "Éclair", 1, 1, 2),
            ("b", None, "b", 3, 0, None),
            (long_word, None, long_word, 2, 1, None),
            (f"{long_word}a", long_word, long_word, 1, 1, 2),
        ],
    )


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    empty_df = word_occurrences(documents(spark, []))
    assert group_variants(empty_df).count() == 0
    with pytest.raises(ValueError, match="circle"):
        group_variants(empty_df, min_ratio=1)
