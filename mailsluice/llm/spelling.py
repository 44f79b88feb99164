"""Group rare spelling variants under frequent words at edit distance 1.

Neighbouring word pairs are those accepted by the composition ``acceptor ∘ one edit ∘ acceptor``, where the
acceptor is the minimal automaton of the vocabulary. The vocabulary grows with the corpus, so the
full automaton is never built. Instead, it is partitioned at its initial state:

* A path that copies the first letter only matches words starting with that letter, on both sides.
  The state after each first letter is therefore the initial state of a separate partition.
* A path that edits the first letter must copy the rest, so its words are partitioned by suffix.

Oversized partitions are split recursively in the same way, at the midpoint of the remaining letters.
Each task minimises and composes the acceptors of its partitions and enumerates the accepted pairs.
"""

import functools
import itertools
import operator
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from mailsluice.functions.columns import evaluate_once
from mailsluice.llm.support.automata import Acceptor, one_edit_pairs
from mailsluice.llm.support.frames import Workspace, kept, sanitize_utf8, with_totals

LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"

_PAIRS_PER_BATCH = 10_000
_PAIR_TYPE = pa.struct(
    {
        "one": pa.string(),
        "n_one": pa.int64(),
        "other": pa.string(),
        "n_other": pa.int64(),
    }
)


def word_occurrences(docs: DataFrame, pattern: str = LETTERS_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of letters in each full text, lowercasing only A-Z.

    Null texts produce no words. Ids are not deduplicated, so duplicate rows produce duplicate occurrences.
    """
    matches = docs.select(
        "doc_id",
        explode(regexp_extract_all(sanitize_utf8("text"), lit(pattern), 0)).alias(
            "run"
        ),
    )
    # translate() is slow, so use it only where lower() could also change non-ASCII capitals.
    translated = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length("run") == length("run"), lower("run")).otherwise(
        translated
    )
    return matches.select("doc_id", evaluate_once(word).alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    max_partition_words: int = 20_000,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour, provided that is at least ``min_ratio`` times as
    frequent; ties are broken by code-point order. ``root`` is the last word in the chain of forms.
    ``n`` and ``form_n`` count the occurrences of the word and its form; ``n_near`` counts its neighbours.

    Each acceptor holds at most ``max_partition_words`` words, unless it holds only single letters;
    the limit does not affect the result. Null words are dropped, and long words are never truncated.
    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could run in a circle."
        )
    with Workspace(occurrences.sparkSession) as workspace:
        long_words = occurrences.select(
            evaluate_once(col("word")).alias("word")
        ).filter(length("word") >= min_length)
        word_counts = long_words.groupBy("word").agg(count("*").alias("n"))
        vocabulary = workspace.save(word_counts.filter(col("n") >= min_count))
        pairs = _accepted_pairs(
            _partitions(vocabulary, max_partition_words, workspace)
        ).distinct()
        neighbours = (
            pairs.selectExpr(
                "stack(2, one, other, n_other, other, one, n_one) AS (word, near, n)"
            )
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                expr("min(struct(-n AS rank, near, n)) AS best"),
            )
        )
        form = when(col("best.n") >= min_ratio * col("n"), col("best"))
        words = workspace.save(
            vocabulary.join(neighbours, "word", "left")
            .fillna(0, "n_near")
            .select(
                "word",
                form["near"].alias("form"),
                "n",
                "n_near",
                form["n"].alias("form_n"),
            )
        )
        return kept(
            _with_roots(words, workspace).select(
                "word", "form", "root", "n", "n_near", "form_n"
            )
        )


def _partitions(
    vocabulary: DataFrame, max_words: int, workspace: Workspace
) -> DataFrame:
    """Assign each word to every initial ``state`` it shares with another word; ``rest`` holds its unread letters."""
    to_split = vocabulary.selectExpr(
        "word", "n", "'' AS state", "word AS rest", "1 AS cut"
    )
    completed = []
    while True:
        with_sizes = with_totals(
            _split_partitions(to_split),
            ["state"],
            "word",
            n_words=(F.sum, lit(1)),
            longest=(F.max, length("rest")),
        )
        candidates = workspace.save(with_sizes.filter("n_words > 1"))
        is_small_enough = (col("n_words") <= max_words) | (col("longest") <= 1)
        completed.append(
            candidates.filter(is_small_enough).select("state", "rest", "word", "n")
        )
        to_split = candidates.filter(~is_small_enough).withColumn(
            "cut", expr("int((longest + 1) DIV 2)")
        )
        if to_split.isEmpty():
            return functools.reduce(DataFrame.union, completed)


def _split_partitions(words: DataFrame) -> DataFrame:
    """Split each partition into paths that copy the next ``cut`` letters and paths that edit one of them.

    Words on an edit path share the remaining suffix, which starts one letter earlier after a deletion.
    """

    def build_successor_expr(side: str, affix: str, rest: str) -> str:
        return f"struct(concat(state, '{side}', length({affix}), ':', {affix}) AS state, {rest} AS rest)"

    copy_expr = build_successor_expr(">", "left(rest, cut)", "substr(rest, cut + 1)")
    edit_exprs = (
        build_successor_expr("<", f"substr(rest, {pos} + 1)", f"left(rest, {pos})")
        for pos in ("cut", "cut - 1")
    )
    return words.selectExpr(
        "word",
        "n",
        f"inline(array_distinct(array({copy_expr}, {', '.join(edit_exprs)})))",
    )


def _accepted_pairs(partitions: DataFrame) -> DataFrame:
    """Find word pairs at edit distance 1 in each partition, with the longer word first (ties in sort order)."""

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, partition in itertools.groupby(rows, operator.itemgetter(0)):
            _, remainders, words, counts = zip(*partition, strict=True)
            for left, right in one_edit_pairs(Acceptor(remainders)):
                yield words[left], counts[left], words[right], counts[right]

    def iter_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = iter_pairs(batches)
        while chunk := list(itertools.islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _PAIR_TYPE))

    sorted_partitions = partitions.repartition("state").sortWithinPartitions(
        "state", "rest"
    )
    return sorted_partitions.mapInArrow(
        iter_pair_batches, "one string, n_one long, other string, n_other long"
    )


def _with_roots(words: DataFrame, workspace: Workspace) -> DataFrame:
    """Propagate roots from forms to their variants. Counts shrink by the ratio per level, so few iterations are needed."""
    levels = [words.filter("form IS NULL").withColumn("root", col("word"))]
    while not levels[-1].isEmpty():
        levels.append(
            workspace.save(
                words.join(levels[-1].selectExpr("word AS form", "root"), "form")
            )
        )
    return functools.reduce(DataFrame.unionByName, levels)
