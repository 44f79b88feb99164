"""Mine collocations: phrases whose words are strongly associated, such as names and fixed terms.

A phrase that occurs ``a`` times is split into two parts that occur ``l`` and ``r`` times. ``a^2 / (l * r)``
is the product of the phrase's conditional probabilities given each part, so it is 1 if neither part
occurs outside the phrase. A phrase's score is the minimum over its splits. The counts come from ``phrases``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, row_number

from mailsluice.llm.phrases import GROUP_BYTES, count_phrases
from mailsluice.llm.support.frames import hash_bucket, get_shuffle_partitions

# Scores are integers scaled by one million, computed as decimals because the products can overflow 64 bits.
_SCORE_EXPR = "1000000 * CAST(a AS decimal(38)) * a DIV (CAST(l AS decimal(38)) * r)"


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    See ``count_phrases`` for the definition of a phrase and the handling of edge cases, and
    ``rank_collocations`` for the output columns.
    """
    return rank_collocations(
        count_phrases(docs, max_words, min_count, group_bytes), nested_percent, top
    )


def rank_collocations(
    counts: DataFrame, nested_percent: int = 50, top: int = 2000
) -> DataFrame:
    """Return ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's word count) and ``score``.

    If several splits share the lowest score, the first is used. A phrase is excluded if a longer phrase
    in ``counts`` contains it and accounts for at least ``nested_percent`` percent of its occurrences.
    Ties in score are broken by descending frequency, then by byte order.
    """
    candidates = counts.filter("n_words > 1").withColumnRenamed("count", "a")
    non_nested = candidates.join(
        _longer_counts(candidates), ["lang", "phrase"], "left"
    ).filter(isnull("longer") | (100 * col("longer") < nested_percent * col("a")))
    word_totals = counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    ranked = _select_top_per_language(_weakest_cuts(non_nested, counts), top).join(
        word_totals, "lang"
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _longer_counts(candidates: DataFrame) -> DataFrame:
    """Return each phrase's highest superphrase count. One-word extensions suffice, as longer ones are never more frequent."""
    subphrase_expr = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    subphrases = candidates.filter("n_words > 2").selectExpr(
        "lang", f"{subphrase_expr} AS phrase", "a"
    )
    return subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def _weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate.

    A part is at least as frequent as its phrase, so it is always in ``counts``. Adaptive query
    execution handles join skew from very common parts.
    """
    splits = candidates.selectExpr(
        "lang", "phrase", "a", "n_words", "explode(sequence(1, n_words - 1)) AS k"
    )
    for count_column, n_words_expr in (("l", "k"), ("r", "k - n_words")):
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"count AS {count_column}"
        )
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words_expr})")
        ).join(part_counts, ["lang", "part"])
    weakest_split = expr(f"min(struct({_SCORE_EXPR} AS score, k, l, r)) AS cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "cut.*")
    )


def _select_top_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select the top phrases per salt, then per language, so that no task sorts all phrases of a language."""
    ranked = scored.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(scored.sparkSession), "phrase")
    )
    for partition_keys in (["lang", "salt"], ["lang"]):
        window = Window.partitionBy(partition_keys).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )
    return ranked.withColumn("rank", col("rank").cast("long"))
