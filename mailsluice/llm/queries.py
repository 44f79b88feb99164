"""Queries that run each operator with production parameters on a folder of ``<table>.parquet`` inputs.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text). Texts and token ids are returned as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from mailsluice.llm.chat import format_chats, read_loss_texts, read_turns
from mailsluice.llm.collocations import mine_collocations
from mailsluice.llm.decontamination import flag_contaminated
from mailsluice.llm.jaccard import similar_groups
from mailsluice.llm.language import (
    LanguageModel,
    extract_document_signals,
    identify_languages,
    extract_page_signals,
    train_language_model,
)
from mailsluice.llm.lines import remove_shared_lines
from mailsluice.llm.mixing import MixPlan, cyclic_weights, plan_mix
from mailsluice.llm.repeats import remove_repeats
from mailsluice.llm.sharding import write_shards
from mailsluice.llm.spelling import group_variants
from mailsluice.llm.support.frames import split_into_words
from mailsluice.llm.tokens.store import read_tokens, write_tokens
from mailsluice.llm.top_k import quantise_vector, top_k
from mailsluice.llm.toxicity import score_toxicity, train_toxicity_model
from mailsluice.support.scratch import new_work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated passages of 35 or more words and return word counts and a digest per document."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), window=35)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(split_into_words("text"), " "), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.withColumn("n_tiles", coalesce(array_size("tiles"), lit(0))).drop(
        "tiles"
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    mix = plan_default_mix(read_table(spark, folder, "documents"))
    sampled_words = mix.draws.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return mix.documents.join(sampled_words, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    groups = similar_groups(
        read_table(spark, folder, "documents"), threshold=0.8, shingle_words=5
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write 40 shards balanced by row count and return each document's location.

    ``size`` includes 16 bytes of framing.
    """
    shards = write_shards(
        read_table(spark, folder, "documents"),
        new_work_folder(spark, "shards"),
        n_shards=40,
    )
    content = coalesce("text", lit("")).cast("binary")
    return shards.select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a quarter of the labels held out."""
    docs = read_table(spark, folder, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 = 2")
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def stored_token_digests(docs: DataFrame, *order: str | Column) -> DataFrame:
    """Store texts as ids of ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``, and report what reads back."""
    store_path = new_work_folder(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        store_path,
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=0,
        order=order,
    )
    return read_tokens(docs.sparkSession, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset, length and checksum of each document's token ids, stored in ``doc_id`` order."""
    return stored_token_digests(read_table(spark, folder, "documents"), "doc_id")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return lengths and digests of the turns and loss text parsed from each transcript."""
    transcript = col("transcript")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed = (
        format_chats(turns)
        .withColumn("turns", read_turns(transcript))
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            length(transcript).cast("long").alias("formatted_chars"),
            array_join(lines, "").alias("listing"),
            array_join(read_loss_texts(transcript, col("loss_spans")), "").alias(
                "learned"
            ),
        )
    )
    return parsed.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listing, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
    )


def train_default_language_model(docs: DataFrame) -> LanguageModel:
    """Train a two-fold language identification model, where each fold is scored using the other's training data."""
    return train_language_model(docs, n_folds=2)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page; each row has either a ``doc_id`` or a ``page_id``."""
    docs = read_table(spark, folder, "documents")
    signals = extract_document_signals(docs).unionByName(
        extract_page_signals(read_table(spark, folder, "pages")), True
    )
    return identify_languages(
        signals, train_default_language_model(docs), keys=("doc_id", "page_id")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, with vectors quantised to 1/64."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", quantise_vector(col("embedding"), 64)
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def standard_spellings(occurrences: DataFrame) -> DataFrame:
    """Group words with 6+ letters and 5+ occurrences under a similar word that is at least 5 times as frequent."""
    return group_variants(occurrences, min_length=6, min_count=5, min_ratio=5)


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 two- or three-word collocations that occur at least ten times."""
    docs = read_table(spark, folder, "documents")
    return mine_collocations(
        docs, max_words=3, min_count=10, nested_percent=50, top=2000
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines of 40+ characters shared by 5+ documents, keeping them only in the last document.

    Returns line counts and a digest of the remaining text for each document.
    """
    cleaned = remove_shared_lines(
        read_table(spark, folder, "documents"), min_docs=5, min_chars=40, keep="last"
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
