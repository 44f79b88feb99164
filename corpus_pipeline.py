"""Five-stage pipeline that turns raw documents into stored training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, whatever their names. Null, empty and very long
texts are handled as documented by each operator, and empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
)

from mailsluice.llm.decontamination import benchmark_matches
from mailsluice.llm.jaccard import similar_groups
from mailsluice.llm.language import extract_document_signals, identify_languages
from mailsluice.llm.mixing import mixed_documents
from mailsluice.llm.queries import (
    read_table,
    train_default_language_model,
    plan_default_mix,
    stored_token_digests,
)
from mailsluice.llm.support.frames import Workspace, kept, without_repeated_ids


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned a known language.

    The model is trained on the labelled ``documents`` table in ``sf_dir``, but a document's own label
    is never used to classify it. Rows with the same id (including null) are all dropped if any of
    them is rejected.
    """
    model = train_default_language_model(read_table(spark, sf_dir, "documents"))
    return _exclude_docs(
        docs,
        identify_languages(extract_document_signals(docs), model).filter(
            "NOT accepted"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id in each group.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts first is kept.
    """
    duplicates_df = similar_groups(docs, threshold=0.8, shingle_words=5).filter(
        "doc_id != component_id"
    )
    return _exclude_docs(without_repeated_ids(docs, "text"), duplicates_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table.

    Rows with the same id (including null) are dropped together.
    """
    return _exclude_docs(
        docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default source mix, producing one partition per shard.

    A document sampled twice appears twice with the same id. Rows with a null id or no words are
    dropped, rows with the same id count once, and a null source is treated as a separate source.
    """
    return mixed_documents(docs, plan_default_mix(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Token ids are written in input file order, which preserves the shuffled order of the mix. Input
    that comes from multiple scans is first materialized as a single table.
    """
    try:
        docs.select(input_file_name())
    except AnalysisException:
        docs = kept(docs)
    # Sort by file name length first, because part numbers can exceed their zero padding.
    file_name = input_file_name()
    sort_keys = (
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    return stored_token_digests(docs, *sort_keys)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return kept(final_stage(spark, docs, sf_dir))


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Remove the documents in ``excluded_df`` with a null-safe anti join on ``doc_id``.

    The ids are materialized first so that Spark knows their size and can broadcast a small set
    instead of shuffling the document text.
    """
    excluded_ids_df = kept(excluded_df.select("doc_id").distinct())
    return docs.join(
        excluded_ids_df,
        docs["doc_id"].eqNullSafe(excluded_ids_df["doc_id"]),
        "left_anti",
    )
