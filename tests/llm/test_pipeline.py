"""End-to-end tests of the corpus pipeline on sample documents with injected edge cases."""

import pyarrow.parquet as pq

import corpus_pipeline
from mailsluice.llm.support.frames import kept
from tests.llm.corpus import table

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark, sample_folder):
    sample_texts = pq.read_table(f"{sample_folder}/conversations.parquet")[
        "text"
    ].to_pylist()
    clean_texts = [text for text in dict.fromkeys(sample_texts) if len(text) > 900][:30]
    benchmark_text = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"][
        0
    ].as_py()
    edge_cases = {
        100: None,
        101: "",
        102: "12 345 --- 678",
        103: "これは全く別の文字で書かれた長めの文章です",
        200: clean_texts[0],
        201: f"{clean_texts[1]} and one more",
        300: f"{clean_texts[2][:300]} {benchmark_text}",
        30: " ".join(sample_texts),
    }
    rows = [
        (n, text, None, [None, "a"][n % 2])
        for n, text in [*enumerate(clean_texts), *edge_cases.items()]
    ]
    docs = input_df = table(
        spark, SCHEMA, [*rows, rows[3], (None, clean_texts[4], None, None)]
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_folder)
        assert result.dtypes == input_df.dtypes
        ids_by_stage.append([row.doc_id for row in result.collect()])
        docs = kept(result)
    language_filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        ids_by_stage
    )
    assert set(language_filtered_ids) == {*range(31), 200, 201, 300, None}
    assert sorted(deduplicated_ids) == [*range(31), 300] and sorted(
        decontaminated_ids
    ) == list(range(31))
    assert [{mixed_ids.count(n) for n in range(start, 31, 2)} for start in (0, 1)] == [
        {1, 2},
        {2},
    ]
    index_rows = (
        corpus_pipeline.store_tokens(spark, docs, sample_folder)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in index_rows] == mixed_ids
    assert [row.start for row in index_rows] == [
        0,
        *(row.start + row.n_tokens for row in index_rows[:-1]),
    ]


def test_deduplication_keeps_min_text_per_id_and_skips_shuffle_for_unique_ids(
    spark, sample_folder
):
    rows = [
        (1, "one", None, None),
        (2, "two", "en", "a"),
        (3, "TWO", None, None),
        (4, None, None, None),
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, kept(table(spark, SCHEMA, rows)), sample_folder
    )
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    duplicate_ids_df = table(
        spark,
        f"{SCHEMA}, shared_id long, preference long",
        [(1, "other", "en", "b"), *rows, rows[3]],
    )
    for result in deduplicated_df, corpus_pipeline.drop_near_duplicates(
        spark, duplicate_ids_df, sample_folder
    ):
        assert sorted(tuple(row)[:4] for row in result.collect()) == [
            rows[0],
            rows[1],
            rows[3],
        ]


def test_store_tokens_accepts_self_joined_input(spark, sample_folder):
    docs = kept(table(spark, SCHEMA, [(n, "some text", None, None) for n in range(4)]))
    joined_df = docs.join(
        docs.selectExpr("doc_id * 2 AS doc_id"), "doc_id", "left_semi"
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.store_tokens(
            spark, joined_df, sample_folder
        ).collect()
    ) == [0, 2]


def test_empty_input_produces_empty_token_store(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
