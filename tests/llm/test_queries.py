"""Tests for the built-in corpus queries on the sample tables."""

import os
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from mailsluice.llm import queries
from mailsluice.llm.sql import get_duckdb_sql
from tests.compare import assert_columns, assert_same_rows
from tests.llm.corpus import words

SQL_QUERY_SCHEMAS = {
    "repeated_passages": "doc_id long, n_words long, n_removed long, kept_sha256 string",
    "near_duplicate_groups": "doc_id long, n_shingles long, component_id long",
    "nearest_embeddings": "query_id long, rank int, vec_id long, score long",
    "top_collocations": "lang string, rank long, phrase string, a long, l long, r long, n long, score long",
    "shared_lines": "doc_id long, n_lines long, n_dropped long, kept_sha256 string",
}
PER_DOCUMENT_SCHEMAS = {
    "benchmark_contamination": "contaminated boolean, n_items long, item_id long, coverage double, n_tiles int",
    "source_mixture": "size long, source_size long, target double, taken long, source string",
    "shuffled_shards": "size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    "toxicity_scores": "held_out boolean, score double, predicted int",
    "token_files": "start long, n_tokens long, ids_crc32 long",
    "corpus_languages": "page_id long, language string, confidence double, accepted boolean",
}
JVM_ONLY_QUERIES = {"source_mixture", "shuffled_shards"}


@pytest.mark.parametrize("name", SQL_QUERY_SCHEMAS)
def test_query_matches_duckdb_reference(spark, sample_folder, name):
    result = getattr(queries, name)(spark, sample_folder)
    assert_columns(result, SQL_QUERY_SCHEMAS[name])
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        assert_same_rows(result, connection.sql(get_duckdb_sql(name)).fetchall())


@pytest.mark.parametrize("name", PER_DOCUMENT_SCHEMAS)
def test_query_covers_every_document(spark, sample_folder, monkeypatch, capsys, name):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result = getattr(queries, name)(spark, sample_folder)
    assert_columns(result, f"doc_id long, {PER_DOCUMENT_SCHEMAS[name]}")
    all_doc_ids = (
        queries.read_table(spark, sample_folder, "documents").select("doc_id").collect()
    )
    assert_same_rows(result.select("doc_id").dropna(), all_doc_ids)
    result.explain()
    plans = capsys.readouterr().out
    assert any(node in plans for node in ("Arrow", "Python", "ExistingRDD")) != (
        name in JVM_ONLY_QUERIES
    )


@pytest.fixture(scope="module")
def texts(sample_folder):
    rows = (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_shards_report_size_and_checksum_per_document(spark, sample_folder, texts):
    actual_df = queries.shuffled_shards(spark, sample_folder).select(
        "doc_id", "size", "text_crc32"
    )
    assert_same_rows(
        actual_df,
        [
            (n, len(text.encode()) + 16, zlib.crc32(text.encode()))
            for n, text in texts.items()
        ],
    )


def test_token_files_match_tokenizer_output(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert_same_rows(queries.token_files(spark, sample_folder), expected)


def test_mixture_samples_whole_documents_to_meet_source_targets(
    spark, sample_folder, texts
):
    rows = queries.source_mixture(spark, sample_folder).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert row.size == len(words(texts[row.doc_id])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    longest_per_source = {
        row.source: row for row in sorted(rows, key=lambda row: row.size)
    }.values()
    assert sum(row.target for row in longest_per_source) == pytest.approx(
        1.5 * source_sizes.total()
    )
    for row in longest_per_source:
        assert (
            row.source_size == source_sizes[row.source]
            and abs(sampled_sizes[row.source] - row.target) <= row.size
        )
