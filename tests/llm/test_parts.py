"""Test that partitions and shards stay small under key skew, and shuffle packets do not shrink as the corpus grows."""

import pyarrow as pa
import pytest

from mailsluice.llm import jaccard, repeats, top_k
from mailsluice.llm.support.parts import Parts, fitting_part_bytes
from tests.llm.corpus import documents, generate_words


class PartitionsCaptured(Exception):
    """Raised to stop an operator once its partition sizes have been captured."""


def get_rows_per_partition(monkeypatch, module, run_operator):
    def capture_partition_sizes(*args):
        sizes_df = Parts(*args).read(
            lambda partition: pa.table({"n": [partition.num_rows]}), "n long"
        )
        raise PartitionsCaptured([row.n for row in sizes_df.collect()])

    monkeypatch.setattr(module, "Parts", capture_partition_sizes)
    with pytest.raises(PartitionsCaptured) as exc_info:
        run_operator()
    return exc_info.value.args[0]


@pytest.fixture
def docs(spark):
    rows = [(n, " ".join(generate_words(n, 10))) for n in range(1000)]
    return documents(spark, rows + [rows[7]] * 1000 + [(None, rows[8][1])] * 1000)


def test_duplicate_rows_are_balanced_across_partitions(docs, monkeypatch):
    sizes = get_rows_per_partition(
        monkeypatch, repeats, lambda: repeats.remove_repeats(docs, part_bytes=15_000)
    )
    assert sum(sizes) == 3000 and max(sizes) < 200


def test_hot_key_is_deduplicated_before_join(docs, monkeypatch):
    sizes = get_rows_per_partition(
        monkeypatch, jaccard, lambda: jaccard.similar_groups(docs, part_bytes=15_000)
    )
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_hot_key_vectors_are_balanced_across_shards(spark):
    vectors = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS vec_id", "array(1L) AS vector"
    )
    sizes = [
        row["count"]
        for row in top_k._shard_vectors(vectors, 20).groupBy("shard").count().collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 220


def test_packet_count_scales_linearly_with_corpus_size():
    def partition_pairs_per_byte(n_bytes):
        return (n_bytes / fitting_part_bytes(n_bytes)) ** 2 / n_bytes

    assert fitting_part_bytes(0) == fitting_part_bytes(30 * 10**9) == 4 * 2**20
    assert partition_pairs_per_byte(10**14) == pytest.approx(
        partition_pairs_per_byte(10**11), rel=0.001
    )
    assert fitting_part_bytes(10**14) < 200 * 2**20
