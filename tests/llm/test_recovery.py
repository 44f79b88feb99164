"""Test that results are unchanged when shuffle output is lost mid-job, as happens on executor failure."""

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from mailsluice.llm import queries
from mailsluice.llm.support.frames import Workspace, kept
from tests.compare import assert_same_rows, collect_rows


class Losses:
    """Runs a DataFrame's shuffle stages, then unregisters every second map output of each shuffle."""

    def __init__(self, spark):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self._spark = spark
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().shuffleServerId()
        self.n_lost = 0

    def before_last_stage(self, df):
        next_shuffle_id = self._spark._jsc.sc().newShuffleId
        start_id = next_shuffle_id()
        shuffled_rdd = df._jdf.queryExecution().toRdd()
        end_id = next_shuffle_id()
        for shuffle_id in range(start_id, end_id):
            for map_index in range(
                0, self._tracker.getNumAvailableOutputs(shuffle_id), 2
            ):
                self._tracker.unregisterMapOutput(shuffle_id, map_index, self._executor)
            if self._tracker.containsShuffle(shuffle_id):
                self.n_lost += (
                    self._tracker.findMissingPartitions(shuffle_id).get().size()
                )
        final_stage_jdf = self._spark._jsparkSession.internalCreateDataFrame(
            shuffled_rdd, df._jdf.schema(), False
        )
        return DataFrame(final_stage_jdf, self._spark)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.shuffled_shards,
        queries.toxicity_scores,
        queries.nearest_embeddings,
        queries.top_collocations,
        queries.shared_lines,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, sample_folder, configure, monkeypatch, query
):
    expected = collect_rows(query(spark, sample_folder))
    injector = Losses(spark)
    original_write = Workspace.write

    def write_with_shuffle_loss(workspace, df, **kwargs):
        return original_write(workspace, injector.before_last_stage(df), **kwargs)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(Workspace, "write", write_with_shuffle_loss)
    assert_same_rows(kept(query(spark, sample_folder)), expected)
    assert injector.n_lost > 0
