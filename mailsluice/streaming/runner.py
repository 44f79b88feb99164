"""Shared helpers for starting streaming queries and recomputing the groups that a micro-batch affects."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mailsluice.sinks.table import Table
from mailsluice.support.spans import collect_day_ranges

# Tables of running totals are small, so they are compacted whenever they reach this many commits.
COMPACTION_THRESHOLD = 50

# Applied unless already set on the session. State without a watermark is unbounded, so it must stay off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    folder: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a name that is stable across retries.

    The query runs every ``trigger_interval``. Without one, it processes all available data and stops.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"stream__{query_id}__{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        return writer.start(checkpointLocation=f"{folder}/checkpoint")
    finally:
        for key in unset_keys:
            conf.unset(key)


def touched_groups(
    fact_table: Table, batch: DataFrame, batch_name: str, group_cols: list[str]
) -> DataFrame:
    """Append a batch to a narrow fact table partitioned by ``day``, and return all rows of the affected groups.

    Rows are not deduplicated across batches. Only the batch's own partitions are read, so a late row
    costs a scan of its day, and no state is kept for other days.
    """
    new_rows = fact_table.commit(fact_table.arranged(batch.distinct()), batch_name)
    partition_rows = fact_table.read(within=collect_day_ranges(new_rows, "day"))
    return partition_rows.join(
        new_rows.select(group_cols).distinct(), group_cols, "left_semi"
    )
