"""Generic DataFrame utilities that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from mailsluice.support.scratch import Scratch

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it fits within the broadcast limits.

    Intended for configuration and per-run results. Larger inputs are returned unchanged and fall back
    to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def computed(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of per-run results to stop plan growth in loops: broadcast if small, otherwise save."""
    broadcast_df = broadcast_if_small(rows)
    return (
        Scratch(rows.sparkSession).save(rows) if broadcast_df is rows else broadcast_df
    )


def collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect a narrow DataFrame to the driver, or return None if it has too many rows.

    Configuration already materialized by ``broadcast_if_small`` is collected without a Spark job.
    """
    head = rows.take(MAX_BROADCAST_ROWS + 1)
    return head if len(head) <= MAX_BROADCAST_ROWS else None


def is_in_values(rows: DataFrame, name: str) -> Column:
    """Build an IN predicate that matches column ``name`` against its values in ``rows``."""
    values_df = rows.select(name)
    collected = collect_if_small(values_df)
    return col(name).isin(
        values_df if collected is None else list({value for (value,) in collected})
    )


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row for each key according to ``order``, plus any named aggregates.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    Each column has its own ``max_by`` to allow column pruning, so rows that tie on ``order`` must be identical.
    """
    sort_key = struct(*order)
    value_columns = [name for name in rows.columns if name not in (*keys, *aggregates)]
    return rows.groupBy(*keys).agg(
        *(max_by(name, sort_key).alias(name) for name in value_columns),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def aggregate_per_run(
    rows: DataFrame, runs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``run_key``, returning a result for every run, including runs with no rows.

    Each run is padded with one row of nulls, so the aggregates must ignore nulls.
    """
    padded = rows.unionByName(runs.select("run_key"), allowMissingColumns=True)
    return padded.groupBy("run_key").agg(*aggregates)


def number_rows(
    rows: DataFrame, group: str, order: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add ``seq``, the 1-based row number within each group. ``order`` must not produce ties.

    A window would sort each group in a single task. Instead, range partitioning spreads the rows evenly
    regardless of group size, and the window runs only over the per-partition row counts.
    """
    partitioned = scratch.save(
        rows.orderBy(group, *order).withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(group).orderBy("slice")
    offsets = (
        partitioned.groupBy(group, "slice")
        .agg(count("*").alias("n_rows"), F.max("place").alias("last_place"))
        .withColumn(
            "shift", F.sum("n_rows").over(cumulative_window) - col("last_place")
        )
        .select(group, "slice", "shift")
    )
    return partitioned.join(offsets, [group, "slice"]).select(
        *rows.columns, expr("place + shift AS seq")
    )
