"""Path and date ranges that a job can access in a store, used for partition pruning and data skipping."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, instr, least, left, lit

from mailsluice.functions.paths import layout_columns
from mailsluice.functions.times import local_day
from mailsluice.support.frames import broadcast_if_small, collect_if_small
from mailsluice.support.spans import (
    any_of,
    coalesce_ranges,
    date_range_predicate,
    merge_ranges,
)


class Shelves(NamedTuple):
    """Inclusive path and day ranges that bound a scan; None means unbounded.

    With very many roots, a coalesced path range covers several roots and their full history. In
    that case ``exact`` holds the original ranges as rows.
    """

    paths: list[tuple[str, str]] | None = None
    days: list[tuple[int, int]] | None = None
    exact: DataFrame | None = None

    @classmethod
    def of_runs(cls, runs_df: DataFrame) -> "Shelves":
        """Build ranges for each run's window under its root, padded by a day at each end for backward clock changes."""
        zone = col("zone_name")
        first_day = greatest(
            local_day(expr("after_s * 1000"), zone) - 1, expr("DATE '1969-12-31'")
        )
        last_day = least(
            local_day(expr("before_s * 1000"), zone), expr("DATE '9999-12-31'")
        )
        return cls._of(
            runs_df.select(
                "root_path", first_day.alias("first"), last_day.alias("last")
            ).selectExpr(
                "root_path || '/dt=' || first",
                "root_path || '/dt=' || last || '~'",
                "array(struct(unix_date(first), unix_date(last)))",
            )
        )

    @classmethod
    def of_paths(cls, df: DataFrame, column: str) -> "Shelves":
        """Build ranges for the roots and days of the paths in a column. ``df`` is rescanned, so materialize it first."""
        parsed_df = df.select(column).dropna().withColumns(layout_columns(col(column)))
        day_ranges = expr(
            "transform(collect_set(unix_date(dt)), day -> struct(day AS first, day AS last))"
        )
        ranges_df = parsed_df.groupBy(
            "root_path", _path_prefix(column).alias("top")
        ).agg(F.min(column), F.max(column), day_ranges)
        return cls._of(ranges_df.drop("root_path", "top"))

    @classmethod
    def _of(cls, ranges_df: DataFrame) -> "Shelves":
        if (rows := collect_if_small(ranges_df)) is None:
            return cls()
        exact_ranges = merge_ranges(row[:2] for row in rows)
        day_ranges = coalesce_ranges(tuple(span) for row in rows for span in row[2])
        if (path_ranges := coalesce_ranges(exact_ranges)) == exact_ranges:
            return cls(path_ranges, day_ranges)
        return cls(
            path_ranges,
            day_ranges,
            broadcast_if_small(
                ranges_df.toDF("first_path", "last_path", "days").drop("days")
            ),
        )

    def narrow(self, objects_df: DataFrame, column: str) -> DataFrame:
        """Filter objects to the path ranges. Rows that the scan cannot skip are dropped before any lookup."""
        pruned_df = objects_df.filter(self._hold_path(column))
        path = col(column)
        if self.exact is None:
            return pruned_df
        in_range = (_path_prefix(column) == _path_prefix("first_path")) & path.between(
            col("first_path"), col("last_path")
        )
        return pruned_df.join(self.exact, in_range, "left_semi")

    def _hold_path(self, column: str) -> Column:
        """Build a predicate on full paths that can be pushed down to Parquet statistics."""
        if self.paths is None:
            return lit(True)
        range_literals = (
            [f"string(X'{path.encode().hex()}')" for path in span]
            for span in self.paths
        )
        return any_of(
            f"{column} >= {first} AND {column} <= {last}"
            for first, last in range_literals
        )

    def hold_day(self, column: str) -> Column:
        """Build a predicate on the partition column. Objects outside the path layout have a null day and pass."""
        predicates = (
            ["true"]
            if self.days is None
            else [date_range_predicate(column)(*span) for span in self.days]
        )
        return any_of([f"{column} IS NULL", *predicates])


def _path_prefix(column: str) -> Column:
    """Return the path prefix before the first ``dt=``, shared by all paths under a root; empty if there is none."""
    return left(col(column), instr(column, "/dt="))
