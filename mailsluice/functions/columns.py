"""General-purpose column helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    get,
    lit,
    transform,
    translate,
)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    A generator's output cannot be inlined, while filters on other columns are still pushed down.
    """
    return explode(array(expression))


def descending_sort_key(text: Column) -> Column:
    """Return a key that reverses the text's sort order, so that ``max_by`` breaks ties by the smallest text."""
    return concat(
        translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
    )


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even in conditional branches, where Spark would recompute it."""
    return get(transform(array(value), func), 0)
