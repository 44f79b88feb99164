"""A keyed permutation of ``0 .. n - 1`` as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

_NUM_PASSES = 6


def permute_index(index: Column, n: Column, *keys: Column) -> Column:
    """Map an ``index`` below ``n`` to its position in the permutation determined by ``keys``.

    A Feistel network permutes a domain whose size is the smallest perfect square of at least ``n``.
    Out-of-range results are re-encrypted until they fall below ``n`` (cycle walking). No value is
    visited twice, so the number of steps is bounded by the number of out-of-range values in the
    domain. Only about ``2 * sqrt(n)`` indices need cycle walking at all.
    """
    radix = ceil(sqrt(n))

    def apply_round(value: Column, round_number: Column) -> Column:
        left = call_function("div", value, radix)
        right = value % radix
        return right * radix + pmod(
            left + xxhash64(right, round_number, *keys) % radix, radix
        )

    def encrypt(
        value: Column, finish: Callable[[Column], Column] | None = None
    ) -> Column:
        return aggregate(
            sequence(lit(1), lit(_NUM_PASSES)), value.cast("long"), apply_round, finish
        )

    def encrypt_if_out_of_range(value: Column, _: Column) -> Column:
        return when(value < n, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        return when(value < n, value).otherwise(
            aggregate(sequence(n, radix * radix), value, encrypt_if_out_of_range)
        )

    return encrypt(index, cycle_walk)
