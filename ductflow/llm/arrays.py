"""Array column expressions that have no built-in Spark equivalent."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

_SUM_BLOCK_SIZE = 256


def array_literal(numbers: Sequence[float], element_type: str) -> Column:
    """Build an array literal, sending its values to the JVM in one call, not one per element."""
    strings = split(lit(",".join(map(str, numbers))), ",") if len(numbers) else array()
    return strings.cast(f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` <= ``value`` by binary search. Return 0 for null."""
    sorted_array = array_literal(sorted_values, "long")
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(array_literal(steps, "int"), lit(0), advance)


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending copies the array, so sums are computed in blocks. A million elements take seconds.
    """

    def get_last(totals: Column) -> Column:
        return element_at(totals, -1)

    def append_sum(acc: Column, x: Column) -> Column:
        return concat(acc, array(get_last(acc) + x))

    def sum_in_blocks(values: Column) -> Column:
        def append_block_sums(acc: Column, start: Column) -> Column:
            block = F.slice(values, start + 1, _SUM_BLOCK_SIZE)
            sums = aggregate(block, array(get_last(acc)), append_sum)
            return concat(acc, F.slice(sums, 2, _SUM_BLOCK_SIZE))

        starts = sequence(lit(0), size(values), lit(_SUM_BLOCK_SIZE))
        return F.slice(
            aggregate(starts, array(lit(0)), append_block_sums), 2, size(values)
        )

    return let(numbers, sum_in_blocks)
