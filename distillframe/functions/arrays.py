"""Array and integer helpers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    call_function,
    concat,
    from_json,
    get,
    greatest,
    lit,
    size,
    when,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string to avoid a Py4J call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def binary_search_floor(sorted_values: Sequence[str], value: Column) -> Column:
    """Binary-search `sorted_values` for the index of the last element <= `value`, or 0 if there is none."""
    items = array_literal(sorted_values, "string")
    steps = array_literal(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))],
        "int",
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(items, index + step) <= value, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def adjacent_pairs(items: Column, first_field: str, second_field: str) -> Column:
    """Pair each element with the next one, as structs with the given field names."""
    n_pairs = greatest(size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, n_pairs).alias(first_field),
        F.slice(items, 2, n_pairs).alias(second_field),
    )


def pad_right(items: Column, length: Column, pad_value: Column) -> Column:
    """Right-pad the array to `length` with `pad_value`."""
    return concat(items, array_repeat(pad_value, length - size(items)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike `floor(a / b)` stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))
