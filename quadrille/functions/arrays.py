"""Functions over short arrays, such as a history or a forecast, and over small maps."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    array_size,
    arrays_zip,
    collect_list,
    concat,
    create_map,
    get,
    inline,
    lit,
    named_struct,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)


def edge_padded_tail(values: Column, length: int) -> Column:
    """Return the last ``length`` values, left-padded with the first value, or null for an empty array."""
    size = array_size(values)
    padded = concat(array_repeat(get(values, 0), length - size), values)
    return when(size > 0, F.slice(padded, -length, length))


def array_mean(values: Column | str) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), array_size(non_null)
    )


def collect_in_order(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate a bounded group's values, including nulls, into an array sorted by ``order_by``."""
    return sort_array(
        collect_list(named_struct(lit("place"), order_by, lit("value"), value))
    )["value"]


def steps(**arrays: Column) -> Column:
    """Explode parallel arrays into one row per position, with a 1-based ``step_no`` followed by the elements."""
    zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))

    def add_step_no(elements: Column, index: Column) -> Column:
        return struct(
            (index + 1).cast("long").alias("step_no"),
            *(elements[name].alias(name) for name in arrays)
        )

    return inline(transform(zipped, add_step_no))


def map_lookup(key: Column | str, values: Mapping[object, object]) -> Column:
    """Look up a key in a small mapping of literals or columns, returning null if it is missing."""
    if not values:
        return lit(None)
    return try_element_at(
        create_map(*(lit(item) for pair in values.items() for item in pair)), key
    )
