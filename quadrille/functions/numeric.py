"""Arithmetic that preserves nulls, never raises, and treats NaN and infinities as missing."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exp,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    nanvl,
    rint,
    transform,
    try_divide,
    try_element_at,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite (Spark sorts NaN above infinity). Nulls are preserved."""
    return F.abs(nanvl(value, lit(math.inf))) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clamp a value to ``[low, high]``. Null values are preserved and null bounds are ignored."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))


def floored_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / max(denominator, 1)``."""
    return numerator / clip(denominator, 1)


def floored_log1p(value: Column, floor: float = 0.01) -> Column:
    """Return ``ln(1 + max(value, floor))``."""
    return log1p(clip(value, floor))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def flag(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0."""
    return condition.cast("long")


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def round_even(value: Column, decimals: int = 0) -> Column:
    """Round a double half to even using floating-point arithmetic. Cheaper than the decimal-based ``bround``."""
    scale = 10 ** abs(decimals)
    return rint(value * scale) / scale if decimals >= 0 else rint(value / scale) * scale


def right_closed_bucket(value: Column, edges: Sequence[float]) -> Column:
    """Return the index of the interval ``(edges[i], edges[i + 1]]`` containing the value, or null if out of range."""
    bucket = when(value <= edges[0], None)
    for index, edge in enumerate(edges[1:]):
        bucket = bucket.when(value <= edge, index)
    return bucket.cast("long")


def count_below(thresholds: Sequence[float], value: Column) -> Column:
    """Count the sorted thresholds strictly below the value using binary search. Never returns null."""
    # Passing the thresholds as one string keeps the plan small; the optimizer constant-folds it into an array.
    threshold_array = expr(
        f"CAST(split('{','.join(map(str, [*thresholds, math.inf]))}', ',') AS array<double>)"
    )
    strides = expr(
        f"array({', '.join(str(2**bit) for bit in range(len(thresholds).bit_length(), -1, -1))})"
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return when(
                try_element_at(threshold_array, count + stride) < target, count + stride
            ).otherwise(count)

        return aggregate(strides, lit(0), advance)

    return coalesce(get(transform(array(value), binary_search), 0), lit(0))


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold strictly exceeds the value, else ``default``. Nulls are preserved."""
    label = when(isnull(value), None)
    for name, threshold in thresholds.items():
        label = label.when(value < threshold, name)
    return label.otherwise(default)
