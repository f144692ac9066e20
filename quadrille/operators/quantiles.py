"""Exact percentiles for groups of any size. Spark's built-in ``percentile`` holds an entire group in memory."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from quadrille.operators.ordering import preceding_window, value_block

# Bounds extend five times the sketch's rank error on each side, and this margin must span several rows.
_SKETCH_ACCURACY = 1_000
_RANGE_SHARE = 5 / _SKETCH_ACCURACY
_FEWEST_SKETCHED = 2 * _SKETCH_ACCURACY


def percentile_bounds(
    df: DataFrame, percents: Mapping[str, float]
) -> dict[str, tuple[float, float]]:
    """Compute bounds on the two values around each column's percentile in one scan. Columns must not contain NaN.

    Clipping a column to its bounds preserves the exact percentile and leaves about 1% of the values to rank.
    """
    sketches = []
    for column, percent in percents.items():
        levels = [
            max(percent / 100 - _RANGE_SHARE, 0.0),
            min(percent / 100 + _RANGE_SHARE, 1.0),
        ]
        bounds = percentile_approx(column, levels, _SKETCH_ACCURACY)
        sketches.append(when(count(column) >= _FEWEST_SKETCHED, bounds))
    [row] = df.agg(*sketches).collect()
    return {
        column: tuple(bounds or (-math.inf, math.inf))
        for column, bounds in zip(percents, row, strict=True)
    }


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percent: Column | float,
    block: Column | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the linearly interpolated ``percentile`` per group, ignoring null keys and values.

    ``percent`` may depend on the keys. ``block`` is a :func:`value_block` of the column; if omitted,
    it is computed by scanning ``df``.
    """
    block = value_block(df, column) if block is None else block
    return percentile_from_counts(
        df.groupBy(*keys, column).count(), keys, column, percent, block
    )


def percentile_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    percent: Column | float,
    block: Column,
) -> DataFrame:
    """Compute :func:`exact_percentile` from the ``count`` of each distinct value.

    Per-block counts identify the blocks containing the two ranks around the percentile, and only those are sorted.
    """
    block_keys = [*keys, "_block"]
    counts = counts.filter(isnotnull(column)).withColumn("_block", block)
    target_blocks = (
        counts.groupBy(*block_keys)
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_before": coalesce(
                    F.sum("_size").over(preceding_window(keys, "_block")), lit(0)
                ),
                "value_count": F.sum("_size").over(Window.partitionBy(*keys)),
                "_percent": lit(percent).cast("decimal(9, 6)"),
            }
        )
        .withColumn("_rank", expr("(value_count - 1) * _percent * 0.01BD"))
        .filter("_before <= ceil(_rank) AND floor(_rank) < _before + _size")
    )
    cumulative_count = col("_before") + F.sum("count").over(
        preceding_window(block_keys, column, inclusive=True)
    )
    return (
        counts.join(target_blocks, block_keys)
        .withColumns(
            {"_passed": cumulative_count, "_value": col(column).cast("double")}
        )
        .groupBy(*keys, "value_count", "_rank")
        .agg(
            expr("min(_value) FILTER (WHERE _passed > floor(_rank)) AS _low"),
            expr("min(_value) FILTER (WHERE _passed > ceil(_rank)) AS _high"),
        )
        .select(
            *keys,
            "value_count",
            expr("_low + (_high - _low) * double(_rank % 1) AS percentile"),
        )
    )
