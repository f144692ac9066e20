"""Running aggregates and row numbers that avoid sorting an entire group in one task.

A window partitioned by ``keys`` sends each group to a single task, regardless of its size. These
operators first split the sort order into *blocks*: contiguous ranges of bounded size. They aggregate
each block, accumulate the small table of block totals, and then run the window within each block.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    lit,
    shiftright,
    spark_partition_id,
)

from quadrille.functions.numeric import count_below
from quadrille.session import get_parallelism
from quadrille.sources.storage import materialize

_BLOCKS_PER_PARTITION = 8
_SAMPLES_PER_BLOCK = 32


def block_bits(spark: SparkSession) -> int:
    """Return log2 of the block count, chosen so that blocks spread evenly across shuffle partitions."""
    return math.ceil(math.log2(_BLOCKS_PER_PARTITION * get_parallelism(spark)))


def hash_block(spark: SparkSession, hash_col: Column | str) -> Column:
    """Return the block ID for a 64-bit hash sort key, taken from its leading bits."""
    return shiftright(hash_col, 64 - block_bits(spark))


def counter_block(counter: Column | str) -> Column:
    """Return the block ID for an integer sort key that is unique within a group, with 4,096 values per block."""
    return shiftright(counter, 12)


def value_block(df: DataFrame, column: str) -> Column:
    """Return the block ID for a numeric sort key, split at the quantiles of a sample of fixed expected size.

    This triggers a row count and a column scan. The boundaries only affect load balancing, never
    results, so ``df`` can be any DataFrame that is cheap to scan and has a similar distribution.
    """
    sample_size = _SAMPLES_PER_BLOCK << block_bits(df.sparkSession)
    sample = (
        df.select(column)
        .sample(sample_size / max(df.count(), sample_size), seed=0)
        .collect()
    )
    boundaries = sorted(value for [value] in sample if value is not None)[
        _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
    ]
    return count_below(boundaries, col(column))


def preceding_window(
    keys: Sequence[str], *order_by: Column | str, inclusive: bool = False
) -> WindowSpec:
    """Return a window over all preceding rows in the group, plus the current row if ``inclusive``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    *,
    fold: Callable[[str], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add a running ``fold`` (sum, min or max) of ``value`` within each group, including the current row.

    Rows are ordered by ``block``, then by ``order_by``. The aggregate of earlier blocks is prepended
    to each block as a carry row, which avoids a join.
    """
    with_blocks = df.withColumns({"_block": block, name: value})
    carry_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(fold(name).alias(name))
        .withColumns(
            {
                name: fold(name).over(preceding_window(keys, "_block")),
                "_is_carry": lit(True),
            }
        )
    )
    running_window = preceding_window(
        [*keys, "_block"], desc_nulls_last("_is_carry"), *order_by, inclusive=True
    )
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, fold(name).over(running_window))
        .filter(isnull("_is_carry"))
        .drop("_block", "_is_carry")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    name: str,
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at ``first``."""
    numbered = with_running_aggregate(
        df, keys, block, order_by, fold=F.sum, value=lit(1), name=name
    )
    return numbered.withColumn(name, col(name) + (first - 1))


def with_sorted_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    first: int = 1,
) -> DataFrame:
    """Apply :func:`with_row_number` to sort keys of any type, using Spark's range partitions as blocks."""
    # Range boundaries are resampled on every evaluation, so materialize the result before reading it twice.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return with_row_number(
        partitioned, keys, col("_range"), order_by, name, first
    ).drop("_range")
