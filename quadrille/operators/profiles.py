"""Summary statistics for datasets and their numeric columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, isnotnull, lit

from quadrille.functions.numeric import finite
from quadrille.operators.ordering import value_block
from quadrille.operators.quantiles import percentile_from_counts
from quadrille.sources.storage import materialize

# A rank error of at most 0.05 percent, and a standard error of 0.8 percent for distinct counts.
_MEDIAN_ACCURACY = 2_000
_DISTINCT_SKETCH_BITS = 14


def profile_targets(targets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each dataset's row count and the count, mean, min, max and exact median of its ``target`` column.

    Each table is scanned once for its value counts, from which all statistics are derived.
    """

    def count_values(name: str, df: DataFrame) -> DataFrame:
        # Add a zero-count row so that empty tables still appear in the output.
        counts = (
            df.groupBy("target")
            .count()
            .union(df.limit(0).selectExpr("max(target)", "count(*)"))
        )
        return counts.withColumn("dataset", lit(name))

    value_counts = materialize(
        reduce(DataFrame.union, starmap(count_values, targets.items()))
    )
    medians = percentile_from_counts(
        value_counts, ["dataset"], "target", 50, value_block(value_counts, "target")
    )
    summary = value_counts.groupBy("dataset").agg(
        F.sum("count").alias("row_count"),
        expr("sum(nvl2(target, count, 0)) AS target_count"),
        expr(
            "sum(double(target) * count) / sum(nvl2(target, count, NULL)) AS target_mean"
        ),
        F.min("target").alias("target_min"),
        F.max("target").alias("target_max"),
    )
    return summary.join(
        medians.selectExpr("dataset", "percentile AS target_median"), "dataset", "left"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns in a single scan, returning one row per column.

    Non-finite values count as null. Counts, min, max and mean are exact; median and distinct count are approximate.
    """
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would hash differently.
    values = df.select([(finite(col(name)) + 0.0).alias(name) for name in columns])
    profiles = [
        f"""named_struct(
            'column_name', '{name}',
            'value_count', count(`{name}`),
            'null_count', count(*) - count(`{name}`),
            'min_value', min(`{name}`),
            'max_value', max(`{name}`),
            'mean_value', avg(`{name}`),
            'median_estimate', percentile_approx(`{name}`, 0.5, {_MEDIAN_ACCURACY}),
            'distinct_estimate', hll_sketch_estimate(
                hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {_DISTINCT_SKETCH_BITS})))"""
        for name in columns
    ]
    return values.selectExpr(f"array({', '.join(profiles)}) AS profiles").select(
        inline("profiles")
    )


def count_keys(df: DataFrame, column: str) -> DataFrame:
    """Return one row per non-null key value, with its ``record_count`` and the column's ``distinct_count``."""
    counts = df.filter(isnotnull(column)).groupBy(col(column).alias("key_value"))
    counts = materialize(counts.agg(count("*").alias("record_count")))
    distinct_count = counts.select(count("*")).scalar()
    return counts.select(
        lit(column).alias("key_column"), "*", distinct_count.alias("distinct_count")
    )
