"""Audit how many rows each filter removes under every possible filter order.

Only the set of filters that a row fails matters, so the input is first aggregated to weights per part and
failure pattern. For a given order, a pattern is removed at the position of the first filter that it fails.
Across all patterns and orders, this is the min-plus product of the pattern mask matrix and the order
position matrix. A scatter-add of the weights by removal step then yields all counts.
"""

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from quadrille.llm.frames import let, temp_column_name

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``words``, ``distinct_words``, ``characters`` and ``capitals`` (A-Z) counts for a text.

    Words are split on ASCII whitespace and compared exactly. Null text is treated as empty.
    """
    non_null_text = coalesce(text, lit(""))

    def compute_stats(words: Column) -> Column:
        counts = {
            "words": size(words),
            "distinct_words": size(array_distinct(words)),
            "characters": length(non_null_text),
            "capitals": regexp_count(non_null_text, lit("[A-Z]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Splitting on a single literal character bypasses the regex engine, and nearly all whitespace is already spaces.
    return let(
        array_remove(
            split(regexp_replace(non_null_text, r"[\x09-\x0D]", " "), " "), ""
        ),
        compute_stats,
    )


def flag_duplicates(
    df: DataFrame, digest_col: str, *, key: str = "doc_id", name: str = "is_copy"
) -> DataFrame:
    """Add a boolean column ``name`` that is true if a row with a smaller key has the same digest.

    Rows with the same key and digest get the same flag. Rows with a null key or digest are never flagged.
    The minimum key per digest is aggregated and joined back, so no task holds a whole group of duplicates.
    """
    is_first_col = temp_column_name()
    min_keys_df = (
        df.groupBy(digest_col)
        .agg(F.min(key).alias(key))
        .withColumn(is_first_col, lit(True))
    )
    is_duplicate = isnull(is_first_col) & isnotnull(key) & isnotnull(digest_col)
    return (
        df.join(min_keys_df, [key, digest_col], "left")
        .withColumn(name, is_duplicate)
        .drop(is_first_col)
    )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    *,
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return counts per ``part``, ``filter_order`` and ``step``, including zeros. n filters have n! orders.

    ``fail_conditions`` maps each filter name to the condition under which a row fails it. ``filter_order`` is
    the names joined by ``separator``, and ``step`` is 1-based. The counts are ``kept`` (remaining after the step),
    ``removed`` (removed by the step), ``redundant`` (fails the filter but was removed earlier), ``unique_fails``
    (fails only this filter), one per entry in ``losses`` (removed by the step and matches that condition), and
    ``shapley`` (the filter's removals summed over all orders; divide by n! for its Shapley value).

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are counted
    separately. Empty input returns no rows. Only referenced columns are read, so column names cannot collide.
    """
    if not fail_conditions:
        raise ValueError("an audit needs at least one filter")
    filter_names = list(fail_conditions)
    losses = dict(losses or {})
    count_cols = [*_COUNT_COLUMNS, *losses, "shapley"]

    def audit_part(patterns: pa.Table) -> pa.Table:
        orders = np.array(list(permutations(range(len(filter_names)))))
        fail_mask = (
            patterns["pattern"].to_numpy()[:, None] >> np.arange(len(filter_names))
        ) & 1 == 1
        counts = _count_removals(
            fail_mask, np.array(patterns["weights"].to_pylist()), orders
        )
        order_labels = np.array(
            [separator.join(filter_names[index] for index in order) for order in orders]
        )
        key_arrays = {
            "part": pa.repeat(patterns["part"][0], orders.size),
            "filter_order": order_labels.repeat(len(filter_names)),
            "step": np.tile(
                np.arange(1, len(filter_names) + 1, dtype=np.int32), len(orders)
            ),
        }
        return pa.table(
            key_arrays
            | {
                name: count.ravel()
                for name, count in zip(count_cols, counts, strict=True)
            }
        )

    bitmask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    group_keys = coalesce(part.cast("string"), lit("")).alias("part"), bitmask.alias(
        "pattern"
    )
    patterns_df = df.groupBy(*group_keys).agg(
        array(F.count("*"), *map(count_if, losses.values())).alias("weights")
    )
    schema = f"part string, filter_order string, step int, {', '.join(f'`{name}` long' for name in count_cols)}"
    return patterns_df.groupBy("part").applyInArrow(audit_part, schema)


def removal_steps(fail_mask: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Return the 0-based removal step per pattern and order, or the number of filters if it is never removed."""
    num_filters = orders.shape[1]
    penalties = np.where(fail_mask, 0, num_filters)
    positions = orders.argsort(axis=1)
    steps = np.full((len(fail_mask), len(orders)), num_filters)
    for penalty, position in zip(penalties.T, positions.T, strict=True):
        np.minimum(steps, penalty[:, None] + position, out=steps)
    return steps


def _count_removals(
    fail_mask: np.ndarray, weights: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Compute the :func:`audit_filters` counts, each shaped like ``orders``. ``weights[:, 0]`` holds the row counts."""
    step_totals = np.zeros(
        (len(orders), orders.shape[1] + 1, weights.shape[1]), np.int64
    )
    np.add.at(
        step_totals,
        (np.arange(len(orders)), removal_steps(fail_mask, orders)),
        weights[:, None],
    )
    removed, *loss_counts = np.moveaxis(step_totals[:, :-1], -1, 0)

    row_counts = weights[:, 0]
    total_fails = row_counts @ fail_mask
    unique_fails = (row_counts * (fail_mask.sum(axis=1) == 1)) @ fail_mask
    shapley_totals = np.zeros_like(total_fails)
    np.add.at(shapley_totals, orders, removed)
    remaining = row_counts.sum() - removed.cumsum(axis=1)
    return [
        remaining,
        removed,
        total_fails[orders] - removed,
        unique_fails[orders],
        *loss_counts,
        shapley_totals[orders],
    ]
