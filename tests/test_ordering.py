from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quadrille.operators.ordering import (
    counter_block,
    with_sorted_row_number,
    with_running_aggregate,
    value_block,
)
from quadrille.operators.quantiles import exact_percentile
from tests.support import assert_same_rows, make_df, to_sorted_tuples


@pytest.mark.parametrize(
    ("fold", "step"), [(F.sum, lambda acc, x: acc + x), (F.min, min), (F.max, max)]
)
def test_running_aggregate_accumulates_across_blocks(spark, fold, step):
    rng = np.random.default_rng(0)
    rows = [
        (key, position, int(rng.integers(-99, 99)))
        for key in ("hot", None)
        for position in range(-9_000, 30_000, 700)
    ]
    result_df = with_running_aggregate(
        make_df(spark, rows[::-1], "key string, place bigint, x bigint"),
        ["key"],
        counter_block("place"),
        ["place"],
        fold=fold,
        value=col("x"),
        name="so_far",
    )
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    running_values = [
        value
        for group in groups
        for value in accumulate((row[2] for row in group), step)
    ]
    assert_same_rows(
        result_df,
        [(*row, value) for row, value in zip(rows, running_values, strict=True)],
    )


def test_row_number_orders_strings_by_code_point(spark):
    words = [f"w{i}" for i in range(200)] + ["", "Z", "ｋ", "🛒"]
    numbered_df = with_sorted_row_number(
        make_df(spark, [(word,) for word in words], "word string"),
        [],
        ["word"],
        "place",
        first=0,
    )
    assert dict(to_sorted_tuples(numbered_df)) == {
        word: position for position, word in enumerate(sorted(words))
    }


def test_value_blocks_stay_small_for_skewed_scores(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id = 0, -1e9, 1 - id * 1e-14) AS score"
    )
    block_sizes_df = skewed_df.groupBy(value_block(skewed_df, "score")).count()
    assert max(size for _, size in block_sizes_df.collect()) < 20_000 / 30


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(size=3_000),
        "tied": rng.integers(0, 3, 500).astype(float),
        "one to ten": np.arange(1.0, 11),
        "whole rank": np.arange(21.0),
        "far apart": np.array([-1e9, 1e9]),
        "single": np.array([4.0]),
    }
    percentiles = [0.0, 50.0, 95.0, 99.9, 100.0]
    rows = [
        (key, percentile, x)
        for key, values in groups.items()
        for percentile in percentiles
        for x in [*values, None]
    ]
    df = make_df(
        spark,
        [*rows, ("only null", 50.0, None)],
        "key string, percent double, x double",
    )
    assert_same_rows(
        exact_percentile(df, ["key", "percent"], "x", col("percent")),
        [
            (key, p, len(values), float(np.percentile(values, p)))
            for key, values in groups.items()
            for p in percentiles
        ],
    )
