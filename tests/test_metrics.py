import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from quadrille.operators.metrics import (
    classification_report,
    forecast_errors,
    regression_errors,
)
from quadrille.plans import evaluation, evaluation_sql, profiles
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    append_table_file,
    assert_same_rows,
    make_df,
    run_sql,
    read_arrow_table,
)


@pytest.fixture(scope="module")
def evaluations():
    """Return (labels, scores) for large, imbalanced, tied, tiny and single-class evaluation sets."""
    rng = np.random.default_rng(3)

    def make_eval_set(size, positive_rate):
        labels = (rng.random(size) < positive_rate).astype(float)
        return labels, rng.normal(labels, 1)

    tied = make_eval_set(5_000, 0.3)
    imbalanced = make_eval_set(6_000, 0.001)
    return [
        make_eval_set(12_000, 0.2),
        (imbalanced[0], np.exp(20 * imbalanced[1])),
        (tied[0], np.round(tied[1])),
        *(make_eval_set(size, 0.5) for size in (2, 3, 7, 40, 333, 660, 700)),
        (np.array([0.0, 0, 1, 1]), np.array([0.1, 0.5, 0.5, 0.9])),
        (np.array([0.0, 1]), np.array([-0.0, 0.0])),
        (np.ones(5), np.arange(5.0)),
    ]


@pytest.fixture(scope="module")
def pairs_dir(spark, evaluations, tmp_path_factory):
    pairs = [
        (eval_id, *pair)
        for eval_id, eval_set in enumerate(evaluations)
        for pair in zip(*eval_set, strict=True)
    ]
    pairs += [(0, 1.0, NAN), (0, 0.0, INF), (0, 1.0, None)]
    rows = [
        (pair_id, eval_id, "fraud_detection", "train", *pair)
        for pair_id, (eval_id, *pair) in enumerate(pairs)
    ]
    base_dir = tmp_path_factory.mktemp("pairs")
    for batch in (rows[0::3], rows[1::3], rows[2::3], rows[:500]):
        append_table_file(base_dir, "eval_pairs", batch)
    return str(base_dir)


@pytest.mark.parametrize(
    ("job", "tolerance"),
    [(evaluation.roc_auc, 1e-12), (evaluation.approx_roc_auc, 0.005)],
)
def test_auc_matches_brute_force(spark, evaluations, pairs_dir, job, tolerance):
    for row, (labels, scores) in zip(
        sorted(job(spark, pairs_dir).collect()), evaluations, strict=True
    ):
        assert (row.positives, row.negatives) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert row.auc_roc == pytest.approx(
            brute_force.auc(labels, scores), abs=tolerance
        )


def test_approx_thresholds_are_within_rank_error_bounds(spark, evaluations, pairs_dir):
    rows = sorted(evaluation.approx_anomaly_threshold(spark, pairs_dir).collect())
    for row, (_, scores) in zip(rows, evaluations, strict=True):
        assert row.train_count == len(scores)
        for estimate, quantile in (
            (row.threshold_p95, 0.95),
            (row.threshold_p98, 0.98),
        ):
            low, high = brute_force.rank_bounds(scores, quantile, 0.001)
            assert low <= estimate <= high


def test_threshold_is_reported_for_evaluations_without_test_split(spark, pairs_dir):
    expected = run_sql(pairs_dir, evaluation_sql.PERCENTILE_THRESHOLD_SQL)
    assert_same_rows(evaluation.percentile_threshold(spark, pairs_dir), expected)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
            (2, 1, 0, 1, 0.75, 2 / 3, 1.0, 0.8, 0.875),
        ),
        ([(0, 0.1), (1, 0.2)], (0, 0, 1, 1, 0.5, 0.0, 0.0, 0.0, 1.0)),
        ([], (0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, None)),
    ],
)
def test_classification_report(spark, pairs, expected):
    report_df = classification_report(
        make_df(spark, pairs, "label bigint, score double"), [], col("score") >= 0.5
    )
    assert_same_rows(report_df, [expected])


def test_regression_errors_with_zero_and_constant_actuals(spark):
    rows = [
        ("a", 0, 1),
        ("a", 2, 2),
        ("a", 4, 2),
        ("hit", 5, 5),
        ("miss", 5, 4),
        ("miss", 5, 6),
    ]
    errors_df = (
        make_df(spark, rows, "key string, actual bigint, predicted double")
        .groupBy("key")
        .agg(*regression_errors())
    )
    assert_same_rows(
        errors_df,
        [
            ("a", 5 / 3, math.sqrt(5 / 3), 1.0, 0.375, 50.0),
            ("hit", 0.0, 0.0, 0.0, 1.0, 0.0),
            ("miss", 1.0, 1.0, 1.0, 0.0, 20.0),
        ],
    )


def test_zero_demand_day_dominates_forecast_mape(spark):
    errors_df = make_df(
        spark, [(0, 1), (2, 2), (4, 2)], "actual bigint, predicted double"
    ).agg(*forecast_errors())
    assert_same_rows(errors_df, [(1.0, math.sqrt(5 / 3), 5 / 3, 3_333_333_350.0)])


def test_approx_column_profiles_are_within_error_bounds(spark, data_dir):
    rows = profiles.approx_column_profile(spark, data_dir).collect()
    assert len(rows) == 28
    for row in rows:
        column = (
            read_arrow_table(data_dir, row.dataset)[row.column_name]
            .to_numpy()
            .astype(float)
        )
        values = column[np.isfinite(column)]
        assert row[2:6] == (
            len(values),
            len(column) - len(values),
            values.min(),
            values.max(),
        )
        assert row.mean_value == pytest.approx(values.mean())
        low, high = brute_force.rank_bounds(values, 0.5, 0.001)
        assert low <= row.median_estimate <= high
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
