import math

import numpy as np
import pytest

from quadrille.operators import encoding
from quadrille.operators.encoding import LabelEncoder
from quadrille.operators.scaling import StandardScaler
from quadrille.plans import features, features_sql, formulas
from tests.support import (
    INF,
    NAN,
    append_table_file,
    assert_same_rows,
    make_df,
    run_sql,
    to_sorted_tuples,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_credit_features_for_typical_and_edge_case_loans(spark, tmp_path):
    loans = [
        (1, 35, 65_000, 700, 3, 85, 0.3, 8, 25_000, 0),
        (2, None, NAN, 901, 3, 85, INF, 8, 25_000, None),
        (3, LOWEST, -5, 580, 0, 85, 0.3, 8, 25_000, 1),
    ]
    assert_same_rows(
        features.credit_features(spark, append_table_file(tmp_path, "loans", loans)),
        [
            (1, 25 / 65, 0.9, 8 / 17, 2),
            (2, None, None, None, None),
            (3, 25_000.0, 0.0, 8.0, 0),
        ],
    )


def test_credit_scorecard_handles_extreme_values(spark, tmp_path):
    loans = [
        (1, HIGHEST, 1e308, HIGHEST, 0, 85, 0, 8, 0, 0),
        (2, LOWEST, 0, LOWEST, 3, 0, 1e308, 0, 1e308, 0),
    ]
    scores_df = formulas.credit_scorecard(
        spark, append_table_file(tmp_path, "loans", loans)
    )
    assert to_sorted_tuples(scores_df) == [(1, 0.0, "APPROVE"), (2, 1.0, "DECLINE")]


def test_housing_features_for_typical_and_edge_case_homes(spark, tmp_path):
    homes = [
        (1, 1800, 3, 2, 2000, 8000, 2, 0, 3, 10, None),
        (2, 0, 0, 0, 2030, 500, 0, 0, None, 10, None),
        (3, 9, HIGHEST, 1, LOWEST, 9, None, 1, 4, 10, None),
    ]
    assert_same_rows(
        features.housing_features(spark, append_table_file(tmp_path, "homes", homes)),
        [
            (1, 24, 5, 360.0, 8000 / 1800, 1, 0),
            (2, -6, 0, 0.0, 500.0, 0, None),
            (3, None, None, None, 1.0, None, 1),
        ],
    )


def test_formula_prices_are_exact_and_clipped(spark, tmp_path):
    def make_home(home_id, square_feet, tier, distance):
        return (home_id, square_feet, 0, 0, 1950, 0, 0, 0, tier, distance, None)

    cases = {
        make_home(1, 2469, 3, 0): 123_400,
        make_home(2, 2471, 3, 0): 123_600,
        make_home(3, 2000, 3, 0.25): 99_400,
        make_home(4, 2000, 3, 0.35): 98_800,
        make_home(5, HIGHEST, 5, 1): 3_000_000,
        make_home(6, HIGHEST, 1, 1e300): 50_000,
        make_home(7, 2000, 9, 1): None,
        make_home(8, 2000, 3, NAN): None,
    }
    prices_df = formulas.tier_formula_price(
        spark, append_table_file(tmp_path, "homes", list(cases))
    )
    assert [row[-1] for row in to_sorted_tuples(prices_df)] == list(cases.values())


@pytest.mark.parametrize("broadcast_limit", [100, 2])
def test_label_encoder_codes_match_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_VALUES", broadcast_limit)
    schema = "id bigint, shop string, hour bigint"
    train_rows = [(1, "🛒", 2), (2, "ｋ", 10), (3, "", -1), (4, None, None)]
    LabelEncoder.fit(
        make_df(spark, train_rows * 2, schema), ["shop", "absent", "hour"]
    ).save(str(tmp_path))
    encoder = LabelEncoder.load(spark, str(tmp_path), ["shop", "hour"])
    assert encoder.is_small == (broadcast_limit == 100)
    encoded_df = encoder.transform(
        make_df(spark, [*train_rows, (5, "new", 7)], schema), "id"
    ).drop("shop", "hour")
    assert to_sorted_tuples(encoded_df) == [
        (1, 2, 2),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, None),
        (5, 3, 3),
    ]


def test_scaler_uses_population_stddev_and_round_trips(spark, tmp_path):
    df = make_df(
        spark,
        [(1, 0.1, None), (2, 0.1, NAN), (3, 0.1, INF)],
        "varied bigint, constant double, empty double",
    )
    StandardScaler.fit(df.repartition(2), df.columns).save(spark, str(tmp_path))
    z = math.sqrt(1.5)
    scaled_df = StandardScaler.load(spark, str(tmp_path)).transform(df)
    assert_same_rows(scaled_df, [(-z, 0.0, None), (0.0, 0.0, None), (z, 0.0, None)])


def test_fraud_matrix_scaler_is_fit_on_train_split_only(spark, data_dir, tmp_path):
    matrix = (
        features.fraud_training_matrix(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("txn_id")
    )
    vectors_sql = features_sql.fraud_vectors(features_sql.PAYMENTS)
    expected = run_sql(
        data_dir,
        f"SELECT txn_id, features FROM {vectors_sql} WHERE is_fraud IN (0, 1) ORDER BY txn_id",
    )
    unscaled = np.array([row["features"] for row in expected])
    is_train = (matrix.data_split == "train").to_numpy()
    assert list(matrix.txn_id) == [row["txn_id"] for row in expected]
    assert (~is_train).sum() == math.ceil(len(unscaled) / 5)
    assert (matrix.is_normal_train == (is_train & (matrix.is_fraud == 0))).all()
    mean = unscaled[is_train].mean(axis=0)
    stddev = unscaled[is_train].std(axis=0)
    np.testing.assert_allclose(
        np.stack(matrix.features), (unscaled - mean) / stddev, atol=1e-9
    )
    np.testing.assert_allclose(StandardScaler.load(spark, str(tmp_path)).means, mean)
