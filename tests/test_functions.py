from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, log

from quadrille.functions import arrays, calendar, numeric, rules, text
from quadrille.functions.draws import RandomColumns
from quadrille.operators.features import CREDIT_TIER_EDGES
from tests.support import INF, NAN, make_df, settings


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = make_df(spark, [(value,) for value in values], f"x {data_type}")
        return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()

    return evaluate


def test_non_finite_values_become_null(apply):
    assert apply(numeric.finite, "double", [1.5, NAN, INF, -INF, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_clip_preserves_nulls_and_ignores_null_bound(apply):
    assert apply(lambda x: numeric.clip(x, 1, 5), "bigint", [0, 3, 9, None]) == [
        1,
        3,
        5,
        None,
    ]
    assert apply(lambda x: numeric.clip(lit(9), 1, x), "bigint", [5, None]) == [5, 9]


def test_credit_tier_buckets_are_right_closed(apply):
    scores = [0, 1, 580, 581, 670, 740, 800, 900, 901, None]
    tiers = apply(
        lambda x: numeric.right_closed_bucket(x, CREDIT_TIER_EDGES), "bigint", scores
    )
    assert tiers == [None, 0, 0, 1, 1, 2, 3, 4, None, None]


@pytest.mark.parametrize("places", [-2, 0, 2])
def test_round_even_matches_numpy(apply, places):
    values = [0.5, 1.5, 2.5, -2.5, 1.015, 0.125, 123_450.0, 123_550.0]
    assert (
        apply(lambda x: numeric.round_even(x, places), "double", values)
        == np.round(values, places).tolist()
    )


@pytest.mark.parametrize("cuts", [[], [1.0], [1.0, 2.0, 2.0, 5.0], list(range(-3, 4))])
def test_count_below_matches_searchsorted(apply, cuts):
    values = [-INF, -1.0, 1.0, 1.5, 2.0, 3.0, 5.0, 9.0, INF]
    assert (
        apply(lambda x: numeric.count_below(cuts, x), "double", values)
        == np.searchsorted(cuts, values).tolist()
    )


def test_recommendation_changes_at_thresholds(apply):
    decisions = apply(rules.recommendation, "double", [0.149, 0.15, 0.399, 0.40, None])
    assert decisions == ["APPROVE", "REVIEW", "REVIEW", "DECLINE", None]


def test_risk_level_is_derived_from_scaled_reconstruction_error(apply):
    levels = apply(
        lambda x: rules.risk_level(rules.fraud_probability(x, 1.0)),
        "double",
        [0.3, 1, 1.5, 2.7, INF, None],
    )
    assert levels == ["LOW", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL", None]


def test_short_arrays_are_left_padded_with_first_value(apply):
    tails = apply(
        lambda x: arrays.edge_padded_tail(x, 3),
        "array<bigint>",
        [[1, 2], [1, 2, 3, 4], [], None],
    )
    assert tails == [[1, 1, 2], [2, 3, 4], None, None]


def test_array_mean_skips_nulls(apply):
    assert apply(
        arrays.array_mean, "array<double>", [[1, None, 2], [None], [], None]
    ) == [1.5, None, None, None]


def test_calendar_fields(apply):
    def extract_fields(day):
        return array(
            calendar.day_of_year(day),
            calendar.day_of_week(day),
            numeric.flag(calendar.is_holiday(day)),
        )

    days = [date(2024, 12, 31), date(2024, 11, 24), date(2024, 11, 25)]
    assert apply(extract_fields, "date", days) == [
        [366, 1, 1],
        [329, 6, 0],
        [330, 0, 1],
    ]


def test_utc_hour_truncation_ignores_session_time_zone(spark, apply):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        hours = apply(
            calendar.utc_hour, "timestamp", [datetime(2025, 1, 1, 7, 45, tzinfo=UTC)]
        )
    assert hours == [datetime(2025, 1, 1, 7, tzinfo=UTC)]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "bigint",
            {"+7": 7, "-007": -7},
            ["1.0", " 1", "1\n", "1e3", "9223372036854775808", "١"],
        ),
        (
            "double",
            {"1e3": 1000.0, ".5": 0.5, "-5.": -5.0},
            ["NaN", "inf", "1e999", "1d", "0x1p3", "1,000", "1..2"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025-01-01 00:00", "0000-01-01"],
        ),
    ],
)
def test_strict_parsing(apply, data_type, accepted, refused):
    values = apply(
        lambda x: text.parse_strictly(x, data_type), "string", [*accepted, *refused]
    )
    assert values == [*accepted.values(), *[None] * len(refused)]


def test_csv_fields(apply):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","", c\\': ["a,b", 'say "hi"', "", " c\\"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        '"open,b': None,
        '"a"b,c': None,
        'a"b,c': None,
    }
    assert apply(text.csv_fields, "string", list(cases)) == list(cases.values())


def test_label_formatting(apply):
    assert apply(text.title_label, "string", ["credit_risk"]) == ["Credit Risk"]
    seconds = [0.0, 1203.46, 0.25, 0.35, 1e7]
    assert apply(text.seconds_label, "double", seconds) == [
        f"{value:.1f}s" for value in seconds
    ]


def test_random_columns_have_expected_moments_and_are_uncorrelated(spark):
    rng, size = RandomColumns(7, "id"), 40_000
    cases = [
        (rng.uniform("a", 2, 8), 5, 3),
        (rng.integer("b", 0, 6), 3, 4),
        (rng.bernoulli("c", 0.3), 0.3, 0.21),
        (rng.normal("d", 40, 12), 40, 144),
        (log(rng.log_normal("e", 1, 0.5)), 1, 0.25),
        (rng.exponential("f", 8), 8, 64),
        (rng.gamma("g", 2, 0.15), 0.3, 0.045),
        (rng.beta("h", 8, 2), 0.8, 16 / 1100),
        (rng.poisson("i", 4, most=20), 4, 4),
        (rng.choice("j", {0: 1, 10: 3}), 7.5, 18.75),
    ]
    samples = (
        spark.range(size)
        .select([case[0].alias(f"c{n}") for n, case in enumerate(cases)])
        .toPandas()
    )
    for name, (_, mean, variance) in zip(samples, cases, strict=True):
        assert samples[name].mean() == pytest.approx(
            mean, abs=5 * (variance / size) ** 0.5
        )
        assert samples[name].var() == pytest.approx(variance, rel=0.07)
    assert np.abs(samples.corr().to_numpy() - np.eye(len(cases))).max() < 5 / size**0.5
