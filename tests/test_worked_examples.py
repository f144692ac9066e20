"""Test jobs against hand-computed results on small tables with nulls, ties and duplicates.

These catch bugs that a job and its reference SQL might share. All rows and models are synthetic.
"""

import math

import pytest

from quadrille.plans import (
    csv_exchange,
    features,
    runs,
    series,
)
from quadrille.sources.schemas import HOMES, LOANS, TRANSACTIONS
from tests.support import (
    INF,
    NAN,
    append_table_file,
    assert_same_rows,
    make_date,
    make_timestamp,
)


def make_loan(
    loan_id, label, *, age=40, income=60_000.0, score=680, debt=0.3, years=8.0
):
    """Build a loan row. With the defaults, every scorecard term is zero and the log-odds are -3."""
    return loan_id, age, income, score, 4, 75.0, debt, years, 15_000.0, label


def make_payment(txn_id, amount, merchant, hour, weekday, label):
    return (
        txn_id,
        amount,
        merchant,
        hour,
        weekday,
        6.0 * (txn_id - 1),
        1,
        100,
        2,
        1.0,
        label,
    )


def home(home_id, area, tier, price, distance=5.0):
    return home_id, area, 3, 1, 2000, 4_000, 0, 1, tier, distance, price


def make_stump(problem, feature, threshold, left_value, right_value, rows=(0, 0)):
    leaves = [
        (problem, 0, 1 + side, "", 0.0, -1, -1, value, rows[side])
        for side, value in enumerate((left_value, right_value))
    ]
    return [(problem, 0, 0, feature, threshold, 1, 2, 0.0, sum(rows)), *leaves]


def make_fraud_tensors():
    """Build tensors for a zero-output network and a scaler that keeps only distance, so the error is distance ** 2 / 12."""
    tensors = {
        "scaler_mean": [[0.0] * 12],
        "scaler_scale": [
            [1.0 if feature_index == 5 else 1e100 for feature_index in range(12)]
        ],
    }
    tensors |= {
        "anomaly_threshold": [[3.0]],
        "forest_cutoff": [[0.6]],
        "w1": [[0.0] * 12] * 12,
        "b1": [[0.0] * 12],
    }
    return [
        ("fraud_detection", name, row_no, row)
        for name, rows in tensors.items()
        for row_no, row in enumerate(rows)
    ]


TABLES = {
    "loans": [
        make_loan(1, 0),
        make_loan(2, 1),
        make_loan(3, 1, debt=0.75),
        make_loan(4, None, income=120_000.0, score=580),
        make_loan(5, 0, age=10, income=0.0, score=999, years=3.0),
        make_loan(6, 1, age=None, income=NAN, debt=INF, years=90.0),
    ],
    "card_transactions": [
        *[make_payment(1, 9.0, "b", 22, 5, 0)] * 2,
        make_payment(2, -4.0, "b", 6, 4, 1),
        make_payment(3, 99.0, "B", 5, 7, 1),
        make_payment(4, NAN, "", 10, None, 0),
        make_payment(5, 1.0, None, None, 0, None),
    ],
    "homes": [
        home(1, 1_000, 4, 105),
        home(2, 1_000, 4, 125),
        home(3, 3_000, 9, 0, NAN),
        home(4, 3_000, 3, 300),
    ]
    + [home(5, 9_000, None, None, 7.0)],
    # After deduplication, "tea" has 10, 30 and 20 on January 1, 2 and 4; "Tea" has a single 5; "milk" has no series.
    "daily_demand": [
        *[(1, make_date(0), "tea", 10, 0, make_timestamp(0))] * 2,
        (2, make_date(1), "tea", 99, 0, make_timestamp(1)),
        (3, make_date(1), "tea", 30, 0, make_timestamp(1)),
        (4, make_date(3), "tea", 20, 0, make_timestamp(5)),
        (5, make_date(3), "tea", 0, 0, make_timestamp(4)),
        (6, make_date(1), "Tea", 5, 1, make_timestamp(0)),
        (7, make_date(9), "milk", None, 0, make_timestamp(0)),
        (8, None, None, 1, 0, make_timestamp(0)),
    ],
    "forecast_log": [
        *[(1, "v", "tea", make_date(0), [0.5, 1.0, 2.0])] * 2,
        (2, "v", "Tea", make_date(0), [2.0, NAN]),
        (3, "v", "milk", make_date(0), [0.5]),
        (4, "w", "tea", None, [None]),
        (5, "w", "tea", make_date(0), []),
    ],
    "eval_pairs": [
        *[(1, 1, "credit_risk", "test", 1.0, 0.5)] * 2,
        *(
            (n, 1, "credit_risk", "test", 0.0, score)
            for n, score in enumerate([0.5, 0.9, 0.1], 2)
        ),
        (5, 1, "credit_risk", "test", -1.0, 1.0),
        (6, 1, "credit_risk", "test", 1.0, NAN),
        (7, 1, "credit_risk", "train", 0.0, 0.2),
        *[
            (8, 2, "price_prediction", "test", 0.0, 1.0),
            (9, 2, "price_prediction", "test", 20.0, 13.0),
        ]
        * 2,
        (10, 2, "price_prediction", "test", None, 1.0),
        (11, 3, "price_prediction", None, 5.0, 5.0),
    ],
    "metric_log": [
        (1, seq, "credit_risk", *entry, make_timestamp(-seq))
        for seq, entry in enumerate(
            [
                ("train_loss", 2.0, 0),
                ("z", 1.0, None),
                ("lost", 1.0, None),
                ("a", 2.0, None),
                ("train_loss", 3.0, 1),
            ]
            + [
                ("m", 3.0, None),
                ("lost", NAN, None),
                ("z", 4.0, None),
                ("b", 5.0, None),
            ]
        )
    ]
    * 2,
    "scoring_requests": [
        (n, make_timestamp(n), f"/predict/{route}", body)
        for n, (route, body) in enumerate(
            [
                ("demand", '{"product": "tea"}'),
                ("demand", '{"product": "Tea", "recent_demand": [7, 4]}'),
                ("demand", '{"product": "tea", "recent_demand": []}'),
                ("demand", '{"product": "milk", "recent_demand": [1]}'),
                ("demand", '{"product": "milk"}'),
                ("demand", "{}"),
                ("demand", '{"product": null}'),
                (
                    "fraud",
                    '{"distance_from_home": 6, "merchant_category": "new", "transaction_amount": 50}',
                ),
                ("fraud", "{}"),
                ("fraud", '{"hour_of_day": 1.5}'),
            ]
        )
    ]
    * 2,
}


def risk(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def isolation_score(leaf_size):
    def average_path_length(rows):
        return (
            2 * (math.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows
            if rows > 1
            else 0
        )

    return 2 ** (-(1 + average_path_length(leaf_size)) / average_path_length(256))


def make_seasonal_row(product, day_offset, base, days_since_first, is_weekend):
    angle = 2 * math.pi * (day_offset + 1) / 365
    trend = base * (1 + days_since_first / 7_300)
    yearly = base * (0.09 * math.sin(2 * angle) - 0.15 * math.cos(angle))
    return (
        product,
        make_date(day_offset),
        trend,
        yearly,
        0.15 * base * is_weekend,
        trend + yearly + 0.15 * base * is_weekend,
    )


def to_floats(*values):
    return list(map(float, values))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    trees = [
        *make_stump("credit_risk", "credit_utilization", 2.0, -1.0, 0.0),
        *make_stump("price_prediction", "sqft_per_room", 250.0, 100.0, 300.0),
        *make_stump(
            "fraud_detection", "transaction_amount", 60e-100, 0.0, 0.0, rows=(255, 1)
        ),
    ]
    for table, rows in {
        **TABLES,
        "checkpoint_trees": trees,
        "checkpoint_tensors": make_fraud_tensors(),
    }.items():
        append_table_file(path, table, rows)
    return str(path)


def test_temporal_split_counts_observations_not_calendar_days(spark, tmp_path):
    demand_rows = [
        (n, make_date(2 * n), "tea", n, 0, make_timestamp(0)) for n in range(1, 123)
    ] * 2
    demand_rows.append((0, make_date(999), "tea", None, 0, make_timestamp(0)))
    expected_splits = (
        [("train", False)] * 2 + [("train", True)] * 30 + [("test", False)] * 90
    )
    expected = [
        ("tea", make_date(2 * n), n, n, *split)
        for n, split in enumerate(expected_splits, 1)
    ]
    assert_same_rows(
        series.temporal_split(
            spark, append_table_file(tmp_path, "daily_demand", demand_rows)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "dataset", "line", "values"),
    [
        (
            csv_exchange.ingest_loan_csv,
            LOANS,
            '+40,"1.5",-1,4,,"",8,0.5,1',
            (40, 1.5, -1, 4, None, None, 8.0, 0.5, 1),
        ),
        (
            csv_exchange.ingest_transaction_csv,
            TRANSACTIONS,
            '-2," a,""b""\\",24,0,1.5,1,9,0,3,',
            (-2.0, ' a,"b"\\', 24, 0, 1.5, 1, 9, 0, 3.0, None),
        ),
        (
            csv_exchange.ingest_home_csv,
            HOMES,
            "900,2,1,0,,0,2,9,0.5,1",
            (900, 2, 1, 0, None, 0, 2, 9, 0.5, 1),
        ),
    ],
    ids=["loans", "transactions", "homes"],
)
def test_csv_ingest_parses_lines_or_reports_first_error(
    spark, tmp_path, job, dataset, line, values
):
    # The files are deliberately malformed.
    header = ",".join(dataset.columns)
    null_values = [None] * len(values)
    csv_lines = [
        f"extra,{header}",
        f"x,{line}",
        f"x,{line}",
        "",
        line,
        f'"x,{line}x',
        f"extra,{header}",
        f"x,{line}.5",
    ]
    raw_rows = [(1, dataset.name, n, text) for n, text in enumerate(csv_lines, 1)]
    raw_rows += [(2, dataset.name, 1, header[1:]), (2, dataset.name, 2, line)]
    raw_rows += [(3, "other", 1, header), (3, "other", 2, line)]
    errors = [
        (1, 5, "bad_shape"),
        (1, 6, "bad_shape"),
        (1, 7, "bad_value"),
        (1, 8, "bad_value"),
        (2, 2, "bad_header"),
    ]
    expected = [
        (1, 2, "ok", *values),
        (1, 3, "ok", *values),
        *((*error, *null_values) for error in errors),
    ]
    assert_same_rows(
        job(spark, append_table_file(tmp_path, "raw_csv_lines", raw_rows)), expected
    )
