"""Test the demand forecasting jobs that use the saved LSTM against a reference implementation."""

import numpy as np
import pytest

from quadrille.plans import forecasts, requests_sql
from tests.brute_force import ReferenceForecaster
from tests.support import (
    append_table_file,
    assert_same_rows,
    copy_tables,
    make_date,
    make_timestamp,
    run_sql,
)


def read_forecast_requests(base_dir):
    return run_sql(
        base_dir,
        f"SELECT * FROM {requests_sql.VALIDATED_REQUESTS} WHERE route = '/predict/demand'",
    )


def replay_forecast_requests(base_dir):
    forecaster = ReferenceForecaster(base_dir)
    for request in read_forecast_requests(base_dir):
        product = request["text_value"]
        if request["number_values"] is None and forecaster.series(product):
            history = forecaster.series(product, request["received_at"])
            predictions = (
                forecaster.forecast(product, list(history.values()))
                if history
                else None
            )
            results = (
                (max(history), predictions, sum(predictions) / 7)
                if history
                else (None, None, None)
            )
            yield request["request_id"], product, min(len(history), 30), *results


@pytest.fixture(scope="module")
def stored(data_dir):
    return ReferenceForecaster(data_dir)


@pytest.fixture(scope="module")
def demand_answers(data_dir, stored):
    def build_response(request):
        product = request["text_value"]
        request_history = request["number_values"]
        series = list(stored.series(product).values())
        error_checks = {
            "bad_request": request["status"] != "ok",
            "unknown_product": not series,
            "empty_history": request_history == [],
        }
        for status, failed in error_checks.items():
            if failed:
                return request["request_id"], status, product, None, None, None
        predictions = stored.forecast(product, request_history or series)
        return (
            request["request_id"],
            "ok",
            product,
            7,
            predictions,
            sum(predictions) / 7,
        )

    return [build_response(request) for request in read_forecast_requests(data_dir)]


def test_forecasts_match_reference_for_all_products(spark, data_dir, stored):
    expected = []
    for product in stored.reports:
        series = stored.series(product)
        predictions = stored.forecast(product, list(series.values()))
        expected += [
            (product, n, max(series), value, sum(predictions) / 7)
            for n, value in enumerate(predictions, 1)
        ]
    assert_same_rows(forecasts.forecast_products(spark, data_dir), expected)


def test_backtest_covers_all_windows_in_last_120_points(spark, data_dir, stored):
    expected = []
    for product in stored.reports:
        tail = list(stored.series(product).values())[-120:]
        if len(tail) >= 37:
            inputs, actual = np.split(
                np.lib.stride_tricks.sliding_window_view(tail, 37), [30], axis=1
            )
            abs_error = np.abs(
                actual - [stored.forecast(product, window) for window in inputs]
            )
            mse = np.mean(abs_error**2)
            mape = 100 * np.mean(abs_error / np.maximum(np.abs(actual), 1e-8))
            metrics = (
                abs_error.mean(),
                mse**0.5,
                mse,
                mape,
                np.abs(actual - inputs[:, -1:]).mean(),
            )
            expected.append((product, abs_error.size, *map(float, metrics)))
    assert_same_rows(forecasts.backtest_stored_forecaster(spark, data_dir), expected)


def test_replay_uses_history_as_of_request_time(spark, data_dir):
    assert_same_rows(
        forecasts.forecast_requests_as_of(spark, data_dir),
        replay_forecast_requests(data_dir),
    )


def test_replay_handles_restatements_late_data_and_timestamp_ties(
    spark, data_dir, tmp_path
):
    rng = np.random.default_rng(0)
    samples = rng.integers([50, 100, 60], size=(600, 3)).tolist()
    # A third of the reports restate the first day.
    reports = [
        (
            n,
            make_date(day_offset if n % 3 else 0),
            "tea",
            units or None,
            0,
            make_timestamp(half_hours / 2),
        )
        for n, (day_offset, units, half_hours) in enumerate(samples)
    ]
    append_table_file(tmp_path, "daily_demand", reports + reports[:50])
    requests = [
        (n, make_timestamp(n / 2), "/predict/demand", '{"product": "tea"}')
        for n in range(-2, 64)
    ]
    append_table_file(
        tmp_path,
        "scoring_requests",
        [*requests, *requests, (99, make_timestamp(9), "/predict/demand", "{}")],
    )
    base_dir = copy_tables(data_dir, tmp_path, "checkpoint_tensors")
    assert_same_rows(
        forecasts.forecast_requests_as_of(spark, base_dir),
        replay_forecast_requests(base_dir),
    )
