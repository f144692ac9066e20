"""Test model quality on held-out data with the default dataset sizes and hyperparameters."""

from pathlib import Path

import pytest

from quadrille.config import DEFAULTS
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.forecaster import DemandModel
from quadrille.operators.series import build_series
from quadrille.sources.schemas import DEMAND_FORECASTING, PROBLEMS
from quadrille.training import suite

pytestmark = pytest.mark.slow

METRIC_LOWER_BOUNDS = {
    "test_auc_roc": 0.87,
    "test_autoencoder_auc_roc": 0.94,
    "test_isolation_forest_auc_roc": 0.95,
    "test_r2": 0.92,
}
METRIC_UPPER_BOUNDS = {"test_mape": 10.5, "test_avg_mae": 26}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("full_run"))


@pytest.fixture(scope="module")
def metrics(spark, folder):
    for problem, size in suite.DEFAULT_SIZES.items():
        suite.generate_dataset(spark, folder, problem, size, DEFAULTS.seed)
    summary_df = suite.train_models(
        spark, suite.read_raw_data(spark, folder, PROBLEMS), folder, DEFAULTS
    )
    return {row.metric: row.metric_value for row in summary_df.collect()}


@pytest.mark.parametrize(("metric", "floor"), METRIC_LOWER_BOUNDS.items())
def test_scores_meet_lower_bounds(metrics, metric, floor):
    assert metrics[metric] >= floor


@pytest.mark.parametrize(("metric", "ceiling"), METRIC_UPPER_BOUNDS.items())
def test_errors_do_not_exceed_upper_bounds(metrics, metric, ceiling):
    assert metrics[metric] <= ceiling


def test_forecaster_outperforms_naive_last_value_baseline(spark, folder, metrics):
    series_df = build_series(
        suite.read_raw_data(spark, folder, [DEMAND_FORECASTING])[DEMAND_FORECASTING]
    )
    backtest = (
        DemandModel.load(Checkpoint.current(spark, folder, DEMAND_FORECASTING))
        .backtest(series_df)
        .toPandas()
    )
    assert (
        metrics["test_avg_mae"]
        < 0.9 * (backtest.actual - backtest.last_value).abs().mean()
    )
