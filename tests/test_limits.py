"""Test calibration of the anomaly thresholds above which the fraud detectors flag a payment."""

import numpy as np
import pyarrow as pa
import pytest

from quadrille.config import DEFAULTS, apply_overrides
from quadrille.models.scorers import FraudModel
from quadrille.operators.quantiles import exact_percentile
from quadrille.training import fraud


@pytest.mark.parametrize(
    ("count", "percent"),
    [(7, 95), (2_000, 95), (30_000, 0), (30_000, 95), (30_000, 100)],
)
def test_thresholds_are_exact_when_ranking_only_nearby_scores(
    spark, monkeypatch, count, percent
):
    def checked_exact_percentile(scores_df, *args):
        assert scores_df.select("score").distinct().count() <= 20 + count / 50
        return exact_percentile(scores_df, *args)

    monkeypatch.setattr(fraud, "exact_percentile", checked_exact_percentile)
    rng = np.random.default_rng(count)
    errors = rng.lognormal(size=count)
    tied_scores = rng.random(count).round(2)
    table = pa.table(
        {
            "reconstruction_error": [*errors, None],
            "isolation_forest_score": [None, *tied_scores],
        }
    )
    config = apply_overrides(
        DEFAULTS, {"autoencoder": {"threshold_percentile": percent}}
    )
    model = fraud.calibrate_thresholds(
        FraudModel(None, None), spark.createDataFrame(table).repartition(5), config
    )
    assert model.anomaly_threshold == pytest.approx(
        np.percentile(errors, percent), rel=1e-12
    )
    assert model.forest_cutoff == pytest.approx(
        np.percentile(tied_scores, 98), rel=1e-12
    )
