"""Tests that stages fit, transform, save and load in ML pipelines, and that model packages match their checkpoints."""

import shutil

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from quadrille.models.checkpoints import Checkpoint
from quadrille.operators import encoding
from quadrille.operators.series import latest_histories
from quadrille.plans import forecasts, scoring
from quadrille.plans.inputs import read_series
from quadrille.sources.schemas import LOANS
from quadrille.sources.tables import read_table
from quadrille.stages.learners import (
    AutoencoderDetector,
    BoostedTrees,
    DemandForecaster,
    IsolationForestDetector,
)
from quadrille.stages.packages import load_package, save_package, score_lines
from quadrille.stages.preparation import (
    DecisionRule,
    FeatureAssembler,
    LabelCoder,
    Standardizer,
)
from tests import brute_force
from tests.support import (
    append_table_file,
    assert_same_rows,
    copy_tables,
    make_df,
    read_arrow_table,
    to_sorted_tuples,
)

HISTORY_SCHEMA = "product_category string, history array<double>"
MODEL_SOURCE_TABLES = (
    "checkpoint_trees",
    "checkpoint_tensors",
    "card_transactions",
    "daily_demand",
)


def save_and_reload(stage, path):
    stage.save(str(path))
    return type(stage).load(str(path))


def load_standalone_package(spark, data_dir, tmp_path, problem):
    """Package a stored model, delete its source tables, and load the package."""
    model_dir = copy_tables(data_dir, tmp_path / "models", *MODEL_SOURCE_TABLES)
    save_package(Checkpoint.current(spark, model_dir, problem), str(tmp_path))
    shutil.rmtree(model_dir)
    return load_package(spark, str(tmp_path), problem)


def test_demand_package_preserves_per_product_scalers(spark, data_dir, tmp_path):
    package = load_standalone_package(spark, data_dir, tmp_path, "demand_forecasting")
    actual_df = package.transform(latest_histories(read_series(spark, data_dir), 30))
    expected_df = forecasts.forecast_products(spark, data_dir).select(
        "product_category", "avg_predicted_demand"
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df.distinct())
    invalid_df = make_df(
        spark, [("unheard of", [1.0]), ("electronics", [])], HISTORY_SCHEMA
    )
    assert to_sorted_tuples(
        package.transform(invalid_df).select("status", "predictions")
    ) == [
        ("empty_history", None),
        ("unknown_product", None),
    ]


def test_rejected_lines_keep_raw_text_and_rerun_overwrites_both_outputs(
    spark, data_dir, tmp_path
):
    # Synthetic CSV lines, some deliberately invalid.
    csv_lines = [
        ",".join(LOANS.columns),
        "35,65000,700,3,85,0.3,8,25000,",
        "35,65000,999,3,85,0.3,8,25000,0",
        "1,2",
    ]
    folder = append_table_file(
        tmp_path,
        "raw_csv_lines",
        [(1, LOANS.name, *line) for line in enumerate(csv_lines, 1)],
    )
    save_package(Checkpoint.current(spark, data_dir, LOANS.problem), folder)
    for _ in range(2):
        scored_df = score_lines(
            {LOANS.problem: read_table(spark, folder, "raw_csv_lines")}, folder, folder
        )
    append_table_file(folder, "loans", [(1, 35, 65_000, 700, 3, 85, 0.3, 8, 25_000, 1)])
    [loan] = scoring.score_loans(spark, folder, model_dir=data_dir).collect()
    expected = [
        ("ok", loan.risk_score, loan.recommendation),
        ("invalid", None, None),
        ("bad_shape", None, None),
    ]
    assert [row[3:6] for row in to_sorted_tuples(scored_df)] == expected
    assert (
        read_arrow_table(folder, "file_rejects")
        .sort_by("line_no")["line_text"]
        .to_pylist()
        == csv_lines[2:]
    )


def test_anomaly_detectors_fit_in_custom_pipeline(spark, data_dir, tmp_path):
    stages = [
        LabelCoder(inputCol="merchant_category", outputCol="merchant_category_encoded"),
        FeatureAssembler(problem="fraud_detection"),
        Standardizer(),
        IsolationForestDetector(
            keyCol="txn_id",
            predictionCol="oddness",
            flagCol="is_odd",
            settings={"trees": 20},
        ),
        AutoencoderDetector(
            keyCol="txn_id",
            predictionCol="error",
            normalWhere="is_fraud = 0",
            settings={"epochs": 2},
        ),
        DecisionRule(problem="fraud_detection", inputCol="error"),
    ]
    transactions_df = read_table(spark, data_dir, "card_transactions").distinct()
    model = save_and_reload(Pipeline(stages=stages), tmp_path / "unfitted").fit(
        transactions_df
    )
    output_cols = ["txn_id", "oddness", "is_odd", "error", "is_anomaly", "risk_level"]
    reloaded_df = save_and_reload(model, tmp_path / "fitted").transform(transactions_df)
    assert to_sorted_tuples(reloaded_df.select(output_cols)) == to_sorted_tuples(
        model.transform(transactions_df).select(output_cols)
    )
    valid_pdf = reloaded_df.where("status = 'ok'").toPandas()
    np.testing.assert_allclose(np.stack(valid_pdf.features).std(axis=0), 1)
    assert valid_pdf.is_anomaly.equals(valid_pdf.error > valid_pdf.error.quantile(0.95))
    labelled_pdf = valid_pdf.dropna(subset="is_fraud")
    assert valid_pdf.is_odd.mean() == pytest.approx(0.02, abs=0.001)
    assert brute_force.auc(labelled_pdf.is_fraud, labelled_pdf.oddness) > 0.85


def test_stages_accept_and_produce_spark_ml_vectors(spark, data_dir, tmp_path):
    stages = [
        FeatureAssembler(problem="credit_risk", asVector=True),
        Standardizer(asVector=True),
        SQLTransformer(
            statement="SELECT * FROM __THIS__ WHERE status = 'ok' AND is_default IN (0, 1)"
        ),
        LogisticRegression(labelCol="is_default", maxIter=5),
        VectorAssembler(inputCols=["probability", "age"], outputCol="stacked"),
        BoostedTrees(
            keyCol="loan_id",
            featuresCol="stacked",
            labelCol="is_default",
            predictionCol="risk",
        ),
    ]
    loans_df = read_table(spark, data_dir, "loans")
    booster = stages[-1]
    param_map = {
        booster.loss: "logistic",
        booster.settings: {"trees": 3, "max_depth": 2},
    }
    model = Pipeline(stages=stages).fit(loans_df, param_map)
    reloaded_model = save_and_reload(model, tmp_path / "model")
    assert (
        isinstance(reloaded_model, PipelineModel)
        and len(np.unique(reloaded_model.stages[-1].state.tree_no)) == 3
    )
    original_pdf, reloaded_pdf = (
        pipeline.transform(loans_df).select("is_default", "risk").toPandas()
        for pipeline in (model, reloaded_model)
    )
    assert original_pdf.equals(reloaded_pdf) and reloaded_pdf.risk.between(0, 1).all()
    assert brute_force.auc(reloaded_pdf.is_default, reloaded_pdf.risk) > 0.7


def test_demand_forecaster_fits_as_stage(spark, data_dir, tmp_path):
    forecaster = DemandForecaster(
        settings={"epochs": 1, "hidden_size": 4, "window": 5, "horizon": 2}
    )
    model = save_and_reload(
        forecaster.fit(read_table(spark, data_dir, "daily_demand")), tmp_path / "model"
    )
    [row] = model.transform(
        make_df(spark, [("electronics", [7.0])], HISTORY_SCHEMA)
    ).take(1)
    assert (row.status, row.forecast_days, row.avg_predicted_demand) == (
        "ok",
        2,
        sum(row.predictions) / 2,
    )


def test_label_encoding_is_unchanged_above_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_VALUES", 1)
    encoder = LabelCoder(inputCol="name", outputCol="name").fit(
        make_df(spark, [("b",), ("a",), (None,)], "name string")
    )
    df = make_df(spark, enumerate(["a", "b", "new", None]), "id int, name string")
    assert to_sorted_tuples(
        save_and_reload(encoder, tmp_path / "coder").transform(df)
    ) == [(0, 0), (1, 1), (2, 2), (3, None)]
