"""Apply the saved demand model to stored history. See :mod:`quadrille.plans.scoring` for ``model_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quadrille.functions.arrays import array_mean, steps
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.forecaster import DemandModel
from quadrille.operators.backtests import histories_as_of
from quadrille.operators.metrics import forecast_errors, pair_count
from quadrille.operators.records import salted_join, spread
from quadrille.operators.series import PRODUCT, build_series
from quadrille.plans.inputs import read_forecast_requests, read_series
from quadrille.sources.schemas import DEMAND
from quadrille.sources.storage import materialize, resolve_output_folder
from quadrille.sources.tables import read_table, write_table


def forecast_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a seven-step forecast for each product, one row per step, without rounding or clipping."""
    forecasts = _load_demand_model(spark, model_dir or data_dir).forecast_products(
        read_series(spark, data_dir)
    )
    by_step = (
        forecasts.withColumn("avg_predicted_demand", array_mean("predictions"))
        .select("*", steps(predicted_demand=col("predictions")))
        .select(
            PRODUCT,
            "step_no",
            "origin_date",
            "predicted_demand",
            "avg_predicted_demand",
        )
    )
    return write_table(
        by_step, resolve_output_folder(spark, output_dir), "demand_forecasts"
    )


def backtest_stored_forecaster(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute forecast errors on each product's test windows, along with the MAE of a naive last-value baseline."""
    pairs = _load_demand_model(spark, model_dir or data_dir).backtest(
        read_series(spark, data_dir)
    )
    last_value_mae = expr("avg(abs(double(actual) - last_value)) AS last_value_mae")
    return pairs.groupBy(PRODUCT).agg(pair_count(), *forecast_errors(), last_value_mae)


def forecast_requests_as_of(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Replay each forecast request against point-in-time history as of its arrival, excluding later corrections."""
    model = _load_demand_model(spark, model_dir or data_dir)
    reports = read_table(spark, data_dir, DEMAND.table)
    requests = (
        read_forecast_requests(spark, data_dir)
        .filter("recent_demand IS NULL")
        .selectExpr("request_id", f"product AS {PRODUCT}", "received_at AS as_of")
    )
    scalers = model.scalers_for(build_series(reports))
    matched_requests = materialize(
        salted_join(requests, scalers, [PRODUCT], spread_by="request_id", how="inner")
    )
    histories = histories_as_of(
        matched_requests, reports, model.shape.window, key="request_id"
    )
    forecasts = model.predict(
        spread(matched_requests.join(histories, "request_id", "left"), "request_id"),
        "history",
    )
    return forecasts.select(
        "request_id",
        col(PRODUCT).alias("product"),
        expr("bigint(coalesce(array_size(history), 0)) AS history_points"),
        "origin_date",
        "predictions",
        array_mean("predictions").alias("avg_predicted_demand"),
    )


def _load_demand_model(spark: SparkSession, model_dir: str) -> DemandModel:
    return DemandModel.load(Checkpoint.current(spark, model_dir, DEMAND.problem))
