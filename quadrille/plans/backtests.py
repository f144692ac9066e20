"""Inverse-scale forecasts from external models and backtest them against actual demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from quadrille.functions.arrays import array_mean, steps
from quadrille.functions.numeric import finite
from quadrille.operators.backtests import pair_with_actuals
from quadrille.operators.metrics import forecast_errors, macro_average, pair_count
from quadrille.operators.records import deduplicate, salted_join
from quadrille.operators.scaling import fit_product_scalers, to_demand_units
from quadrille.operators.series import PRODUCT
from quadrille.plans.inputs import read_series
from quadrille.sources.tables import read_table


def inverse_scale_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert forecasts for known products back to demand units, returning one row per forecast step."""
    forecasts = deduplicate(
        read_table(spark, data_dir, "forecast_log"),
        "forecast_id",
        PRODUCT,
        "scaled_values",
    )
    scalers = fit_product_scalers(read_series(spark, data_dir))
    return (
        salted_join(forecasts, scalers, [PRODUCT], spread_by="forecast_id", how="inner")
        .withColumn(
            "units",
            transform("scaled_values", lambda value: to_demand_units(finite(value))),
        )
        .withColumn("avg_predicted_demand", array_mean("units"))
        .select(
            "forecast_id",
            PRODUCT,
            steps(predicted_demand=col("units")),
            "avg_predicted_demand",
        )
        .select(
            "forecast_id",
            "step_no",
            PRODUCT,
            "predicted_demand",
            "avg_predicted_demand",
        )
    )


def forecast_metrics_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and step across all products, showing how accuracy degrades with horizon."""
    return _errors_by(spark, data_dir, "step_no")


def backtest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and product across all forecasts and steps."""
    return _errors_by(spark, data_dir, PRODUCT)


def backtest_macro_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro-average each model's MAE and RMSE, weighting all products equally."""
    return macro_average(backtest_by_product(spark, data_dir), ["model_version"])


def _errors_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    forecast_log = read_table(spark, data_dir, "forecast_log")
    pairs = pair_with_actuals(
        deduplicate(forecast_log, *forecast_log.columns), read_series(spark, data_dir)
    )
    return pairs.groupBy("model_version", key).agg(pair_count(), *forecast_errors())
