"""The fitted demand model: one network shared by all products, with a min-max scaler per product."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    element_at,
    isnotnull,
    isnull,
    nvl2,
    transform,
    when,
)

from quadrille.config import WindowParams
from quadrille.functions.arrays import array_mean, edge_padded_tail, steps
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.lstm import Lstm
from quadrille.operators.records import salted_join, filter_by_keys, spread
from quadrille.operators.scaling import (
    PRODUCT_SCALERS_TABLE,
    fit_product_scalers,
    to_demand_units,
    to_unit_range,
)
from quadrille.operators.series import (
    PRODUCT,
    build_series,
    holdout_windows,
    latest_histories,
)
from quadrille.sources.storage import materialize
from quadrille.sources.tables import read_table, write_table

DEMAND_RESULT_TYPES = {
    "status": "string",
    "product": "string",
    "forecast_days": "bigint",
    "predictions": "array<double>",
    "avg_predicted_demand": "double",
}
_SHAPE_TENSORS = ("window", "horizon", "test_points")


def scaled_context(history: Column, window_size: int) -> Column:
    """Build the network input: the edge-padded tail of ``history``, scaled per product. Null for an empty history."""
    return transform(edge_padded_tail(history, window_size), to_unit_range)


@dataclass(frozen=True)
class DemandModel:
    """LSTM demand forecaster. An imported model has no ``scalers``, so it fits them on the input series."""

    network: Lstm
    shape: WindowParams
    scalers: DataFrame | None

    @classmethod
    def load(cls, checkpoint: Checkpoint) -> Self:
        """Load the model, materializing its scalers in shared storage so that retraining cannot change them."""
        tensors = checkpoint.read_tensors()
        shape = WindowParams(
            **{
                name: int(tensors.pop(name).item())
                for name in _SHAPE_TENSORS
                if name in tensors
            }
        )
        scalers_df = None
        if checkpoint.has(PRODUCT_SCALERS_TABLE):
            scalers_df = materialize(
                read_table(checkpoint.spark, checkpoint.folder, PRODUCT_SCALERS_TABLE)
            )
        return cls(Lstm(tensors), shape, scalers_df)

    def save(self, checkpoint: Checkpoint) -> None:
        checkpoint.write_tensors(
            self.network.tensors
            | {name: getattr(self.shape, name) for name in _SHAPE_TENSORS}
        )
        if self.scalers is not None:
            write_table(self.scalers, checkpoint.folder, PRODUCT_SCALERS_TABLE)

    def scalers_for(self, series_df: DataFrame) -> DataFrame:
        """Return the saved product scalers, or fit them on ``series_df`` if the model has none."""
        return fit_product_scalers(series_df) if self.scalers is None else self.scalers

    def predict(
        self, df: DataFrame, history_col: str, output_col: str = "predictions"
    ) -> DataFrame:
        """Add a forecast column in demand units. It is null for rows without a history or product scaler."""
        context = when(
            isnotnull("min_demand"), scaled_context(col(history_col), self.shape.window)
        )
        scaled_df = df.withColumn(output_col, self.network.forecast(context))
        return scaled_df.withColumn(output_col, transform(output_col, to_demand_units))

    def forecast_products(self, series_df: DataFrame) -> DataFrame:
        """Return ``origin_date`` and the subsequent ``predictions`` for each known product that has a series."""
        latest_df = latest_histories(series_df, self.shape.window).join(
            self.scalers_for(series_df), PRODUCT
        )
        return self.predict(spread(latest_df, PRODUCT), "history").select(
            PRODUCT, "origin_date", "predictions"
        )

    def backtest(self, series_df: DataFrame) -> DataFrame:
        """Return ``actual``, ``predicted`` and the window's ``last_value`` for each holdout window and step."""
        windows_df = holdout_windows(series_df, self.shape).join(
            self.scalers_for(series_df), PRODUCT
        )
        return self.predict(
            spread(windows_df, PRODUCT, "origin_date"), "input_values"
        ).select(
            PRODUCT,
            "origin_date",
            steps(actual=col("target_values"), predicted=col("predictions")),
            element_at("input_values", -1).alias("last_value"),
        )

    def answer(self, requests_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Forecast each requested ``product`` from its ``recent_demand``, falling back to its demand reports.

        Series are built only for the requested products, and each is forecast once regardless of the request count.
        """
        keys_df = requests_df.select(col("product").alias(PRODUCT))
        series_df = build_series(
            filter_by_keys(reports_df, keys_df, spread_by="report_id")
        )
        history_df = self.scalers_for(series_df).join(
            latest_histories(series_df, self.shape.window), PRODUCT, "left"
        )
        forecast_df = self.predict(
            spread(history_df, PRODUCT), "history", "from_series"
        ).drop("history", "origin_date")
        joined_df = salted_join(
            requests_df,
            forecast_df.withColumnRenamed(PRODUCT, "product"),
            ["product"],
            spread_by="request_id",
        )
        scored_df = self.predict(
            spread(joined_df, "request_id"), "recent_demand", "from_request"
        )
        return _with_forecast_summary(
            scored_df.withColumn(
                "predictions", nvl2("recent_demand", "from_request", "from_series")
            )
        )

    def forecast_histories(self, df: DataFrame, history_col: str) -> DataFrame:
        """Forecast each row from ``history_col`` using its product's saved scaler. Triggers no Spark action."""
        joined_df = salted_join(df, self.scalers, [PRODUCT], spread_by=history_col)
        return _with_forecast_summary(self.predict(joined_df, history_col)).drop(
            "min_demand", "max_demand"
        )


def _with_forecast_summary(forecast_df: DataFrame) -> DataFrame:
    status = when(isnull("min_demand"), "unknown_product").when(
        isnull("predictions"), "empty_history"
    )
    return forecast_df.withColumns(
        {
            "status": status.otherwise("ok"),
            "forecast_days": array_size("predictions").cast("long"),
            "avg_predicted_demand": array_mean("predictions"),
        }
    )
