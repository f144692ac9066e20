"""Estimators for the four model types. Rows with a null feature vector or label are excluded from training."""

from dataclasses import asdict, replace

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from quadrille.config import DEFAULTS, apply_overrides
from quadrille.functions.numeric import sigmoid
from quadrille.models.autoencoder import Autoencoder, fit_autoencoder
from quadrille.models.boosting import fit_boosted_trees
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.forecaster import DemandModel
from quadrille.models.isolation import IsolationForest, fit_isolation_forest
from quadrille.models.trees import Trees
from quadrille.operators.quantiles import exact_percentile
from quadrille.operators.series import build_series
from quadrille.sources.storage import materialize
from quadrille.stages.base import FittedStage, BaseStage, as_array, make_param
from quadrille.training.demand import fit_demand_model
from quadrille.training.run import require_rows


class _LearnerParams(BaseStage, HasSeed):
    settings = make_param(
        "settings",
        "parameters that differ from the defaults, named as in quadrille.config",
        dict,
    )
    defaults = {"seed": DEFAULTS.seed, "settings": {}}


class _VectorInputMixin(_LearnerParams, HasFeaturesCol, HasPredictionCol):
    keyCol = make_param(
        "keyCol",
        "identifies a row, so that no fit depends on partitioning",
        TypeConverters.toString,
    )

    def _examples(self, df: DataFrame, *extra_cols: Column) -> tuple[DataFrame, int]:
        features = as_array(df, self["featuresCol"]).alias("features")
        train_df = materialize(
            df.select(col(self["keyCol"]).alias("key"), features, *extra_cols).dropna()
        )
        return train_df, require_rows(train_df.count(), "complete rows")


class _BoostingParams(_VectorInputMixin, HasLabelCol):
    loss = make_param(
        "loss",
        "logistic for the probability of label 1, or squared for an estimate of the label",
    )
    defaults = _LearnerParams.defaults | {"loss": "squared"}


class _DetectorParams(_VectorInputMixin):
    """Params for detectors that predict an anomaly score and flag scores above a percentile of the training scores."""

    flagCol = make_param(
        "flagCol", "the column that says whether a score is above the limit"
    )
    limitCol = make_param("limitCol", "the column that repeats the limit")
    limit = make_param(
        "limit",
        "the highest score that is not flagged; set by the fit",
        TypeConverters.toFloat,
    )
    defaults = _LearnerParams.defaults | {
        "flagCol": "is_anomaly",
        "limitCol": "anomaly_threshold",
    }

    def _with_limit(
        self, model: "_DetectorModel", train_df: DataFrame, percentile: float
    ) -> "_DetectorModel":
        scores = materialize(
            train_df.select(
                lit(0).alias("all"), model.score(col("features")).alias("score")
            )
        )
        [[threshold]] = (
            exact_percentile(scores, ["all"], "score", lit(float(percentile)))
            .select("percentile")
            .collect()
        )
        return self._copyValues(model).setParams(limit=threshold)


class _DetectorModel(_DetectorParams, FittedStage):
    def score(self, features: Column) -> Column:
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn(
            self["predictionCol"], self.score(as_array(df, self["featuresCol"]))
        )
        score = col(self["predictionCol"])
        threshold = self["limit"]
        return scored_df.withColumns(
            {
                self["flagCol"]: score > threshold,
                self["limitCol"]: when(isnotnull(score), threshold),
            }
        )


class _TreeStateMixin(FittedStage):
    inputNames = make_param(
        "inputNames",
        "what the saved trees call the inputs",
        TypeConverters.toListString,
    )

    def save_state(self, spark: SparkSession, path: str) -> None:
        _open_checkpoint(spark, path).write_trees(self.state, self["inputNames"])

    def load_state(self, spark: SparkSession, path: str) -> Trees:
        return _open_checkpoint(spark, path).read_trees(self["inputNames"])


class BoostedTrees(_BoostingParams, Estimator):
    """Gradient-boosted trees. Uses the credit model's defaults for logistic loss and the price model's for squared."""

    def _fit(self, df: DataFrame) -> "BoostedTreesModel":
        params = apply_overrides(
            {"logistic": DEFAULTS.credit, "squared": DEFAULTS.price}[self["loss"]],
            self["settings"],
        )
        train_df, row_count = self._examples(df, col(self["labelCol"]).alias("label"))
        trees = fit_boosted_trees(
            train_df,
            row_count,
            key="key",
            label="label",
            params=params,
            seed=self["seed"],
        )
        model = BoostedTreesModel(trees, inputNames=_default_input_names(trees))
        return self._copyValues(model).setParams(loss=params.loss)


class BoostedTreesModel(_BoostingParams, _TreeStateMixin):
    def _transform(self, df: DataFrame) -> DataFrame:
        raw_score = self.state.leaf_sum(as_array(df, self["featuresCol"]))
        return df.withColumn(
            self["predictionCol"],
            sigmoid(raw_score) if self["loss"] == "logistic" else raw_score,
        )


class AutoencoderDetector(_DetectorParams, Estimator):
    """Trains an autoencoder on the standardized vectors of normal rows. The threshold is computed over all rows."""

    normalWhere = make_param(
        "normalWhere",
        "the SQL condition that normal rows meet",
        TypeConverters.toString,
    )
    defaults = _DetectorParams.defaults | {"normalWhere": "true"}

    def _fit(self, df: DataFrame) -> "AutoencoderDetectorModel":
        params = apply_overrides(DEFAULTS.autoencoder, self["settings"])
        train_df, _ = self._examples(
            df, expr(self["normalWhere"]).eqNullSafe(True).alias("is_normal")
        )
        normal_df = train_df.filter("is_normal")
        row_count = require_rows(normal_df.count(), "normal rows")
        input_dim = len(train_df.first().features)
        network, _ = fit_autoencoder(
            normal_df,
            row_count,
            key="key",
            width=input_dim,
            params=params,
            seed=self["seed"],
        )
        return self._with_limit(
            AutoencoderDetectorModel(network), train_df, params.threshold_percentile
        )


class AutoencoderDetectorModel(_DetectorModel):
    def score(self, features: Column) -> Column:
        return self.state.reconstruction_error(features)

    def save_state(self, spark: SparkSession, path: str) -> None:
        _open_checkpoint(spark, path).write_tensors(self.state.tensors)

    def load_state(self, spark: SparkSession, path: str) -> Autoencoder:
        return Autoencoder(_open_checkpoint(spark, path).read_tensors())


class IsolationForestDetector(_DetectorParams, Estimator):
    """Unsupervised anomaly detector based on an isolation forest."""

    def _fit(self, df: DataFrame) -> "ForestDetectorModel":
        params, (train_df, row_count) = apply_overrides(
            DEFAULTS.forest, self["settings"]
        ), self._examples(df)
        trees = fit_isolation_forest(
            train_df, row_count, key="key", params=params, seed=self["seed"]
        ).trees
        model = ForestDetectorModel(trees, inputNames=_default_input_names(trees))
        return self._with_limit(model, train_df, params.cutoff_percentile)


class ForestDetectorModel(_DetectorModel, _TreeStateMixin):
    def score(self, features: Column) -> Column:
        return IsolationForest(self.state).anomaly_score(features)


class _ForecasterParams(_LearnerParams):
    historyCol = make_param(
        "historyCol", "a product's recent demand, oldest first", TypeConverters.toString
    )
    defaults = _LearnerParams.defaults | {"historyCol": "history"}


class DemandForecaster(_ForecasterParams, Estimator):
    """Trains a forecaster on demand reports. ``settings`` accepts both LSTM and window parameters."""

    def _fit(self, reports_df: DataFrame) -> "DemandForecasterModel":
        window_params = {
            name: value
            for name, value in self["settings"].items()
            if name in asdict(DEFAULTS.windows)
        }
        lstm_params = {
            name: value
            for name, value in self["settings"].items()
            if name not in window_params
        }
        config = apply_overrides(
            replace(DEFAULTS, seed=self["seed"]),
            {"lstm": lstm_params, "windows": window_params},
        )
        model, _ = fit_demand_model(materialize(build_series(reports_df)), config)
        return self._copyValues(DemandForecasterModel(model))


class DemandForecasterModel(_ForecasterParams, FittedStage):
    """Forecasts from ``product_category`` and history, adding ``status``, ``predictions`` and their count and mean."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.state.forecast_histories(df, self["historyCol"])

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.state.save(_open_checkpoint(spark, path))

    def load_state(self, spark: SparkSession, path: str) -> DemandModel:
        return DemandModel.load(_open_checkpoint(spark, path))


def _open_checkpoint(spark: SparkSession, path: str) -> Checkpoint:
    return Checkpoint(spark, "stage", path)


def _default_input_names(trees: Trees) -> list[str]:
    return [f"x{i}" for i in range(trees.feature.max(initial=0) + 1)]
