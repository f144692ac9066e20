"""Stages that turn raw records into model inputs, and model outputs into decisions."""

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, transform

from quadrille.functions import rules
from quadrille.operators.encoding import LabelEncoder
from quadrille.operators.features import FEATURE_SETS
from quadrille.operators.scaling import StandardScaler
from quadrille.sources.schemas import CREDIT_RISK, FRAUD_DETECTION, PRICE_PREDICTION
from quadrille.stages.base import (
    FittedStage,
    VectorOutputMixin,
    BaseStage,
    as_array,
    make_param,
)


class _HasProblem(BaseStage):
    problem = make_param(
        "problem", f"one of {', '.join(FEATURE_SETS)}", TypeConverters.toString
    )


class _LabelEncoderParams(BaseStage, HasInputCol, HasOutputCol):
    spreadCol = make_param(
        "spreadCol",
        "spreads a frequent value's rows when there are too many codes to broadcast",
    )
    defaults = {"spreadCol": "*"}


class LabelCoder(_LabelEncoderParams, Estimator):
    """Label-encodes a column from 0 in code point order. The mapping remains a DataFrame at any cardinality."""

    def _fit(self, df: DataFrame) -> "LabelCoderModel":
        return self._copyValues(
            LabelCoderModel(LabelEncoder.fit(df, [self["inputCol"]]))
        )


class LabelCoderModel(_LabelEncoderParams, FittedStage):
    """Applies a fitted label encoding. With k known categories, unseen values are encoded as k."""

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_df = self.state.transform(df, self["spreadCol"], suffix=self.uid)
        return encoded_df.withColumn(
            self["outputCol"], col(self["inputCol"] + self.uid)
        ).drop(self["inputCol"] + self.uid)

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.state.save(path)

    def load_state(self, spark: SparkSession, path: str) -> LabelEncoder:
        return LabelEncoder.load(spark, path, [self["inputCol"]])


class FeatureAssembler(_HasProblem, VectorOutputMixin, HasOutputCol, Transformer):
    """Builds a problem's feature vectors from raw records. Transactions need their merchant category encoded first.

    Sets ``status`` to ``invalid`` and the vector to null for records the model cannot score; all others are ``ok``.
    """

    defaults = {"outputCol": "features", "asVector": False}

    def _transform(self, df: DataFrame) -> DataFrame:
        feature_set = FEATURE_SETS[self["problem"]]
        return df.withColumns(
            {
                "status": feature_set.status(),
                self["outputCol"]: self._output(feature_set.vector()),
            }
        )


class _ScalerParams(VectorOutputMixin, HasInputCol, HasOutputCol):
    defaults = {"inputCol": "features", "outputCol": "features", "asVector": False}


class Standardizer(_ScalerParams, Estimator):
    """Standardizes each feature by its mean and population standard deviation. Constant features use a scale of 1."""

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        vectors_df = df.select(as_array(df, self["inputCol"]).alias("vector")).dropna()
        [[num_features]] = vectors_df.select(size("vector")).take(1) or [[0]]
        if not num_features:
            raise ValueError("there are no vectors to fit a scaler on")
        features_df = vectors_df.select(
            [col("vector")[i].alias(f"x{i}") for i in range(num_features)]
        )
        return self._copyValues(
            StandardizerModel(StandardScaler.fit(features_df, features_df.columns))
        )


class StandardizerModel(_ScalerParams, FittedStage):
    def _transform(self, df: DataFrame) -> DataFrame:
        means = lit(self.state.means)
        stddevs = lit(self.state.deviations)
        scaled = transform(
            as_array(df, self["inputCol"]), lambda x, i: (x - means[i]) / stddevs[i]
        )
        return df.withColumn(self["outputCol"], self._output(scaled))

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.state.save(spark, path)

    def load_state(self, spark: SparkSession, path: str) -> StandardScaler:
        return StandardScaler.load(spark, path)


class DecisionRule(_HasProblem, HasInputCol, Transformer):
    """Maps a model score to a loan recommendation, home price band or transaction risk level.

    For transactions, the score is the reconstruction error and the ``anomaly_threshold`` column is also required.
    """

    def _transform(self, scored_df: DataFrame) -> DataFrame:
        def assess_fraud(error: Column) -> dict[str, Column]:
            return rules.fraud_risk_columns(error, col("anomaly_threshold"))

        rule_fns = {
            CREDIT_RISK: rules.credit_verdict,
            FRAUD_DETECTION: assess_fraud,
            PRICE_PREDICTION: rules.price_band,
        }
        return scored_df.withColumns(rule_fns[self["problem"]](col(self["inputCol"])))
