"""Fitted credit, price and fraud models, with their preprocessing and decision rules.

``score`` preserves every row and triggers no Spark action, so it works on both batch and streaming
DataFrames. Rows that cannot be scored get the status ``invalid`` and null results.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from quadrille.functions import rules
from quadrille.functions.numeric import sigmoid
from quadrille.models.autoencoder import Autoencoder
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.isolation import IsolationForest
from quadrille.models.trees import Trees
from quadrille.operators.encoding import CODES_TABLE, LabelEncoder
from quadrille.operators.features import (
    CREDIT_FEATURES,
    FRAUD_FEATURES,
    MERCHANT,
    PRICE_FEATURES,
    encode_merchants,
    fit_merchant_encoder,
)
from quadrille.operators.metrics import classification_report
from quadrille.operators.scaling import StandardScaler
from quadrille.sources.schemas import TRANSACTIONS
from quadrille.sources.tables import read_table

CREDIT_RESULT_TYPES = {
    "status": "string",
    "risk_score": "double",
    "recommendation": "string",
    "confidence": "double",
    "default_probability": "double",
}
PRICE_RESULT_TYPES = {
    "status": "string",
    "predicted_price": "double",
    "price_range_low": "double",
    "price_range_high": "double",
}
FRAUD_RESULT_TYPES = {
    "status": "string",
    "fraud_probability": "double",
    "risk_level": "string",
    "reconstruction_error": "double",
    "anomaly_threshold": "double",
    "is_anomaly_autoencoder": "boolean",
    "is_anomaly_isolation_forest": "boolean",
    "isolation_forest_score": "double",
}
# The score and anomaly flag columns of each detector.
DETECTORS = {
    "autoencoder": ("reconstruction_error", "is_anomaly_autoencoder"),
    "isolation_forest": ("isolation_forest_score", "is_anomaly_isolation_forest"),
}
DETECTOR_RESULT_COLUMNS = [
    column for columns in DETECTORS.values() for column in columns
]
# Autoencoder threshold used when the checkpoint does not specify one.
DEFAULT_ANOMALY_THRESHOLD = 0.18


@dataclass(frozen=True)
class CreditModel:
    """Credit risk model. Training upweights defaults, so scores rank applicants but overstate default probability."""

    trees: Trees

    @classmethod
    def load(cls, checkpoint: Checkpoint) -> Self:
        return cls(checkpoint.read_trees(CREDIT_FEATURES.names))

    def save(self, checkpoint: Checkpoint) -> None:
        checkpoint.write_trees(self.trees, CREDIT_FEATURES.names)

    def risk_score(self, features: Column | str) -> Column:
        return sigmoid(self.trees.leaf_sum(features))

    def score(self, loans_df: DataFrame) -> DataFrame:
        scored_df = loans_df.withColumn(
            "risk_score", self.risk_score(CREDIT_FEATURES.vector())
        )
        return scored_df.withColumns(
            {
                "status": CREDIT_FEATURES.status(),
                **rules.credit_verdict(col("risk_score")),
            }
        )


@dataclass(frozen=True)
class PriceModel:
    trees: Trees

    @classmethod
    def load(cls, checkpoint: Checkpoint) -> Self:
        return cls(checkpoint.read_trees(PRICE_FEATURES.names))

    def save(self, checkpoint: Checkpoint) -> None:
        checkpoint.write_trees(self.trees, PRICE_FEATURES.names)

    def score(self, homes_df: DataFrame) -> DataFrame:
        scored_df = homes_df.withColumn(
            "predicted_price", self.trees.leaf_sum(PRICE_FEATURES.vector())
        )
        return scored_df.withColumns(
            {
                "status": PRICE_FEATURES.status(),
                **rules.price_band(col("predicted_price")),
            }
        )


@dataclass(frozen=True)
class FraudModel:
    """Fraud model that applies an autoencoder, an isolation forest or both to the same standardised features.

    The risk level depends only on the autoencoder; the forest provides a separate anomaly score and flag.
    """

    encoder: LabelEncoder
    scaler: StandardScaler
    autoencoder: Autoencoder | None = None
    forest: IsolationForest | None = None
    anomaly_threshold: float = DEFAULT_ANOMALY_THRESHOLD
    forest_cutoff: float = 1.0

    @classmethod
    def load(cls, checkpoint: Checkpoint, with_forest: bool = True) -> Self:
        """Load the model. An imported one has no merchant codes, so they are fitted on the stored transactions."""
        tensors = checkpoint.read_tensors()
        moments = zip(
            tensors.pop("scaler_mean")[0].tolist(),
            tensors.pop("scaler_scale")[0].tolist(),
            strict=True,
        )
        cutoffs = {
            name: tensors.pop(name).item()
            for name in ("anomaly_threshold", "forest_cutoff")
            if name in tensors
        }
        with_forest = with_forest and "forest_cutoff" in cutoffs
        forest = (
            IsolationForest(checkpoint.read_trees(FRAUD_FEATURES.names))
            if with_forest
            else None
        )
        if checkpoint.has(CODES_TABLE):
            encoder = LabelEncoder.load(checkpoint.spark, checkpoint.folder, [MERCHANT])
        else:
            encoder = fit_merchant_encoder(
                read_table(checkpoint.spark, checkpoint.folder, TRANSACTIONS.table)
            )
        scaler = StandardScaler(dict(zip(FRAUD_FEATURES.names, moments, strict=True)))
        return cls(
            encoder,
            scaler,
            Autoencoder(tensors) if tensors else None,
            forest,
            **cutoffs,
        )

    def save(self, checkpoint: Checkpoint) -> None:
        tensors = {
            "scaler_mean": self.scaler.means,
            "scaler_scale": self.scaler.deviations,
        }
        if self.autoencoder:
            tensors |= {
                **self.autoencoder.tensors,
                "anomaly_threshold": self.anomaly_threshold,
            }
        if self.forest:
            tensors["forest_cutoff"] = self.forest_cutoff
            checkpoint.write_trees(self.forest.trees, FRAUD_FEATURES.names)
        checkpoint.write_tensors(tensors)
        self.encoder.save(checkpoint.folder)

    def detector_scores(self, features: Column | str) -> dict[str, Column]:
        """Return each detector's score column for standardised feature vectors."""
        scores = {}
        if self.autoencoder:
            scores["reconstruction_error"] = self.autoencoder.reconstruction_error(
                features
            )
        if self.forest:
            scores["isolation_forest_score"] = self.forest.anomaly_score(features)
        return scores

    def verdicts(self) -> dict[str, Column]:
        """Return the risk and anomaly flag columns derived from :meth:`detector_scores`."""
        columns = {}
        if self.autoencoder:
            error = col("reconstruction_error")
            columns |= rules.fraud_risk_columns(error, self.anomaly_threshold)
            columns["anomaly_threshold"] = when(
                isnotnull(error), self.anomaly_threshold
            )
            columns["is_anomaly_autoencoder"] = error > self.anomaly_threshold
        if self.forest:
            columns["is_anomaly_isolation_forest"] = (
                col("isolation_forest_score") > self.forest_cutoff
            )
        return columns

    def score(
        self, transactions_df: DataFrame, key: str = TRANSACTIONS.key
    ) -> DataFrame:
        features = when(
            FRAUD_FEATURES.is_usable(),
            self.scaler.vector(FRAUD_FEATURES.model_inputs()),
        )
        scored_df = encode_merchants(transactions_df, self.encoder, key).withColumns(
            self.detector_scores(features)
        )
        return scored_df.withColumns(
            {"status": FRAUD_FEATURES.status(), **self.verdicts()}
        )


def compare_detectors(df: DataFrame) -> DataFrame:
    """Compute classification metrics per detector from labelled rows with scores and anomaly flags."""
    structs = [
        f"named_struct('detector', '{detector}', 'score', {score_col}, 'is_flagged', {flag_col})"
        for detector, (score_col, flag_col) in DETECTORS.items()
    ]
    long_df = df.selectExpr(
        f"{TRANSACTIONS.label} AS label", f"inline(array({', '.join(structs)}))"
    )
    # Unlabelled placeholder rows do not affect the metrics, but ensure one row per detector even for empty input.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(DETECTORS))).alias("detector")
    )
    return classification_report(
        long_df.unionByName(placeholder_df, allowMissingColumns=True),
        ["detector"],
        col("is_flagged"),
    )
