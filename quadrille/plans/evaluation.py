"""Evaluation metrics for labels and scores produced by external models.

Label/score pairs with a null or non-finite score are dropped, and duplicate pairs are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from quadrille.functions.numeric import is_finite
from quadrille.functions.rules import DEFAULT_CUTOFF
from quadrille.operators.metrics import (
    confusion_metrics,
    approx_auc,
    exact_auc,
    pair_count,
    regression_errors,
)
from quadrille.operators.ordering import value_block
from quadrille.operators.quantiles import exact_percentile
from quadrille.operators.records import deduplicate, salted_join
from quadrille.operators.splits import TEST, TRAIN
from quadrille.sources.schemas import CREDIT_RISK, FRAUD_DETECTION, PRICE_PREDICTION
from quadrille.sources.storage import materialize
from quadrille.sources.tables import read_table

_EVALUATION_KEYS = ("eval_id", "data_split")
_AUC_KEYS = ("eval_id", "problem", "data_split")
_HAS_BINARY_LABEL = "label IN (0, 1)"
# Floating-point error can make an interpolated threshold differ slightly from a score it should equal.
_THRESHOLD_TOLERANCE = 1e-12


def classification_metrics(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for each credit evaluation."""
    pairs = (
        _read_eval_pairs(spark, data_dir, CREDIT_RISK)
        .filter(_HAS_BINARY_LABEL)
        .withColumn("is_flagged", col("score") >= cutoff)
    )
    deduplicated = deduplicate(
        pairs, "pair_id", *_EVALUATION_KEYS, "label", "is_flagged"
    )
    return confusion_metrics(deduplicated, _EVALUATION_KEYS, col("is_flagged"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each credit and fraud evaluation."""
    pairs = _read_eval_pairs(spark, data_dir, CREDIT_RISK, FRAUD_DETECTION).filter(
        _HAS_BINARY_LABEL
    )
    return exact_auc(
        deduplicate(pairs, *pairs.columns), _AUC_KEYS, value_block(pairs, "score")
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate the ROC AUC for each credit and fraud evaluation to within ``max_error``, without sorting the scores."""
    pairs = _read_eval_pairs(spark, data_dir, CREDIT_RISK, FRAUD_DETECTION).filter(
        _HAS_BINARY_LABEL
    )
    return approx_auc(deduplicate(pairs, *pairs.columns), _AUC_KEYS, max_error)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE, R-squared and MAPE for each price evaluation."""
    pairs = _read_eval_pairs(spark, data_dir, PRICE_PREDICTION).filter(
        is_finite("label")
    )
    deduplicated = deduplicate(pairs, "pair_id", *_EVALUATION_KEYS, "label", "score")
    predictions = deduplicated.withColumnsRenamed(
        {"label": "actual", "score": "predicted"}
    )
    return predictions.groupBy(*_EVALUATION_KEYS).agg(
        pair_count(), *regression_errors()
    )


def percentile_threshold(
    spark: SparkSession, data_dir: str, percent: float = 95
) -> DataFrame:
    """Set each fraud evaluation's threshold to an exact percentile of training scores and compute test metrics."""
    pairs = _read_eval_pairs(spark, data_dir, FRAUD_DETECTION)
    train = pairs.filter(col("data_split") == TRAIN)
    scores = deduplicate(train, "pair_id", "eval_id", "score")
    thresholds = exact_percentile(
        scores, ["eval_id"], "score", percent, value_block(train, "score")
    )
    thresholds = materialize(thresholds.toDF("eval_id", "train_count", "threshold"))

    test = deduplicate(
        pairs.filter(f"data_split = '{TEST}' AND {_HAS_BINARY_LABEL}"),
        "pair_id",
        "eval_id",
        "label",
        "score",
    )
    test_with_thresholds = salted_join(
        test, thresholds, ["eval_id"], spread_by="pair_id", how="inner"
    )
    # Append the thresholds as null-label rows so that evaluations without test pairs stay in the result.
    rows = test_with_thresholds.unionByName(thresholds, allowMissingColumns=True)
    return confusion_metrics(
        rows, thresholds.columns, col("score") - col("threshold") > _THRESHOLD_TOLERANCE
    )


def approx_anomaly_threshold(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each fraud evaluation's p95 and p98 training scores with a mergeable quantile sketch."""
    train = _read_eval_pairs(spark, data_dir, FRAUD_DETECTION).filter(
        col("data_split") == TRAIN
    )
    estimates = percentile_approx("score", [0.95, 0.98], round(1 / rank_error))
    return (
        deduplicate(train, "pair_id", "eval_id", "score")
        .groupBy("eval_id")
        .agg(count("*").alias("train_count"), estimates.alias("estimates"))
        .selectExpr(
            "eval_id",
            "train_count",
            "estimates[0] AS threshold_p95",
            "estimates[1] AS threshold_p98",
        )
    )


def _read_eval_pairs(spark: SparkSession, data_dir: str, *problems: str) -> DataFrame:
    pairs = read_table(spark, data_dir, "eval_pairs").filter(
        col("problem").isin(*problems) & is_finite("y_score")
    )
    return pairs.withColumnsRenamed({"y_true": "label", "y_score": "score"})
