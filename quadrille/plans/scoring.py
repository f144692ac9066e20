"""Batch scoring with saved models, and evaluation against the labels in each table.

``model_dir`` is the output directory of a training run, or a directory of imported models. It defaults to
``data_dir``. A missing model raises an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from quadrille.functions.rules import DEFAULT_CUTOFF
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.scorers import (
    CREDIT_RESULT_TYPES,
    DETECTOR_RESULT_COLUMNS,
    FRAUD_RESULT_TYPES,
    PRICE_RESULT_TYPES,
    CreditModel,
    FraudModel,
    PriceModel,
    compare_detectors,
)
from quadrille.operators.features import FEATURE_SETS, MERCHANT
from quadrille.operators.metrics import classification_report, regression_errors
from quadrille.operators.records import deduplicate
from quadrille.sources.schemas import DATASETS, HOMES, LOANS, TRANSACTIONS
from quadrille.sources.storage import materialize, resolve_output_folder
from quadrille.sources.tables import read_table, write_table
from quadrille.stages.packages import save_package, score_lines


def score_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a risk score and a recommendation for every loan application."""
    scores = _scored_loans(spark, data_dir, model_dir).select(
        LOANS.key, *CREDIT_RESULT_TYPES
    )
    return write_table(scores, resolve_output_folder(spark, output_dir), "loan_scores")


def score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write both anomaly scores and a risk level for every card transaction."""
    scores = _scored_payments(spark, data_dir, model_dir).select(
        TRANSACTIONS.key, *FRAUD_RESULT_TYPES
    )
    return write_table(
        scores, resolve_output_folder(spark, output_dir), "transaction_scores"
    )


def score_homes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a predicted price with a +/-10% range for every home."""
    scores = _scored_homes(spark, data_dir, model_dir).select(
        HOMES.key, *PRICE_RESULT_TYPES
    )
    return write_table(scores, resolve_output_folder(spark, output_dir), "home_prices")


def package_then_score_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Package the credit, fraud and price models, then score the incoming CSV files using only those packages."""
    folder = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "raw_csv_lines")
    for problem in FEATURE_SETS:
        save_package(
            Checkpoint.current(spark, model_dir or data_dir, problem),
            f"{folder}/packages",
        )
    lines_by_problem = {
        problem: lines.filter(col("dataset") == DATASETS[problem].name)
        for problem in FEATURE_SETS
    }
    return score_lines(lines_by_problem, f"{folder}/packages", folder)


def evaluate_credit_checkpoint(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return one row of classification metrics for the saved credit model over all valid, labelled loans."""
    labelled = _scored_loans(spark, data_dir, model_dir).filter(
        "status = 'ok' AND is_default IN (0, 1)"
    )
    predictions = materialize(
        labelled.selectExpr("is_default AS label", "risk_score AS score")
    )
    return classification_report(predictions, [], col("score") >= DEFAULT_CUTOFF)


def evaluate_fraud_detectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the saved autoencoder and isolation forest on all valid, labelled transactions."""
    labelled = _scored_payments(spark, data_dir, model_dir).filter(
        "status = 'ok' AND is_fraud IN (0, 1)"
    )
    return compare_detectors(
        materialize(labelled.select("is_fraud", *DETECTOR_RESULT_COLUMNS))
    )


def fraud_levels_by_merchant(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate transaction counts, amounts and confirmed fraud by merchant category and risk level."""
    scored = _scored_payments(spark, data_dir, model_dir, with_forest=False).filter(
        "status = 'ok'"
    )
    return scored.groupBy(MERCHANT, "risk_level").agg(
        count("*").alias("payments"),
        count_if("is_anomaly_autoencoder").alias("flagged"),
        expr("count_if(is_fraud = 1) AS frauds"),
        F.sum("transaction_amount").alias("total_amount"),
        avg("reconstruction_error").alias("mean_error"),
    )


def price_errors_by_tier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved price model's regression metrics and price range coverage per neighbourhood tier."""
    return _price_errors(spark, data_dir, model_dir, ["neighborhood_tier"])


def evaluate_price_checkpoint(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return one row of regression metrics for the saved price model over all valid homes with a known price."""
    return _price_errors(spark, data_dir, model_dir, [])


def _price_errors(
    spark: SparkSession, data_dir: str, model_dir: str | None, keys: list[str]
) -> DataFrame:
    labelled = _scored_homes(spark, data_dir, model_dir).filter(
        "status = 'ok' AND price IS NOT NULL"
    )
    predictions = labelled.withColumnsRenamed(
        {"price": "actual", "predicted_price": "predicted"}
    )
    coverage = expr(
        "avg(double(actual BETWEEN price_range_low AND price_range_high)) AS in_band_share"
    )
    return predictions.groupBy(*keys).agg(
        count("*").alias("home_count"), *regression_errors(), coverage
    )


def _scored_loans(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = CreditModel.load(
        Checkpoint.current(spark, model_dir or data_dir, LOANS.problem)
    )
    return model.score(read_table(spark, data_dir, LOANS.table))


def _scored_payments(
    spark: SparkSession, data_dir: str, model_dir: str | None, with_forest: bool = True
) -> DataFrame:
    model = FraudModel.load(
        Checkpoint.current(spark, model_dir or data_dir, TRANSACTIONS.problem),
        with_forest,
    )
    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    return model.score(
        deduplicate(transactions, TRANSACTIONS.key, *TRANSACTIONS.columns)
    )


def _scored_homes(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = PriceModel.load(
        Checkpoint.current(spark, model_dir or data_dir, HOMES.problem)
    )
    return model.score(read_table(spark, data_dir, HOMES.table))
