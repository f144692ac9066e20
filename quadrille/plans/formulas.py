"""Rule-based baselines for credit decisions and home valuations. No training is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bround, col, count, expr, try_divide

from quadrille.functions import rules
from quadrille.functions.numeric import clip, right_closed_bucket, sigmoid
from quadrille.operators.features import CREDIT_FEATURES, CREDIT_TIER_EDGES, raw_inputs
from quadrille.sources.schemas import HOMES, LOANS
from quadrille.sources.tables import read_table

# Cap the distance to avoid decimal overflow. Beyond this cap, no bigint input can bring the price back into range.
_MAX_MAGNITUDE = 1e22


def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's scorecard default probability and recommendation, or nulls if an input is missing."""
    return _apply_scorecard(read_table(spark, data_dir, LOANS.table)).select(
        LOANS.key, "risk_score", "recommendation"
    )


def credit_decisions_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate application counts, mean risk and defaults by credit tier and recommendation."""
    valid_loans = read_table(spark, data_dir, LOANS.table).filter(
        CREDIT_FEATURES.is_usable()
    )
    tier = right_closed_bucket(col("credit_score"), CREDIT_TIER_EDGES)
    return (
        _apply_scorecard(valid_loans)
        .groupBy(tier.alias("credit_tier"), "recommendation")
        .agg(
            count("*").alias("applications"),
            avg("risk_score").alias("mean_risk"),
            expr("count_if(is_default IN (0, 1)) AS labelled"),
            expr("count_if(is_default = 1) AS defaulted"),
        )
        .withColumn("default_rate", try_divide("defaulted", "labelled"))
    )


def tier_formula_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each home from the base price formula and its tier's price factor, using exact decimal arithmetic."""
    inputs = raw_inputs(HOMES)
    distance = clip(inputs["proximity_to_city_center"], -_MAX_MAGNITUDE, _MAX_MAGNITUDE)
    inputs["proximity_to_city_center"] = bround(distance, 1)
    base_price = rules.base_price(
        {name: value.cast("decimal(24, 1)") for name, value in inputs.items()}
    )
    return (
        read_table(spark, data_dir, HOMES.table)
        .withColumn("tier", rules.tier_details(col("neighborhood_tier")))
        .withColumn(
            "value", base_price.cast("decimal(30, 1)") * col("tier.price_factor")
        )
        .select(
            HOMES.key,
            "tier.tier_name",
            col("tier.price_factor").cast("double").alias("price_factor"),
            bround(clip(col("value"), *rules.PRICE_RANGE), -2)
            .cast("long")
            .alias("formula_price"),
        )
    )


def _apply_scorecard(loans: DataFrame) -> DataFrame:
    scored = loans.withColumn(
        "risk_score",
        sigmoid(rules.scorecard_log_odds(raw_inputs(LOANS, as_doubles=True))),
    )
    return scored.withColumn("recommendation", rules.recommendation(col("risk_score")))
