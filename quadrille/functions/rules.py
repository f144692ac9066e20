"""Business rules: the fixed credit scorecard, the price formula and score-based decisions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, struct, try_divide

from quadrille.functions.arrays import map_lookup
from quadrille.functions.numeric import clip, label_by_threshold

# Credit scorecard. The intercept is the log-odds of a typical applicant. Each feature maps to
# (baseline, coefficient): its typical value and the change in log-odds per unit above it.
SCORECARD_INTERCEPT = -3.0
SCORECARD_TERMS = {
    "age": (40, -0.02),
    "annual_income": (60_000, -0.8 / 60_000),
    "credit_score": (680, -0.015),
    "num_open_accounts": (4, 0.1),
    "payment_history_pct": (75, -0.048),
    "debt_to_income_ratio": (0.3, 2 / 0.3),
    "employment_years": (8, -0.025),
    "loan_amount": (15_000, 0.5 / 15_000),
}

# Price formula. Each feature maps to (baseline, price per unit above the baseline).
PRICE_TERMS = {
    "square_feet": (0, 50),
    "bedrooms": (0, 15_000),
    "bathrooms": (0, 20_000),
    "year_built": (1950, 500),
    "lot_size_sqft": (0, 2),
    "garage_spaces": (0, 25_000),
    "has_pool": (0, 40_000),
    "proximity_to_city_center": (0, -3_000),
}
PRICE_RANGE = (50_000, 3_000_000)
# Neighbourhood tiers with their names and price factors.
TIERS = {
    1: ("budget", Decimal("0.65")),
    2: ("affordable", Decimal("0.80")),
    3: ("moderate", Decimal("1.00")),
    4: ("upscale", Decimal("1.35")),
    5: ("luxury", Decimal("1.80")),
}

# Exclusive upper bounds for each credit recommendation and fraud risk level.
RECOMMENDATIONS = {"APPROVE": 0.15, "REVIEW": 0.40}
RISK_LEVELS = {"LOW": 0.2, "MEDIUM": 0.5, "HIGH": 0.8}
# Risk score at or above which a loan is predicted to default.
DEFAULT_CUTOFF = 0.5


def scorecard_log_odds(features: Mapping[str, Column]) -> Column:
    return SCORECARD_INTERCEPT + _linear_combination(features, SCORECARD_TERMS)


def base_price(features: Mapping[str, Column]) -> Column:
    """Return the home price before the tier's price factor is applied."""
    return _linear_combination(features, PRICE_TERMS)


def tier_details(tier: Column) -> Column:
    """Return a struct of ``tier_name`` and the decimal ``price_factor``, or null for an unknown tier."""
    details_by_tier = {
        tier_id: struct(lit(name).alias("tier_name"), lit(factor).alias("price_factor"))
        for tier_id, (name, factor) in TIERS.items()
    }
    return map_lookup(tier, details_by_tier)


def recommendation(risk_score: Column) -> Column:
    return label_by_threshold(risk_score, RECOMMENDATIONS, "DECLINE")


def credit_verdict(risk_score: Column) -> dict[str, Column]:
    return {
        "recommendation": recommendation(risk_score),
        "confidence": greatest(risk_score, 1 - risk_score),
        "default_probability": risk_score,
    }


def fraud_probability(error: Column, threshold: Column | float) -> Column:
    """Rescale a reconstruction error so the threshold maps to 1/3. The result is not a calibrated probability."""
    return clip(try_divide(error, lit(3 * threshold)), high=1.0)


def risk_level(probability: Column) -> Column:
    return label_by_threshold(probability, RISK_LEVELS, "CRITICAL")


def fraud_risk_columns(error: Column, threshold: Column | float) -> dict[str, Column]:
    probability = fraud_probability(error, threshold)
    return {"fraud_probability": probability, "risk_level": risk_level(probability)}


def price_band(estimate: Column) -> dict[str, Column]:
    """Return a fixed +/-10% range around the estimate. This is not a confidence interval."""
    return {"price_range_low": estimate * 0.90, "price_range_high": estimate * 1.10}


def _linear_combination(
    features: Mapping[str, Column], terms: Mapping[str, tuple[float, float]]
) -> Column:
    return sum(
        (features[name] - baseline) * coefficient
        for name, (baseline, coefficient) in terms.items()
    )
