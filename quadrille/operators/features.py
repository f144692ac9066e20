"""Feature engineering and ordered model inputs for the three tabular problems.

A feature is null if any of its inputs is null, NaN or infinite.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    expr,
    lit,
    try_add,
    try_subtract,
    when,
)

from quadrille.functions.calendar import SATURDAY
from quadrille.functions.numeric import (
    clip,
    finite,
    flag,
    floored_log1p,
    floored_ratio,
    right_closed_bucket,
)
from quadrille.operators.encoding import LabelEncoder
from quadrille.sources.schemas import HOMES, LOANS, TRANSACTIONS, Dataset

Columns = Mapping[str, Column]

MERCHANT = "merchant_category"
MERCHANT_CODE = "merchant_category_encoded"
ADULT_AGE = 18
# Right-closed credit score bin edges for tiers 0 to 4.
CREDIT_TIER_EDGES = (0, 580, 670, 740, 800, 900)
# Property age uses a fixed reference year so the feature stays consistent for saved models.
VALUATION_YEAR = 2024
# The valid range of each loan input. Employment years are capped at the applicant's age minus ADULT_AGE.
LOAN_RANGES = {
    "age": (ADULT_AGE, 75),
    "annual_income": (15_000, 500_000),
    "credit_score": (300, 850),
    "num_open_accounts": (0, 20),
    "payment_history_pct": (0, 100),
    "debt_to_income_ratio": (0, 1.5),
    "employment_years": (0, None),
    "loan_amount": (1_000, 200_000),
}


def raw_inputs(dataset: Dataset, as_doubles: bool = False) -> dict[str, Column]:
    """Return a dataset's input columns, with NaN and infinite values replaced by null."""

    def clean_column(name: str, data_type: str) -> Column:
        if data_type == "double":
            return finite(col(name))
        return (
            col(name).cast("double")
            if as_doubles and data_type == "bigint"
            else col(name)
        )

    return {
        name: clean_column(name, data_type)
        for name, data_type in dataset.inputs.items()
    }


@dataclass(frozen=True)
class FeatureSet:
    """Defines the model inputs derived from a dataset. ``also_requires`` is an extra SQL validation predicate."""

    dataset: Dataset
    derive: Callable[[Columns], dict[str, Column]]
    names: tuple[str, ...]
    also_requires: str = "true"

    def engineered(self) -> list[Column]:
        """Return the derived features as aliased columns."""
        return [
            column.alias(name)
            for name, column in self.derive(raw_inputs(self.dataset)).items()
        ]

    def is_usable(self) -> Column:
        """Check that no input is null, NaN or infinite and that ``also_requires`` holds. Never returns null."""
        checks = [
            (
                f"abs({name}) < double('inf')"
                if data_type == "double"
                else f"{name} IS NOT NULL"
            )
            for name, data_type in self.dataset.inputs.items()
        ]
        return expr(f"({' AND '.join(checks)} AND {self.also_requires}) IS TRUE")

    def status(self) -> Column:
        return when(self.is_usable(), "ok").otherwise("invalid")

    def model_inputs(self) -> dict[str, Column]:
        """Return a valid record's features in model order. Inputs are cast to double to avoid overflow."""
        numeric = {
            name: expr(f"double({name})")
            for name, dtype in self.dataset.inputs.items()
            if dtype != "string"
        }
        columns = numeric | self.derive(numeric)
        return {name: columns[name] for name in self.names}

    def vector(self) -> Column:
        """The model inputs as ``array<double>``; null for a record that is not usable."""
        return when(self.is_usable(), array(*self.model_inputs().values()))


def _credit_features(loan: Columns) -> dict[str, Column]:
    return {
        "loan_to_income": floored_ratio(loan["loan_amount"], loan["annual_income"]),
        "credit_utilization": loan["num_open_accounts"] * loan["debt_to_income_ratio"],
        "employment_stability": floored_ratio(
            loan["employment_years"], loan["age"] - float(ADULT_AGE)
        ),
        "credit_tier": right_closed_bucket(loan["credit_score"], CREDIT_TIER_EDGES),
    }


def _fraud_features(payment: Columns) -> dict[str, Column]:
    return {
        MERCHANT_CODE: col(MERCHANT_CODE),
        "log_amount": floored_log1p(payment["transaction_amount"]),
        "is_night": flag(~payment["hour_of_day"].between(6, 21)),
        "is_weekend": flag(payment["day_of_week"] >= SATURDAY),
    }


def _housing_features(home: Columns) -> dict[str, Column]:
    rooms = try_add(home["bedrooms"], home["bathrooms"])
    return {
        "property_age": try_subtract(lit(VALUATION_YEAR), home["year_built"]),
        "total_rooms": rooms,
        "sqft_per_room": floored_ratio(home["square_feet"], rooms),
        "lot_to_house_ratio": floored_ratio(home["lot_size_sqft"], home["square_feet"]),
        "has_garage": flag(home["garage_spaces"] > 0),
        # Multiply instead of using AND so that a null on either side always propagates.
        "is_luxury": flag(home["has_pool"] == 1) * flag(home["neighborhood_tier"] >= 4),
    }


CREDIT_FEATURES = FeatureSet(
    LOANS,
    _credit_features,
    (
        *LOANS.inputs,
        "loan_to_income",
        "credit_utilization",
        "employment_stability",
        "credit_tier",
    ),
    also_requires=f"credit_score > {CREDIT_TIER_EDGES[0]} AND credit_score <= {CREDIT_TIER_EDGES[-1]}",
)
# Requires the merchant code column added by encode_merchants.
FRAUD_FEATURES = FeatureSet(
    TRANSACTIONS,
    _fraud_features,
    (
        "transaction_amount",
        "log_amount",
        MERCHANT_CODE,
        *list(TRANSACTIONS.inputs)[2:],
        "is_night",
        "is_weekend",
    ),
)
PRICE_FEATURES = FeatureSet(
    HOMES,
    _housing_features,
    (
        *HOMES.inputs,
        "property_age",
        "total_rooms",
        "sqft_per_room",
        "lot_to_house_ratio",
        "has_garage",
        "is_luxury",
    ),
)
FEATURE_SETS = {
    features.dataset.problem: features
    for features in (CREDIT_FEATURES, FRAUD_FEATURES, PRICE_FEATURES)
}


def fit_merchant_encoder(payments: DataFrame) -> LabelEncoder:
    """Fit a merchant category encoder on all payments, including invalid ones."""
    return LabelEncoder.fit(payments, [MERCHANT])


def encode_merchants(
    payments: DataFrame, encoder: LabelEncoder, key: str = TRANSACTIONS.key
) -> DataFrame:
    return encoder.transform(payments, key, suffix=MERCHANT_CODE.removeprefix(MERCHANT))


def clip_loans(loans: DataFrame) -> DataFrame:
    """Clip each loan input to its valid range and count the changed values in ``clipped_count``."""
    original = raw_inputs(LOANS)
    clipped = {
        name: clip(original[name], *bounds) for name, bounds in LOAN_RANGES.items()
    }
    clipped["employment_years"] = clip(
        clipped["employment_years"], high=clipped["age"] - ADULT_AGE
    )
    unchanged_count = sum(
        flag(equal_null(original[name], clipped[name])) for name in clipped
    )
    return loans.withColumns(
        {**clipped, "clipped_count": len(clipped) - unchanged_count}
    )
