"""DuckDB reference queries for :mod:`quadrille.plans.features`."""

CLEAN_LOANS = """(
SELECT * REPLACE (
    if(isfinite(annual_income), annual_income, NULL) AS annual_income,
    if(isfinite(payment_history_pct), payment_history_pct, NULL) AS payment_history_pct,
    if(isfinite(debt_to_income_ratio), debt_to_income_ratio, NULL) AS debt_to_income_ratio,
    if(isfinite(employment_years), employment_years, NULL) AS employment_years,
    if(isfinite(loan_amount), loan_amount, NULL) AS loan_amount)
FROM loans)"""

CREDIT_TIER = """CASE WHEN credit_score BETWEEN 1 AND 900
    THEN (credit_score > 580)::BIGINT + (credit_score > 670)::BIGINT
       + (credit_score > 740)::BIGINT + (credit_score > 800)::BIGINT END"""

_MERCHANT_CODES = """(
SELECT merchant_category, row_number() OVER (ORDER BY merchant_category) - 1 AS code
FROM (SELECT DISTINCT merchant_category FROM card_transactions WHERE merchant_category IS NOT NULL))"""


def _valid_vectors(relation: str, feature_exprs: str) -> str:
    return f"""(
SELECT * FROM (SELECT *, [{feature_exprs}]::DOUBLE[] AS features FROM {relation})
WHERE list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false))))"""


def credit_vectors(loans: str) -> str:
    """Build a subquery that selects the valid rows of the ``loans`` relation and adds a ``features`` vector."""
    return _valid_vectors(
        loans,
        f"""age, annual_income, credit_score, num_open_accounts, payment_history_pct, debt_to_income_ratio,
        employment_years, loan_amount, loan_amount / greatest(annual_income, 1),
        num_open_accounts * debt_to_income_ratio, employment_years / greatest(age - 18, 1), {CREDIT_TIER}""",
    )


def fraud_vectors(transactions: str) -> str:
    return _valid_vectors(
        f"{transactions} LEFT JOIN {_MERCHANT_CODES} USING (merchant_category) WHERE merchant_category IS NOT NULL",
        f"""transaction_amount, ln(1 + greatest(transaction_amount, 0.01)),
        coalesce(code, (SELECT count(*) FROM {_MERCHANT_CODES})), hour_of_day, day_of_week, distance_from_home,
        is_online, card_age_days, num_transactions_last_hour, amount_vs_avg_ratio,
        (hour_of_day >= 22 OR hour_of_day <= 5)::INT, (day_of_week >= 5)::INT""",
    )


def price_vectors(homes: str) -> str:
    return _valid_vectors(
        homes,
        """square_feet, bedrooms, bathrooms, year_built, lot_size_sqft, garage_spaces, has_pool, neighborhood_tier,
        proximity_to_city_center, 2024 - year_built, bedrooms + bathrooms,
        square_feet / greatest(bedrooms + bathrooms, 1), lot_size_sqft / greatest(square_feet, 1),
        (garage_spaces > 0)::INT, (has_pool = 1 AND neighborhood_tier >= 4)::INT""",
    )


PAYMENTS = "(SELECT DISTINCT * FROM card_transactions)"

CREDIT_FEATURES_SQL = f"""
SELECT loan_id,
       loan_amount / if(annual_income < 1, 1, annual_income) AS loan_to_income,
       num_open_accounts * debt_to_income_ratio AS credit_utilization,
       employment_years / if(age - 18 < 1, 1, age - 18) AS employment_stability,
       {CREDIT_TIER} AS credit_tier
FROM {CLEAN_LOANS}"""

HOUSING_FEATURES_SQL = """
SELECT home_id, 2024 - year_built AS property_age, bedrooms + bathrooms AS total_rooms,
       square_feet / if(total_rooms < 1, 1, total_rooms) AS sqft_per_room,
       lot_size_sqft / if(square_feet < 1, 1, square_feet) AS lot_to_house_ratio,
       (garage_spaces > 0)::BIGINT AS has_garage,
       if(has_pool + neighborhood_tier IS NULL, NULL, has_pool = 1 AND neighborhood_tier >= 4)::BIGINT AS is_luxury
FROM homes"""

FRAUD_FEATURES_SQL = f"""
SELECT txn_id, code AS merchant_category_encoded,
       if(isfinite(transaction_amount), ln(1 + greatest(transaction_amount, 0.01)), NULL) AS log_amount,
       (hour_of_day >= 22 OR hour_of_day <= 5)::BIGINT AS is_night, (day_of_week >= 5)::BIGINT AS is_weekend
FROM {PAYMENTS} LEFT JOIN {_MERCHANT_CODES} USING (merchant_category)"""

MODEL_INPUTS_SQL = f"""
SELECT 'credit_risk' AS problem, loan_id AS record_id, features, is_default AS target FROM {credit_vectors("loans")}
UNION ALL SELECT 'fraud_detection', txn_id, features, is_fraud FROM {fraud_vectors(PAYMENTS)}
UNION ALL SELECT 'price_prediction', home_id, features, price FROM {price_vectors("homes")}"""

_LABEL_CODE = "if({0} IS NULL, NULL, dense_rank() OVER (ORDER BY {0}::VARCHAR NULLS LAST) - 1) AS {0}_code"
LABEL_CODES_SQL = f"""
SELECT txn_id, {", ".join(map(_LABEL_CODE.format, ["merchant_category", "is_online", "hour_of_day"]))}
FROM {PAYMENTS}"""

_Z_SCORE = """(if(isfinite({0}), {0}, NULL) - avg({0}) FILTER (isfinite({0}) AND {1}) OVER ())
    / coalesce(nullif(stddev_pop(if(isfinite({0}) AND {1}, {0}, NULL)) OVER (), 0), 1)"""
_HOME_MEASURES = "square_feet bedrooms bathrooms year_built lot_size_sqft garage_spaces proximity_to_city_center"
STANDARDISED_HOMES_SQL = f"""
SELECT home_id, price IS NOT NULL AS is_fit_row,
       {", ".join(_Z_SCORE.format(name, "price IS NOT NULL") + " AS " + name for name in _HOME_MEASURES.split())}
FROM homes"""

INCOME_ZSCORE_SQL = (
    f"SELECT loan_id, {_Z_SCORE.format('annual_income', 'true')} AS income_z FROM loans"
)

CLIPPED_LOANS_SQL = f"""
WITH bounds (name, low, high) AS (VALUES
    ('age', 18, 75), ('annual_income', 15000, 500000), ('credit_score', 300, 850), ('num_open_accounts', 0, 20),
    ('payment_history_pct', 0, 100), ('debt_to_income_ratio', 0, 1.5), ('employment_years', 0, NULL),
    ('loan_amount', 1000, 200000)),
cells AS (
    SELECT * FROM (SELECT *, if(age IS NULL, NULL, least(greatest(age, 18), 75) - 18) AS adult_years FROM {CLEAN_LOANS})
    UNPIVOT INCLUDE NULLS (given FOR name IN (COLUMNS(* EXCLUDE (loan_id, is_default, adult_years))))),
clipped AS (
    SELECT *, CASE WHEN given < low THEN low WHEN given > coalesce(high, adult_years) THEN coalesce(high, adult_years)
                   ELSE given END AS value
    FROM cells JOIN bounds USING (name))
SELECT loan_id,
       max(value) FILTER (name = 'age')::BIGINT AS age,
       max(value) FILTER (name = 'annual_income') AS annual_income,
       max(value) FILTER (name = 'credit_score')::BIGINT AS credit_score,
       max(value) FILTER (name = 'num_open_accounts')::BIGINT AS num_open_accounts,
       max(value) FILTER (name = 'payment_history_pct') AS payment_history_pct,
       max(value) FILTER (name = 'debt_to_income_ratio') AS debt_to_income_ratio,
       max(value) FILTER (name = 'employment_years') AS employment_years,
       max(value) FILTER (name = 'loan_amount') AS loan_amount,
       count(*) FILTER (value != given) AS clipped_count
FROM clipped GROUP BY loan_id"""
