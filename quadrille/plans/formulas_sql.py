"""DuckDB reference queries for :mod:`quadrille.plans.formulas`."""

from quadrille.plans.features_sql import CLEAN_LOANS, CREDIT_TIER

RECOMMENDATION = """CASE WHEN risk_score < 0.15 THEN 'APPROVE' WHEN risk_score < 0.40 THEN 'REVIEW'
    WHEN risk_score >= 0.40 THEN 'DECLINE' END"""

_SCORED_LOANS = f"""(
SELECT *, 1 / (1 + exp(-(-3 + 0.02 * (40 - age) - 0.8 * (annual_income / 60000 - 1) - 0.015 * (credit_score - 680)
           + 0.1 * (num_open_accounts - 4) - 0.048 * (payment_history_pct - 75) + 2 * (debt_to_income_ratio / 0.3 - 1)
           - 0.025 * (employment_years - 8) + 0.5 * (loan_amount / 15000 - 1)))) AS risk_score,
       {RECOMMENDATION} AS recommendation
FROM {CLEAN_LOANS})"""

SCORECARD_SQL = f"SELECT loan_id, risk_score, recommendation FROM {_SCORED_LOANS}"

DECISIONS_BY_TIER_SQL = f"""
SELECT {CREDIT_TIER} AS credit_tier, recommendation, count(*) AS applications, avg(risk_score) AS mean_risk,
       count(*) FILTER (is_default IN (0, 1)) AS labelled, count(*) FILTER (is_default = 1) AS defaulted,
       defaulted / nullif(labelled, 0) AS default_rate
FROM {_SCORED_LOANS} WHERE risk_score IS NOT NULL AND credit_score BETWEEN 1 AND 900 GROUP BY 1, 2"""

# Compute the price in integer cents so that ties are detected exactly when rounding to the nearest hundred.
FORMULA_PRICE_SQL = """
WITH tiers (neighborhood_tier, tier_name, percent) AS (VALUES
    (1, 'budget', 65), (2, 'affordable', 80), (3, 'moderate', 100), (4, 'upscale', 135), (5, 'luxury', 180)),
valued AS (
    SELECT *, percent * (50 * square_feet + 15000 * bedrooms + 20000 * bathrooms + 500 * (year_built - 1950)
               + 2 * lot_size_sqft + 25000 * garage_spaces + 40000 * has_pool
               - 300 * TRY_CAST(round_even(round(proximity_to_city_center * 10, 9), 0) AS BIGINT)) AS unclipped,
           if(unclipped IS NULL, NULL, least(greatest(unclipped, 5000000), 300000000)) AS cents
    FROM homes LEFT JOIN tiers USING (neighborhood_tier))
SELECT home_id, tier_name, percent / 100 AS price_factor,
       100 * (cents // 10000 + (cents % 10000 > 5000 OR cents % 20000 = 15000)::BIGINT) AS formula_price
FROM valued"""
