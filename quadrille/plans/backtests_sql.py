"""DuckDB reference queries for :mod:`quadrille.plans.backtests`."""

from quadrille.plans.series_sql import POINTS, PRODUCTS

_PREDICTIONS = f"""(
SELECT *, if(isfinite(element), element * span + min_demand, NULL) AS predicted
FROM (SELECT *, unnest(scaled_values) AS element, generate_subscripts(scaled_values, 1) AS step_no
      FROM (SELECT DISTINCT * FROM forecast_log))
JOIN (SELECT product_category, min_demand, span FROM {PRODUCTS}) USING (product_category))"""

_PAIRS = f"""(
SELECT forecast.*, later.demand AS actual, later.demand - predicted AS e
FROM {_PREDICTIONS} AS forecast JOIN {POINTS} AS later
  ON later.product_category = forecast.product_category AND later.demand_date > forecast.origin_date
WHERE predicted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY forecast_id, step_no ORDER BY later.demand_date) = step_no)"""

_ERRORS = """count(*) AS pair_count, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse,
    100 * avg(abs(e) / greatest(abs(actual), 1e-8)) AS mape"""

UNSCALED_FORECASTS_SQL = f"""
SELECT forecast_id, step_no, product_category, predicted AS predicted_demand,
       avg(predicted) OVER (PARTITION BY forecast_id) AS avg_predicted_demand
FROM {_PREDICTIONS}"""

ERRORS_BY_STEP_SQL = (
    f"SELECT model_version, step_no, {_ERRORS} FROM {_PAIRS} GROUP BY ALL"
)

ERRORS_BY_PRODUCT_SQL = (
    f"SELECT model_version, product_category, {_ERRORS} FROM {_PAIRS} GROUP BY ALL"
)

MACRO_AVERAGE_SQL = f"""
SELECT model_version, count(*) AS product_count, avg(mae) AS avg_mae, avg(rmse) AS avg_rmse
FROM ({ERRORS_BY_PRODUCT_SQL}) GROUP BY ALL"""
