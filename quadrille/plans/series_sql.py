"""DuckDB SQL equivalents of the plans in :mod:`quadrille.plans.series`."""

LATEST_REPORTS = """(
SELECT * FROM daily_demand
WHERE product_category IS NOT NULL AND demand_date IS NOT NULL AND demand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_category, demand_date ORDER BY reported_at DESC, report_id DESC) = 1)"""

POINTS = f"""(
SELECT *, row_number() OVER (product ORDER BY demand_date) AS point_no,
       row_number() OVER (product ORDER BY demand_date DESC) AS recency,
       min(demand) OVER product AS min_demand, max(demand) OVER product AS max_demand,
       greatest(max_demand - min_demand, 1) AS span, (demand - min_demand) / span AS scaled_demand
FROM {LATEST_REPORTS} WINDOW product AS (PARTITION BY product_category))"""

PRODUCTS = f"""(
SELECT product_category, min_demand, span, count(*) AS points, list(demand ORDER BY point_no) AS demands,
       list(scaled_demand ORDER BY point_no) AS scaled
FROM {POINTS} GROUP BY ALL)"""

ELECTRONICS_SERIES_SQL = f"""
SELECT demand_date, point_no, demand, is_holiday FROM {POINTS} WHERE product_category = 'electronics'"""

LATEST_POINTS_SQL = f"SELECT product_category, demand_date, recency, demand FROM {POINTS} WHERE recency <= 30"

TEMPORAL_SPLIT_SQL = f"""
SELECT product_category, demand_date, point_no, demand, if(recency <= 90, 'test', 'train') AS data_split,
       recency BETWEEN 91 AND 120 AS is_test_context
FROM {POINTS}"""

SCALED_POINTS_SQL = f"""
SELECT product_category, demand_date, demand, min_demand, max_demand, scaled_demand FROM {POINTS}"""

_WINDOWS = f"{POINTS} JOIN {PRODUCTS} USING (product_category) WHERE point_no >= 30 AND point_no + 7 <= points"

SLIDING_WINDOWS_SQL = f"""
SELECT product_category, point_no - 29 AS window_no, demand_date AS origin_date,
       demands[point_no - 29:point_no] AS input_values, demands[point_no + 1:point_no + 7] AS target_values
FROM {_WINDOWS}"""

SCALED_WINDOWS_SQL = f"""
SELECT product_category, demand_date AS origin_date,
       CASE WHEN point_no + 7 <= points - 90 THEN 'train' WHEN point_no - 29 > points - 120 THEN 'test' END
           AS data_split,
       scaled[point_no - 29:point_no] AS input_values, scaled[point_no + 1:point_no + 7] AS target_values
FROM {_WINDOWS} AND data_split IS NOT NULL"""

PRODUCT_CALENDAR_SQL = f"""
WITH days AS (
    SELECT product_category, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS demand_date
    FROM (SELECT DISTINCT product_category, min(demand_date) OVER () AS first_day, max(demand_date) OVER () AS last_day
          FROM {LATEST_REPORTS}))
SELECT product_category, demand_date, dayofyear(demand_date) AS day_of_year, isodow(demand_date) - 1 AS day_of_week,
       (strftime(demand_date, '%m-%d')
           IN ('01-01', '02-14', '07-04', '10-31', '11-25', '11-26', '12-25', '12-26', '12-31'))::BIGINT
           AS holiday_flag,
       demand
FROM days LEFT JOIN {LATEST_REPORTS} USING (product_category, demand_date)"""

SEASONAL_TERMS_SQL = f"""
SELECT product_category, demand_date, base * (1 + 0.05 * i / 365) AS trend_term,
       0.3 * base * (0.5 * sin(2 * pi() * d / 365 - pi() / 2) + 0.3 * sin(4 * pi() * d / 365)) AS yearly_term,
       if(isodow(demand_date) >= 6, 0.15 * base, 0) AS weekend_term,
       trend_term + yearly_term + weekend_term AS expected_demand
FROM (SELECT *, avg(demand) OVER product AS base, demand_date - min(demand_date) OVER product AS i,
             dayofyear(demand_date) AS d
      FROM {LATEST_REPORTS} WINDOW product AS (PARTITION BY product_category))"""
