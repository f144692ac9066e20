"""DuckDB reference query for :mod:`quadrille.plans.history`. Each version is rebuilt from the reports."""

HISTORY_VERSIONS_SQL = """
WITH reports AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(reported_at)))::DATE AS month FROM daily_demand
    WHERE product_category IS NOT NULL AND demand_date IS NOT NULL AND demand IS NOT NULL),
loads AS (SELECT month AS load_month, row_number() OVER (ORDER BY month) AS version_no FROM reports GROUP BY month),
points AS (
    SELECT version_no, load_month, product_category, demand_date, arg_max(demand, (reported_at, report_id)) AS demand
    FROM loads JOIN reports ON month <= load_month GROUP BY ALL),
compared AS (
    SELECT *, lag(demand) OVER (PARTITION BY product_category, demand_date ORDER BY version_no) AS earlier FROM points)
SELECT version_no, product_category, load_month, count(*) AS point_count, max(demand_date) AS last_date,
       avg(demand) AS mean_demand, count(*) FILTER (earlier IS NULL) AS added_count,
       count(*) FILTER (earlier != demand) AS restated_count
FROM compared GROUP BY ALL"""
