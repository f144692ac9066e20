"""DuckDB reference queries for the exact statistics in :mod:`quadrille.plans.profiles`."""

DATASET_PROFILE_SQL = """
SELECT dataset, count(*) AS row_count, count(target) AS target_count, avg(target) AS target_mean,
       min(target) AS target_min, max(target) AS target_max, median(target) AS target_median,
       min(demand_date) AS first_date, max(demand_date) AS last_date,
       if(dataset = 'daily_demand', count(DISTINCT product_category), NULL) AS product_count
FROM (SELECT 'daily_demand' AS dataset, demand AS target, demand_date, product_category FROM daily_demand
      UNION ALL SELECT 'loans', is_default, NULL, NULL FROM loans
      UNION ALL SELECT 'card_transactions', is_fraud, NULL, NULL FROM card_transactions
      UNION ALL SELECT 'homes', price, NULL, NULL FROM homes)
GROUP BY dataset"""

DISTINCT_KEYS_SQL = """
SELECT key_column, key_value, count(DISTINCT id) AS record_count,
       count(*) OVER (PARTITION BY key_column) AS distinct_count
FROM (SELECT 'product_category' AS key_column, product_category AS key_value, report_id AS id FROM daily_demand
      UNION ALL SELECT 'merchant_category', merchant_category, txn_id FROM card_transactions)
WHERE key_value IS NOT NULL GROUP BY key_column, key_value"""
