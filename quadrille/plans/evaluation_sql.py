"""DuckDB reference queries for the exact metrics in :mod:`quadrille.plans.evaluation`."""

CONFUSION_METRICS = """
    count(*) FILTER (flagged AND y_true = 1) AS tp, count(*) FILTER (flagged AND y_true = 0) AS fp,
    count(*) FILTER (NOT flagged AND y_true = 1) AS fn, count(*) FILTER (NOT flagged AND y_true = 0) AS tn,
    (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

# AUC via the Mann-Whitney U statistic. Requires the mid_rank column added by with_mid_ranks.
AUC = """(sum(mid_rank) FILTER (y_true = 1) - sum(y_true) * (sum(y_true) + 1) / 2)
    / nullif(sum(y_true) * sum(1 - y_true), 0) AS auc_roc"""


def with_mid_ranks(pairs: str, keys: str) -> str:
    return f"""(
SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY y_score)
          + (count(*) OVER (PARTITION BY {keys}, y_score) - 1) / 2 AS mid_rank
FROM {pairs})"""


_PAIRS = "(SELECT DISTINCT * FROM eval_pairs WHERE isfinite(y_score))"
_CLASS_PAIRS = (
    f"{_PAIRS} WHERE problem IN ('credit_risk', 'fraud_detection') AND y_true IN (0, 1)"
)

CLASSIFICATION_METRICS_SQL = f"""
SELECT eval_id, data_split, {CONFUSION_METRICS}
FROM (SELECT *, y_score >= 0.5 AS flagged FROM {_CLASS_PAIRS} AND problem = 'credit_risk') GROUP BY 1, 2"""

ROC_AUC_SQL = f"""
SELECT eval_id, problem, data_split, count(*) FILTER (y_true = 1) AS positives,
       count(*) FILTER (y_true = 0) AS negatives, {AUC}
FROM {with_mid_ranks(_CLASS_PAIRS, "eval_id, problem, data_split")} GROUP BY 1, 2, 3"""

REGRESSION_ERRORS = """
    avg((y_true - y_score) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(y_true - y_score)) AS mae,
    if(count(DISTINCT y_true) = 1, (mse = 0)::INT, 1 - mse / var_pop(y_true)) AS r2,
    100 * avg(abs(y_true - y_score) / greatest(y_true, 1)) AS mape"""

REGRESSION_METRICS_SQL = f"""
SELECT eval_id, data_split, count(*) AS pair_count, {REGRESSION_ERRORS}
FROM {_PAIRS} WHERE problem = 'price_prediction' AND isfinite(y_true) GROUP BY 1, 2"""

PERCENTILE_THRESHOLD_SQL = f"""
WITH fraud AS (SELECT * FROM {_PAIRS} WHERE problem = 'fraud_detection'),
thresholds AS (
    SELECT eval_id, count(*) AS train_count, quantile_cont(y_score, 0.95) AS threshold
    FROM fraud WHERE data_split = 'train' GROUP BY 1)
SELECT eval_id, train_count, threshold, {CONFUSION_METRICS}
FROM (SELECT *, y_score > threshold + 1e-12 AS flagged
      FROM thresholds LEFT JOIN (SELECT * FROM fraud WHERE data_split = 'test') USING (eval_id))
GROUP BY 1, 2, 3"""
