"""DuckDB SQL equivalents of the plans in :mod:`quadrille.plans.scoring`. Trees are traversed with a recursive CTE."""

from quadrille.operators.features import FEATURE_SETS
from quadrille.plans.csv_exchange_sql import (
    TYPED_HOME_LINES_SQL,
    TYPED_LOAN_LINES_SQL,
    TYPED_TRANSACTION_LINES_SQL,
)
from quadrille.plans.evaluation_sql import (
    AUC,
    CONFUSION_METRICS,
    REGRESSION_ERRORS,
    with_mid_ranks,
)
from quadrille.plans.features_sql import (
    PAYMENTS,
    credit_vectors,
    fraud_vectors,
    price_vectors,
)
from quadrille.plans.formulas_sql import RECOMMENDATION

_INPUT_NAMES = {
    problem: list(features.names) for problem, features in FEATURE_SETS.items()
}
_EXPECTED_PATH_LENGTH = "if({0} > 2, 2 * (ln(greatest({0} - 1, 1)) + 0.5772156649) - 2 * ({0} - 1) / {0}, {0} - 1)"


def _leaf_sums(
    vectors: str, key: str, problem: str, leaf_expr: str = "leaf_value"
) -> str:
    return f"""(
WITH RECURSIVE inputs AS MATERIALIZED (SELECT {key}, features FROM {vectors}),
nodes AS (
    SELECT *, list_position({_INPUT_NAMES[problem]}, feature_name) AS place
    FROM checkpoint_trees WHERE problem = '{problem}'),
walk AS (
    SELECT {key}, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 0::BIGINT AS node_no, 0 AS depth
    FROM inputs
    UNION ALL
    SELECT {key}, tree_no, if(features[place] <= threshold, left_no, right_no), depth + 1
    FROM walk JOIN nodes USING (tree_no, node_no) JOIN inputs USING ({key}) WHERE left_no >= 0)
SELECT {key}, sum(({leaf_expr})::DOUBLE::DECIMAL(38, 18))::DOUBLE AS total, count(*) AS trees
FROM walk JOIN nodes USING (tree_no, node_no) WHERE left_no < 0 GROUP BY {key})"""


def _tensor(name: str) -> str:
    return f"(SELECT weights FROM checkpoint_tensors WHERE problem = 'fraud_detection' AND tensor_name = '{name}')"


def _standardised(transactions: str, key: str) -> str:
    return f"""(
SELECT {key}, list_transform(list_zip(features, {_tensor("scaler_mean")}, {_tensor("scaler_scale")}),
                             lambda x: (x[1] - x[2]) / x[3]) AS features
FROM {fraud_vectors(transactions)})"""


def _reconstruction_errors(transactions: str, key: str) -> str:
    layer = "(SELECT *, features AS units FROM inputs)"
    for layer_no in range(1, 7):
        output = (
            f"list_dot_product(weights, units) + {_tensor(f'b{layer_no}')}[row_no + 1]"
        )
        layer = f"""(
SELECT {key}, list({f"greatest({output}, 0)" if layer_no < 6 else output} ORDER BY row_no) AS units
FROM {layer} JOIN checkpoint_tensors ON problem = 'fraud_detection' AND tensor_name = 'w{layer_no}' GROUP BY {key})"""
    return f"""(
WITH inputs AS MATERIALIZED {_standardised(transactions, key)}
SELECT {key}, list_distance(features, units) ** 2 / len(features) AS reconstruction_error,
       {_tensor("anomaly_threshold")}[1] AS anomaly_threshold
FROM {layer} JOIN inputs USING ({key}))"""


_RISK_LEVEL = """CASE WHEN reconstruction_error / (3 * anomaly_threshold) < 0.2 THEN 'LOW'
    WHEN reconstruction_error / (3 * anomaly_threshold) < 0.5 THEN 'MEDIUM'
    WHEN reconstruction_error / (3 * anomaly_threshold) < 0.8 THEN 'HIGH'
    WHEN reconstruction_error IS NOT NULL THEN 'CRITICAL' END"""


def credit_scores(loans: str, key: str, invalid_status: str = "'invalid'") -> str:
    return f"""
SELECT {key}, if(total IS NULL, {invalid_status}, 'ok') AS status, 1 / (1 + exp(-total)) AS risk_score,
       {RECOMMENDATION} AS recommendation, greatest(risk_score, 1 - risk_score) AS confidence,
       risk_score AS default_probability
FROM {loans} LEFT JOIN {_leaf_sums(credit_vectors(loans), key, "credit_risk")} USING ({key})"""


def price_estimates(homes: str, key: str, invalid_status: str = "'invalid'") -> str:
    return f"""
SELECT {key}, if(total IS NULL, {invalid_status}, 'ok') AS status, total AS predicted_price,
       0.9 * total AS price_range_low, 1.1 * total AS price_range_high
FROM {homes} LEFT JOIN {_leaf_sums(price_vectors(homes), key, "price_prediction")} USING ({key})"""


def fraud_scores(transactions: str, key: str, invalid_status: str = "'invalid'") -> str:
    path_length = "depth + " + _EXPECTED_PATH_LENGTH.format("node_rows")
    return f"""
SELECT {key}, if(reconstruction_error IS NULL, {invalid_status}, 'ok') AS status,
       if(reconstruction_error > 3 * anomaly_threshold, 1, reconstruction_error / (3 * anomaly_threshold))
           AS fraud_probability,
       {_RISK_LEVEL} AS risk_level, reconstruction_error, anomaly_threshold,
       reconstruction_error > anomaly_threshold AS is_anomaly_autoencoder,
       score > {_tensor("forest_cutoff")}[1] AS is_anomaly_isolation_forest, score AS isolation_forest_score
FROM {transactions} LEFT JOIN {_reconstruction_errors(transactions, key)} USING ({key})
LEFT JOIN (SELECT {key}, 2 ** (-total / trees / {_EXPECTED_PATH_LENGTH.format(256)}) AS score
           FROM {_leaf_sums(_standardised(transactions, key), key, "fraud_detection", path_length)}) USING ({key})"""


LOAN_SCORES_SQL = credit_scores("loans", "loan_id")
TRANSACTION_SCORES_SQL = fraud_scores(PAYMENTS, "txn_id")
HOME_PRICES_SQL = price_estimates("homes", "home_id")

_SELECT_WITH_LINE_KEY = (
    "SELECT * RENAME (status AS line_status), [file_id, line_no] AS line FROM"
)
_LINE_COLUMNS = "file_id, line_no, '{}' AS problem, if(line_status = 'ok', status, line_status) AS status"
FILE_SCORES_SQL = f"""
WITH loan_lines AS MATERIALIZED ({_SELECT_WITH_LINE_KEY} ({TYPED_LOAN_LINES_SQL})),
payment_lines AS MATERIALIZED ({_SELECT_WITH_LINE_KEY} ({TYPED_TRANSACTION_LINES_SQL})),
home_lines AS MATERIALIZED ({_SELECT_WITH_LINE_KEY} ({TYPED_HOME_LINES_SQL}))
SELECT {_LINE_COLUMNS.format("fraud_detection")}, fraud_probability AS answer, risk_level AS decision, isolation_forest_score
FROM payment_lines JOIN ({fraud_scores("payment_lines", "line")}) USING (line)
UNION ALL
SELECT {_LINE_COLUMNS.format("credit_risk")}, risk_score, recommendation, NULL
FROM loan_lines JOIN ({credit_scores("loan_lines", "line")}) USING (line)
UNION ALL
SELECT {_LINE_COLUMNS.format("price_prediction")}, predicted_price, NULL, NULL
FROM home_lines JOIN ({price_estimates("home_lines", "line")}) USING (line)"""

_LOAN_PAIRS = f"""(
SELECT status, is_default AS y_true, risk_score AS y_score, risk_score >= 0.5 AS flagged
FROM ({LOAN_SCORES_SQL}) JOIN loans USING (loan_id) WHERE status = 'ok' AND is_default IN (0, 1))"""
CREDIT_MODEL_METRICS_SQL = (
    f"SELECT {CONFUSION_METRICS}, {AUC} FROM {with_mid_ranks(_LOAN_PAIRS, 'status')}"
)

_PAYMENT_PAIRS = f"""(
SELECT is_fraud AS y_true, unnest(['autoencoder', 'isolation_forest']) AS detector,
       unnest([reconstruction_error, isolation_forest_score]) AS y_score,
       unnest([is_anomaly_autoencoder, is_anomaly_isolation_forest]) AS flagged
FROM ({TRANSACTION_SCORES_SQL}) JOIN {PAYMENTS} USING (txn_id) WHERE status = 'ok' AND is_fraud IN (0, 1))"""
DETECTOR_METRICS_SQL = f"""
SELECT detector, {CONFUSION_METRICS}, {AUC} FROM {with_mid_ranks(_PAYMENT_PAIRS, "detector")} GROUP BY detector"""

LEVELS_BY_MERCHANT_SQL = f"""
SELECT merchant_category, {_RISK_LEVEL} AS risk_level, count(*) AS payments,
       count(*) FILTER (reconstruction_error > anomaly_threshold) AS flagged, count(*) FILTER (is_fraud = 1) AS frauds,
       sum(transaction_amount) AS total_amount, avg(reconstruction_error) AS mean_error
FROM {PAYMENTS} JOIN {_reconstruction_errors(PAYMENTS, "txn_id")} USING (txn_id) GROUP BY 1, 2"""

_PRICE_ERRORS = f"""count(*) AS home_count, {REGRESSION_ERRORS},
       avg((y_true BETWEEN price_range_low AND price_range_high)::INT) AS in_band_share
FROM (SELECT *, price AS y_true, predicted_price AS y_score FROM ({HOME_PRICES_SQL}) JOIN homes USING (home_id))
WHERE status = 'ok' AND price IS NOT NULL"""
PRICE_ERRORS_BY_TIER_SQL = (
    f"SELECT neighborhood_tier, {_PRICE_ERRORS} GROUP BY neighborhood_tier"
)
PRICE_MODEL_METRICS_SQL = f"SELECT {_PRICE_ERRORS}"
