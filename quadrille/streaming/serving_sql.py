"""DuckDB SQL for the final responses of the tabular routes in :mod:`quadrille.streaming.serving`."""

from quadrille.operators.requests import CREDIT_ROUTE, FRAUD_ROUTE, PRICE_ROUTE
from quadrille.plans.requests_sql import route_records
from quadrille.plans.scoring_sql import credit_scores, fraud_scores, price_estimates

_ERROR_STATUS_SQL = "if(is_valid, 'invalid', 'bad_request')"

CREDIT_RESPONSES_SQL = credit_scores(
    route_records(CREDIT_ROUTE), "request_id", _ERROR_STATUS_SQL
)
FRAUD_RESPONSES_SQL = fraud_scores(
    route_records(FRAUD_ROUTE), "request_id", _ERROR_STATUS_SQL
)
PRICE_RESPONSES_SQL = price_estimates(
    route_records(PRICE_ROUTE), "request_id", _ERROR_STATUS_SQL
)
FIRST_VERSION_RESPONSES_SQL = (
    f"SELECT *, 1::BIGINT AS model_version FROM ({CREDIT_RESPONSES_SQL})"
)
