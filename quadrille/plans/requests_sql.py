"""DuckDB reference queries for :mod:`quadrille.plans.requests`."""

from quadrille.operators.requests import ROUTES, Route
from quadrille.plans.series_sql import PRODUCTS
from quadrille.plans.workspaces_sql import NUMBER_TYPES, json_object_sql

_FIELD_SPECS = ",\n".join(
    f"('{route.path}', {position}, '{name}', '{data_type}', nullif('{route.defaults.get(name, '')}', ''))"
    for route in ROUTES
    for position, (name, data_type) in enumerate(route.fields.items())
)

VALIDATED_REQUESTS = rf"""(
WITH requests AS (SELECT DISTINCT *, {json_object_sql("body")} AS document FROM scoring_requests),
declared (route, place, name, kind, fallback) AS (VALUES {_FIELD_SPECS}),
given AS (
    SELECT *, json_type(document, '$.' || name) AS found,
           if(found IS NULL, fallback, document ->> ('$.' || name)) AS spelled,
           CASE WHEN found = 'BOOLEAN' THEN (spelled = 'true')::INT
                WHEN found IS NULL OR found IN {NUMBER_TYPES} OR regexp_full_match(spelled, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(spelled AS DOUBLE) END AS number
    FROM requests LEFT JOIN declared USING (route)),
checked AS (
    SELECT *, found IS NOT NULL AND NOT coalesce(CASE kind
               WHEN 'string' THEN found = 'VARCHAR'
               WHEN 'double' THEN isfinite(number)
               WHEN 'bigint' THEN number = TRY_CAST(number AS BIGINT)
               ELSE found = 'NULL' OR found = 'ARRAY' AND list_filter(
                   json_type(document, '$.recent_demand[*]'), lambda type: type NOT IN {NUMBER_TYPES}) = [] END,
               false) AS is_bad
    FROM given)
SELECT request_id, received_at, route,
       CASE WHEN count(name) = 0 THEN 'unknown_route' WHEN count(document) = 0 THEN 'bad_json'
            WHEN bool_or(is_bad) THEN 'bad_field' ELSE 'ok' END AS status,
       if(status IN ('ok', 'bad_field'), coalesce(list(name ORDER BY place) FILTER (is_bad), []), NULL) AS bad_fields,
       if(status IN ('ok', 'bad_field'),
          coalesce(list(name ORDER BY place) FILTER (found IS NULL AND fallback IS NOT NULL), []), NULL)
           AS defaulted_fields,
       if(status = 'ok', coalesce(list(number ORDER BY place) FILTER (kind IN ('bigint', 'double')),
          max(TRY_CAST(spelled AS DOUBLE[])) FILTER (kind = 'array<double>')), NULL) AS number_values,
       if(status = 'ok', max(spelled) FILTER (kind = 'string'), NULL) AS text_value
FROM checked GROUP BY request_id, received_at, route)"""


def route_records(route: Route) -> str:
    """Build a subquery for a tabular route's requests, with one column per field and an ``is_valid`` flag."""
    columns = [
        f"number_values[{position}] AS {name}"
        for position, name in enumerate(route.fields_of("bigint", "double"), 1)
    ]
    columns += [f"text_value AS {name}" for name in route.fields_of("string")]
    return f"""(
SELECT request_id, status = 'ok' AS is_valid, {", ".join(columns)} FROM {VALIDATED_REQUESTS} WHERE route = '{route.path}')"""


_FORECAST_REQUESTS = f"""(
SELECT request_id, received_at, text_value AS product, number_values AS recent_demand
FROM {VALIDATED_REQUESTS} WHERE route = '/predict/demand' AND status = 'ok')"""

VALIDATED_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (received_at, route) FROM {VALIDATED_REQUESTS}"
)

UNKNOWN_PRODUCTS_SQL = f"""
SELECT product, count(*) AS request_count, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM {_FORECAST_REQUESTS} WHERE product NOT IN (SELECT product_category FROM {PRODUCTS}) GROUP BY product"""

REQUEST_CONTEXT_SQL = f"""
SELECT request_id, product, if(recent_demand IS NULL, 'stored', 'request') AS history_source,
       greatest(30 - len(history), 0) AS padded_count,
       list_transform(range(29, -1, -1), lambda back: (history[greatest(len(history) - back, 1)] - min_demand) / span)
           AS context_values
FROM (SELECT *, coalesce(recent_demand, demands) AS history
      FROM {_FORECAST_REQUESTS} JOIN {PRODUCTS} ON product = product_category)
WHERE len(history) > 0"""
