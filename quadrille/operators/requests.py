"""Request schemas for the scoring routes, and validation of JSON requests against them.

A valid body is a single JSON object. Field names are case-sensitive, unknown fields are ignored, and
duplicate fields use the last value. A missing field takes its default; null is invalid. A string field
accepts only a JSON string. A numeric field accepts a finite number, a boolean, or a string containing a
plain decimal; a bigint must also be an integer that fits in 64 bits. A list field accepts an array of
finite numbers, or null for no list.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    nullif,
    nvl2,
    regexp_extract,
    rint,
    to_json,
    transform,
    when,
    zip_with,
)

from quadrille.functions.json import json_number, parse_json_object, json_string
from quadrille.functions.numeric import finite
from quadrille.functions.text import PLAIN_DECIMAL
from quadrille.sources.schemas import DEMAND, HOMES, LOANS, TRANSACTIONS

OK = "ok"
NUMBER_LIST = "array<double>"


@dataclass(frozen=True)
class Route:
    """A scoring route and its ordered, typed fields. Supports at most one string field and one list field."""

    path: str
    problem: str
    fields: Mapping[str, str]
    defaults: Mapping[str, object]

    def fields_of(self, *types: str) -> list[str]:
        return [name for name, data_type in self.fields.items() if data_type in types]


# The field defaults represent a typical record.
CREDIT_ROUTE = Route(
    "/predict/credit-risk",
    LOANS.problem,
    LOANS.inputs,
    {
        "age": 35,
        "annual_income": 65_000,
        "credit_score": 700,
        "num_open_accounts": 3,
        "payment_history_pct": 85,
        "debt_to_income_ratio": 0.3,
        "employment_years": 8,
        "loan_amount": 25_000,
    },
)
FRAUD_ROUTE = Route(
    "/predict/fraud",
    TRANSACTIONS.problem,
    TRANSACTIONS.inputs,
    {
        "transaction_amount": 150,
        "merchant_category": "online_retail",
        "hour_of_day": 14,
        "day_of_week": 2,
        "distance_from_home": 15,
        "is_online": 1,
        "card_age_days": 365,
        "num_transactions_last_hour": 1,
        "amount_vs_avg_ratio": 3,
    },
)
PRICE_ROUTE = Route(
    "/predict/price",
    HOMES.problem,
    HOMES.inputs,
    {
        "square_feet": 1800,
        "bedrooms": 3,
        "bathrooms": 2,
        "year_built": 2000,
        "lot_size_sqft": 8000,
        "garage_spaces": 2,
        "has_pool": 0,
        "neighborhood_tier": 3,
        "proximity_to_city_center": 10,
    },
)
DEMAND_ROUTE = Route(
    "/predict/demand",
    DEMAND.problem,
    {"product": "string", "recent_demand": NUMBER_LIST},
    {"product": "electronics"},
)
ROUTES = (CREDIT_ROUTE, FRAUD_ROUTE, PRICE_ROUTE, DEMAND_ROUTE)

_TYPES = ("bigint", "double", "string", NUMBER_LIST)
_BAD_FIELDS_SQL = f"""
    filter(nvl2(_given, _fields, NULL), (field, i) -> _numbers[i] IS NULL AND CASE field.type
        WHEN 'string' THEN _text IS NULL
        WHEN '{NUMBER_LIST}' THEN _given[i] != 'null' AND coalesce(exists(_list, number -> number IS NULL), true)
        ELSE true END).name"""
_VALIDATION_RESULT_SQL = f"""
    struct(
        CASE WHEN _fields IS NULL THEN 'unknown_route'
             WHEN _given IS NULL THEN 'bad_json'
             WHEN array_size(_bad) > 0 THEN 'bad_field'
             ELSE '{OK}' END AS status,
        _bad AS bad_fields,
        filter(nvl2(_given, _fields, NULL), (field, i) -> _given[i] IS NULL AND field.type != '{NUMBER_LIST}').name
            AS defaulted_fields,
        if(array_size(_bad) = 0, nvl2(array_max(_numbers), array_compact(_numbers), _list), NULL) AS number_values,
        if(array_size(_bad) = 0, _text, NULL) AS text_value)"""


def validate_requests(
    requests: DataFrame, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Parse each ``body`` once and validate it against the schema of its ``route``. Supports streaming input.

    Adds ``status`` (unknown_route, bad_json, bad_field or ok) and the arrays ``bad_fields`` and
    ``defaulted_fields``. For valid requests, ``number_values`` holds the route's numeric values and
    ``text_value`` holds its string field.
    """
    field_names = dict.fromkeys(name for route in routes for name in route.fields)

    def case_by_route(build_sql: Callable[[Route], str]) -> Column:
        return expr(
            "CASE route "
            + " ".join(
                f"WHEN '{route.path}' THEN {build_sql(route)}" for route in routes
            )
            + " END"
        )

    def extract_fields(*types: str) -> Column:
        variants = case_by_route(
            lambda route: f"array({', '.join(f'_body.{name}' for name in route.fields_of(*types))})"
        )
        return variants.cast("array<variant>")

    string_value = get(extract_fields("string"), 0)
    list_value = get(extract_fields(NUMBER_LIST), 0)
    parsed_df = (
        requests.withColumn(
            "_body",
            parse_json_object(
                col("body"), ", ".join(f"{name}: variant" for name in field_names)
            ),
        )
        .withColumn("_fields", case_by_route(_field_specs_sql))
        .withColumn(
            "_given",
            when(
                isnotnull("_body"),
                zip_with(extract_fields(*_TYPES), "_fields", _field_as_json),
            ),
        )
        .withColumns(
            {
                "_numbers": zip_with("_given", "_fields", _number),
                "_text": nvl2(
                    string_value,
                    json_string(string_value),
                    case_by_route(_string_default_sql),
                ),
                "_list": transform(list_value.try_cast("array<variant>"), json_number),
            }
        )
        .withColumn("_bad", expr(_BAD_FIELDS_SQL))
    )
    # The generator blocks predicate pushdown, which would inline the expressions above into later status filters.
    return parsed_df.select(
        *requests.columns, inline(array(expr(_VALIDATION_RESULT_SQL)))
    )


def typed_records(validated_df: DataFrame, route: Route) -> DataFrame:
    """Return one route's validated requests with a column per field. ``status`` is ok or bad_request."""
    numeric_fields = route.fields_of("bigint", "double")
    return validated_df.filter(col("route") == route.path).selectExpr(
        "request_id",
        "received_at",
        f"if(status = '{OK}', status, 'bad_request') AS status",
        *(
            f"number_values[{index}] AS {name}"
            for index, name in enumerate(numeric_fields)
        ),
        *(f"text_value AS {name}" for name in route.fields_of("string")),
        *(f"number_values AS {name}" for name in route.fields_of(NUMBER_LIST)),
    )


def _field_specs_sql(route: Route) -> str:
    """Build SQL for an array of the route's field specs: name, type and default (numeric fields only)."""
    numeric_defaults = {
        name: route.defaults[name] for name in route.fields_of("bigint", "double")
    }
    field_specs = [
        f"named_struct('name', '{name}', 'type', '{data_type}', 'default', double({numeric_defaults.get(name, 'NULL')}))"
        for name, data_type in route.fields.items()
    ]
    return f"array({', '.join(field_specs)})"


def _string_default_sql(route: Route) -> str:
    return next(
        (f"'{route.defaults[name]}'" for name in route.fields_of("string")), "NULL"
    )


def _field_as_json(value: Column, field: Column) -> Column:
    """Return a field's value as JSON text, or null if the field is missing."""
    # An object with duplicate keys cannot be stored as a variant, so it also parses to null.
    return coalesce(
        to_json(value),
        when(array_contains(json_object_keys("body"), field["name"]), "{}"),
    )


def _number(spelling: Column, field: Column) -> Column:
    """Parse a numeric field's JSON text, using its default if missing. Invalid or non-numeric fields yield null."""
    unquoted = nullif(regexp_extract(spelling, rf'\A"({PLAIN_DECIMAL})"\z', 1), lit(""))
    numeric_text = (
        when(spelling.startswith('"'), unquoted)
        .when(spelling == "true", "1")
        .when(spelling == "false", "0")
    )
    numeric_text = numeric_text.otherwise(spelling)
    double_value = numeric_text.try_cast("double")
    decimal_value = numeric_text.try_cast("decimal(38, 18)")
    is_integer = (double_value == rint(double_value)) & (
        decimal_value == decimal_value.try_cast("bigint")
    )
    return (
        when(isnull(spelling), field["default"])
        .when(
            field["type"] == "bigint",
            coalesce(numeric_text.try_cast("bigint"), when(is_integer, double_value)),
        )
        .when(field["type"] == "double", finite(double_value))
    )
