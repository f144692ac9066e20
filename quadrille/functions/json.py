"""Strict JSON parsing. Fields are read as variants to distinguish missing from null and strings from numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from quadrille.functions.numeric import finite

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, schema: str) -> Column:
    """Return a single-row generator with the schema's fields, or null unless the text is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an
    array ending in a sentinel, the text's own hash, which is reached only if there is no trailing content.
    Using a generator keeps the optimizer from duplicating the parse in downstream filters.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(',{"_seal":'), sentinel, lit("}]"))
    parsed = from_json(
        wrapped, f"array<struct<{schema}, _seal: bigint>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            (array_size(values) == 2) & (get(values, 1)["_seal"] == sentinel),
            get(values, 0),
        )

    return explode(transform(array(parsed), unwrap_if_valid))


def json_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return the variant as a double if it is a finite JSON number, otherwise null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        finite(value.try_cast("double")),
    )


def is_json_float(value: Column) -> Column:
    """Check whether a variant is a number written with a fractional part or an exponent.

    Integers are parsed as BIGINT, or as DECIMAL with scale 0 if they have 19 or more digits.
    """
    return schema_of_variant(value).rlike(r"^(DOUBLE|DECIMAL\((?!(19|[23][0-9]),0\)))")
