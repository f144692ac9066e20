"""Strict CSV field parsing and label formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    initcap,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

from quadrille.functions.numeric import finite

PLAIN_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
# Spark's casts accept whitespace, type suffixes and partial dates, so validate the format first.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse text as a string, bigint, finite double or date, returning null if it is invalid."""
    if data_type == "string":
        return text
    value = when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
    return finite(value) if data_type == "double" else value


def csv_fields(line: Column, keep_quotes: bool = False) -> Column:
    """Split a CSV record into fields, unquoted unless ``keep_quotes`` is set. Return null for malformed quoting."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )
    fields = raw_fields if keep_quotes else transform(raw_fields, unquote)
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def title_label(name: Column) -> Column:
    """Convert snake case to title case, e.g. ``credit_risk`` to ``Credit Risk``."""
    return initcap(translate(name, "_", " "))


def seconds_label(seconds: Column) -> Column:
    """Format a duration in seconds, e.g. ``1203.46`` as ``1203.5s``."""
    return concat(call_function("format_number", seconds, lit("0.0")), lit("s"))
