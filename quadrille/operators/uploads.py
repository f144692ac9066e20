"""Select and parse the result files and checkpoint metadata uploaded by workspaces."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    replace,
    split,
    transform,
    try_parse_json,
    when,
)

from quadrille.functions.arrays import steps
from quadrille.functions.json import (
    is_json_float,
    json_number,
    parse_json_object,
    json_string,
)
from quadrille.functions.text import parse_strictly, seconds_label, title_label
from quadrille.operators.records import latest_by_key
from quadrille.sources.schemas import PROBLEMS

UPLOAD_ORDER = ("written_at", "upload_id")
_METADATA_SCHEMA = (
    "model_type: variant, timestamp: variant, training_time_seconds: variant, config_file: variant,"
    " hyperparameters: struct<learning_rate: variant>, metrics: map<string, string>"
)
_ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def metadata_path(problem: str) -> str:
    return f"checkpoints/{problem}/metadata.json"


def metadata_uploads(uploads: DataFrame) -> DataFrame:
    """Filter uploads to the four problems' metadata files, replacing the path with ``problem``."""
    metadata_df = uploads.filter(
        col("file_path").isin([metadata_path(problem) for problem in PROBLEMS])
    )
    return metadata_df.withColumn(
        "problem", expr("split_part(file_path, '/', 2)")
    ).drop("file_path")


def result_uploads(uploads: DataFrame) -> DataFrame:
    """Filter uploads to ``results/PROBLEM_metrics.csv`` files, replacing the path with ``problem``."""
    pattern = r"\Aresults/([^/]*)_metrics\.csv\z"
    results_df = uploads.filter(
        col("file_path").startswith("results/") & col("file_path").rlike(pattern)
    )
    return results_df.withColumn(
        "problem", regexp_extract("file_path", pattern, 1)
    ).drop("file_path")


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each workspace and problem."""
    return latest_by_key(uploads, ["workspace_id", "problem"], UPLOAD_ORDER)


def parse_metric_lines(files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into one row per non-empty line after the header. Non-numeric values become null."""
    lines = split("file_text", r"\r?\n")
    data_lines = array_remove(F.slice(lines, 2, array_size(lines)), "")
    fields = from_csv(
        "line", "metric string, value string", {"escape": '"', "lineSep": "\n"}
    )
    return (
        files.select("*", steps(line=data_lines))
        .withColumn("fields", fields)
        .withColumns(
            {
                "metric": col("fields.metric"),
                "metric_value": parse_strictly(col("fields.value"), "double"),
            }
        )
        .withColumnRenamed("step_no", "metric_no")
        .drop("file_text", "line", "fields")
    )


def parse_metadata(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``is_readable`` and the parsed fields. Fields of the wrong type become null.

    ``metrics`` is an array of (key, value) entries in document order, or null if there is no metrics object.
    Each value is a variant, or null if non-numeric. A duplicate key keeps its first position and last value.
    """
    document = col("document")
    timestamp_text = json_string(document["timestamp"])
    distinct_keys_sql = "array_distinct(metrics.key)"
    last_entries_sql = f"transform({distinct_keys_sql}, name -> element_at(filter(metrics, entry -> entry.key = name), -1))"
    fields = {
        "is_readable": isnotnull(document),
        "model_type": json_string(document["model_type"]),
        "trained_at": when(
            timestamp_text.rlike(_ISO_TIME),
            concat(timestamp_text, lit("Z")).try_cast("timestamp"),
        ),
        "training_time_seconds": json_number(document["training_time_seconds"]),
        "config_file": json_string(document["config_file"]),
        "learning_rate": json_number(document["hyperparameters"]["learning_rate"]),
        "metrics": arrays_zip(
            map_keys(document["metrics"]).alias("key"),
            _parse_metric_values().alias("value"),
        ),
    }
    parsed_df = files.withColumn(
        "document", parse_json_object(col("file_text"), _METADATA_SCHEMA)
    )
    deduplicated_metrics = expr(
        f"if(size({distinct_keys_sql}) < size(metrics), {last_entries_sql}, metrics)"
    )
    return (
        parsed_df.withColumns(fields)
        .withColumn("metrics", deduplicated_metrics)
        .drop("document", "file_text")
    )


def build_dashboard(
    metadata_df: DataFrame, keys: Sequence[str], metric_count: int = 4
) -> DataFrame:
    """Build one dashboard row per readable document: model label, type, training time and first float metrics."""
    metric_columns = []
    for index in range(metric_count):
        entry = get("fractions", index)
        metric_columns += [
            entry["key"].alias(f"metric_{index + 1}"),
            entry["value"].cast("double").alias(f"value_{index + 1}"),
        ]
    return (
        metadata_df.filter("is_readable")
        .withColumn(
            "fractions",
            F.filter("metrics", lambda entry: is_json_float(entry["value"])),
        )
        .select(
            *keys,
            title_label(col("problem")).alias("model_label"),
            coalesce("model_type", lit("N/A")).alias("model_type"),
            seconds_label(coalesce("training_time_seconds", lit(0.0))).alias(
                "training_time"
            ),
            *metric_columns,
        )
    )


def _parse_metric_values() -> Column:
    """Parse each metric value in ``file_text`` separately, so an invalid value does not affect the others.

    Read as text, the number 1 and the string "1" are indistinguishable. Inserting a space after every quote
    keeps the JSON valid and gives strings, but not numbers, a leading space.
    """
    padded_document = from_json(
        replace("file_text", lit('"'), lit('" ')), "` metrics` map<string, string>"
    )
    raw_values = map_values(padded_document[" metrics"])
    return transform(
        raw_values, lambda text: when(text.rlike("^[-0-9]"), try_parse_json(text))
    )
