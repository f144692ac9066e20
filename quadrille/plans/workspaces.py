"""Summaries of each workspace's trained models, built from its uploaded files.

Only the latest upload of a file is used. If it is malformed, there is no fallback to an earlier upload.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from quadrille.functions.json import json_number
from quadrille.models.scorers import DEFAULT_ANOMALY_THRESHOLD
from quadrille.operators.uploads import (
    UPLOAD_ORDER,
    latest_uploads,
    build_dashboard,
    metadata_path,
    metadata_uploads,
    parse_metric_lines,
    parse_metadata,
    result_uploads,
)
from quadrille.sources.csv_files import export_csv
from quadrille.sources.results import results_folder, summary_path
from quadrille.sources.schemas import FRAUD_DETECTION
from quadrille.sources.storage import materialize, resolve_output_folder
from quadrille.sources.tables import read_table

log = logging.getLogger(__name__)


def comparison_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all workspaces' metrics files into one CSV export. Nothing is written if there are no metrics files."""
    uploads = result_uploads(_read_workspace_files(spark, data_dir))
    metrics = parse_metric_lines(
        latest_uploads(uploads).select("workspace_id", "problem", "file_text")
    )
    if uploads.isEmpty():
        return metrics
    return export_csv(
        metrics, summary_path(results_folder(resolve_output_folder(spark, output_dir)))
    )


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workspace's models with their metadata. Skip unreadable documents and log their count."""
    documents = materialize(
        _read_metadata_documents(spark, data_dir).select(
            "workspace_id",
            "problem",
            "is_readable",
            "model_type",
            "trained_at",
            "training_time_seconds",
            "config_file",
            "learning_rate",
            coalesce("metrics.key", array()).alias("metric_names"),
            coalesce(transform("metrics.value", json_number), array()).alias(
                "metric_values"
            ),
        )
    )
    if unreadable_count := documents.filter("NOT is_readable").count():
        log.warning("skipped %d unreadable metadata documents", unreadable_count)
    return documents.filter("is_readable").drop("is_readable")


def model_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per model with its label, type, training time and first four floating-point metrics."""
    return build_dashboard(_read_metadata_documents(spark, data_dir), ["workspace_id"])


def fraud_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's effective fraud threshold and its source."""
    upload = when(
        col("file_path") == metadata_path(FRAUD_DETECTION),
        struct(*UPLOAD_ORDER, "file_text"),
    )
    latest = (
        _read_workspace_files(spark, data_dir)
        .groupBy("workspace_id")
        .agg(F.max(upload).alias("upload"))
    )
    metadata_threshold = json_number(
        expr("try_element_at(map_from_entries(metrics), 'anomaly_threshold')")
    )
    source = (
        when(isnull("upload_id"), "no_checkpoint")
        .when(isnull("metrics"), "unreadable")
        .when(isnull(metadata_threshold), "default")
        .otherwise("metadata")
    )
    threshold = when(
        isnotnull("metrics"),
        coalesce(metadata_threshold, lit(DEFAULT_ANOMALY_THRESHOLD)),
    )
    documents = parse_metadata(latest.select("workspace_id", "upload.*"))
    return documents.select(
        "workspace_id",
        source.alias("threshold_source"),
        threshold.alias("anomaly_threshold"),
    )


def _read_workspace_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workspace_files")


def _read_metadata_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_metadata(
        latest_uploads(metadata_uploads(_read_workspace_files(spark, data_dir)))
    )
