"""Reports and exports from the metric log of tracked training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_from_entries, struct

from quadrille.config import DEFAULTS, Config
from quadrille.functions.arrays import collect_in_order
from quadrille.operators.records import deduplicate, latest_by_key, salted_join
from quadrille.operators.run_logs import (
    latest_metric_values,
    first_n_metrics,
    run_spans,
    early_stopping_points,
    with_metric_no,
)
from quadrille.sources.results import export_metrics, results_folder
from quadrille.sources.schemas import DEMAND_FORECASTING, FRAUD_DETECTION
from quadrille.sources.storage import materialize, resolve_output_folder
from quadrille.sources.tables import read_table

_RUN_METADATA_SCHEMA = (
    "run_id bigint, problem string, timestamp timestamp, metrics map<string, double>,"
    " training_time_seconds double, config_file string"
)
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric per run, numbered in the order the metrics were first logged."""
    metric_log = deduplicate(
        _read_metric_log(spark, data_dir),
        "run_id",
        "seq",
        "metric",
        "metric_value",
        "epoch_no",
    )
    numbered = with_metric_no(materialize(latest_metric_values(metric_log)))
    return numbered.select(
        "run_id", "metric", "metric_no", "metric_value", "epoch_no", "times_logged"
    )


def first_k_metrics(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Summarise each run with the first ``count`` evaluation metrics it logged."""
    return first_n_metrics(
        latest_metric_values(_read_metric_log(spark, data_dir)),
        "run_id",
        "first_seq",
        count,
    )


def early_stopping(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find the early stopping epoch and best epoch for each logged neural network loss curve."""
    patience = {
        FRAUD_DETECTION: config.autoencoder.patience,
        DEMAND_FORECASTING: config.lstm.patience,
    }
    return early_stopping_points(_read_metric_log(spark, data_dir), patience)


def export_latest_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a metrics file for each problem's most recently finished run and return the exported metrics.

    Files are written to ``results``, which is fully overwritten on rerun.
    """
    metric_log = _read_metric_log(spark, data_dir)
    latest_runs = materialize(
        latest_by_key(run_spans(metric_log), ["problem"], ["finished_at", "run_id"])
    )
    metrics = materialize(
        salted_join(
            latest_metric_values(metric_log),
            latest_runs,
            ["run_id"],
            spread_by="metric",
            how="inner",
        )
    )
    exported = export_metrics(
        metrics, results_folder(resolve_output_folder(spark, output_dir)), ["first_seq"]
    )
    with_run_id = salted_join(exported, latest_runs, ["problem"], spread_by="metric_no")
    return with_run_id.select(
        "problem", "metric", "run_id", "metric_no", "metric_value"
    )


def write_run_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON Lines record per run, with final metrics in logging order, then read back and return them."""
    metric_log = _read_metric_log(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/run_metadata.jsonl"
    entries = collect_in_order(struct("metric", "metric_value"), "first_seq")
    metrics = (
        latest_metric_values(metric_log)
        .groupBy("run_id")
        .agg(map_from_entries(entries).alias("metrics"))
    )
    run_metadata = metrics.join(run_spans(metric_log), "run_id").selectExpr(
        "run_id",
        "problem",
        "finished_at AS timestamp",
        "metrics",
        "bround(unix_micros(finished_at) - unix_micros(started_at), -5) / 1e6 AS training_time_seconds",
        "concat('configs/', problem, '.yaml') AS config_file",
    )
    run_metadata.write.options(**_JSON_OPTIONS).mode("overwrite").json(path)
    exported = spark.read.options(**_JSON_OPTIONS, mode="FAILFAST").json(
        path, schema=_RUN_METADATA_SCHEMA
    )
    return exported.selectExpr(
        "run_id",
        "problem",
        "timestamp AS finished_at",
        "training_time_seconds",
        "config_file",
        "map_keys(metrics) AS metric_names",
        "map_values(metrics) AS metric_values",
    )


def _read_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_log")
