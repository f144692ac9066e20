"""Stage and publish the artifacts of a training run."""

import hashlib
import time
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from quadrille.config import Config
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.endpoints import MODELS
from quadrille.models.progress import Progress
from quadrille.operators.run_logs import TRAIN_LOSS
from quadrille.sources.releases import Release, ReleaseStore
from quadrille.sources.results import read_metrics, results_folder, write_metrics
from quadrille.sources.tables import table_path, write_table
from quadrille.training.metric_log import RunTracker

PREDICTIONS = "predictions"
# An undefined metric, such as AUC with only one class, is None and is omitted from the output files.
Metrics = Mapping[str, float | None]


def compute_fingerprint(df: DataFrame, *parameters: object) -> str:
    """Hash the DataFrame's contents and the parameters in one scan, independent of row order and partitioning."""
    # xxhash64 skips nulls, so add null flags to distinguish which column is null.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    [aggregates] = df.agg(count("*"), F.sum(row_hash.cast("decimal(20)"))).collect()
    return hashlib.sha256(
        repr((df.columns, *aggregates, *parameters)).encode()
    ).hexdigest()


class TrainingRun:
    """Stages a run's outputs in a new folder. They are not visible to readers until :meth:`finish`."""

    def __init__(
        self,
        df: DataFrame,
        output_dir: str,
        problem: str,
        config: Config,
        parameters: Mapping,
    ):
        spark = df.sparkSession
        self._started = time.monotonic()
        self.config = config
        self._parameters = {**parameters, "seed": config.seed}
        self._fingerprint = compute_fingerprint(df, self._parameters)
        self._releases = ReleaseStore(spark, output_dir, problem)
        self._previous = self._releases.get()
        self._tracker = RunTracker(spark, output_dir, problem, config.track)
        self._losses: list[float] = []
        self.checkpoint = Checkpoint(spark, problem, self._releases.new_folder())
        # Include the previous release version so that, once a fit is published, the next run restarts even on the same input.
        progress_key = (
            f"{self._fingerprint} after {self._previous and self._previous.version}"
        )
        self.progress = Progress(
            spark, self._releases.home, progress_key, config.epochs_per_attempt
        )

    def finished_earlier(self) -> DataFrame | None:
        """Return the current release's predictions if resuming with the same input and parameters, otherwise None."""
        release = self._previous
        spark = self.checkpoint.spark
        if not (
            self.config.resume
            and release
            and release.metadata.get("fingerprint") == self._fingerprint
        ):
            return None
        _export_metrics(
            self._releases,
            release,
            read_metrics(spark, release.folder, [self._releases.problem]),
            ["metric_no"],
        )
        return spark.read.parquet(table_path(release.folder, PREDICTIONS))

    def log_epoch(self, loss: float) -> None:
        """Record the training loss of the epoch that has just ended."""
        self._tracker.log_values({TRAIN_LOSS: loss}, epoch_no=len(self._losses))
        self._losses.append(loss)

    def finish(
        self, model_type: str, predictions_df: DataFrame, *sections: Metrics | DataFrame
    ) -> DataFrame:
        """Publish the saved model with its metadata, metrics and predictions, and return the predictions.

        Pass a metrics section that grows with the data as a DataFrame of ``metric`` and ``metric_value``, ordered by
        ``subject`` and ``place``; it is written to the metrics file and the log, but not to the metadata.
        """
        saved_df = write_table(predictions_df, self.checkpoint.folder, PREDICTIONS)
        for section in sections:
            if isinstance(section, DataFrame):
                self._tracker.log_table(section, ["subject", "place"])
            else:
                self._tracker.log_values(_drop_null_metrics(section))
        details = {
            "hyperparameters": self._parameters,
            "training_time_seconds": round(time.monotonic() - self._started, 1),
            "config_file": self.config.source,
            "run_id": self._tracker.run_id,
            "fingerprint": self._fingerprint,
        }
        last_loss = [{TRAIN_LOSS: loss} for loss in self._losses[-1:]]
        _publish(
            self._releases,
            self.checkpoint.folder,
            model_type,
            [*last_loss, *sections],
            details,
        )
        return saved_df


def _publish(
    releases: ReleaseStore,
    folder: str,
    model_type: str,
    sections: list[Metrics | DataFrame],
    details: Mapping[str, object],
) -> Release:
    """Write the metrics to a staged model folder and publish it as the current release."""
    dfs = [
        (
            section
            if isinstance(section, DataFrame)
            else _metrics_to_df(releases.spark, section)
        )
        for section in sections or [{}]
    ]
    metrics_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("section", lit(n)) for n, df in enumerate(dfs)),
    )
    sort_columns = ["section", "subject", "place"]
    metric_dicts = [_drop_null_metrics(s) for s in sections if isinstance(s, Mapping)]
    write_metrics(metrics_df, folder, releases.problem, sort_columns)
    metadata = {
        "problem": releases.problem,
        "model_type": model_type,
        "timestamp": datetime.now(UTC).replace(tzinfo=None).isoformat(),
        "metrics": {
            name: value for section in metric_dicts for name, value in section.items()
        },
    }
    release = releases.publish(folder, {**metadata, **details})
    _export_metrics(releases, release, metrics_df, sort_columns)
    return release


def import_model(
    spark: SparkSession, source_dir: str, output_dir: str, problem: str
) -> Release:
    """Publish an externally trained model as the next version, with its preprocessing but without metrics."""
    releases = ReleaseStore(spark, output_dir, problem)
    folder = releases.new_folder()
    MODELS[problem].load(Checkpoint.current(spark, source_dir, problem)).save(
        Checkpoint(spark, problem, folder)
    )
    return _publish(releases, folder, "imported", [], {"imported_from": source_dir})


def require_rows(row_count: int, description: str) -> int:
    if not row_count:
        raise ValueError(f"there are no {description} to train on")
    return row_count


def _export_metrics(
    releases: ReleaseStore,
    release: Release,
    metrics_df: DataFrame,
    sort_columns: list[str],
) -> None:
    releases.copy_metadata(release)
    write_metrics(
        metrics_df, results_folder(releases.output_dir), releases.problem, sort_columns
    )


def _metrics_to_df(spark: SparkSession, metrics: Metrics) -> DataFrame:
    non_null = _drop_null_metrics(metrics)
    columns = {
        "metric": list(non_null),
        "metric_value": list(non_null.values()),
        "place": range(len(non_null)),
    }
    metrics_df = spark.createDataFrame(
        pa.table(columns), "metric string, metric_value double, place bigint"
    )
    return metrics_df.coalesce(1).withColumn("subject", lit(""))


def _drop_null_metrics(metrics: Metrics) -> dict[str, float]:
    return {name: value for name, value in metrics.items() if value is not None}
