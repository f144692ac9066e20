"""Operators for training run metric logs. A run's entries are ordered by ``seq``, not by timestamp."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from quadrille.functions.arrays import map_lookup
from quadrille.functions.numeric import finite
from quadrille.operators.ordering import (
    counter_block,
    with_row_number,
    with_running_aggregate,
)

TRAIN_LOSS = "train_loss"


def latest_metric_values(log_df: DataFrame) -> DataFrame:
    """Return the latest entry, first ``seq`` and entry count for each run and metric.

    Only ``times_logged`` requires a deduplicated log. Spark prunes any unused aggregates.
    """
    return log_df.groupBy("run_id", "metric").agg(
        max_by(finite(col("metric_value")), "seq").alias("metric_value"),
        max_by("epoch_no", "seq").alias("epoch_no"),
        F.min("seq").alias("first_seq"),
        count("*").alias("times_logged"),
    )


def with_metric_no(metrics_df: DataFrame) -> DataFrame:
    """Number each run's metrics in the order in which they were first logged."""
    return with_row_number(
        metrics_df, ["run_id"], counter_block("first_seq"), ["first_seq"], "metric_no"
    )


def first_n_metrics(
    metrics_df: DataFrame, key: str, order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` non-null evaluation metrics per key. Spark applies the limit before the shuffle."""
    return (
        metrics_df.filter((col("metric") != TRAIN_LOSS) & isnotnull("metric_value"))
        .withColumn(
            "metric_no", row_number().over(Window.partitionBy(key).orderBy(order_by))
        )
        .filter(col("metric_no") <= n)
        .selectExpr(key, "bigint(metric_no) AS metric_no", "metric", "metric_value")
    )


def run_spans(log_df: DataFrame) -> DataFrame:
    """Return one row per run with the problem of its first entry, ``started_at`` and ``finished_at``."""
    return log_df.groupBy("run_id").agg(
        min_by("problem", "seq").alias("problem"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("finished_at"),
    )


def early_stopping_points(log_df: DataFrame, patience: Mapping[str, int]) -> DataFrame:
    """Apply early stopping to the loss curves of the problems listed in ``patience``.

    A run stops after ``patience`` consecutive epochs without a strict improvement on its best loss,
    or otherwise at its last epoch. Epochs are partitioned by their running best epoch. The stop can only
    be in a partition's first ``patience + 1`` rows, so Spark applies a group limit before the shuffle.
    """
    run_keys = ["run_id", "problem"]
    epoch_losses = (
        log_df.filter(
            (col("metric") == TRAIN_LOSS)
            & isnotnull("epoch_no")
            & col("problem").isin(list(patience))
        )
        .groupBy(*run_keys, "epoch_no")
        .agg(max_by(finite(col("metric_value")), "seq").alias("loss"))
    )
    candidate = when(isnotnull("loss"), struct("loss", "epoch_no"))
    running_best_df = with_running_aggregate(
        epoch_losses,
        run_keys,
        counter_block("epoch_no"),
        ["epoch_no"],
        fold=F.min,
        value=candidate,
        name="best",
    )
    plateau_window = Window.partitionBy(*run_keys, "best.epoch_no").orderBy("epoch_no")
    outcome = struct(
        col("epoch_no").alias("stop_epoch"),
        (
            expr("place - int(best IS NOT NULL)") == map_lookup("problem", patience)
        ).alias("stopped_early"),
        col("best.epoch_no").alias("best_epoch"),
        col("best.loss").alias("best_loss"),
        col("loss").alias("last_loss"),
    )
    return (
        running_best_df.withColumn("place", row_number().over(plateau_window))
        .filter(col("place") <= max(patience.values()) + 1)
        .withColumn("outcome", outcome)
        .groupBy(*run_keys)
        .agg(
            expr(
                "coalesce(min(outcome) FILTER (WHERE outcome.stopped_early), max(outcome)) AS stop"
            )
        )
        .select(*run_keys, "stop.*")
    )
