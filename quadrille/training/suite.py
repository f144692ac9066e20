"""Orchestrate multi-model training and the three stages of a full run: generate, train, summarize.

The stages share only the files in one folder, so each can be rerun independently. A completed dataset or
model records its inputs and parameters, and a resumed run skips it if they are unchanged.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quadrille.config import Config
from quadrille.operators.run_logs import first_n_metrics
from quadrille.operators.series import PRODUCT
from quadrille.session import local_property
from quadrille.sources import synthetic
from quadrille.sources.csv_files import ROW_ID, read_csv, read_dataset, write_csv
from quadrille.sources.results import read_metrics, results_folder, summarize_results
from quadrille.sources.schemas import (
    CREDIT_RISK,
    CSV_COLUMN_NAMES,
    DATASETS,
    DEMAND_FORECASTING,
    FRAUD_DETECTION,
    PRICE_PREDICTION,
    to_ddl,
)
from quadrille.sources.storage import HadoopPath, get_shared_folder
from quadrille.training.boosted import train_credit, train_price
from quadrille.training.demand import train_demand
from quadrille.training.fraud import train_fraud
from quadrille.training.run import TrainingRun, compute_fingerprint

log = logging.getLogger(__name__)

GENERATORS = {
    CREDIT_RISK: synthetic.synthetic_loans,
    FRAUD_DETECTION: synthetic.synthetic_transactions,
    PRICE_PREDICTION: synthetic.synthetic_homes,
    DEMAND_FORECASTING: synthetic.synthetic_demand,
}
# Default number of rows to generate (number of products for demand forecasting).
DEFAULT_SIZES = {
    CREDIT_RISK: 50_000,
    FRAUD_DETECTION: 200_000,
    PRICE_PREDICTION: 30_000,
    DEMAND_FORECASTING: 5,
}
TRAINERS = {
    CREDIT_RISK: train_credit,
    FRAUD_DETECTION: train_fraud,
    PRICE_PREDICTION: train_price,
    DEMAND_FORECASTING: train_demand,
}
_NUM_REPORTED_METRICS = 3


def raw_data_path(folder: str, problem: str) -> str:
    return f"{folder}/data/raw/{DATASETS[problem].name}.csv"


def generate_dataset(
    spark: SparkSession,
    folder: str,
    problem: str,
    size: int,
    seed: int,
    resume: bool = False,
) -> DataFrame:
    """Write a problem's synthetic dataset as CSV, overwriting any existing one, and read it back."""
    generate_fn = partial(GENERATORS[problem], spark, size, seed)
    return _write_raw_data(
        spark,
        folder,
        problem,
        generate_fn,
        recipe=f"size {size}, seed {seed}",
        resume=resume,
    )


def generate_dataset_like(
    df: DataFrame, folder: str, problem: str, seed: int, resume: bool = False
) -> DataFrame:
    """Like :func:`generate_dataset`, but match the row count of ``df``, or its products for demand forecasting."""
    spark = df.sparkSession
    if problem != DEMAND_FORECASTING:
        return generate_dataset(spark, folder, problem, df.count(), seed, resume)
    generate_fn = partial(synthetic.synthetic_demand_for, df, seed)
    products_df = df.select(PRODUCT).distinct()
    return _write_raw_data(
        spark,
        folder,
        problem,
        generate_fn,
        recipe=compute_fingerprint(products_df, seed),
        resume=resume,
    )


def _write_raw_data(
    spark: SparkSession,
    folder: str,
    problem: str,
    generate_fn: Callable[[], DataFrame],
    *,
    recipe: str,
    resume: bool,
) -> DataFrame:
    """Write the dataset returned by ``generate_fn``. When resuming, reuse a completed one with the same ``recipe``.

    The marker file is written last, inside the dataset folder, so overwriting the data also removes it.
    """
    path = raw_data_path(folder, problem)
    marker = HadoopPath(spark, f"{path}/_GENERATED")
    if resume and marker.exists() and marker.read_text() == recipe:
        log.info("%s: the dataset has been generated already", problem)
    else:
        write_csv(generate_fn().withColumnsRenamed(CSV_COLUMN_NAMES), path)
        marker.write_text(recipe)
    columns = {ROW_ID: "bigint", **DATASETS[problem].columns}
    csv_schema = to_ddl(
        {
            CSV_COLUMN_NAMES.get(name, name): data_type
            for name, data_type in columns.items()
        }
    )
    return read_csv(spark, path, csv_schema).toDF(*columns)


def read_raw_data(
    spark: SparkSession, folder: str, problems: Iterable[str]
) -> dict[str, DataFrame]:
    """Read each problem's CSV dataset. Demand rows have no report timestamp, so later rows take precedence."""
    datasets = {
        problem: read_dataset(spark, raw_data_path(folder, problem), DATASETS[problem])
        for problem in problems
    }
    if DEMAND_FORECASTING in datasets:
        datasets[DEMAND_FORECASTING] = datasets[DEMAND_FORECASTING].withColumn(
            "reported_at", expr("timestamp(NULL)")
        )
    return datasets


def train_model(
    df: DataFrame, output_dir: str, problem: str, config: Config
) -> DataFrame:
    """Train and publish one problem's model, and return its predictions.

    Neural networks resume from an interrupted run's saved progress if the input and parameters match.
    """
    holdout = {"test_share": config.test_share}
    parameters = {
        CREDIT_RISK: asdict(config.credit) | holdout,
        FRAUD_DETECTION: asdict(config.autoencoder)
        | {"forest": asdict(config.forest)}
        | holdout,
        PRICE_PREDICTION: asdict(config.price) | holdout,
        DEMAND_FORECASTING: asdict(config.lstm) | asdict(config.windows),
    }
    with local_property(df.sparkSession, "spark.scheduler.pool", problem):
        run = TrainingRun(df, output_dir, problem, config, parameters[problem])
        if (predictions_df := run.finished_earlier()) is not None:
            log.info("%s: the model has been trained already", problem)
            return predictions_df
        return TRAINERS[problem](df, run)


def train_models(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    output_dir: str,
    config: Config,
) -> DataFrame:
    """Train each problem's model on its dataset, then write and return a summary of all results."""
    return prepare_and_train(
        spark, list(datasets), datasets.__getitem__, output_dir, config
    )


def prepare_and_train(
    spark: SparkSession,
    problems: list[str],
    prepare_fn: Callable[[str], DataFrame],
    output_dir: str,
    config: Config,
) -> DataFrame:
    """Get each problem's dataset from ``prepare_fn``, train all models, then summarize the results.

    Problems run concurrently within a stage, so one keeps the cluster busy while another is between steps.
    If one fails, the error is raised after the others finish that stage, and their outputs remain usable.
    """
    datasets = _run_concurrently(spark, prepare_fn, problems)
    _run_concurrently(
        spark,
        lambda problem: train_model(datasets[problem], output_dir, problem, config),
        problems,
    )

    results_dir = results_folder(output_dir)
    metrics_df = read_metrics(spark, results_dir, list(datasets))
    for row in sorted(
        first_n_metrics(
            metrics_df, "problem", "metric_no", _NUM_REPORTED_METRICS
        ).collect()
    ):
        log.info("%s: %s %.4f", row.problem, row.metric, row.metric_value)
    return summarize_results(spark, results_dir)


def _run_concurrently(
    spark: SparkSession, task_fn: Callable[[str], DataFrame], problems: list[str]
) -> dict[str, DataFrame]:
    # Resolve the shared folder before starting threads: a local session may have to choose it, and must do so only once.
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(problems)) as pool:
        futures = {
            problem: pool.submit(inheritable_thread_target(spark)(task_fn), problem)
            for problem in problems
        }
    return {problem: future.result() for problem, future in futures.items()}
