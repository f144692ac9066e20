"""Generate synthetic datasets with the same row counts or products as the source tables.

Each job writes its dataset as CSV to ``data/raw`` in the output folder and returns the written data.
"""

from pyspark.sql import DataFrame, SparkSession

from quadrille.config import DEFAULTS
from quadrille.operators.series import DATE, PRODUCT
from quadrille.sources.schemas import DEMAND, HOMES, LOANS, TRANSACTIONS, Dataset
from quadrille.sources.storage import resolve_output_folder
from quadrille.sources.tables import read_table
from quadrille.training.suite import generate_dataset_like


def generate_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Generate loan applications with correlated columns and a default label from a logistic model."""
    return _generate_synthetic_dataset(spark, data_dir, output_dir, LOANS, seed)


def generate_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Generate a random mixture of normal and fraudulent card transactions."""
    return _generate_synthetic_dataset(spark, data_dir, output_dir, TRANSACTIONS, seed)


def generate_homes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Generate homes priced by size, features and neighbourhood tier."""
    return _generate_synthetic_dataset(spark, data_dir, output_dir, HOMES, seed)


def generate_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Generate three years of demand per product, with trend, seasonality, weekend and holiday effects, and noise."""
    return _generate_synthetic_dataset(
        spark, data_dir, output_dir, DEMAND, seed
    ).select(PRODUCT, DATE, "demand", "is_holiday")


def _generate_synthetic_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: Dataset,
    seed: int,
) -> DataFrame:
    records = read_table(spark, data_dir, dataset.table)
    return generate_dataset_like(
        records, resolve_output_folder(spark, output_dir), dataset.problem, seed
    )
