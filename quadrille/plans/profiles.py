"""Data profiling for the raw tables: row counts, targets, keys and column distributions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from quadrille.operators.features import MERCHANT
from quadrille.operators.profiles import count_keys, profile_columns, profile_targets
from quadrille.operators.records import deduplicate
from quadrille.operators.series import DATE, PRODUCT
from quadrille.sources.schemas import (
    DATASETS,
    DEMAND,
    HOMES,
    LOANS,
    TRANSACTIONS,
    Dataset,
)
from quadrille.sources.tables import read_table

_COVERAGE_TYPES = {"first_date": "date", "last_date": "date", "product_count": "bigint"}


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw dataset's row count and target mean, range and exact median.

    The demand profile also includes the date range and product count.
    """
    targets = {
        dataset.table: read_table(spark, data_dir, dataset.table).select(
            col(dataset.label).alias("target")
        )
        for dataset in DATASETS.values()
    }
    reports = read_table(spark, data_dir, DEMAND.table)
    [coverage_row] = reports.agg(
        F.min(DATE), F.max(DATE), count_distinct(PRODUCT)
    ).collect()
    coverage_columns = {
        name: when(col("dataset") == DEMAND.table, value).cast(data_type)
        for (name, data_type), value in zip(
            _COVERAGE_TYPES.items(), coverage_row, strict=True
        )
    }
    return profile_targets(targets).withColumns(coverage_columns)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each product category and each merchant category, using exact string matching."""
    reports = deduplicate(
        read_table(spark, data_dir, DEMAND.table), DEMAND.key, PRODUCT
    )
    transactions = deduplicate(
        read_table(spark, data_dir, TRANSACTIONS.table), TRANSACTIONS.key, MERCHANT
    )
    return count_keys(reports, PRODUCT).union(count_keys(transactions, MERCHANT))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean, and approximate median and distinct count for each numeric training column."""

    def profile_dataset(dataset: Dataset) -> DataFrame:
        numeric_columns = [
            name for name, data_type in dataset.columns.items() if data_type != "string"
        ]
        column_stats = profile_columns(
            read_table(spark, data_dir, dataset.table), numeric_columns
        )
        return column_stats.select(lit(dataset.table).alias("dataset"), "*")

    return reduce(DataFrame.union, map(profile_dataset, (LOANS, TRANSACTIONS, HOMES)))
