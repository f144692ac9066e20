"""CSV ingestion and export jobs.

Each ingest job parses the lines of one dataset's incoming files against its schema. It writes valid rows
to ``NAME_records`` and invalid rows, with their raw text and rejection reason, to ``NAME_rejects``, and
returns the status of every line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrille.operators.ingestion import ingest_lines
from quadrille.sources.csv_files import export_csv
from quadrille.sources.schemas import DEMAND, HOMES, LOANS, TRANSACTIONS, Dataset
from quadrille.sources.storage import resolve_output_folder
from quadrille.sources.tables import read_table


def ingest_loan_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the incoming loan application files."""
    return _ingest(spark, data_dir, output_dir, LOANS)


def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the incoming card transaction files, preserving merchant names verbatim."""
    return _ingest(spark, data_dir, output_dir, TRANSACTIONS)


def ingest_home_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the incoming housing files."""
    return _ingest(spark, data_dir, output_dir, HOMES)


def ingest_demand_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the incoming daily demand files. Dates must be valid and formatted as YYYY-MM-DD."""
    return _ingest(spark, data_dir, output_dir, DEMAND)


def export_transactions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all transactions to CSV and return the exported rows, which match the source table exactly."""
    path = f"{resolve_output_folder(spark, output_dir)}/{TRANSACTIONS.table}.csv"
    return export_csv(read_table(spark, data_dir, TRANSACTIONS.table), path)


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: Dataset
) -> DataFrame:
    lines = read_table(spark, data_dir, "raw_csv_lines").filter(
        col("dataset") == dataset.name
    )
    return ingest_lines(lines, dataset, resolve_output_folder(spark, output_dir))
