"""Parquet table I/O. A table NAME is stored as a file or subdirectory ``NAME.parquet``, or as a versioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadrille.sources.schemas import TABLE_SCHEMAS
from quadrille.sources.versions import VersionedTable


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    versioned = VersionedTable(spark, base_dir, table, TABLE_SCHEMAS[table])
    return (
        versioned.read()
        if versioned.versions.numbers()
        else versioned.read_paths([f"{table}.parquet"])
    )


def read_verified_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Like :func:`read_table`, but raise on columns missing from the files instead of reading them as null."""
    df = read_table(spark, base_dir, table)
    stored_columns = StructType.fromDDL(
        VersionedTable.open(spark, base_dir, table).schema
    ).names
    if missing_columns := [name for name in df.columns if name not in stored_columns]:
        raise ValueError(
            f"{table_path(base_dir, table)} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def stream_table(
    spark: SparkSession, base_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read the table's existing and future files as a stream. Rows rewritten by compaction are emitted again."""
    # The streaming file source requires a plain path to be a directory; a glob pattern can also match a file.
    pattern = f"{base_dir}/{{{table}.parquet,{table}.data/*}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def write_table(
    df: DataFrame, base_dir: str, table: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table and return a DataFrame backed by the written files."""
    path = table_path(base_dir, table)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
