"""Read and write CSV files with a header, using a dialect that round-trips losslessly."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from quadrille.functions.text import csv_fields, unquote
from quadrille.operators.ordering import with_row_number
from quadrille.sources.csv_records import read_records
from quadrille.sources.schemas import CSV_COLUMN_NAMES, Dataset, to_ddl

ROW_ID = "row_id"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with a directory of CSV files. Nulls become empty fields; empty strings are quoted."""
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": _ROWS_PER_FILE,
        "partitionOverwriteMode": "static",
    }
    df.write.save(path, "csv", "overwrite", partition_by, **options)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, failing on any header or value that does not match the schema.

    ``line_breaks`` allows multiline string fields, which makes files with string columns non-splittable.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=line_breaks
        and any(isinstance(field.dataType, StringType) for field in fields),
        # With the default nullValue (the empty string), quoted empty strings would also be read as null.
        nullValue=uuid.uuid4().hex,
    ).csv(path, schema=fields)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return the data read back from the files."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``file_path``, ``file_offset`` and ``arrival``, which together sort records into file order."""
    return df.select(
        "*",
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("file_offset"),
        monotonically_increasing_id().alias("arrival"),
    )


def with_row_number_in_file_order(
    df: DataFrame, keys: list[str], output_col: str, first: int = 1
) -> DataFrame:
    """Number rows in file order across all files of each key. Requires the :func:`with_file_position` columns."""
    numbered = with_row_number(
        df, keys, struct("file_path", "file_offset"), ["arrival"], output_col, first
    )
    return numbered.drop("file_path", "file_offset", "arrival")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text lines as ``file_id`` (the file path), ``line_no`` and ``line_text``."""
    lines = with_file_position(spark.read.text(path)).withColumn(
        "file_id", col("file_path")
    )
    return with_row_number_in_file_order(
        lines, ["file_id"], "line_no"
    ).withColumnRenamed("value", "line_text")


def read_dataset(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's CSV files into its table schema: the key followed by the declared columns.

    Columns are matched by name and extras are ignored. The key comes from the files' key column or ``row_id``,
    falling back to the record's position. Large files are always read in parallel: by Spark's CSV reader, or by
    :func:`read_dataset_with_line_numbers` if an initial scan finds a line that ends inside a quoted field.
    """
    if (
        not spark.read.text(path)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    ):
        return read_dataset_with_line_numbers(spark, path, dataset).drop(
            "record_no", "line_no"
        )
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    key, types = _resolve_csv_schema(path, header, dataset)
    records = read_csv(
        spark,
        path,
        to_ddl({f"`{name}`": types.get(name, "string") for name in header}),
        line_breaks=False,
    )
    if key not in header:
        records = with_row_number_in_file_order(
            with_file_position(records), [], key, first=0
        )
    return records.select(*types).toDF(dataset.key, *dataset.columns)


def read_dataset_with_line_numbers(
    spark: SparkSession, path: str, dataset: Dataset
) -> DataFrame:
    """Read a dataset like :func:`read_dataset`, adding each record's ``record_no`` and starting ``line_no``.

    Quoted fields may span lines, and no task has to read a whole file. An unquoted empty field is read as null.
    Mismatched headers, malformed quoting, a wrong field count or a value of the wrong type raise an error.
    """
    records = read_records(spark, path)
    headers = (
        records.filter("record_no IS NULL")
        .select(csv_fields(col("record")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or headers[0][0] is None:
        raise ValueError(
            f"{path} must have one well-formed header, the same in every file"
        )
    [[header]] = headers
    _, types = _resolve_csv_schema(path, header, dataset)

    def raise_error(reason: str) -> Column:
        return F.raise_error(
            format_string(
                f"the record at line %d of %s has {reason}", "line_no", "file_path"
            )
        )

    def parse_field(name: str) -> Column:
        field = col("fields")[header.index(name)]
        if types[name] == "string":
            return when(field != "", unquote(field))
        return when(
            ~field.isin("", '""'),
            coalesce(
                unquote(field).try_cast(types[name]), raise_error(f"a bad {name}")
            ),
        )

    tokenized = records.withColumn("found", csv_fields(col("record"), keep_quotes=True))
    is_valid = array_size("found") == len(header)
    validated = tokenized.withColumn(
        "fields",
        when(is_valid, col("found")).otherwise(raise_error("bad quoting or length")),
    )
    columns = [
        parse_field(name) if name in header else col("record_no") - 1 for name in types
    ]
    parsed = validated.filter("record_no IS NOT NULL").select(
        "record_no", "line_no", *columns
    )
    return parsed.toDF("record_no", "line_no", dataset.key, *dataset.columns)


def _resolve_csv_schema(
    path: str, header: list[str], dataset: Dataset
) -> tuple[str, dict[str, str]]:
    """Return the CSV key column name and a mapping of CSV name to type for the key and declared columns."""
    declared_types = {
        CSV_COLUMN_NAMES.get(name, name): data_type
        for name, data_type in dataset.columns.items()
    }
    if missing := [name for name in declared_types if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    key = dataset.key if dataset.key in header else ROW_ID
    return key, {key: "bigint", **declared_types}
