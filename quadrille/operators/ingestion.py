"""Parse incoming CSV files into typed records, using each file's own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, array_size, col, expr, lit, transform

from quadrille.functions.text import csv_fields, parse_strictly
from quadrille.operators.records import salted_join
from quadrille.sources.csv_files import read_dataset_with_line_numbers
from quadrille.sources.schemas import CSV_COLUMN_NAMES, Dataset
from quadrille.sources.storage import cached, scratch_run
from quadrille.sources.tables import write_table


def ingest_file(
    spark: SparkSession, path: str, dataset: Dataset, folder: str
) -> DataFrame:
    """Load a well-formed CSV file of any size into ``NAME_records``. Supports multiline quoted fields."""
    with scratch_run(spark, keep=False):
        return write_table(
            read_dataset_with_line_numbers(spark, path, dataset),
            folder,
            f"{dataset.name}_records",
        )


def ingest_lines(lines: DataFrame, dataset: Dataset, folder: str) -> DataFrame:
    """Write valid lines to ``NAME_records`` and the rest, with raw text, to ``NAME_rejects``. Return their union."""
    with cached(parse_lines(lines, dataset)) as parsed:
        records = write_table(
            parsed.filter("status = 'ok'").drop("line_text"),
            folder,
            f"{dataset.name}_records",
        )
        rejects = write_table(
            parsed.filter("status != 'ok'").drop(*dataset.columns),
            folder,
            f"{dataset.name}_rejects",
        )
    return records.unionByName(rejects.drop("line_text"), allowMissingColumns=True)


def parse_lines(
    lines: DataFrame, dataset: Dataset, keep_text: bool = False
) -> DataFrame:
    """Parse each non-empty data line into typed columns, matched to the file's header by name.

    ``status`` is the first match among bad_header (missing header or column), bad_shape (malformed quoting
    or wrong field count), bad_value and ok. Values are populated only for ok lines, where an empty field
    is a valid null. Unless ``keep_text`` is set, only rejected lines retain their ``line_text``.
    """
    header_names = lit([CSV_COLUMN_NAMES.get(name, name) for name in dataset.columns])
    split = lines.select(
        "file_id", "line_no", "line_text", csv_fields(col("line_text")).alias("fields")
    )
    headers = split.filter("line_no = 1").select(
        "file_id",
        array_size("fields").alias("width"),
        transform(
            header_names, lambda name: array_position("fields", name).cast("int") - 1
        ).alias("places"),
    )
    joined = salted_join(
        split.filter("line_no != 1 AND line_text != ''"),
        headers,
        ["file_id"],
        spread_by="line_no",
    )
    raw_values = {
        name: expr(f"nullif(get(fields, places[{i}]), '')")
        for i, name in enumerate(dataset.columns)
    }
    typed = joined.withColumns(
        {
            name: parse_strictly(raw_values[name], dtype)
            for name, dtype in dataset.columns.items()
        }
    )
    has_bad_value = " OR ".join(
        f"({name} IS NULL AND get(fields, places[{i}]) != '')"
        for i, name in enumerate(dataset.columns)
    )
    status = expr(f"""CASE WHEN coalesce(array_min(places), -1) < 0 THEN 'bad_header'
                 WHEN NOT array_size(fields) <=> width THEN 'bad_shape'
                 WHEN {has_bad_value} THEN 'bad_value'
                 ELSE 'ok' END""")
    value_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in dataset.columns
    ]
    text_expr = (
        "line_text" if keep_text else "if(status = 'ok', NULL, line_text) AS line_text"
    )
    return typed.withColumn("status", status).selectExpr(
        "file_id", "line_no", text_expr, "status", *value_exprs
    )
