"""Load demand history into a versioned table and summarise the changes in each version."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
)

from quadrille.operators.series import DATE, PRODUCT, is_complete_report
from quadrille.sources.schemas import DEMAND
from quadrille.sources.storage import resolve_output_folder, scratch_run
from quadrille.sources.tables import read_table, write_table
from quadrille.sources.versions import Load
from quadrille.streaming.history import REPORT_COLUMNS, history_table, incomplete_table
from quadrille.streaming.sinks import UpsertTable

_MONTH_PREFIX = "month "


def demand_history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each month of reports as a history version and summarise the changes by version and product.

    Months are derived from ``reported_at`` in UTC. Already loaded months are skipped, so an interrupted run
    can resume. A month with new reports is reloaded as an additional version.
    """
    folder = resolve_output_folder(spark, output_dir)
    reports = read_table(spark, data_dir, DEMAND.table).select(*REPORT_COLUMNS)
    incomplete = reports.filter(~is_complete_report())
    incomplete_table(spark, folder).upsert(
        incomplete, Load("all months", incomplete.distinct().count())
    )
    history = history_table(spark, f"{folder}/history")
    with scratch_run(spark, keep=False):
        _load_by_month(history, reports.filter(is_complete_report()))
    changes = _changes_by_version(history).join(
        broadcast(_months_by_version(history)), "version_no", "left"
    )
    summary_columns = [
        "point_count",
        "last_date",
        "mean_demand",
        "added_count",
        "restated_count",
    ]
    return changes.select("version_no", PRODUCT, "load_month", *summary_columns)


def _load_by_month(history: UpsertTable, reports: DataFrame) -> None:
    """Stage and upsert reports by month, so that each load reads only its own partition, split across several files."""
    month = expr(
        "trunc(date_from_unix_date(int(floor(unix_seconds(reported_at) / 86400))), 'month')"
    )
    salt = pmod(F.hash("report_id"), lit(history.spark.sparkContext.defaultParallelism))
    repartitioned = (
        reports.withColumns({"month": month, "share": salt})
        .repartition("month", "share")
        .distinct()
        .drop("share")
    )
    staged = write_table(
        repartitioned,
        resolve_output_folder(history.spark, None),
        "reports",
        partition_by="month",
    )
    loads = staged.groupBy("month").agg(count("*"), collect_set(history.partition))
    for month_start, row_count, partitions in sorted(loads.collect()):
        changes = staged.filter(col("month") == month_start).drop("month")
        history.upsert(
            changes, Load(f"{_MONTH_PREFIX}{month_start}", row_count), partitions
        )


def _months_by_version(history: UpsertTable) -> DataFrame:
    loads = {
        version: history.versions.stored_manifest(version)["load"]
        for version in history.versions.numbers()
    }
    months = {
        version: load.removeprefix(_MONTH_PREFIX)
        for version, load in loads.items()
        if load.startswith(_MONTH_PREFIX)
    }
    arrow_table = pa.table(
        {
            "version_no": pa.array(months, "int64"),
            "month": pa.array(months.values(), "string"),
        }
    )
    return history.spark.createDataFrame(arrow_table).selectExpr(
        "version_no", "date(month) AS load_month"
    )


def _changes_by_version(history: UpsertTable) -> DataFrame:
    """Summarise changes by version and product. Files shared across versions are read and aggregated only once."""
    previous_demand = lag("demand").over(
        Window.partitionBy(PRODUCT, DATE).orderBy("first_version")
    )
    all_versions = history.read_all_versions().withColumn("before", previous_demand)
    partial_aggregates = all_versions.groupBy(
        PRODUCT, "first_version", "last_version"
    ).agg(
        count("*").alias("points"),
        F.max(DATE).alias("last_date"),
        expr("sum(double(demand)) AS demand"),
        expr("count_if(before IS NULL) AS added"),
        expr("count_if(before != demand) AS restated"),
    )
    by_version = partial_aggregates.withColumn(
        "version_no", explode(sequence("first_version", "last_version"))
    )
    return by_version.groupBy("version_no", PRODUCT).agg(
        F.sum("points").alias("point_count"),
        F.max("last_date").alias("last_date"),
        expr("sum(demand) / sum(points) AS mean_demand"),
        expr("sum(if(version_no = first_version, added, 0)) AS added_count"),
        expr("sum(if(version_no = first_version, restated, 0)) AS restated_count"),
    )
