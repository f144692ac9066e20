"""Daily time series per product: construction, train/test splits and sliding windows.

Reports are aggregated to one point per product and date before any window function runs, so the
size of a window partition is bounded by the number of days rather than the number of reports.
Windows are row-based, not date-based, so missing days are skipped.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from quadrille.config import WindowParams
from quadrille.functions.arrays import collect_in_order
from quadrille.operators.records import latest_by_key
from quadrille.operators.scaling import fit_product_scalers, to_unit_range
from quadrille.operators.splits import TEST, TRAIN

PRODUCT, DATE = "product_category", "demand_date"
REPORT_ORDER = ("reported_at", "report_id")


def is_complete_report() -> Column:
    return expr(f"{PRODUCT} IS NOT NULL AND {DATE} IS NOT NULL AND demand IS NOT NULL")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest complete report for each product and date."""
    return latest_by_key(
        reports.filter(is_complete_report()), [PRODUCT, DATE], REPORT_ORDER
    )


def build_series(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one point per product and date, with the ``demand`` from its latest complete report."""
    return latest_reports(
        reports.select(PRODUCT, DATE, "demand", *extra_columns, *REPORT_ORDER)
    ).drop(*REPORT_ORDER)


def by_date() -> WindowSpec:
    return Window.partitionBy(PRODUCT).orderBy(DATE)


def with_positions(series: DataFrame) -> DataFrame:
    """Add the 1-based row numbers ``point_no`` (oldest first) and ``recency`` (newest first)."""
    series_length = count("*").over(
        by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    point_no = row_number().over(by_date()).cast("long")
    return series.withColumns(
        {"point_no": point_no, "recency": series_length - point_no + 1}
    )


def latest_points(series: DataFrame, n: int) -> DataFrame:
    """Return each product's latest ``n`` points with their ``recency``. Spark applies the limit before the shuffle."""
    recency = row_number().over(Window.partitionBy(PRODUCT).orderBy(desc(DATE)))
    latest_df = series.withColumn("recency", recency).filter(col("recency") <= n)
    return latest_df.withColumn("recency", col("recency").cast("long"))


def latest_histories(series: DataFrame, length: int) -> DataFrame:
    """Return one row per product with its latest values as ``history``, oldest first, and their ``origin_date``."""
    return (
        latest_points(series, length)
        .groupBy(PRODUCT)
        .agg(
            F.max(DATE).alias("origin_date"),
            collect_in_order(expr("double(demand)"), DATE).alias("history"),
        )
    )


def split_by_time(series: DataFrame, params: WindowParams) -> DataFrame:
    """Assign the latest points to the test split, and flag the train points used as test window inputs."""
    is_test = col("recency") <= params.test_points
    return with_positions(series).withColumns(
        {
            "data_split": when(is_test, TEST).otherwise(TRAIN),
            "is_test_context": ~is_test
            & (col("recency") <= params.test_points + params.window),
        }
    )


def fit_series_scalers(series: DataFrame, params: WindowParams) -> DataFrame:
    """Fit a min-max scaler per product. With ``scale_on_train``, use only its train points if it has any."""
    if params.scale_on_train:
        is_all_test = f"point_no + recency - 1 <= {params.test_points}"
        series = with_positions(series).filter(
            f"recency > {params.test_points} OR {is_all_test}"
        )
    return fit_product_scalers(series)


def sliding_windows(
    series: DataFrame, value: Column, params: WindowParams
) -> DataFrame:
    """Build sliding windows of ``input_values`` and the ``target_values`` that follow, with stride 1.

    Each window is anchored at the row of its last input, whose date becomes ``origin_date``.
    """
    window_columns = {
        "input_values": collect_list("_value").over(
            by_date().rowsBetween(1 - params.window, 0)
        ),
        "target_values": collect_list("_value").over(
            by_date().rowsBetween(1, params.horizon)
        ),
    }
    return (
        with_positions(series.withColumn("_value", value))
        .withColumns(window_columns)
        .filter(f"point_no >= {params.window} AND recency > {params.horizon}")
        .withColumn("window_no", col("point_no") - (params.window - 1))
        .withColumnRenamed(DATE, "origin_date")
        .drop("_value", "demand")
    )


def scaled_windows(
    series: DataFrame, scalers: DataFrame, params: WindowParams
) -> DataFrame:
    """Build scaled train and test windows, dropping those whose targets span the train/test boundary."""
    windows = sliding_windows(
        series.join(scalers, PRODUCT), to_unit_range(col("demand")), params
    )
    first_target_recency = col("recency") - 1
    last_target_recency = col("recency") - params.horizon
    data_split = when(last_target_recency > params.test_points, TRAIN).when(
        first_target_recency <= params.test_points, TEST
    )
    split_df = windows.select(
        PRODUCT,
        "origin_date",
        data_split.alias("data_split"),
        "input_values",
        "target_values",
    )
    return split_df.filter(isnotnull("data_split"))


def train_window_count(series: DataFrame, params: WindowParams) -> int:
    """Count the train windows that :func:`scaled_windows` would produce, using only the series lengths."""
    excluded_points = params.test_points + params.window + params.horizon - 1
    window_count = greatest(col("count") - excluded_points, lit(0))
    return (
        series.groupBy(PRODUCT).count().agg(zeroifnull(F.sum(window_count))).first()[0]
    )


def holdout_windows(series: DataFrame, params: WindowParams) -> DataFrame:
    """Build the unscaled test windows, using only the tail of each series."""
    return sliding_windows(
        latest_points(series, params.test_points + params.window), col("demand"), params
    )


def fill_calendar(series: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """Fill date gaps to return one row per product and day, with null ``demand`` on missing days.

    The date range must cover every series. Each point is exploded over the gap that follows it, which
    avoids joining products to a calendar.
    """
    start = when(isnull(lag(DATE).over(by_date())), start_date).otherwise(col(DATE))
    end = coalesce(date_sub(lead(DATE).over(by_date()), 1), end_date)
    daily_df = series.withColumn("_days", sequence(start, end)).withColumn(
        "_day", explode("_days")
    )
    return daily_df.selectExpr(
        PRODUCT, f"_day AS {DATE}", f"if(_day = {DATE}, demand, NULL) AS demand"
    )
