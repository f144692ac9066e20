"""Demand time series: history, scaling, sliding windows, calendar features and a seasonal baseline.

A series has one observation per product and date, taken from the latest complete report.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, expr, lit

from quadrille.config import DEFAULTS, Config
from quadrille.functions import calendar
from quadrille.functions.numeric import flag
from quadrille.operators.scaling import (
    PRODUCT_SCALERS_TABLE,
    fit_product_scalers,
    to_unit_range,
)
from quadrille.operators.series import (
    DATE,
    PRODUCT,
    build_series,
    fill_calendar,
    fit_series_scalers,
    is_complete_report,
    latest_points,
    scaled_windows,
    sliding_windows,
    split_by_time,
    with_positions,
)
from quadrille.plans.inputs import read_series
from quadrille.sources.schemas import DEMAND
from quadrille.sources.storage import materialize, resolve_output_folder
from quadrille.sources.tables import read_table, write_table


def product_series(
    spark: SparkSession, data_dir: str, product: str = "electronics"
) -> DataFrame:
    """Return one product's observations, numbered in chronological order."""
    reports = read_table(spark, data_dir, DEMAND.table).filter(col(PRODUCT) == product)
    return with_positions(build_series(reports, "is_holiday")).select(
        DATE, "point_no", "demand", "is_holiday"
    )


def last_n_by_product(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Return the latest ``count`` observations for each product, ranked newest first."""
    return latest_points(read_series(spark, data_dir), count).select(
        PRODUCT, DATE, "recency", "demand"
    )


def temporal_split(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Split observations into train and test by time, flagging train rows that are also inputs to test windows."""
    split_df = split_by_time(read_series(spark, data_dir), config.windows)
    return split_df.select(
        PRODUCT, DATE, "point_no", "demand", "data_split", "is_test_context"
    )


def minmax_scale_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale demand to [0, 1] per product and save the scalers."""
    series = materialize(read_series(spark, data_dir))
    scalers = write_table(
        fit_product_scalers(series),
        resolve_output_folder(spark, output_dir),
        PRODUCT_SCALERS_TABLE,
    )
    return series.join(scalers, PRODUCT).withColumn(
        "scaled_demand", to_unit_range(col("demand"))
    )


def sliding_sequences(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Build sliding windows of unscaled demand per product, with 30 inputs and 7 targets by default."""
    windows = sliding_windows(
        read_series(spark, data_dir), col("demand"), config.windows
    )
    return windows.select(
        PRODUCT, "window_no", "origin_date", "input_values", "target_values"
    )


def prepare_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Build the forecaster's scaled train and test windows for all products and save the scalers."""
    series = materialize(read_series(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    scalers = write_table(
        fit_series_scalers(series, config.windows), folder, PRODUCT_SCALERS_TABLE
    )
    return scaled_windows(series, scalers, config.windows)


def product_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features for every product and day in the table's date range. Missing demand is null."""
    reports = read_table(spark, data_dir, DEMAND.table).filter(is_complete_report())
    [date_range] = reports.agg(F.min(DATE), F.max(DATE)).collect()
    day = col(DATE)
    return fill_calendar(
        build_series(reports), *(lit(bound).cast("date") for bound in date_range)
    ).select(
        PRODUCT,
        DATE,
        calendar.day_of_year(day).alias("day_of_year"),
        calendar.day_of_week(day).alias("day_of_week"),
        flag(calendar.is_holiday(day)).alias("holiday_flag"),
        "demand",
    )


def seasonal_terms(
    spark: SparkSession,
    data_dir: str,
    slope: float = 0.05,
    amplitude: float = 0.3,
    weekend_effect: float = 0.15,
) -> DataFrame:
    """Compute a baseline per observation from trend, yearly and weekend terms scaled by the product's mean demand."""
    by_product = Window.partitionBy(PRODUCT)
    day = col(DATE)
    base = col("base")
    return (
        read_series(spark, data_dir)
        .withColumns(
            {
                "base": avg("demand").over(by_product),
                "day_no": datediff(day, F.min(day).over(by_product)),
            }
        )
        .select(
            PRODUCT,
            DATE,
            (base * calendar.trend_factor(col("day_no"), slope)).alias("trend_term"),
            (base * calendar.yearly_factor(day, amplitude)).alias("yearly_term"),
            calendar.weekend_factor(day, base * weekend_effect).alias("weekend_term"),
        )
        .withColumn("expected_demand", expr("trend_term + yearly_term + weekend_term"))
    )
