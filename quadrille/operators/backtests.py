"""Join forecasts to actuals and look up point-in-time history for requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from quadrille.functions.arrays import collect_in_order, steps
from quadrille.functions.calendar import utc_hour
from quadrille.functions.numeric import is_finite
from quadrille.operators.ordering import preceding_window, with_running_aggregate
from quadrille.operators.records import salted_join
from quadrille.operators.scaling import to_demand_units
from quadrille.operators.series import DATE, PRODUCT, by_date, is_complete_report
from quadrille.sources.storage import materialize


def pair_with_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Return one row per finite element of ``scaled_values`` that has a matching actual.

    Element k, unscaled using the range of the product's full series, is the ``predicted`` value for
    the k-th point after ``origin_date``. Distinct origins are unioned with the series to count the
    points preceding them, which reduces the lookup to two equi-joins. The join keys spread a skewed
    product across its dates, and adaptive query execution further splits skewed dates.
    """
    forecasts = forecasts.dropna(subset=[PRODUCT, "origin_date"])
    origin_dates = forecasts.select(PRODUCT, col("origin_date").alias(DATE)).distinct()
    series_window = by_date().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timeline = series.unionByName(origin_dates, allowMissingColumns=True).withColumns(
        {
            "point_no": count("demand").over(by_date()),
            "min_demand": F.min("demand").over(series_window),
            "max_demand": F.max("demand").over(series_window),
        }
    )
    origins = (
        timeline.filter("demand IS NULL")
        .drop("demand")
        .withColumnRenamed(DATE, "origin_date")
    )
    actuals = timeline.filter("demand IS NOT NULL").selectExpr(
        PRODUCT, "point_no", "demand AS actual"
    )
    predictions = (
        forecasts.join(origins, [PRODUCT, "origin_date"])
        .select("*", steps(scaled=col("scaled_values")))
        .filter(is_finite("scaled"))
        .withColumns(
            {
                "point_no": expr("point_no + step_no"),
                "predicted": to_demand_units(col("scaled")),
            }
        )
    )
    forecast_cols = [name for name in forecasts.columns if name != "scaled_values"]
    return predictions.join(actuals, [PRODUCT, "point_no"]).select(
        *forecast_cols, "step_no", "actual", "predicted"
    )


def histories_as_of(
    requests: DataFrame, reports: DataFrame, length: int, key: str
) -> DataFrame:
    """Return the last ``length`` points for each request's product, as known at its ``as_of`` time.

    The output has the key, ``origin_date`` and ``history``. Requests that precede their product's first
    report are dropped. To avoid joining requests directly to reports, visible dates are derived from
    each date's first report time, and their values from a running maximum over each date's reports.
    """
    reports = reports.filter(is_complete_report())
    dates = _candidate_dates(requests, reports, length)
    dates_desc = sort_array(collect_list(struct(DATE, "first_reported_at")), asc=False)
    calendars = dates.groupBy(PRODUCT).agg(dates_desc.alias("calendar"))
    visible = F.filter("calendar", lambda day: day["first_reported_at"] <= col("as_of"))
    probes = salted_join(
        requests, calendars, [PRODUCT], spread_by=key, how="inner"
    ).select(
        key,
        PRODUCT,
        "as_of",
        explode(F.slice(visible, 1, length)[DATE]).alias(DATE),
        lit(True).alias("is_probe"),
    )
    versions = reports.join(dates, [PRODUCT, DATE], "left_semi").select(
        PRODUCT,
        DATE,
        col("reported_at").alias("as_of"),
        lit(False).alias("is_probe"),
        struct("reported_at", "report_id", "demand").alias("report"),
    )
    timeline = with_running_aggregate(
        versions.unionByName(probes, allowMissingColumns=True),
        [PRODUCT, DATE],
        utc_hour(col("as_of")),
        ["as_of", "is_probe"],
        fold=F.max,
        value=col("report"),
        name="report",
    )
    history = collect_in_order(expr("double(report.demand)"), DATE)
    return (
        timeline.filter("is_probe")
        .groupBy(key)
        .agg(F.max(DATE).alias("origin_date"), history.alias("history"))
    )


def _candidate_dates(requests: DataFrame, reports: DataFrame, length: int) -> DataFrame:
    """Return the dates that may appear in a request's history, with their first report time.

    A date is pruned if at least ``length`` later dates were already reported at the product's earliest request.
    """
    first_reports = reports.groupBy(PRODUCT, DATE).agg(
        F.min("reported_at").alias("first_reported_at")
    )
    first_requests = requests.groupBy(PRODUCT).agg(F.min("as_of").alias("first_moment"))
    later_count = count_if(expr("first_reported_at <= first_moment")).over(
        preceding_window([PRODUCT], desc(DATE))
    )
    dates = first_reports.join(first_requests, PRODUCT).withColumn(
        "known_later", later_count
    )
    return materialize(
        dates.filter(col("known_later") < length).select(
            PRODUCT, DATE, "first_reported_at"
        )
    )
