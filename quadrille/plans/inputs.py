"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrille.operators.records import deduplicate
from quadrille.operators.requests import (
    DEMAND_ROUTE,
    OK,
    Route,
    validate_requests,
    typed_records,
)
from quadrille.operators.series import build_series
from quadrille.sources.schemas import DEMAND
from quadrille.sources.tables import read_table


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the demand time series for all products."""
    return build_series(read_table(spark, data_dir, DEMAND.table))


def read_route_requests(spark: SparkSession, data_dir: str, route: Route) -> DataFrame:
    """Read, deduplicate and validate the requests for a route."""
    requests = read_table(spark, data_dir, "scoring_requests").filter(
        col("route") == route.path
    )
    return validate_requests(deduplicate(requests, *requests.columns), [route])


def read_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid forecast requests with their ``product`` and ``recent_demand`` columns."""
    return typed_records(
        read_route_requests(spark, data_dir, DEMAND_ROUTE), DEMAND_ROUTE
    ).filter(col("status") == OK)
