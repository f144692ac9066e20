"""Standard scaling of columns, and min-max scaling of each product's series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from quadrille.functions.numeric import finite
from quadrille.sources.schemas import TABLE_SCHEMAS
from quadrille.sources.tables import read_table, write_table

STANDARD_SCALER_TABLE = "standard_scaler"
PRODUCT_SCALERS_TABLE = "product_scalers"


@dataclass(frozen=True)
class StandardScaler:
    """Per-column mean and population standard deviation. Both are None for a column with no finite values."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit on the finite values in a single scan. Constant columns get a standard deviation of 1."""
        finite_df = df.select(
            [finite(col(name)).cast("double").alias(name) for name in columns]
        )
        # Detect constant columns with min = max: rounding in merged partial aggregates can give a nonzero stddev.
        moments_sql = "if(min({0}) = max({0}), array(min({0}), 1D), array(avg({0}), stddev_pop({0})))"
        [moments_row] = finite_df.selectExpr(
            *(moments_sql.format(f"`{name}`") for name in columns)
        ).collect()
        return cls(
            {
                name: tuple(moments)
                for name, moments in zip(columns, moments_row, strict=True)
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        column_stats = sorted(
            read_table(spark, folder, STANDARD_SCALER_TABLE).collect()
        )
        return cls({name: (mean, stddev) for _, name, mean, stddev in column_stats})

    def save(self, spark: SparkSession, folder: str) -> None:
        columns = [
            range(len(self.moments)),
            list(self.moments),
            self.means,
            self.deviations,
        ]
        arrow_table = pa.table(
            [pa.array(column) for column in columns],
            ["column_no", "column_name", "mean", "deviation"],
        )
        scaler_df = spark.createDataFrame(
            arrow_table, TABLE_SCHEMAS[STANDARD_SCALER_TABLE]
        )
        write_table(scaler_df.coalesce(1), folder, STANDARD_SCALER_TABLE)

    @property
    def means(self) -> list[float | None]:
        return [mean for mean, _ in self.moments.values()]

    @property
    def deviations(self) -> list[float | None]:
        return [stddev for _, stddev in self.moments.values()]

    def scale(self, name: str, value: Column) -> Column:
        mean, stddev = self.moments[name]
        return (value - mean) / stddev if stddev else lit(None).cast("double")

    def vector(self, inputs: Mapping[str, Column]) -> Column:
        """Assemble the scaled inputs into an array, in fitted column order."""
        return array(*(self.scale(name, inputs[name]) for name in self.moments))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores. NaN and infinities become null."""
        return df.withColumns(
            {name: self.scale(name, finite(col(name))) for name in self.moments}
        )


def fit_product_scalers(series: DataFrame) -> DataFrame:
    """Compute ``min_demand`` and ``max_demand`` per product. Not collected, as it grows with the product count."""
    return series.groupBy("product_category").agg(
        F.min("demand").alias("min_demand"), F.max("demand").alias("max_demand")
    )


def to_unit_range(demand: Column) -> Column:
    """Apply min-max scaling using the row's ``min_demand`` and ``max_demand``, without clipping."""
    return (demand.cast("double") - col("min_demand")) / _demand_range()


def to_demand_units(scaled: Column) -> Column:
    """Convert a scaled value back to demand units, inverting :func:`to_unit_range`."""
    return scaled * _demand_range() + col("min_demand")


def _demand_range() -> Column:
    return expr("if(max_demand = min_demand, 1D, double(max_demand) - min_demand)")
