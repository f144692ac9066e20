"""Label encoding: cast a column's distinct values to strings and index them from 0 in code point order."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    when,
)

from quadrille.operators.ordering import with_sorted_row_number
from quadrille.operators.records import salted_join
from quadrille.sources.schemas import TABLE_SCHEMAS
from quadrille.sources.storage import materialize
from quadrille.sources.tables import read_table, write_table

CODES_TABLE = "label_codes"
MAX_BROADCAST_VALUES = 20_000
MAX_BROADCAST_CHARACTERS = 4_000_000


@dataclass(frozen=True)
class LabelEncoder:
    """A (column_name, value, code) lookup table and the cardinality of each column.

    Lookup tables within the size limits are broadcast; larger ones use distributed ranking and a salted join.
    """

    codes: DataFrame
    sizes: Mapping[str, int]
    is_small: bool

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        """Fit all columns in one scan, skipping any that are missing from the input."""
        present = [name for name in columns if name in rows.columns]
        value_map = create_map(
            *(
                item
                for name in present
                for item in (lit(name), col(name).cast("string"))
            )
        )
        values = (
            rows.select(explode(value_map).alias("column_name", "value"))
            .filter("value IS NOT NULL")
            .distinct()
        )
        return cls._if_small(values, present) or cls._large(
            materialize(
                with_sorted_row_number(
                    values, ["column_name"], ["value"], "code", first=0
                )
            ),
            present,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, columns: Sequence[str]) -> Self:
        """Load an encoder that no longer depends on ``folder``. Large encoders are copied to shared storage."""
        codes = read_table(spark, folder, CODES_TABLE)
        return cls._if_small(codes.drop("code"), columns) or cls._large(
            materialize(codes), columns
        )

    def save(self, folder: str) -> None:
        write_table(
            self.codes.coalesce(1) if self.is_small else self.codes, folder, CODES_TABLE
        )

    def transform(self, rows: DataFrame, key: str, suffix: str = "_code") -> DataFrame:
        """Add a code column per fitted column. Nulls stay null; unseen values map to the column's cardinality."""
        for name, cardinality in self.sizes.items():
            codes = self.codes.filter(col("column_name") == name).selectExpr(
                "value AS _value", "code AS _code"
            )
            keyed = rows.withColumn("_value", col(name).cast("string"))
            if self.is_small:
                joined = keyed.join(broadcast(codes), "_value", "left")
            else:
                joined = salted_join(keyed, codes, ["_value"], spread_by=key)
            code = when(isnotnull(name), coalesce("_code", lit(cardinality)))
            rows = joined.withColumn(name + suffix, code).drop("_value", "_code")
        return rows

    @classmethod
    def _if_small(cls, values: DataFrame, columns: Sequence[str]) -> Self | None:
        pairs = values.take(MAX_BROADCAST_VALUES + 1)
        if (
            len(pairs) > MAX_BROADCAST_VALUES
            or sum(len(value) for _, value in pairs) > MAX_BROADCAST_CHARACTERS
        ):
            return None
        sizes, codes = Counter(), []
        for name, value in sorted(pairs):
            codes.append({"column_name": name, "value": value, "code": sizes[name]})
            sizes[name] += 1
        table = pa.Table.from_pylist(
            codes,
            pa.schema({"column_name": "string", "value": "string", "code": "int64"}),
        )
        codes_df = values.sparkSession.createDataFrame(
            table, TABLE_SCHEMAS[CODES_TABLE]
        )
        return cls(codes_df, {name: sizes[name] for name in columns}, is_small=True)

    @classmethod
    def _large(cls, codes: DataFrame, columns: Sequence[str]) -> Self:
        sizes = dict(codes.groupBy("column_name").count().collect())
        return cls(
            codes, {name: sizes.get(name, 0) for name in columns}, is_small=False
        )
