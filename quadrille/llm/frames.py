"""DataFrame and Column helpers shared by the corpus operators."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructType

MAX_BROADCAST_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array lambdas."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names.

    Passing the struct through ``explode`` prevents downstream filters and projections from recomputing it.
    """
    temp_col = temp_column_name()
    df = rows.withColumn(temp_col, explode(array(struct_col)))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate in-memory size: 8 bytes per row and field, plus the string length of non-numeric, non-boolean values."""
    renamed_df = table.toDF(*(f"c{index}" for index in range(len(table.columns))))
    var_width_cols = [
        field.name
        for field in renamed_df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    lengths = [
        zeroifnull(octet_length(col(name).cast("string"))) for name in var_width_cols
    ]
    [[size]] = renamed_df.agg(
        zeroifnull(
            F.sum(sum(lengths, lit(8 + 8 * len(renamed_df.columns)).cast("long")))
        )
    ).collect()
    return size


def is_small(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast. This scans the table once."""
    return estimate_table_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table to avoid shuffling the texts joined to it. Larger tables use a shuffle join."""
    return broadcast(table) if is_small(table) else table


def literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Build an array-of-structs literal from a small number of rows."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return from_json(lit(records_json), ArrayType(struct_type))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literal rows that Spark can read without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(inline(literal_rows(rows, schema)))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap. Plans are evaluated lazily, so the setting must stay in place.
    Jobs call this, but operators do not. Consider calling it when running operators directly on long texts.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release unused Arrow memory before and after it runs. Reused workers would otherwise retain it."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        pa.default_memory_pool().release_unused()
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Split texts into consecutive slices to bound memory use. Each exceeds ``slice_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        (lengths.cumsum() - lengths) // slice_bytes,
        return_index=True,
        return_counts=True,
    )
    return (
        texts.slice(start, count) for start, count in zip(starts, counts, strict=True)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets (each start, then the final end). Nulls are treated as empty."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary_array.offset :][
        : len(binary_array) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_byte_buffer(
    data: bytes | np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """Build a binary or string Arrow array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, buffers)
