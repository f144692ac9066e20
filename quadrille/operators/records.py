"""Skew-resistant deduplication, latest-record selection and lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quadrille.session import get_parallelism

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_ROW = 32
_SALT_BUCKETS = 8


def deduplicate(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key with the given columns, assuming rows that share a key are exact duplicates.

    Only the selected columns are shuffled, and duplicates are combined map-side before the shuffle.
    """
    return rows.select(key, *columns).distinct()


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Uses an aggregate rather than a window to reduce hot keys map-side."""
    value_columns = [name for name in rows.columns if name not in keys]
    # This runs as a sort aggregate, so a leading hash avoids most string comparisons on the keys.
    grouped = rows.groupBy(F.hash(*keys), *keys)
    return grouped.agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest")
    ).select(*keys, "_latest.*")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that has unique join keys but may be too large to broadcast.

    Rows are salted by ``spread_by`` to distribute hot keys. The salt also forces a dedicated shuffle
    on both sides, which adaptive query execution (AQE) needs to split any remaining skewed partitions.
    Spark broadcasts the table instead if its measured size is small enough.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(_SALT_BUCKETS)))
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, *, spread_by: str) -> DataFrame:
    """Return the rows whose string key appears in the single column of ``keys_df``.

    The key set is measured up front and broadcast if small, so the rows are filtered without a shuffle.
    AQE would only switch to a broadcast join after it had started shuffling them.
    """
    [key], distinct_keys = keys_df.columns, keys_df.distinct()
    [[size_bytes]] = distinct_keys.agg(
        F.sum(octet_length(key) + _BYTES_PER_ROW)
    ).collect()
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(distinct_keys), key, "left_semi")
    return salted_join(rows, distinct_keys, [key], spread_by=spread_by, how="inner")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size."""
    return rows.repartition(get_parallelism(rows.sparkSession), xxhash64(*keys))
