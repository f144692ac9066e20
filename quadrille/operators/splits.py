"""Seeded, exact-size train/test splits and seeded random ordering.

The test set consists of the rows with the smallest key hashes. Two small aggregates find the cutoff
hash, and each row is then compared against it, so the full table is not shuffled. Keys must be
unique.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from quadrille.functions.arrays import map_lookup
from quadrille.functions.draws import seeded_hash
from quadrille.operators.ordering import (
    block_bits,
    hash_block,
    with_row_number,
    with_sorted_row_number,
)
from quadrille.operators.records import salted_join

TRAIN, TEST = "train", "test"
MAX_AUTO_CLASSES = 10
# Cutoffs are inlined as literals for up to this many classes; above that, rows are ranked and joined to quotas.
MAX_LITERAL_CLASSES = 32


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``data_split`` column, and its train and test row counts."""

    rows: DataFrame
    method: str
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("data_split") == TRAIN)


def split_randomly(df: DataFrame, key: str, test_share: float, seed: int) -> Split:
    """Hold out exactly ``ceil(test_share * n)`` rows."""
    return _split(df, key, lit(0), "random", test_share, seed)


def split_stratified(
    df: DataFrame, key: str, label: str, test_share: float, seed: int
) -> Split:
    """Hold out exactly ``ceil(test_share * n)`` of the labelled rows, preserving class proportions."""
    return _split(
        df.filter(isnotnull(label)), key, col(label), "stratified", test_share, seed
    )


def split_by_target(
    df: DataFrame, key: str, target: str, test_share: float, seed: int
) -> Split:
    """Split the rows with a non-null target, stratifying if it has at most ten distinct values."""
    labelled_df = df.filter(isnotnull(target))
    if (
        len(labelled_df.select(target).distinct().take(MAX_AUTO_CLASSES + 1))
        <= MAX_AUTO_CLASSES
    ):
        return split_stratified(labelled_df, key, target, test_share, seed)
    return split_randomly(labelled_df, key, test_share, seed)


def sample_exactly(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Add ``is_chosen``, which is true for exactly ``sample_size`` random rows."""
    return _mark_sample(
        df, seeded_hash(seed, "sample", key), lit(0), lambda total: sample_size
    )[0]


def shuffle_rows(
    df: DataFrame, key: str, seed: int, within: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``shuffle_no``, the row's 0-based position in an independent random ordering of each ``within`` group."""
    hashed_df = df.withColumn("_hash", seeded_hash(seed, "shuffle", *within, key))
    block = hash_block(df.sparkSession, "_hash")
    return with_row_number(
        hashed_df, within, block, ["_hash"], "shuffle_no", first=0
    ).drop("_hash")


def assign_batches(
    df: DataFrame, key: str, batch_size: int, epochs: int, seed: int
) -> DataFrame:
    """Replicate the rows per ``epoch_no`` and add ``batch_no``. Only an epoch's last batch may be partial."""
    replicated_df = df.withColumn(
        "epoch_no", explode(expr(f"sequence(0L, {epochs - 1}L)"))
    )
    shuffled_df = shuffle_rows(replicated_df, key, seed, within=("epoch_no",))
    return shuffled_df.withColumn(
        "batch_no", expr(f"shuffle_no div {batch_size}")
    ).drop("shuffle_no")


def allocate_quotas(
    sample_size: int, class_sizes: Mapping[object, int]
) -> dict[object, int]:
    """Allocate proportional class quotas using the largest remainder method. Ties go to the smaller label."""
    total = sum(class_sizes.values())
    quotas = {label: sample_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total), label),
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _split(
    df: DataFrame, key: str, stratum: Column, method: str, test_share: float, seed: int
) -> Split:
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def get_test_size(total: int) -> int:
        return math.ceil(Fraction(str(test_share)) * total)

    marked_df, total = _mark_sample(
        df, seeded_hash(seed, "split", key), stratum, get_test_size
    )
    split_df = marked_df.select(
        *df.columns, when(col("is_chosen"), TEST).otherwise(TRAIN).alias("data_split")
    )
    return Split(split_df, method, total - get_test_size(total), get_test_size(total))


def _mark_sample(
    df: DataFrame,
    key_hash: Column,
    stratum: Column,
    get_sample_size: Callable[[int], int],
) -> tuple[DataFrame, int]:
    """Flag a stratified sample of ``get_sample_size(n)`` rows as ``is_chosen``. Return all rows and their count n."""
    spark = df.sparkSession
    hashed_df = df.withColumns(
        {"_class": stratum, "_hash": key_hash, "_range": hash_block(spark, key_hash)}
    )
    histograms = defaultdict(dict)
    block_counts = hashed_df.groupBy("_class", "_range").count()
    for label, block, count in block_counts.take(
        (MAX_LITERAL_CLASSES << block_bits(spark)) + 1
    ):
        histograms[label][block] = count
    if len(histograms) > MAX_LITERAL_CLASSES:
        total = df.count()
        marked_df = _mark_by_rank(hashed_df, get_sample_size(total), total)
    else:
        class_sizes = {
            label: sum(histogram.values()) for label, histogram in histograms.items()
        }
        total = sum(class_sizes.values())
        marked_df = _mark_by_cutoff(
            hashed_df, histograms, allocate_quotas(get_sample_size(total), class_sizes)
        )
    return marked_df.select(*df.columns, "is_chosen"), total


def _mark_by_cutoff(
    hashed_df: DataFrame,
    histograms: Mapping[object, Mapping[int, int]],
    quotas: Mapping[object, int],
) -> DataFrame:
    """Flag the rows at or below their class's cutoff hash, sorting only the block that contains the cutoff."""
    cutoff_positions = {
        label: _locate_rank(histograms[label], quota)
        for label, quota in quotas.items()
        if quota
    }
    if not cutoff_positions:
        return hashed_df.withColumn("is_chosen", lit(False))
    cutoff_position = map_lookup("_class", cutoff_positions)
    cutoffs = (
        hashed_df.filter(col("_range") == cutoff_position[0])
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy("_class", "_range").orderBy("_hash")),
        )
        .filter(col("_place") == cutoff_position[1])
        .select("_class", "_hash")
    )
    is_chosen = col("_hash") <= map_lookup("_class", dict(cutoffs.collect()))
    return hashed_df.withColumn("is_chosen", coalesce(is_chosen, lit(False)))


def _mark_by_rank(hashed_df: DataFrame, sample_size: int, total: int) -> DataFrame:
    """Flag the same sample as :func:`_mark_by_cutoff` for any number of classes.

    Applies the logic of :func:`allocate_quotas` to a DataFrame instead of running it on the driver.
    """
    numerator_sql = f"CAST(count AS decimal(19, 0)) * {sample_size}"
    classes = hashed_df.groupBy("_class").count()
    classes = classes.selectExpr(
        "_class",
        f"{numerator_sql} div {total} AS _quota",
        f"-({numerator_sql} % {total}) AS _shortfall",
    )
    classes = with_sorted_row_number(classes, [], ["_shortfall", "_class"], "_turn")
    [[allocated]] = classes.agg(F.sum("_quota")).collect()
    ranked_df = with_row_number(
        hashed_df, ["_class"], col("_range"), ["_hash"], "_place"
    )
    is_chosen = expr(f"_place <= _quota + int(_turn <= {sample_size - allocated})")
    return salted_join(ranked_df, classes, ["_class"], spread_by="_hash").withColumn(
        "is_chosen", is_chosen
    )


def _locate_rank(histogram: Mapping[int, int], rank: int) -> list[int]:
    """Return the block containing the row with the given rank, and the row's rank within that block."""
    for block, count in sorted(histogram.items()):
        if rank <= count:
            return [block, rank]
        rank -= count
    raise ValueError("cannot choose more rows than there are")
