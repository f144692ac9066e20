"""Reproducible train/test splits, shuffles and mini-batch assignment."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quadrille.config import DEFAULTS, Config
from quadrille.operators.records import deduplicate
from quadrille.operators.splits import (
    assign_batches,
    shuffle_rows,
    split_by_target,
    split_randomly,
    split_stratified,
)
from quadrille.sources.schemas import HOMES, LOANS, TRANSACTIONS, Dataset
from quadrille.sources.tables import read_table

AUTO_SPLIT_TARGETS = (
    (LOANS, "is_default"),
    (HOMES, "neighborhood_tier"),
    (HOMES, "price"),
)


def random_split(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Randomly assign each home to train or test, with an exact test set size."""
    homes = read_table(spark, data_dir, HOMES.table).select(HOMES.key)
    return split_randomly(homes, HOMES.key, config.test_share, config.seed).rows


def stratified_split(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Assign each labelled transaction to train or test, preserving the fraud rate in both sets."""
    transactions = _payment_labels(spark, data_dir)
    return split_stratified(
        transactions,
        TRANSACTIONS.key,
        TRANSACTIONS.label,
        config.test_share,
        config.seed,
    ).rows


def auto_split(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Build a split for each of ``AUTO_SPLIT_TARGETS``: stratified if it looks categorical, random otherwise."""

    def split_dataset(dataset: Dataset, target: str) -> DataFrame:
        records = read_table(spark, data_dir, dataset.table)
        split = split_by_target(
            records, dataset.key, target, config.test_share, config.seed
        )
        return split.rows.select(
            lit(target), dataset.key, lit(split.method), "data_split"
        )

    splits = [split_dataset(dataset, target) for dataset, target in AUTO_SPLIT_TARGETS]
    return reduce(DataFrame.union, splits).toDF(
        "target_name", "record_id", "split_method", "data_split"
    )


def seeded_shuffle(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return each transaction's position in a seeded random permutation."""
    shuffled = shuffle_rows(
        _payment_labels(spark, data_dir), TRANSACTIONS.key, config.seed
    )
    return shuffled.select(TRANSACTIONS.key, "shuffle_no", TRANSACTIONS.label)


def minibatch_assign(
    spark: SparkSession, data_dir: str, epochs: int = 3, config: Config = DEFAULTS
) -> DataFrame:
    """Assign non-fraud transactions to mini-batches, reshuffling for each epoch."""
    non_fraud = (
        _payment_labels(spark, data_dir)
        .filter(col(TRANSACTIONS.label) == 0)
        .select(TRANSACTIONS.key)
    )
    batches = assign_batches(
        non_fraud, TRANSACTIONS.key, config.autoencoder.batch_size, epochs, config.seed
    )
    return batches.select("epoch_no", TRANSACTIONS.key, "batch_no")


def _payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(
        read_table(spark, data_dir, TRANSACTIONS.table),
        TRANSACTIONS.key,
        TRANSACTIONS.label,
    )
