"""Feature engineering, encoding and scaling for the loan, transaction and home tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from quadrille.config import DEFAULTS, Config
from quadrille.operators.encoding import LabelEncoder
from quadrille.operators.features import (
    CREDIT_FEATURES,
    FRAUD_FEATURES,
    MERCHANT,
    PRICE_FEATURES,
    FeatureSet,
    clip_loans,
    encode_merchants,
    fit_merchant_encoder,
)
from quadrille.operators.records import deduplicate
from quadrille.operators.scaling import StandardScaler
from quadrille.operators.splits import TRAIN
from quadrille.sources.schemas import HOMES, LOANS, TRANSACTIONS
from quadrille.sources.storage import resolve_output_folder
from quadrille.sources.tables import read_table
from quadrille.training.fraud import build_split_matrix

CATEGORICAL_COLUMNS = ("merchant_category", "is_online", "hour_of_day", "card_brand")
HOME_MEASURES = (
    "square_feet",
    "bedrooms",
    "bathrooms",
    "year_built",
    "lot_size_sqft",
    "garage_spaces",
    "proximity_to_city_center",
)


def credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan-to-income ratio, credit utilisation, employment stability and credit tier for each application."""
    return read_table(spark, data_dir, LOANS.table).select(
        LOANS.key, *CREDIT_FEATURES.engineered()
    )


def housing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute property age, room count, area ratios, and garage and luxury flags for each home."""
    return read_table(spark, data_dir, HOMES.table).select(
        HOMES.key, *PRICE_FEATURES.engineered()
    )


def fraud_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute merchant code, log amount, and night and weekend flags for each transaction, and save the encoder."""
    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    encoder = fit_merchant_encoder(transactions)
    encoder.save(resolve_output_folder(spark, output_dir))
    deduplicated = deduplicate(
        transactions,
        TRANSACTIONS.key,
        "transaction_amount",
        MERCHANT,
        "hour_of_day",
        "day_of_week",
    )
    return encode_merchants(deduplicated, encoder).select(
        TRANSACTIONS.key, *FRAUD_FEATURES.engineered()
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled feature vector and label for each valid loan, transaction and home."""

    def build_vectors(records: DataFrame, feature_set: FeatureSet) -> DataFrame:
        dataset = feature_set.dataset
        valid_records = records.filter(feature_set.is_usable())
        return valid_records.select(
            lit(dataset.problem), dataset.key, feature_set.vector(), dataset.label
        )

    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    deduplicated = deduplicate(transactions, TRANSACTIONS.key, *TRANSACTIONS.columns)
    vector_dfs = [
        build_vectors(read_table(spark, data_dir, LOANS.table), CREDIT_FEATURES),
        build_vectors(
            encode_merchants(deduplicated, fit_merchant_encoder(transactions)),
            FRAUD_FEATURES,
        ),
        build_vectors(read_table(spark, data_dir, HOMES.table), PRICE_FEATURES),
    ]
    return reduce(DataFrame.union, vector_dfs).toDF(
        "problem", "record_id", "features", "target"
    )


def fraud_training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Split and standardise labelled transactions for the fraud detectors, and save the encoder and scaler."""
    matrix, _ = build_split_matrix(
        read_table(spark, data_dir, TRANSACTIONS.table), config
    )
    folder = resolve_output_folder(spark, output_dir)
    matrix.model.encoder.save(folder)
    matrix.model.scaler.save(spark, folder)
    is_normal_train = f"data_split = '{TRAIN}' AND is_fraud = 0 AS is_normal_train"
    return matrix.rows.selectExpr(
        "txn_id", "data_split", "is_fraud", "features", is_normal_train
    )


def label_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: tuple[str, ...] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Label-encode transaction columns in sorted label order and save the encoder. Missing columns are skipped."""
    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    encoder = LabelEncoder.fit(transactions, columns)
    encoder.save(resolve_output_folder(spark, output_dir))
    deduplicated = deduplicate(transactions, TRANSACTIONS.key, *encoder.sizes)
    return encoder.transform(deduplicated, TRANSACTIONS.key).drop(*encoder.sizes)


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on homes with a non-null price, then standardise ``HOME_MEASURES`` for all homes."""
    homes = read_table(spark, data_dir, HOMES.table).withColumn(
        "is_fit_row", isnotnull(HOMES.label)
    )
    scaler = StandardScaler.fit(homes.filter("is_fit_row"), HOME_MEASURES)
    scaler.save(spark, resolve_output_folder(spark, output_dir))
    return scaler.transform(homes).select(HOMES.key, "is_fit_row", *HOME_MEASURES)


def income_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's income z-score from the mean and population standard deviation of all applicants."""
    incomes = read_table(spark, data_dir, LOANS.table).selectExpr(
        LOANS.key, "annual_income AS income_z"
    )
    return StandardScaler.fit(incomes, ["income_z"]).transform(incomes)


def clip_loan_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each loan's inputs to their valid ranges and count the clipped values."""
    return clip_loans(read_table(spark, data_dir, LOANS.table).drop(LOANS.label))
