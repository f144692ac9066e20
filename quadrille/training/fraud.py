"""Training of the autoencoder and isolation forest fraud detectors."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from quadrille.config import Config
from quadrille.functions.numeric import clip
from quadrille.models.autoencoder import fit_autoencoder
from quadrille.models.descent import EpochListener, LossHistory
from quadrille.models.isolation import fit_isolation_forest
from quadrille.models.progress import Progress
from quadrille.models.scorers import (
    DETECTOR_RESULT_COLUMNS,
    FraudModel,
    compare_detectors,
)
from quadrille.operators.encoding import LabelEncoder
from quadrille.operators.features import (
    FRAUD_FEATURES,
    encode_merchants,
    fit_merchant_encoder,
)
from quadrille.operators.metrics import CLASSIFICATION_METRICS
from quadrille.operators.ordering import value_block
from quadrille.operators.quantiles import exact_percentile, percentile_bounds
from quadrille.operators.records import deduplicate
from quadrille.operators.scaling import StandardScaler
from quadrille.operators.splits import TEST, TRAIN, Split, split_stratified
from quadrille.sources.schemas import FRAUD_DETECTION, TRANSACTIONS
from quadrille.sources.storage import materialize
from quadrille.training.run import TrainingRun, require_rows

log = logging.getLogger(__name__)

KEY, LABEL = TRANSACTIONS.key, TRANSACTIONS.label


@dataclass(frozen=True)
class FraudMatrix:
    """Payments with standardised ``features``, and a model containing only the fitted encoder and scaler."""

    rows: DataFrame
    model: FraudModel


def build_full_matrix(payments: DataFrame) -> FraudMatrix:
    """Build the feature matrix from all valid payments, labelled or not, fitting the scaler on all of them."""
    encoder = fit_merchant_encoder(payments)
    inputs_df = _prepare_model_inputs(payments, encoder)
    return _standardise(inputs_df, inputs_df, encoder)


def build_split_matrix(
    payments: DataFrame, config: Config
) -> tuple[FraudMatrix, Split]:
    """Build the feature matrix and a stratified train/test split from valid payments labelled 0 or 1.

    The scaler is fitted on the training set only.
    """
    encoder = fit_merchant_encoder(payments)
    inputs_df = _prepare_model_inputs(payments.filter(col(LABEL).isin(0, 1)), encoder)
    split = split_stratified(inputs_df, KEY, LABEL, config.test_share, config.seed)
    return _standardise(split.rows, split.train, encoder), split


def fit_autoencoder_detector(
    model: FraudModel,
    rows: DataFrame,
    config: Config,
    on_epoch: EpochListener | None = None,
    progress: Progress | None = None,
) -> tuple[FraudModel, LossHistory]:
    """Fit an autoencoder on the non-fraud rows and return the updated model and loss history."""
    non_fraud_df = rows.filter(col(LABEL) == 0)
    row_count = require_rows(non_fraud_df.count(), "usable normal payments")
    num_features = len(FRAUD_FEATURES.names)
    params, seed = config.autoencoder, config.seed
    network, history = fit_autoencoder(
        non_fraud_df,
        row_count,
        key=KEY,
        width=num_features,
        params=params,
        seed=seed,
        on_epoch=on_epoch,
        progress=progress,
    )
    return replace(model, autoencoder=network), history


def fit_forest_detector(
    model: FraudModel, rows: DataFrame, count: int, config: Config
) -> FraudModel:
    """Fit an isolation forest on the ``count`` input rows, ignoring labels, and return the updated model."""
    count = require_rows(count, "usable payments")
    return replace(
        model,
        forest=fit_isolation_forest(
            rows, count, key=KEY, params=config.forest, seed=config.seed
        ),
    )


def calibrate_thresholds(
    model: FraudModel, scored_df: DataFrame, config: Config
) -> FraudModel:
    """Set each detector's threshold to the configured percentile of its scores."""
    specs = {
        "reconstruction_error": (
            "anomaly_threshold",
            config.autoencoder.threshold_percentile,
        ),
        "isolation_forest_score": ("forest_cutoff", config.forest.cutoff_percentile),
    }
    percentiles = {
        column: float(percent)
        for column, (_, percent) in specs.items()
        if column in scored_df.columns
    }
    score_structs = [
        struct(
            lit(specs[column][0]).alias("limit"),
            lit(percentiles[column]).alias("percent"),
            clip(col(column), low, high).alias("score"),
            col(column).between(low, high).alias("is_near"),
        )
        for column, (low, high) in percentile_bounds(scored_df, percentiles).items()
    ]
    unpivoted_df = scored_df.select(inline(array(*score_structs)))
    block = value_block(unpivoted_df.filter("is_near"), "score")
    thresholds_df = exact_percentile(
        unpivoted_df, ["limit", "percent"], "score", col("percent"), block
    )
    return replace(model, **dict(thresholds_df.select("limit", "percentile").collect()))


def train_fraud(payments: DataFrame, run: TrainingRun) -> DataFrame:
    """Train, save and evaluate both detectors. Return their scores and predictions for each valid payment.

    The autoencoder is trained on non-fraud training payments only. The scaler, the isolation forest
    and both thresholds are fitted on the full training set.
    """
    config = run.config
    matrix, split = build_split_matrix(payments, config)
    log.info(
        "%s: %d usable rows to train on and %d to test on",
        FRAUD_DETECTION,
        split.train_rows,
        split.test_rows,
    )
    is_train = col("data_split") == TRAIN
    model, _ = fit_autoencoder_detector(
        matrix.model, matrix.rows.filter(is_train), config, run.log_epoch, run.progress
    )
    model = fit_forest_detector(
        model, matrix.rows.filter(is_train), split.train_rows, config
    )
    scored_df = materialize(
        matrix.rows.withColumns(model.detector_scores("features")).drop("features")
    )
    model = calibrate_thresholds(model, scored_df.filter(is_train), config)
    model.save(run.checkpoint)
    predictions_df = scored_df.withColumns(model.verdicts()).select(
        KEY, "data_split", LABEL, *DETECTOR_RESULT_COLUMNS
    )

    metrics = {}
    for report in sorted(
        compare_detectors(predictions_df.filter(col("data_split") == TEST)).collect()
    ):
        metrics |= {
            f"test_{report.detector}_{name}": report[name]
            for name in CLASSIFICATION_METRICS
        }
    metrics["anomaly_threshold"] = model.anomaly_threshold
    return run.finish("autoencoder", predictions_df, metrics)


def _prepare_model_inputs(payments: DataFrame, encoder: LabelEncoder) -> DataFrame:
    valid_df = deduplicate(
        payments.filter(FRAUD_FEATURES.is_usable()), KEY, *TRANSACTIONS.columns
    )
    feature_columns = [
        column.alias(name) for name, column in FRAUD_FEATURES.model_inputs().items()
    ]
    return materialize(
        encode_merchants(valid_df, encoder).select(KEY, LABEL, *feature_columns)
    )


def _standardise(
    rows: DataFrame, fit_df: DataFrame, encoder: LabelEncoder
) -> FraudMatrix:
    names = FRAUD_FEATURES.names
    scaler = StandardScaler.fit(fit_df, names)
    scaled_df = rows.withColumn(
        "features", scaler.vector({name: col(name) for name in names})
    ).drop(*names)
    return FraudMatrix(scaled_df, FraudModel(encoder, scaler))
