"""Package a saved model as a ``PipelineModel`` over raw records: features, preprocessing, model and decision rule."""

from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from quadrille.models.checkpoints import Checkpoint, MissingCheckpointError
from quadrille.models.endpoints import ENDPOINTS
from quadrille.models.forecaster import DemandModel
from quadrille.models.scorers import DETECTORS, CreditModel, FraudModel, PriceModel
from quadrille.operators.features import FEATURE_SETS, MERCHANT, MERCHANT_CODE
from quadrille.operators.ingestion import parse_lines
from quadrille.operators.series import build_series
from quadrille.sources.schemas import (
    CREDIT_RISK,
    DATASETS,
    DEMAND,
    FRAUD_DETECTION,
    PRICE_PREDICTION,
)
from quadrille.sources.storage import HadoopPath, cached
from quadrille.sources.tables import read_table, write_table
from quadrille.stages.learners import (
    AutoencoderDetectorModel,
    BoostedTreesModel,
    DemandForecasterModel,
    ForestDetectorModel,
)
from quadrille.stages.preparation import (
    DecisionRule,
    FeatureAssembler,
    LabelCoderModel,
    StandardizerModel,
)


def build_pipeline_model(checkpoint: Checkpoint) -> PipelineModel:
    """Build a pipeline that reproduces the output of a trained or imported model, with the same column names."""
    stage_builders = {
        CREDIT_RISK: _build_credit_stages,
        FRAUD_DETECTION: _build_fraud_stages,
        PRICE_PREDICTION: _build_price_stages,
        DEMAND.problem: _build_demand_stages,
    }
    return PipelineModel(stage_builders[checkpoint.problem](checkpoint))


def save_package(checkpoint: Checkpoint, packages_dir: str) -> None:
    build_pipeline_model(checkpoint).write().overwrite().save(
        f"{packages_dir}/{checkpoint.problem}.package"
    )


def load_package(spark: SparkSession, packages_dir: str, problem: str) -> PipelineModel:
    """Load a packaged pipeline. Neither the original checkpoint nor the training tables are required."""
    path = f"{packages_dir}/{problem}.package"
    if not HadoopPath(spark, path).exists():
        raise MissingCheckpointError(f"{packages_dir} has no package for {problem}")
    return PipelineModel.load(path)


def score_lines(
    lines_by_problem: dict[str, DataFrame], packages_dir: str, output_dir: str
) -> DataFrame:
    """Score each problem's CSV lines with its packaged pipeline, then write and return ``file_answers``.

    Lines are parsed by :func:`quadrille.operators.ingestion.parse_lines`. Well-formed lines that are not valid
    model input get the status ``invalid``. All rejected lines are also written, with their raw text, to
    ``file_rejects``.
    """
    result_dfs = [
        _score_problem_lines(df, packages_dir, problem)
        for problem, df in lines_by_problem.items()
    ]
    with cached(reduce(DataFrame.union, result_dfs)) as scored_df:
        rejected_df = scored_df.filter("status != 'ok'").select(
            "file_id", "line_no", "problem", "status", "line_text"
        )
        write_table(rejected_df, output_dir, "file_rejects")
        return write_table(scored_df.drop("line_text"), output_dir, "file_answers")


def _score_problem_lines(
    lines_df: DataFrame, packages_dir: str, problem: str
) -> DataFrame:
    [endpoint] = [
        endpoint for endpoint in ENDPOINTS if endpoint.route.problem == problem
    ]
    parsed_df = parse_lines(
        lines_df, DATASETS[problem], keep_text=True
    ).withColumnRenamed("status", "line_status")
    scored_df = load_package(lines_df.sparkSession, packages_dir, problem).transform(
        parsed_df
    )
    return scored_df.selectExpr(
        "file_id",
        "line_no",
        f"'{problem}' AS problem",
        "if(line_status = 'ok', status, line_status) AS status",
        f"{endpoint.answer} AS answer",
        f"string({endpoint.decision or 'NULL'}) AS decision",
        f"double({'isolation_forest_score' if problem == FRAUD_DETECTION else 'NULL'}) AS isolation_forest_score",
        "if(status = 'ok', NULL, line_text) AS line_text",
    )


def _build_credit_stages(checkpoint: Checkpoint) -> list[Transformer]:
    model = BoostedTreesModel(
        CreditModel.load(checkpoint).trees, loss="logistic", predictionCol="risk_score"
    )
    return _build_tree_stages(model, CREDIT_RISK)


def _build_price_stages(checkpoint: Checkpoint) -> list[Transformer]:
    model = BoostedTreesModel(
        PriceModel.load(checkpoint).trees,
        loss="squared",
        predictionCol="predicted_price",
    )
    return _build_tree_stages(model, PRICE_PREDICTION)


def _build_tree_stages(model: BoostedTreesModel, problem: str) -> list[Transformer]:
    model.setParams(inputNames=list(FEATURE_SETS[problem].names))
    return [
        FeatureAssembler(problem=problem),
        model,
        DecisionRule(problem=problem, inputCol=model["predictionCol"]),
    ]


def _build_fraud_stages(checkpoint: Checkpoint) -> list[Transformer]:
    model = FraudModel.load(checkpoint)
    feature_names = list(FEATURE_SETS[FRAUD_DETECTION].names)
    stages = [
        LabelCoderModel(model.encoder, inputCol=MERCHANT, outputCol=MERCHANT_CODE),
        FeatureAssembler(problem=FRAUD_DETECTION),
        StandardizerModel(model.scaler),
    ]
    if model.forest:
        score_col, flag_col = DETECTORS["isolation_forest"]
        forest = ForestDetectorModel(
            model.forest.trees, limit=model.forest_cutoff, inputNames=feature_names
        )
        stages.append(
            forest.setParams(
                predictionCol=score_col, flagCol=flag_col, limitCol="forest_cutoff"
            )
        )
    if model.autoencoder:
        score_col, flag_col = DETECTORS["autoencoder"]
        autoencoder = AutoencoderDetectorModel(
            model.autoencoder, limit=model.anomaly_threshold
        )
        stages.append(autoencoder.setParams(predictionCol=score_col, flagCol=flag_col))
        stages.append(DecisionRule(problem=FRAUD_DETECTION, inputCol=score_col))
    return stages


def _build_demand_stages(checkpoint: Checkpoint) -> list[Transformer]:
    model = DemandModel.load(checkpoint)
    if model.scalers is None:
        series_df = build_series(
            read_table(checkpoint.spark, checkpoint.folder, DEMAND.table)
        )
        model = replace(model, scalers=model.scalers_for(series_df))
    return [DemandForecasterModel(model)]
