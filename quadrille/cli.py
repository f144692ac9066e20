"""Generate data, train and summarize the four models, or run any single job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quadrille.config import DEFAULTS, Config, load_config
from quadrille.models.checkpoints import Checkpoint
from quadrille.models.endpoints import ENDPOINTS, Endpoint
from quadrille.operators.ingestion import ingest_file, ingest_lines
from quadrille.operators.requests import validate_requests
from quadrille.operators.uploads import build_dashboard, parse_metadata
from quadrille.plans import (
    backtests,
    csv_exchange,
    evaluation,
    features,
    fitting,
    forecasts,
    formulas,
    generation,
    history,
    profiles,
    requests,
    runs,
    scoring,
    series,
    splits,
    training,
    workspaces,
)
from quadrille.session import build_session
from quadrille.sources.csv_files import read_lines
from quadrille.sources.results import (
    read_metadata_files,
    results_folder,
    summarize_results,
)
from quadrille.sources.schemas import DATASETS, DEMAND, PROBLEMS, TABLE_SCHEMAS
from quadrille.sources.storage import scratch_run
from quadrille.sources.tables import write_table
from quadrille.stages.packages import save_package, score_lines
from quadrille.streaming import serving, tracking
from quadrille.streaming.history import read_forecast_history
from quadrille.streaming.rollout import Rollout
from quadrille.streaming.sinks import Pace
from quadrille.streaming.upkeep import compact_table, expire_folder
from quadrille.training import suite

_JOB_MODULES = (
    generation,
    csv_exchange,
    profiles,
    features,
    splits,
    series,
    history,
    training,
    fitting,
    scoring,
    forecasts,
    formulas,
    requests,
    evaluation,
    backtests,
    runs,
    workspaces,
    serving,
    tracking,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
_MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quadrille").setLevel(logging.INFO)
    spark = build_session(options.master)
    # Without an output folder, the job's result is stored in its scratch tables, so keep them.
    with scratch_run(spark, keep=not options.output):
        result_df = options.command(spark, options)
        if result_df is not None:
            result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write synthetic datasets to OUTPUT/data/raw."""
    for problem in options.problems:
        size = suite.DEFAULT_SIZES[problem] if options.size is None else options.size
        suite.generate_dataset(
            spark,
            options.output,
            problem,
            size,
            _resolve_config(options).seed,
            _resolve_config(options).resume,
        )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train models on the CSV datasets in OUTPUT/data/raw, or on Parquet tables."""
    if options.tables:
        return training.train_all_models(
            spark,
            options.tables,
            options.output,
            _resolve_config(options),
            options.problems,
        )
    datasets = suite.read_raw_data(spark, options.output, options.problems)
    return suite.train_models(spark, datasets, options.output, _resolve_config(options))


def _run_all(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Generate, train and summarize, stopping at the first stage that fails."""
    _generate(spark, options)
    return _train(spark, options)


def _summarize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Combine the metrics files in OUTPUT/results into comparison_summary.csv."""
    return summarize_results(spark, results_folder(options.output))


def _models(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the trained models in OUTPUT."""
    return build_dashboard(
        parse_metadata(read_metadata_files(spark, options.output)), []
    )


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score one JSON request with a model in OUTPUT. Forecasts use the demand history the model was trained on."""
    endpoint = _get_endpoint(options)

    def read_history(window: int) -> DataFrame:
        if options.tables:
            return read_forecast_history(spark, options.tables, window)
        return suite.read_raw_data(spark, options.output, [DEMAND.problem])[
            DEMAND.problem
        ]

    request_row = (0, None, endpoint.route.path, options.body)
    request_df = validate_requests(
        spark.createDataFrame([request_row], TABLE_SCHEMAS["scoring_requests"]),
        [endpoint.route],
    )
    return endpoint.open(spark, options.output, read_history)(request_df)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Parse CSV lines into typed records and quarantine the invalid ones."""
    ingested_df = ingest_lines(
        read_lines(spark, options.files), DATASETS[options.problem], options.output
    )
    return ingested_df.groupBy("status").count()


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a well-formed CSV file of any size, with support for multiline quoted fields."""
    return ingest_file(spark, options.files, DATASETS[options.problem], options.output)


def _package(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the models in MODELS to OUTPUT as pipelines that take raw records."""
    for problem in options.problems:
        save_package(Checkpoint.current(spark, options.models, problem), options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score CSV files of loans, payments or homes with a packaged model and quarantine invalid lines."""
    scored_df = score_lines(
        {options.problem: read_lines(spark, options.files)},
        options.packages,
        options.output,
    )
    return scored_df.groupBy("status", "decision").count()


def _serve(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve a stream of requests with a model in MODELS, pinned to one version until it is switched."""
    rollout = Rollout(spark, _get_endpoint(options), options.models, options.output)
    return rollout.serve(
        options.tables, Pace(interval=options.interval), options.history
    )


def _switch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Switch the service writing to OUTPUT to another model version (default: the latest)."""
    print(
        Rollout(spark, _get_endpoint(options), options.models, options.output).switch(
            options.version
        )
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files of an append-only table in OUTPUT and print file and row counts before and after."""
    for name, count in asdict(
        compact_table(spark, options.output, options.table, options.order)
    ).items():
        print(name, count)


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Expire old versions in OUTPUT and print the paths safe to delete, including scratch data of finished runs."""
    for path in expire_folder(
        spark, options.output, timedelta(hours=options.hours), options.keep
    ).left:
        print(path)


def _get_endpoint(options: argparse.Namespace) -> Endpoint:
    return next(
        endpoint for endpoint in ENDPOINTS if endpoint.route.problem == options.problem
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    candidate_kwargs = {
        "output_dir": options.output,
        "model_dir": options.models,
        "history_dir": options.history,
        "config": _resolve_config(options),
        "seed": _resolve_config(options).seed,
        "pace": Pace(interval=options.interval),
    }
    result_df = job(
        spark,
        options.tables,
        **{
            name: value
            for name, value in candidate_kwargs.items()
            if name in job_params
        },
    )
    if options.output and "output_dir" not in job_params:
        return write_table(result_df, options.output, options.job)
    return result_df


def _resolve_config(options: argparse.Namespace) -> Config:
    config = load_config(options.config) if options.config else DEFAULTS
    config = replace(config, resume=True) if options.resume else config
    return config if options.seed is None else replace(config, seed=options.seed)


_OPTIONS = {
    "output": {"help": "folder for datasets, checkpoints and results"},
    "tables": {"help": "folder of Parquet input tables"},
    "files": {"help": "a CSV file, a folder of them, or a pattern"},
    "body": {
        "default": "{}",
        "help": "a JSON object; absent fields take their defaults",
    },
    "problem": {"choices": PROBLEMS},
    "problems": {
        "nargs": "+",
        "choices": PROBLEMS,
        "default": PROBLEMS,
        "help": "default: all four",
    },
    "size": {"type": int, "help": "rows per dataset; for demand, products"},
    "seed": {"type": int},
    "config": {"help": "TOML file that overrides training parameters"},
    "models": {
        "help": "output folder of a training run; default: the models stored with the tables"
    },
    "history": {
        "help": "folder with the daily_demand table that forecasts read; default: that of the tables"
    },
    "interval": {
        "help": 'keep a stream running, with a batch every so often, such as "30 seconds"'
    },
    "resume": {
        "action": "store_true",
        "help": "skip the datasets and models that an earlier attempt has finished",
    },
    "packages": {"help": "output folder of the package command"},
    "version": {"type": int, "help": "the number of a published model"},
    "table": {"help": "such as metric_log or served_answers"},
    "order": {
        "nargs": "+",
        "default": (),
        "help": "columns to sort the merged files by",
    },
    "hours": {
        "type": float,
        "help": "how long ago something must have been replaced or finished",
    },
    "keep": {"type": int, "help": "versions of each model that stay; default: all"},
}
# Command name -> (handler, required options, optional options).
_COMMANDS = {
    "generate": (_generate, ["output"], ["problems", "size", "seed"]),
    "train": (_train, ["output"], ["problems", "tables", "config", "seed", "resume"]),
    "summarize": (_summarize, ["output"], []),
    "run-all": (_run_all, ["output"], ["problems", "size", "config", "seed", "resume"]),
    "models": (_models, ["output"], []),
    "predict": (_predict, ["output", "problem"], ["body", "tables"]),
    "ingest": (_ingest, ["files", "problem", "output"], []),
    "load": (_load, ["files", "problem", "output"], []),
    "package": (_package, ["models", "output"], ["problems"]),
    "score": (_score, ["files", "problem", "packages", "output"], []),
    "serve": (
        _serve,
        ["tables", "problem", "models", "output"],
        ["history", "interval"],
    ),
    "switch": (_switch, ["problem", "models", "output"], ["version"]),
    "compact": (_compact, ["output", "table"], ["order"]),
    "expire": (_expire, ["output", "hours"], ["keep"]),
}
# Job parameter -> CLI option, exposed only for jobs that accept the parameter.
_JOB_OPTIONS = {
    "config": "config",
    "seed": "seed",
    "model_dir": "models",
    "history_dir": "history",
    "pace": "interval",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrille", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.set_defaults(**dict.fromkeys(_OPTIONS))
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, required, optional) in _COMMANDS.items():
        _add_options(
            subparsers.add_parser(name, help=command.__doc__),
            command,
            required,
            optional,
        )
    job_command_parser = subparsers.add_parser(
        "job", help="Run one job on a folder of tables."
    )
    job_subparsers = job_command_parser.add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        job_params = inspect.signature(job).parameters
        optional = [
            option
            for parameter, option in _JOB_OPTIONS.items()
            if parameter in job_params
        ]
        job_parser = job_subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _add_options(job_parser, _run_job, ["tables"], ["output", *optional])
    return parser


def _add_options(
    parser: argparse.ArgumentParser,
    command: Callable,
    required: list[str],
    optional: list[str],
) -> None:
    parser.set_defaults(command=command)
    for name in required + optional:
        parser.add_argument(f"--{name}", required=name in required, **_OPTIONS[name])
