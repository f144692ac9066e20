import json

import pytest

from quadrille import cli
from quadrille.config import DEFAULTS, apply_overrides
from quadrille.sources.schemas import HOMES
from tests.support import append_table_file, make_timestamp, read_arrow_table


def test_run_all_models_and_predict_commands_end_to_end(spark, tmp_path, capsys):
    config_path = tmp_path / "small.toml"
    config_path.write_text("seed = 5\n[price]\ntrees = 2\nmax_depth = 1\n")
    output_args = ["--output", str(tmp_path)]
    cli.main(
        [
            "run-all",
            *output_args,
            "--problems",
            "price_prediction",
            "--size",
            "300",
            "--config",
            str(config_path),
        ]
    )
    metadata = json.loads(
        (tmp_path / "checkpoints" / "price_prediction" / "metadata.json").read_text()
    )
    assert metadata["config_file"] == str(config_path)
    assert metadata["hyperparameters"].items() >= {"trees": 2, "seed": 5}.items()
    assert "test_rmse" in capsys.readouterr().out
    cli.main(["models", *output_args])
    assert "Price Prediction" in capsys.readouterr().out
    cli.main(
        [
            "predict",
            *output_args,
            "--problem",
            "price_prediction",
            "--body",
            '{"bedrooms": 4}',
        ]
    )
    assert "|ok " in capsys.readouterr().out


def test_package_score_and_load_commands(spark, data_dir, tmp_path):
    csv_path = tmp_path / "homes.csv"
    packages_dir = str(tmp_path / "packages")
    csv_path.write_text(",".join(HOMES.columns) + "\n1800,3,2,2000,8000,2,0,3,10.0,\n")
    cli.main(
        [
            "package",
            "--models",
            data_dir,
            "--problems",
            HOMES.problem,
            "--output",
            packages_dir,
        ]
    )
    file_args = [
        "--files",
        str(csv_path),
        "--problem",
        HOMES.problem,
        "--output",
        str(tmp_path),
    ]
    cli.main(["score", *file_args, "--packages", packages_dir])
    assert read_arrow_table(tmp_path, "file_answers")["answer"][0].as_py() > 0
    cli.main(["load", *file_args])
    assert read_arrow_table(tmp_path, "housing_records")["line_no"].to_pylist() == [2]


def test_compact_merges_log_files_and_expire_lists_replaced_files(
    spark, tmp_path, capsys
):
    for seq in range(3):
        append_table_file(
            tmp_path,
            "metric_log",
            [(1, seq, "credit_risk", "loss", 0.5, None, make_timestamp(0))],
        )
    cli.main(
        [
            "compact",
            "--output",
            str(tmp_path),
            "--table",
            "metric_log",
            "--order",
            "run_id",
            "seq",
        ]
    )
    assert (
        capsys.readouterr().out
        == "files_before 3\nfiles_after 1\nrows_before 3\nrows_after 3\n"
    )
    cli.main(["expire", "--output", str(tmp_path), "--hours", "0"])
    assert capsys.readouterr().out.split() == sorted(
        map(str, tmp_path.glob("metric_log.parquet/*"))
    )


def test_job_command_runs_job_by_name(spark, data_dir, tmp_path):
    cli.main(
        ["job", "credit_scorecard", "--tables", data_dir, "--output", str(tmp_path)]
    )
    assert (
        read_arrow_table(tmp_path, "credit_scorecard").num_rows
        == read_arrow_table(data_dir, "loans").num_rows
    )


def test_ingest_loads_valid_rows_and_rejects_malformed_rows(spark, tmp_path):
    # Synthetic test data with a deliberately malformed row.
    csv_path = tmp_path / "in.csv"
    csv_path.write_text(
        "date,product_category,demand,is_holiday\n2025-01-01,tea,5,0\n2025-01-02,tea,?,0\n"
    )
    cli.main(
        [
            "ingest",
            "--files",
            str(csv_path),
            "--problem",
            "demand_forecasting",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_arrow_table(tmp_path, "daily_demand_records")["demand"].to_pylist() == [
        5
    ]
    assert read_arrow_table(tmp_path, "daily_demand_rejects")[
        "line_no"
    ].to_pylist() == [3]


def test_unknown_config_parameter_raises():
    with pytest.raises(ValueError, match="no parameter tress"):
        apply_overrides(DEFAULTS, {"credit": {"tress": 5}})
