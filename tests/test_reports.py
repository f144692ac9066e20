import json
from datetime import UTC, datetime, timedelta

import pytest

from quadrille.config import DEFAULTS, apply_overrides
from quadrille.plans import runs, workspaces
from tests.support import (
    NAN,
    append_table_file,
    assert_same_rows,
    make_timestamp,
    settings,
    to_sorted_tuples,
)

FRAUD_METADATA_PATH = "checkpoints/fraud_detection/metadata.json"


def make_loss_curve(run_id, losses, stride=1):
    return [
        (
            run_id,
            n,
            "fraud_detection",
            "train_loss",
            loss,
            n * stride,
            make_timestamp(0),
        )
        for n, loss in enumerate(losses)
    ]


def write_uploads(folder, files):
    rows = [
        (upload_id, workspace, path, make_timestamp(upload_id), text)
        for upload_id, (workspace, path, text) in enumerate(files)
    ]
    return append_table_file(folder, "workspace_files", rows + rows[:1])


def read_csv_text(folder):
    return "".join(path.read_text() for path in sorted(folder.glob("*.csv")))


def test_early_stopping(spark, tmp_path):
    metric_rows = [
        *make_loss_curve(1, [3, 2, 2, 2.5, 1]) * 2,
        *make_loss_curve(2, [None, NAN, 1]),
        *make_loss_curve(3, [3, 4, 2, 5], stride=10_000),
        *make_loss_curve(4, [1] * 50, stride=3_000),
        *make_loss_curve(5, [3, 4, 4]),
        (5, 9, "fraud_detection", "train_loss", 1, 1, make_timestamp(0)),
        (6, 0, "credit_risk", "train_loss", 1, 0, make_timestamp(0)),
    ]
    config = apply_overrides(DEFAULTS, {"autoencoder": {"patience": 2}})
    assert_same_rows(
        runs.early_stopping(
            spark, append_table_file(tmp_path, "metric_log", metric_rows), config
        ).drop("problem"),
        [
            (1, 3, True, 1, 2.0, 2.5),
            (2, 1, True, None, None, None),
            (3, 30_000, False, 20_000, 2.0, 5.0),
            (4, 6_000, True, 0, 1.0, 1.0),
            (5, 2, False, 1, 1.0, 4.0),
        ],
    )


def test_later_run_overwrites_exported_results(spark, tmp_path):
    special_chars_name = "../a b+c%=*é"
    initial_rows = [
        (1, 0, "credit_risk", "old", 1, None, make_timestamp(0)),
        (9, 0, special_chars_name, "", None, None, make_timestamp(0)),
    ]
    folder = append_table_file(tmp_path, "metric_log", initial_rows)
    runs.export_latest_results(spark, folder, folder)
    entries = enumerate([("z", 1), ("a,b", 2), ("z", NAN)])
    append_table_file(
        tmp_path,
        "metric_log",
        [
            (0, seq, "credit_risk", *entry, None, make_timestamp(5 - seq))
            for seq, entry in entries
        ],
    )

    exported_df = runs.export_latest_results(spark, folder, folder)
    expected = [
        ("credit_risk", "z", 0, 1, None),
        ("credit_risk", "a,b", 0, 2, 2.0),
        (special_chars_name, "", 9, 1, None),
    ]
    assert_same_rows(exported_df, expected)
    assert (
        read_csv_text(tmp_path / "results" / "credit_risk_metrics.csv")
        == 'metric,value\nz,\n"a,b",2.0\n'
    )


def test_export_refuses_to_overwrite_folder_with_unrelated_files(spark, tmp_path):
    folder = append_table_file(tmp_path, "metric_log", make_loss_curve(1, [1]))
    (tmp_path / "results").mkdir()
    (tmp_path / "results" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="also holds notes.txt"):
        runs.export_latest_results(spark, folder, folder)
    assert (tmp_path / "results" / "notes.txt").read_text() == "mine"


def test_run_metadata_json_preserves_metric_order(spark, tmp_path):
    end_time = make_timestamp(0) + timedelta(milliseconds=250)
    metric_rows = [
        (1, 1, "credit_risk", "z", 1.5, None, end_time),
        (1, 2, "other", 'a"b', NAN, None, make_timestamp(0)),
    ]
    folder = append_table_file(tmp_path, "metric_log", metric_rows)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows = to_sorted_tuples(runs.write_run_metadata(spark, folder, folder))
    assert rows == [
        (
            1,
            "credit_risk",
            end_time,
            0.2,
            "configs/credit_risk.yaml",
            ["z", 'a"b'],
            [1.5, None],
        )
    ]
    document = json.loads(
        "".join(
            path.read_text()
            for path in (tmp_path / "run_metadata.jsonl").glob("*.json")
        )
    )
    assert list(document["metrics"].items()) == [("z", 1.5), ('a"b', None)]


def test_comparison_summary_handles_malformed_lines_and_reads_only_current_files(
    spark, tmp_path
):
    # Synthetic files, deliberately malformed.
    text = 'metric,value\r\n"a,""b""","1e2"\r\n\r\n,3\nlonely\n #c\\ ,nan\nd,1,2\n \ne,"cut'
    files = [
        (1, "results/x_metrics_metrics.csv", text),
        (2, "results/y_metrics.csv", "metric,value\nold,1"),
        (2, "results/y_metrics.csv", None),
        (3, "results/old/y_metrics.csv", "metric,value\nnested,1"),
    ]
    summary_df = workspaces.comparison_summary(
        spark, write_uploads(tmp_path, files), str(tmp_path)
    )
    expected_metrics = [
        ('a,"b"', 100.0),
        (None, 3.0),
        ("lonely", None),
        (" #c\\ ", None),
        ("d", 1.0),
        (" ", None),
        ("e", None),
    ]
    assert_same_rows(
        summary_df,
        [
            (1, "x_metrics", position, *metric)
            for position, metric in enumerate(expected_metrics, 1)
        ],
    )


def test_handles_malformed_and_mistyped_metadata(spark, tmp_path, caplog):
    # Synthetic documents, deliberately malformed.
    metrics = '{"z": 1, "n": 3, "big": 100000000000000000000, "anomaly_threshold": "0.5", "e": 1e2, "z": 3.0}'
    files = [
        (
            1,
            FRAUD_METADATA_PATH,
            f'{{"metrics": {metrics}, "timestamp": "2025-03-30T02:30:00", "model_type": 7}}',
        ),
        (
            2,
            FRAUD_METADATA_PATH,
            '{"metrics": [1], "hyperparameters": [2], "timestamp": "2025", "model_type": "lstm"}',
        ),
        (3, FRAUD_METADATA_PATH, '{"metrics": {"anomaly_threshold": 0.3}}'),
        (3, FRAUD_METADATA_PATH, '{"metrics": {"anomaly_threshold": 0.4}} }'),
        (
            4,
            FRAUD_METADATA_PATH,
            '{"training_time_seconds": 1234, "metrics": {"anomaly_threshold": 2}}',
        ),
        (5, FRAUD_METADATA_PATH.upper(), "{}"),
    ]
    folder = write_uploads(tmp_path, files)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        catalog_rows = to_sorted_tuples(
            workspaces.model_catalog(spark, folder).drop(
                "problem", "config_file", "learning_rate"
            )
        )
    names = ["z", "n", "big", "anomaly_threshold", "e"]
    values = [3.0, 3.0, 1e20, None, 100.0]
    assert catalog_rows == [
        (1, None, datetime(2025, 3, 30, 2, 30, tzinfo=UTC), None, names, values),
        (2, "lstm", None, None, [], []),
        (4, None, None, 1234.0, ["anomaly_threshold"], [2.0]),
    ]
    assert "skipped 1 unreadable" in caplog.text
    assert to_sorted_tuples(
        workspaces.model_dashboard(spark, folder).drop("model_label")
    ) == [
        (1, "N/A", "0.0s", "z", 3.0, "e", 100.0, *[None] * 4),
        (2, "lstm", "0.0s", *[None] * 8),
        (4, "N/A", "1234.0s", *[None] * 8),
    ]
    assert to_sorted_tuples(workspaces.fraud_thresholds(spark, folder)) == [
        (1, "default", 0.18),
        (2, "unreadable", None),
        (3, "unreadable", None),
        (4, "metadata", 2.0),
        (5, "no_checkpoint", None),
    ]


def test_nested_metric_with_duplicate_key_does_not_affect_other_metrics(
    spark, tmp_path
):
    # Synthetic document.
    text = (
        r'{"metrics": {"a": {"x": 1, "x": 2}, "b\":": "1.5", "anomaly_threshold": 0.4}}'
    )
    folder = write_uploads(tmp_path, [(1, FRAUD_METADATA_PATH, text)])
    catalog_df = workspaces.model_catalog(spark, folder).select(
        "metric_names", "metric_values"
    )
    assert to_sorted_tuples(catalog_df) == [
        (["a", 'b":', "anomaly_threshold"], [None, None, 0.4])
    ]
    assert to_sorted_tuples(
        workspaces.model_dashboard(spark, folder).select("value_1", "value_2")
    ) == [(0.4, None)]
    assert to_sorted_tuples(workspaces.fraud_thresholds(spark, folder)) == [
        (1, "metadata", 0.4)
    ]
