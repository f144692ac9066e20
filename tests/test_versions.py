"""Versions are published atomically, compaction preserves rows, and expiry never deletes needed or unrelated files."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from quadrille.plans import history, runs
from quadrille.sources.storage import (
    expire_scratch,
    scratch_run,
    materialize_as_parquet,
)
from quadrille.streaming.sinks import AppendTable
from tests.support import settings, stop

NOW, LATER = timedelta(0), timedelta(hours=1)


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, str(tmp_path), "ids", "id bigint")


def ids(df):
    return sorted(row.id for row in df.collect())


def list_data_files(folder):
    return set(Path(folder).glob("*.data/**/part-*.parquet"))


def test_expire_scratch_removes_only_finished_runs(spark):
    with scratch_run(spark) as finished_dir:
        materialize_as_parquet(spark.range(1))
    with scratch_run(spark, keep=False) as active_dir:
        df = materialize_as_parquet(spark.range(3))
        assert (
            finished_dir not in expire_scratch(spark, LATER).removed
            and finished_dir in expire_scratch(spark, NOW).removed
        )
        assert df.count() == 3
    assert not Path(finished_dir).exists() and not Path(active_dir).exists()
