"""Tests for shard partitioning and shuffle file cleanup across training epochs."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quadrille.models import shards
from quadrille.models.shards import Shards
from tests.support import settings

ID_VECTOR_EXPR = "array(float(id))"


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize(("rows", "count"), [(1_000, 14), (9, 20)])
def test_adjacent_shards_share_partition_and_preserve_row_order(
    spark, monkeypatch, rows, count
):
    def summarize_shard(shard_no, matrix):
        return np.outer(
            np.arange(count) == shard_no,
            [1, len(matrix), matrix[:, 0] @ np.arange(1, len(matrix) + 1)],
        )

    with Shards(spark.range(rows), ["id"], expr(ID_VECTOR_EXPR), count) as sharded:
        baseline = sharded.total(summarize_shard)
    monkeypatch.setattr(shards, "_FEWEST_PARTITIONS", 4)
    small_batches = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    )
    with small_batches, Shards(
        spark.range(rows), ["id"], expr(ID_VECTOR_EXPR), count
    ) as sharded:
        np.testing.assert_array_equal(sharded.total(summarize_shard), baseline)
        assert sharded._packed.rdd.getNumPartitions() == math.ceil(count / (count // 4))
    assert baseline[:, 1].sum() == rows


def test_epoch_cleans_up_its_shuffle_files_and_retains_cache_lineage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "FAN_IN", 3)
    initial_files = list_shuffle_files(spark)
    with Shards(spark.range(100), ["id"], expr(ID_VECTOR_EXPR), 8) as sharded:
        sharded.total(lambda shard_no, matrix: matrix.sum(axis=0))
        files_after_first_epoch = list_shuffle_files(spark)
        for _ in range(2):
            assert sharded.total(lambda shard_no, matrix: matrix.sum(axis=0)) == [4_950]
            assert list_shuffle_files(spark) <= files_after_first_epoch
        assert list_shuffle_files(spark) - initial_files
