"""Test checkpointing and caching of the iterative RDD used for boosting on packed blocks."""

import tracemalloc
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from quadrille.sources.storage import IterativeRDD
from tests.support import stop
from tests.test_models import vectors


def test_iterative_rdd_keeps_only_latest_checkpoint_and_recovers_from_cache_eviction(
    spark,
):
    checkpoint_paths = []
    with IterativeRDD(
        spark, spark.sparkContext.parallelize([0, 100], 2)
    ) as iterative_rdd:
        for step in range(23):
            assert iterative_rdd.current.collect() == [step, 100 + step]
            checkpoint_paths += [
                Path(urlparse(path).path)
                for path in [iterative_rdd.current.getCheckpointFile()]
                if path
            ]
            if step == 21:
                iterative_rdd.current.unpersist(blocking=True)
            iterative_rdd.advance(lambda x: x + 1)
        assert [path.exists() for path in checkpoint_paths] == [False, True]
    assert not any(path.exists() for path in checkpoint_paths)


def test_iterative_rdd_caches_without_double_serialization(spark):
    with IterativeRDD(
        spark, spark.sparkContext.parallelize([0, 100], 2)
    ) as iterative_rdd:
        for _ in range(2):
            assert (
                iterative_rdd.current.count() == 2
                and iterative_rdd.current.getStorageLevel().deserialized
            )
            iterative_rdd.advance(abs)
