"""Tests for query plan properties that affect execution on a cluster rather than the results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from quadrille.operators import records
from quadrille.plans import (
    backtests,
    evaluation,
    features,
    formulas,
    runs,
    series,
    splits,
)
from quadrille.sources.storage import resolve_output_folder, get_shared_folder
from tests.support import make_df, physical_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        features.credit_features,
        features.housing_features,
        formulas.tier_formula_price,
        splits.random_split,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, data_dir, job):
    assert not re.search("Exchange|Python|Arrow", physical_plan(job(spark, data_dir)))


@pytest.mark.parametrize(
    "job", [series.product_calendar, backtests.backtest_by_product, evaluation.roc_auc]
)
def test_no_cross_join_forced_broadcast_or_single_partition(spark, data_dir, job):
    with settings(spark, NO_BROADCAST):
        plan = physical_plan(job(spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered_plan, pruned_plan = (
            physical_plan(job(spark, data_dir))
            for job in (series.product_series, splits.random_split)
        )
    assert "EqualTo(product_category,electronics)" in filtered_plan
    assert "ReadSchema: struct<home_id:bigint>" in pruned_plan


@pytest.mark.parametrize(
    "job", [series.last_n_by_product, runs.first_k_metrics, runs.early_stopping]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, job):
    assert re.search("WindowGroupLimit .* Partial", physical_plan(job(spark, data_dir)))


@pytest.mark.parametrize("job", [splits.seeded_shuffle, runs.early_stopping])
def test_running_totals_scan_input_once(spark, data_dir, job):
    assert get_final_plan(job(spark, data_dir)).count("FileScan") == 1


def test_latest_metrics_uses_materialized_aggregate_without_rescanning_log(
    spark, data_dir
):
    assert "FileScan" not in physical_plan(runs.latest_metrics(spark, data_dir))


def test_salted_join_distributes_hot_key_and_allows_aqe_skew_splitting(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key", "hash(id) AS load"
    )
    lookup_df = spark.range(500).groupBy(col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined_df = records.salted_join(
            skewed_df, lookup_df, ["key"], spread_by="id", how="inner"
        )
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("load")
        )
        assert "skew=true" in get_final_plan(partition_stats_df)
        partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 5


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000, True), (10, False)])
def test_filter_keys_are_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(records, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(9).selectExpr("id", "string(id % 3) AS key")
    with settings(spark, NO_BROADCAST):
        filtered_df = records.filter_by_keys(
            df,
            make_df(spark, [("1",), ("1",), ("7",), (None,)], "key string"),
            spread_by="id",
        )
        assert ("Broadcast" in physical_plan(filtered_df)) == is_broadcast
        assert sorted(row.id for row in filtered_df.collect()) == [1, 4, 7]


def test_output_defaults_to_shared_folder(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(spark)
