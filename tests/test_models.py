from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quadrille.config import DEFAULTS, GradientDescentParams, ForestParams, LstmParams
from quadrille.models import autoencoder, lstm, shards
from quadrille.models.dense import init_layers
from quadrille.models.descent import descend
from quadrille.models.isolation import fit_isolation_forest
from quadrille.models.shards import Shards, shard_count
from quadrille.models.trees import LEAF, LeafMasks, Trees
from quadrille.models.vectors import apply_in_blocks, map_vectors
from quadrille.session import limit_to_unreserved_slots, reserved_slots
from tests import brute_force
from tests.support import INF, NAN, make_df, settings


def random_trees(rng, max_depth, split_probability):
    """Build random trees with few distinct thresholds, so inputs tie with them and some branches are unreachable."""
    nodes = []
    for tree_no in (3, 4, 9):
        queue = [0]
        while queue:
            node_no = queue.pop(0)
            is_split = node_no < 2**max_depth - 1 and rng.random() < split_probability
            nodes.append(
                (
                    tree_no,
                    node_no,
                    rng.integers(4) if is_split else LEAF,
                    rng.integers(9),
                    rng.random(),
                    1,
                )
            )
            queue += [2 * node_no + 1, 2 * node_no + 2] * is_split
    return Trees.from_heap(*map(np.array, zip(*nodes, strict=True)))


def vectors(spark, matrix, labels=None):
    labels = np.zeros(len(matrix)) if labels is None else labels
    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist(), strict=True))
    return make_df(spark, rows, "id bigint, features array<double>, label double")


@pytest.mark.parametrize(
    ("depth", "split_chance"), [(0, 1), (4, 1), (5, 1), (6, 0.8), (8, 1)]
)
@pytest.mark.parametrize("group_bytes", [1, 10**6])
def test_leaf_masks_match_tree_traversal(monkeypatch, depth, split_chance, group_bytes):
    monkeypatch.setattr("quadrille.models.trees._GROUP_BYTES", group_bytes)
    rng = np.random.default_rng(depth)
    feature_names = ["a", "b", "c", "d"]
    original = random_trees(rng, depth, split_chance)
    restored = Trees.from_table(
        original.to_table(feature_names).take(rng.permutation(len(original.node_no))),
        feature_names,
    )
    inputs = rng.choice([*range(-1, 10), 0.5, INF, -INF, NAN], (200, 4))
    expected = np.array(
        [
            [
                original.leaf_value[leaf]
                for leaf, _ in brute_force.traverse_trees(original, row)
            ]
            for row in inputs
        ]
    )
    np.testing.assert_allclose(
        LeafMasks(restored).staged_leaf_sums(inputs), expected.cumsum(axis=1)
    )
    np.testing.assert_allclose(
        LeafMasks(restored).leaf_sum(inputs), expected.sum(axis=1)
    )


def test_trees_from_table_rejects_unknown_features():
    table = random_trees(np.random.default_rng(0), 3, 1).to_table(["a", "b", "c", "d"])
    with pytest.raises(ValueError, match="other than"):
        Trees.from_table(table, ["x"])


@pytest.mark.parametrize("network", ["autoencoder", "one layer", "three layers"])
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    if network == "autoencoder":
        tensors, backpropagate = (
            init_layers(rng, [9, 6, 4, 6, 9]),
            autoencoder.backpropagate,
        )
    else:
        params = LstmParams(
            layers=1 if network == "one layer" else 3, hidden_size=5, head_size=6
        )
        tensors, backpropagate = (
            lstm.init_tensors(rng, params, horizon=3),
            lstm.UnrolledLstm().backpropagate,
        )
    batch = rng.normal(size=(7, 9))

    def evaluate(weights):
        dropout_rng = np.random.default_rng(1)
        return backpropagate(
            weights, batch, lambda shape: (dropout_rng.random(shape) > 0.2) / 0.8
        )

    gradients = evaluate(tensors)[1]
    for name, tensor in tensors.items():
        delta = 1e-6 * rng.normal(size=tensor.shape)
        loss_diff = (
            evaluate({**tensors, name: tensor + delta})[0]
            - evaluate({**tensors, name: tensor - delta})[0]
        )
        assert gradients[name].ravel() @ delta.ravel() == pytest.approx(
            loss_diff / 2, rel=1e-4, abs=1e-15
        ), name


def test_lstm_forecast_matches_reference_and_is_batch_invariant():
    rng = np.random.default_rng(0)
    tensors = lstm.init_tensors(rng, DEFAULTS.lstm, 7)
    contexts = rng.random((200, 30))
    network = lstm.UnrolledLstm()
    batched = apply_in_blocks(lambda block: network.forecast(tensors, block), contexts)
    np.testing.assert_allclose(
        batched[-3:], [brute_force.lstm(tensors, row) for row in contexts[-3:]]
    )
    assert (
        apply_in_blocks(lambda block: network.forecast(tensors, block), contexts[77:78])
        == batched[77]
    ).all()


def test_early_stopping_triggers_on_plateau_and_restores_best_weights(spark):
    class FakeShards:
        """Simulate ten rows with a preset loss per epoch, using the epoch number as the only model weight."""

        count, epochs = 4, enumerate([3, 2, 2, 2.5, 1])

        def total(self, shard_fn):
            epoch_no, loss = next(self.epochs)
            return 10 * np.array([1, loss, 0, epoch_no, 0, 0])

    params = GradientDescentParams(
        batch_size=1, batches_per_shard=1, epochs=9, patience=2, dropout=0
    )
    weights, history = descend(FakeShards(), {"w": np.zeros(1)}, None, params, seed=0)
    assert (history.losses, history.best_epoch, history.rows_seen, weights["w"]) == (
        [3, 2, 2, 2.5],
        1,
        10,
        [1],
    )


@pytest.mark.parametrize("rows", [1, 10**6, 10**12])
def test_shard_size_is_bounded_for_any_row_count(rows):
    assert (
        rows / shard_count(rows, DEFAULTS.lstm)
        <= DEFAULTS.lstm.batches_per_shard * DEFAULTS.lstm.batch_size
    )


@pytest.mark.parametrize(("rows", "tasks"), [(2_000, 2), (8_000, 8), (24_000, 24)])
def test_task_count_scales_with_rows_while_batches_per_shard_stay_stable(
    spark, rows, tasks
):
    def count_balanced_shard(shard_no, matrix):
        return np.array([1, abs(len(matrix) / 50 - 20) < 3])

    num_shards = shard_count(
        rows, replace(DEFAULTS.autoencoder, batch_size=50, batches_per_shard=20)
    )
    with Shards(
        spark.range(rows), ["id"], expr("array(double(id))"), num_shards
    ) as sharded:
        assert list(sharded.total(count_balanced_shard)) == [tasks, tasks]


def test_shard_tree_aggregation_is_unchanged_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 3)

    def summarize_shard(shard_no, matrix):
        return np.array(
            [
                len(matrix),
                matrix.sum(),
                matrix[:, 0] @ np.arange(len(matrix)) * shard_no,
            ]
        )

    with Shards(spark.range(1_000), ["id"], expr("array(double(id))"), 8) as sharded:
        cached_totals = sharded.total(summarize_shard)
        spark.catalog.clearCache()
        assert (sharded.total(summarize_shard) == cached_totals).all()
    assert list(cached_totals[:2]) == [1_000, 499_500]


def test_reserved_slots_limit_parallelism_without_changing_shard_totals(spark):
    def summarize_shard(shard_no, matrix):
        return np.sin(matrix).sum(axis=0, dtype=np.float32)

    slots = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1_000, 1, 1_000)
    with Shards(spark.range(1_000), ["id"], expr("array(double(id))"), 12) as sharded:
        with reserved_slots(1), reserved_slots(10**6):
            assert limit_to_unreserved_slots(df).rdd.getNumPartitions() == (
                slots - slots // 4 if slots >= 4 else 8
            )
            total_with_reserved_slots = sharded.total(summarize_shard)
        assert limit_to_unreserved_slots(df).rdd.getNumPartitions() == max(slots, 8)
        assert sharded.total(summarize_shard) == total_with_reserved_slots


def test_outer_momentum_lowers_multi_shard_loss_and_has_no_effect_on_single_shard(
    spark,
):
    rng = np.random.default_rng(0)
    df = vectors(spark, rng.normal(size=(4_000, 3)) @ rng.normal(size=(3, 8)) / 2)

    def compute_final_loss(batches_per_shard, outer_momentum, epochs):
        overrides = {
            "batches_per_shard": batches_per_shard,
            "outer_momentum": outer_momentum,
            "epochs": epochs,
        }
        params = replace(DEFAULTS.autoencoder, batch_size=50, **overrides)
        return autoencoder.fit_autoencoder(
            df, 4_000, key="id", width=8, params=params, seed=1
        )[1].losses[-1]

    assert compute_final_loss(
        10, DEFAULTS.autoencoder.outer_momentum, 12
    ) < 0.97 * compute_final_loss(10, 0, 12)
    assert compute_final_loss(
        80, DEFAULTS.autoencoder.outer_momentum, 2
    ) == compute_final_loss(80, 0, 2)


def test_map_vectors_propagates_nulls_including_all_null_batches(spark):
    df = make_df(
        spark,
        [(None,), (None,), (None,), ([1.0, 2.0],), ([3.0, 4.0],)],
        "x array<double>",
    ).coalesce(1)
    sum_col = map_vectors(lambda matrix: matrix.sum(axis=1), "x").alias("sum")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        results = df.select(
            sum_col, map_vectors(np.negative, "x", returns_vector=True)
        ).collect()
    assert results == [(None, None)] * 3 + [(3, [-1, -2]), (7, [-3, -4])]


@pytest.mark.parametrize("size", [1, 40, 3_000])
def test_isolation_forest_uses_exact_sample_size_and_detects_outlier(spark, size):
    inputs = np.random.default_rng(0).normal(size=(size, 3)) * [1, 1, 0]
    inputs[0, :2] = 9
    df = vectors(spark, inputs)
    forest = fit_isolation_forest(
        df, size, key="id", params=ForestParams(trees=5), seed=1
    )
    trees, sample_size = forest.trees, min(size, 256)
    assert list(trees.node_rows[trees.node_no == 0]) == [sample_size] * 5
    assert trees.node_rows[trees.feature == LEAF].sum() == 5 * sample_size
    assert (
        trees.depths().max() <= np.ceil(np.log2(sample_size)) and 2 not in trees.feature
    )
    scores = np.array(
        [score for [score] in df.select(forest.anomaly_score("features")).collect()]
    )
    assert 0 < scores.min() and np.quantile(scores, 0.97) <= scores[0] <= 1


def test_autoencoder_caches_rows_as_float32(spark, monkeypatch):
    def measure_cached_bytes(sharded, *args):
        return {}, sharded.total(lambda shard_no, matrix: np.array(matrix.nbytes))

    monkeypatch.setattr(autoencoder, "descend", measure_cached_bytes)
    df = vectors(spark, np.ones((10, 3)))
    params = DEFAULTS.autoencoder
    assert (
        autoencoder.fit_autoencoder(df, 10, key="id", width=3, params=params, seed=1)[1]
        == 10 * 3 * 4
    )


def test_lstm_caches_windows_as_float32(spark, monkeypatch):
    def measure_cached_bytes(sharded, *args):
        return {}, sharded.total(lambda shard_no, matrix: np.array(matrix.nbytes))

    monkeypatch.setattr(lstm, "descend", measure_cached_bytes)
    sequence_exprs = [
        "array_repeat(id / 7, 30) AS input_values",
        "array_repeat(id / 9, 7) AS target_values",
    ]
    windows_df = spark.range(10).selectExpr("id", *sequence_exprs)
    shape = DEFAULTS.windows
    assert (
        lstm.fit_lstm(
            windows_df, 10, keys=["id"], shape=shape, params=DEFAULTS.lstm, seed=1
        )[1]
        == 10 * 37 * 4
    )
