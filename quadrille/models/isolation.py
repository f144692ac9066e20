"""An isolation forest (Liu, Ting and Zhou, 2008): odd rows are cut off by few random splits."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from quadrille.config import ForestParams
from quadrille.functions.draws import RandomColumns
from quadrille.models.trees import LEAF, Trees
from quadrille.session import get_parallelism

_EULER_GAMMA = 0.5772156649
_NODE_COLUMNS = ("tree_no", "node_no", "feature", "threshold", "node_rows")
_NODE_SCHEMA = (
    "tree_no long, node_no long, feature long, threshold double, node_rows long"
)


@dataclass(frozen=True)
class IsolationForest:
    trees: Trees

    def anomaly_score(self, vectors: Column | str) -> Column:
        """In (0, 1], higher for odder rows: two to the minus mean path length, relative to the expected one."""
        unbuilt = _expected_path_length(self.trees.node_rows)
        paths = replace(self.trees, leaf_value=self.trees.depths() + unbuilt)
        expected_total = float(unbuilt[self.trees.node_no == 0].sum())
        return F.pow(2.0, paths.leaf_sum(vectors) / -(expected_total or 1.0))


def fit_isolation_forest(
    rows: DataFrame, row_count: int, *, key: str, params: ForestParams, seed: int
) -> IsolationForest:
    """Grow each tree, in a task, on its own random sample of the ``features`` vectors.

    The table is thinned to a pool before rows are offered to the trees, so it is scanned once and
    never copied per tree. Each tree is offered ten standard deviations more rows than it takes.
    """
    sample_size = min(params.rows_per_tree, row_count)
    offered_size = sample_size + 10 * math.sqrt(sample_size) + 100
    pool_size = min(row_count, params.trees * offered_size)

    def grow(offer: pa.Table) -> pa.Table:
        sample = offer.sort_by("draw").slice(0, sample_size)
        matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        return _grow_tree(sample["tree_no"][0].as_py(), matrix, seed)

    offers = (
        rows.filter(
            RandomColumns(seed, key).unit("forest pool") < pool_size / row_count
        )
        .select(
            key,
            "features",
            explode(sequence(lit(0), lit(params.trees - 1))).alias("tree_no"),
        )
        .withColumn("draw", RandomColumns(seed, key, "tree_no").unit("tree sample"))
        .filter(col("draw") < offered_size / pool_size)
        .repartition(min(params.trees, get_parallelism(rows.sparkSession)), "tree_no")
    )
    nodes = offers.groupBy("tree_no").applyInArrow(grow, _NODE_SCHEMA).toArrow()
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in _NODE_COLUMNS}
    return IsolationForest(Trees.from_heap(leaf_value=np.zeros(len(nodes)), **columns))


def _grow_tree(tree_no: int, sample: np.ndarray, seed: int) -> pa.Table:
    rng = np.random.default_rng((seed, tree_no))
    first_deepest_node = 2 ** math.ceil(math.log2(len(sample))) - 1
    nodes, pending = [], [(0, sample)]
    while pending:
        node_no, rows = pending.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        varying = np.flatnonzero(low < high)
        feature = LEAF
        threshold = 0.0
        if node_no < first_deepest_node and len(varying):
            feature = int(rng.choice(varying))
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            goes_left = rows[:, feature] <= threshold
            pending += [
                (2 * node_no + 1, rows[goes_left]),
                (2 * node_no + 2, rows[~goes_left]),
            ]
        nodes.append((tree_no, node_no, feature, threshold, len(rows)))
    return pa.table(dict(zip(_NODE_COLUMNS, zip(*nodes, strict=True), strict=True)))


def _expected_path_length(rows: np.ndarray) -> np.ndarray:
    """The mean depth at which a fully grown random tree would isolate one of this many rows."""
    many = np.maximum(rows, 3)
    return np.where(
        rows > 2,
        2 * (np.log(many - 1) + _EULER_GAMMA) - 2 * (many - 1) / many,
        rows == 2,
    )
