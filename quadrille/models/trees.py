"""Tree ensembles stored as node tables, with vectorized evaluation.

Evaluation uses QuickScorer-style bitmasks (Lucchese et al., 2015). Each leaf is a box in feature
space. For each feature and each interval between its thresholds, a mask marks the leaves whose box
covers that interval. ANDing a row's masks leaves one bit set per tree, so each row costs one binary
search and one vectorized AND per feature, regardless of tree depth.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quadrille.models.vectors import map_vectors

LEAF = -1
_GROUP_BYTES = 4 << 20
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def parse_debug_string(debug_string: str) -> Iterator[tuple[int, float]]:
    """Parse MLlib's ``toDebugString`` into depth-first ``(feature, threshold)`` or ``(LEAF, value)`` nodes."""
    for feature, threshold, value in _DEBUG_NODE_PATTERN.findall(debug_string):
        yield (LEAF, float(value)) if value else (int(feature), float(threshold))


@dataclass(frozen=True)
class Trees:
    """A tree ensemble with one entry per node, sorted by tree and node. Values equal to a threshold go left.

    ``node_rows`` counts the training rows that reached a node. Only isolation trees use it; boosting leaves it at 0.
    """

    tree_no: np.ndarray
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_no: np.ndarray
    right_no: np.ndarray
    leaf_value: np.ndarray
    node_rows: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table, feature_names: Sequence[str]) -> Self:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        feature = (
            pc.index_in(nodes["feature_name"], pa.array(feature_names))
            .fill_null(LEAF)
            .to_numpy()
        )
        columns = {
            field.name: nodes[field.name].to_numpy()
            for field in fields(cls)
            if field.name != "feature"
        }
        if ((feature == LEAF) != (columns["left_no"] == LEAF)).any():
            raise ValueError(
                f"the trees split on inputs other than {', '.join(feature_names)}"
            )
        return cls(feature=feature, **columns)

    @classmethod
    def from_heap(
        cls,
        tree_no: np.ndarray,
        node_no: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        leaf_value: np.ndarray,
        node_rows: np.ndarray,
    ) -> Self:
        """Build trees from a binary heap layout, where node ``n`` has children ``2n + 1`` and ``2n + 2``."""
        is_leaf = feature == LEAF
        left_no, right_no = (
            np.where(is_leaf, LEAF, 2 * node_no + offset) for offset in (1, 2)
        )
        threshold = np.where(is_leaf, 0.0, threshold)
        leaf_value = np.where(is_leaf, leaf_value, 0.0)
        return cls(
            tree_no,
            node_no,
            feature,
            threshold,
            left_no,
            right_no,
            leaf_value,
            node_rows,
        )

    def to_table(self, feature_names: Sequence[str]) -> pa.Table:
        names = np.where(
            self.feature == LEAF, "", np.array(feature_names)[self.feature]
        )
        table = pa.table(vars(self))
        return table.set_column(
            table.schema.get_field_index("feature"), "feature_name", pa.array(names)
        )

    def select(self, tree_numbers: np.ndarray) -> Self:
        is_selected = np.isin(self.tree_no, tree_numbers)
        return replace(
            self, **{name: column[is_selected] for name, column in vars(self).items()}
        )

    def leaf_sum(self, vectors: Column | str) -> Column:
        """Sum the leaf values across all trees for each feature vector."""
        return map_vectors(LeafMasks(self).leaf_sum, vectors)

    def depths(self) -> np.ndarray:
        depth = np.zeros(len(self.node_no), dtype=np.int64)
        for parents, left, right in self.levels():
            depth[left] = depth[right] = depth[parents] + 1
        return depth

    def levels(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the indices of each level's internal nodes and their left and right children, roots first."""
        tree_offsets = np.unique(self.tree_no, return_inverse=True)[1] * (
            self.node_no.max() + 1
        )
        global_ids = tree_offsets + self.node_no
        levels = []
        nodes = np.flatnonzero(self.node_no == 0)
        while len(parents := nodes[self.feature[nodes] != LEAF]):
            left = global_ids.searchsorted(
                tree_offsets[parents] + self.left_no[parents]
            )
            right = global_ids.searchsorted(
                tree_offsets[parents] + self.right_no[parents]
            )
            levels.append((parents, left, right))
            nodes = np.concatenate([left, right])
        return levels


class LeafMasks:
    """Precomputed bitmasks for evaluating an ensemble.

    Masks need one bit per (leaf, threshold) pair, so memory is quadratic in the number of trees.
    Large ensembles are therefore split into groups of trees.
    """

    def __init__(self, trees: Trees):
        tree_numbers = np.unique(trees.tree_no)
        mask_bytes = (
            len(np.unique(trees.threshold))
            * np.count_nonzero(trees.feature == LEAF)
            / 8
        )
        num_groups = min(
            math.ceil(math.sqrt(mask_bytes / _GROUP_BYTES)), len(tree_numbers)
        )
        self._groups = [
            _MaskGroup(trees.select(numbers))
            for numbers in np.array_split(tree_numbers, num_groups)
        ]

    def leaf_sum(self, matrix: np.ndarray) -> np.ndarray:
        return sum(group.word_values(matrix).sum(axis=1) for group in self._groups)

    def staged_leaf_sums(self, matrix: np.ndarray) -> np.ndarray:
        by_tree = [
            np.add.reduceat(group.word_values(matrix), group.first_words, axis=1)
            for group in self._groups
        ]
        return np.hstack(by_tree).cumsum(axis=1)


class _MaskGroup:
    """Bitmasks for a group of trees. A tree with many leaves spans multiple machine words."""

    def __init__(self, trees: Trees):
        leaves = np.flatnonzero(trees.feature == LEAF)
        _, first_leaf, tree_index, leaf_counts = np.unique_all(trees.tree_no[leaves])
        word_bits = next((bits for bits in (16, 32) if leaf_counts.max() <= bits), 64)
        word_type = np.dtype(f"uint{word_bits}")
        word_counts = -(-leaf_counts // word_bits)
        word_index, bit_index = np.divmod(
            np.arange(len(leaves)) - first_leaf[tree_index], word_bits
        )
        self.first_words = word_counts.cumsum() - word_counts
        word_index += self.first_words[tree_index]
        leaf_bits = word_type.type(1) << bit_index.astype(word_type)

        self._all_leaves = np.zeros(word_counts.sum(), word_type)
        np.add.at(self._all_leaves, word_index, leaf_bits)
        # The extra slot holds a zero for words that do not contain the row's leaf.
        self._values = np.zeros((word_counts.sum(), word_bits + 1))
        self._values[word_index, bit_index] = trees.leaf_value[leaves]

        self._inputs = []
        levels = trees.levels()
        for feature in np.unique(trees.feature[trees.feature != LEAF]):
            thresholds = np.unique(trees.threshold[trees.feature == feature])
            start, end = _interval_ranges(trees, levels, feature, thresholds)
            deltas = np.zeros((len(thresholds) + 2, word_counts.sum()), word_type)
            np.add.at(deltas, (start[leaves], word_index), leaf_bits)
            np.subtract.at(
                deltas, (np.maximum(start, end)[leaves], word_index), leaf_bits
            )
            self._inputs.append(
                (feature, thresholds, deltas.cumsum(axis=0, dtype=word_type))
            )

    def word_values(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row and mask word, or zero if the row's leaf is in another word."""
        reachable = np.tile(self._all_leaves, (len(matrix), 1))
        for feature, thresholds, masks in self._inputs:
            reachable &= masks.take(thresholds.searchsorted(matrix[:, feature]), axis=0)
        num_words, num_slots = self._values.shape
        return self._values.take(
            np.arange(num_words) * num_slots + np.bitwise_count(reachable - 1)
        )


def _interval_ranges(
    trees: Trees, levels: list, feature: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of the feature's intervals from which each node is reachable."""
    start = np.zeros(len(trees.node_no), dtype=np.int64)
    end = np.full_like(start, len(thresholds) + 1)
    for parents, left, right in levels:
        start[left] = start[right] = start[parents]
        end[left] = end[right] = end[parents]
        uses_feature = trees.feature[parents] == feature
        boundary = thresholds.searchsorted(trees.threshold[parents[uses_feature]]) + 1
        end[left[uses_feature]] = np.minimum(end[left[uses_feature]], boundary)
        start[right[uses_feature]] = np.maximum(start[right[uses_feature]], boundary)
    return start, end
