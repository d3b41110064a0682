"""Fitted boosted trees, with the vectorised scoring that tasks run on batches of vessels."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NO_SPLIT = -1
# Up to this depth, evaluating every split on whole columns is faster than traversing the tree for each vessel.
MAX_SHALLOW_DEPTH = 5
# Number of vessels scored by all trees as one block, which keeps their feature values in the CPU cache.
VESSELS_AT_ONCE = 10_000
# Minimum number of trees per feature at which rank-encoding the values saves more time than it costs.
RANKED_FROM = 5
TREES_SCHEMA = "shape array<bigint>, feature array<short>, threshold array<float>, leaves array<float>, vessels array<int>"


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth, stored in level order: node i has children 2i + 1 and 2i + 2.

    A vessel goes right if its value of `feature` exceeds `threshold`, so missing values go left. A node that does
    not split has the feature `NO_SPLIT` and an infinite threshold. A leaf holds one score per class, and `vessels`
    holds the number of training vessels in each leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray
    vessels: np.ndarray

    @classmethod
    def unsplit(cls, count: int, depth: int, num_classes: int) -> "Trees":
        node_shape = (count, 2**depth - 1)
        leaf_shape = (count, 2**depth)
        splits = np.full(node_shape, NO_SPLIT, np.int16), np.full(
            node_shape, np.inf, np.float32
        )
        return cls(
            *splits,
            np.zeros((*leaf_shape, num_classes), np.float32),
            np.zeros(leaf_shape, np.int32),
        )

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    @classmethod
    def from_record(cls, record: Mapping) -> "Trees":
        trees = cls.unsplit(*map(int, record["shape"]))
        for name, array in vars(trees).items():
            array.flat = record[name]
        return trees

    def as_record(self) -> dict:
        """Serialise the trees as one row of `TREES_SCHEMA`."""
        shape = [len(self), self.depth, self.leaves.shape[2]]
        return {
            "shape": shape,
            **{name: array.ravel() for name, array in vars(self).items()},
        }

    def __len__(self) -> int:
        return len(self.feature)

    def __getitem__(self, index: slice) -> "Trees":
        return Trees(*(array[index] for array in vars(self).values()))

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length()

    def path(self, tree_idx: int, values: np.ndarray) -> list[np.ndarray]:
        """Return the node that each row of `values` reaches at each level, from the root to the leaves."""
        flat_values = values.ravel("F")
        rows = np.arange(len(values))
        offsets = self.feature[tree_idx].astype(np.intp) * len(values)
        threshold = self.threshold[tree_idx]
        nodes = [np.zeros(len(values), np.intp)]
        for _ in range(self.depth):
            node = nodes[-1]
            nodes.append(
                2 * node
                + 1
                + (flat_values.take(offsets.take(node) + rows) > threshold.take(node))
            )
        return nodes

    def descend(self, tree_idx: int, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of `values`. Fastest for column-major input."""
        if self.depth > MAX_SHALLOW_DEPTH:
            return self.path(tree_idx, values)[-1] - self.feature.shape[1]
        goes_right = (
            values.T[self.feature[tree_idx]] > self.threshold[tree_idx][:, None]
        ).view(np.uint8)
        # Work bottom-up, computing the leaf that each row would reach within each node's subtree.
        leaf_idx = goes_right[len(goes_right) // 2 :]
        for height in range(1, self.depth):
            left, right = leaf_idx[::2], leaf_idx[1::2]
            leaf_idx = left + goes_right[len(left) - 1 : 2 * len(left) - 1] * (
                right + 2**height - left
            )
        return leaf_idx[0].astype(np.intp)

    def score(self, tree_idx: int, values: np.ndarray) -> np.ndarray:
        """Return one tree's contribution to each row's class scores."""
        return self.leaves[tree_idx].T.take(self.descend(tree_idx, values), axis=1).T

    def compact(self, values: np.ndarray) -> tuple["Trees", np.ndarray]:
        """Return equivalent trees and values, rank-encoded for large ensembles. Ranks usually fit in one byte."""
        if len(self) < RANKED_FROM * values.shape[1]:
            return self, values
        bin_edges = [
            np.unique(self.threshold[self.feature == feature])
            for feature in range(values.shape[1])
        ]
        max_rank = max(map(len, bin_edges))
        threshold = np.full(
            self.threshold.shape, max_rank, np.min_scalar_type(max_rank)
        )
        ranks = np.empty(values.shape, threshold.dtype, order="F")
        for feature, (edges, column) in enumerate(zip(bin_edges, values.T)):
            split_mask = self.feature == feature
            threshold[split_mask] = np.searchsorted(edges, self.threshold[split_mask])
            ranks[:, feature] = np.where(
                np.isnan(column), 0, np.searchsorted(edges, column)
            )
        return replace(self, threshold=threshold), ranks

    def add_to(self, scores: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return a copy of `scores` with every tree's contribution added."""
        scores, (trees, values) = np.array(scores, np.float64, order="F"), self.compact(
            values
        )
        # Pad to a multiple of four: NumPy gathers a row of four values about as fast as one, and faster than three.
        num_classes = scores.shape[1]
        leaves = np.pad(
            trees.leaves.astype(np.float64), ((0, 0), (0, 0), (0, -num_classes % 4))
        )
        for rows, block in iter_row_blocks(values):
            sums, buffer = np.zeros((2, len(block), leaves.shape[2]))
            sums[:, :num_classes] = scores[rows]
            for tree_idx, leaf_scores in enumerate(leaves):
                sums += leaf_scores.take(
                    trees.descend(tree_idx, block), axis=0, out=buffer, mode="clip"
                )
            scores[rows] = sums[:, :num_classes]
        return scores

    def node_means(self, tree_idx: int) -> np.ndarray:
        """Return the mean class scores of the training vessels that reach each node, including the leaves."""
        counts = [self.vessels[tree_idx].astype(np.float64)]
        sums = [self.leaves[tree_idx] * counts[0][:, None]]
        for levels in (counts, sums):
            for _ in range(self.depth):
                levels.insert(0, levels[0][::2] + levels[0][1::2])
        return np.concatenate(sums) / np.maximum(np.concatenate(counts), 1)[:, None]


def iter_row_blocks(values: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and column-major values of each consecutive block of rows."""
    for start in range(0, len(values), VESSELS_AT_ONCE):
        rows = slice(start, start + VESSELS_AT_ONCE)
        yield rows, (
            values[rows]
            if values.flags.f_contiguous
            else np.asfortranarray(values[rows])
        )


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row's class scores to log-probabilities."""
    by_class = np.ascontiguousarray(scores.T)
    shifted = by_class - by_class.max(axis=0)
    return (shifted - np.log(np.exp(shifted).sum(axis=0))).T


@dataclass(frozen=True)
class FoldModel:
    """One fold's model at its best boosting round. `losses` has the training and validation loss of every round run."""

    fold: int
    prior: np.ndarray
    trees: Trees
    losses: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        return self.trees.add_to(np.tile(self.prior, (len(values), 1)), values)

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return np.exp(log_softmax(self.scores(values)))

    def explain(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the baseline scores and the feature contributions, indexed by row, feature and class.

        At each split on a row's decision path, the change in expected score is attributed to the split feature.
        """
        baseline = self.prior
        trees = self.trees
        num_classes = len(self.prior)
        num_splits = trees.feature.shape[1]
        blocks = list(iter_row_blocks(values))
        # Nodes on each root-to-leaf path, indexed by level and leaf.
        leaves = np.arange(num_splits + 1)
        paths = (
            (leaves + num_splits + 1) >> np.arange(trees.depth, -1, -1)[:, None]
        ) - 1
        contributions = np.zeros((values.shape[1], num_classes, len(values)))
        for tree_idx in range(len(trees)):
            means = trees.node_means(tree_idx)
            baseline = baseline + means[0]
            offsets = (
                trees.feature[tree_idx].astype(np.intp)[paths[:-1]]
                % values.shape[1]
                * num_classes
                * len(values)
            )
            for rows, block in blocks:
                leaf_idx = trees.descend(tree_idx, block)
                row_idx = rows.start + np.arange(len(block))
                for level_offsets, deltas in zip(
                    offsets, np.diff(means[paths], axis=0)
                ):
                    flat_idx = level_offsets.take(leaf_idx) + row_idx
                    for class_idx, delta in enumerate(deltas.T):
                        np.add.at(
                            contributions.ravel()[class_idx * len(values) :],
                            flat_idx,
                            delta.take(leaf_idx),
                        )
        return baseline, contributions.transpose(2, 0, 1)
