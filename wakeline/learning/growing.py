"""The rounds of one boosted model, run inside a task on a bounded number of labelled vessels."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

import numpy as np

from wakeline.learning.trees import Trees, log_softmax
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Residuals and losses are rounded to whole multiples of this, so that their sums are exact in any order.
FIXED_POINT_UNIT = 2.0**-24
# A Newton step is cut to this size, since it explodes in a leaf whose few errors are very confident ones.
MAX_STEP = 4.0
# Histograms are filled from about this many values at a time, which stay in the processor's cache.
VALUES_AT_ONCE = 16_384
# For fewer vessels than this, unpacking a histogram takes longer than a pass for each kind of weight.
PACKED_FROM = 2_000
# A cell of a histogram takes at most this many vessels, whose `_packed` weights add up without rounding.
MAX_VESSELS_PER_CELL = 255
_HALF, _UPPER = 2.0**13, 2.0**21
# Probabilities are carried from round to round for at most so many rounds and so large a change of the scores.
_CARRIED_ROUNDS, _CARRIED_CHANGE = 64, 30.0
# A weight this many `UNIT`s from a tie could be rounded the wrong way if it came from carried probabilities.
_DOUBT = 1e-3
# The exponential of a wider gap between two class scores could overflow.
_MAX_LOGIT_GAP = 700


@dataclass(frozen=True)
class BoostingConfig:
    """Settings of the boosted trees. A round fits one tree, whose leaves score all classes, to the latest residuals.

    A leaf's weight is the summed curvature of its vessels' losses: about a third for a vessel whose class is still
    wide open, and next to nothing for a settled one. Every split is the best among `thresholds` quantiles of each
    feature; a `feature_share` below one leaves it a random part of the features, drawn by `seed`. Trees are fitted to
    a class-stratified sample of at most `max_fitted` labelled vessels, but losses and stopping count all of them.
    """

    learning_rate: float = 0.03
    max_rounds: int = 2000
    patience: int = 200
    depth: int = 4
    min_leaf_weight: float = 1.0
    l2: float = 1.0
    thresholds: int = 255
    feature_share: float = 1.0
    max_fitted: int = 200_000
    seed: int = 42

    def __post_init__(self):
        for name, value in vars(self).items():
            if name != "seed" and value <= 0:
                raise ValueError(f"{name} must be positive")


def find_early_stopping_round(
    valid_loss: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """The best round so far, counted from 1, and the round at which patience ran out, if it has."""
    best = 1
    for current, loss in enumerate(valid_loss, start=1):
        if loss < valid_loss[best - 1]:
            best = current
        if current - best >= patience:
            return best, current
    return best, None


def fixed_point_log_losses(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The negative logarithm of each true class's probability, in `UNIT`s."""
    return np.rint(
        log_softmax(scores).T.take(
            labels * np.intp(len(labels)) + np.arange(len(labels))
        )
        / -FIXED_POINT_UNIT
    )


def losses_by_round(
    trees: Trees, scores: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """The `unit_losses` after each of the trees has been added to `scores`.

    A loss depends only on the odds of the other classes against the true one, which each leaf scales by fixed factors.
    """
    (trees, values), classes = trees.compact(np.asfortranarray(values)), scores.shape[1]
    leaves = trees.leaves.astype(np.float64)
    if np.ptp(scores) + np.ptp(leaves, axis=2).max(axis=1).sum() > _MAX_LOGIT_GAP:
        for tree in range(len(trees)):
            scores = scores + trees.score(tree, values)
            yield fixed_point_log_losses(scores, labels)
        return
    rivals = (np.arange(classes)[:, None] + np.arange(1, classes)) % classes
    odds = np.exp(
        np.take_along_axis(scores, rivals[labels], 1)
        - np.take_along_axis(scores, labels[:, None], 1)
    )
    by_label = np.exp(
        np.hstack(
            [
                leaves[:, :, others] - leaves[:, :, [own]]
                for own, others in enumerate(rivals)
            ]
        )
    )
    starts = labels * np.intp(leaves.shape[1])
    for tree, factors in enumerate(by_label):
        odds *= factors.take(starts + trees.descend(tree, values), axis=0)
        yield np.rint(np.log(sum(odds.T, 1)) * (1 / FIXED_POINT_UNIT))


def generate_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    scores: np.ndarray,
    settings: BoostingConfig,
    first_round: int = 0,
) -> Iterator[Trees]:
    """One tree after the other, each fitted to the residuals of `scores` and all trees before it."""
    binned = _BinnedFeatures(values, settings.thresholds)
    # The rounds need only the slots, which take a quarter of the memory.
    del values
    fit = _BoostingState(scores, labels)
    leaves = 2**settings.depth
    for number in count(first_round):
        weights, tree = fit.weights(), Trees.unsplit(1, settings.depth, scores.shape[1])
        # Residuals add up to zero, so the last class needs no sums of its own.
        slots = _choose_splits(
            tree,
            binned,
            weights[:-1],
            settings,
            np.random.default_rng([settings.seed, number]),
        )
        leaf = replace(tree, threshold=slots).descend(0, binned.slots.T)
        weight, *residuals = (np.bincount(leaf, part, leaves) for part in weights)
        steps = np.stack(residuals, axis=1) / (weight + settings.l2)[:, None]
        tree.leaves[0] = settings.learning_rate * steps.clip(-MAX_STEP, MAX_STEP)
        tree.vessels[0] = np.bincount(leaf, minlength=leaves)
        fit.add(tree.leaves[0], leaf)
        yield tree


class _BoostingState:
    """The vessels' scores so far, by class, and the weights that the next tree is fitted to.

    A tree scales the probabilities by one factor per leaf and class, which spares the exponentials of every vessel.
    """

    def __init__(self, scores: np.ndarray, labels: np.ndarray):
        self.scores = np.array(scores.T, np.float64, order="C")
        self.truth = labels == np.arange(len(self.scores))[:, None]
        self._weights = np.empty((1 + len(self.scores), len(labels)))
        step = max(1, VALUES_AT_ONCE // len(self._weights))
        self._blocks = [
            np.s_[..., start : start + step] for start in range(0, len(labels), step)
        ]
        self._restart()

    def add(self, leaves: np.ndarray, leaf: np.ndarray) -> None:
        """Give each vessel the class scores of its `leaf`."""
        steps = np.array(leaves.T, np.float64, order="C")
        for rows in self._blocks:
            self.scores[rows] += steps.take(leaf[rows], axis=1, mode="clip")
        self._rounds, self._change = (
            self._rounds + 1,
            self._change + np.abs(steps).max(),
        )
        if self._rounds >= _CARRIED_ROUNDS or self._change >= _CARRIED_CHANGE:
            return self._restart()
        factors = np.exp(steps)
        for rows in self._blocks:
            self._odds[rows] *= factors.take(leaf[rows], axis=1, mode="clip")

    def weights(self) -> np.ndarray:
        """Each vessel's curvature and its residual per class, rounded to `UNIT`s. The next call overwrites them."""
        doubtful = np.empty(self.scores.shape[1], bool)
        for rows in self._blocks:
            odds = self._odds[rows]
            units = _fixed_point_weights(
                odds * (1 / odds.sum(axis=0)), self.truth[rows]
            )
            rounded = np.rint(units)
            doubtful[rows] = (np.abs(units - rounded) > 0.5 - _DOUBT).any(axis=0)
            np.multiply(rounded, FIXED_POINT_UNIT, out=self._weights[rows])
        rows = np.s_[:, np.flatnonzero(doubtful)]
        self._weights[rows] = (
            np.rint(_fixed_point_weights(_softmax(self.scores[rows]), self.truth[rows]))
            * FIXED_POINT_UNIT
        )
        return self._weights

    def _restart(self) -> None:
        self._odds, self._rounds, self._change = _softmax(self.scores), 0, 0.0


def _softmax(by_class: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(by_class.T).T)


def _fixed_point_weights(probabilities: np.ndarray, truth: np.ndarray) -> np.ndarray:
    weights = np.empty((1 + len(truth), truth.shape[1]))
    # One curvature serves all classes: the mean of the non-zero eigenvalues of the loss's Hessian.
    weights[0] = (probabilities * (1 - probabilities)).sum(axis=0) / (len(truth) - 1)
    np.subtract(truth, probabilities, out=weights[1:])
    weights *= 1 / FIXED_POINT_UNIT
    return weights


class _BinnedFeatures:
    """Each feature's ascending thresholds as `edges`, and how many of them each value exceeds as its slot.

    The vessels of a slot are dealt to consecutive `cells` of the feature's histogram, the last of which is in `ends`.
    """

    def __init__(self, values: np.ndarray, thresholds: int):
        cuts = [_compute_bin_edges(column, thresholds) for column in values.T]
        width = max(map(len, cuts)) + 1
        self.edges = np.stack(
            [np.pad(own, (0, width - len(own)), constant_values=np.inf) for own in cuts]
        )
        self.slots = np.empty(values.T.shape, np.min_scalar_type(width - 1))
        for slots, own, column in zip(self.slots, cuts, values.T):
            slots[:] = np.where(np.isnan(column), 0, np.searchsorted(own, column))
        shares = np.stack(
            [
                np.bincount(slots, minlength=width) // MAX_VESSELS_PER_CELL + 1
                for slots in self.slots
            ]
        )
        self.length = shares.sum(axis=1).max()
        self.ends = (
            shares.cumsum(axis=1) - 1 + np.arange(len(cuts))[:, None] * self.length
        )
        self.cells = np.empty(self.slots.shape, np.min_scalar_type(self.ends.max()))
        for cells, slots, ends, share in zip(self.cells, self.slots, self.ends, shares):
            order = slots.argsort(kind="stable")
            cells[order] = (
                ends[slots[order]] - np.arange(len(order)) % share[slots[order]]
            )

    @cached_property
    def cells_by_vessel(self) -> np.ndarray:
        return np.ascontiguousarray(self.cells.T)

    def left_sums(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """By kind of weight, feature and threshold: the sum over those of the ascending `rows` that would go left.

        Weights are multiples of `UNIT` from -1 to 1. One pass over many rows sums three kinds of them.
        """
        if len(rows) < PACKED_FROM:
            features, width = self.edges.shape
            slots = (
                self.slots.take(rows, axis=1).T + np.arange(features) * width
            ).ravel()
            sums = [
                np.bincount(slots, part.take(rows).repeat(features), self.edges.size)
                for part in weights
            ]
            return np.reshape(sums, (-1, features, width)).cumsum(
                axis=2, dtype=np.float64
            )
        sums = []
        for first in range(0, len(weights), 3):
            histogram = self._histogram(rows, weights[first : first + 3])
            pair, third = (
                part.cumsum(axis=1).take(self.ends)
                for part in _unpack_weight_sums(histogram)
            )
            sums += [pair.real, pair.imag, third]
        return np.stack(sums[: len(weights)]) * FIXED_POINT_UNIT

    def _histogram(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        features, vessels = self.cells.shape
        sums = np.zeros(features * self.length, np.complex128)
        for start in range(0, len(rows), VALUES_AT_ONCE):
            block = slice(start, start + VALUES_AT_ONCE)
            if len(rows) == vessels:
                amounts = _pack_weights(weights[:, block])
                for cells in self.cells[:, block]:
                    np.add.at(sums, cells.astype(np.intp), amounts)
                continue
            # Scattered vessels are quicker to fetch with all their features at once.
            chosen = rows[block]
            step = max(1, VALUES_AT_ONCE // features)
            amounts = _pack_weights(weights.take(chosen, axis=1))
            for at in range(0, len(chosen), step):
                cells = self.cells_by_vessel.take(chosen[at : at + step], axis=0)
                np.add.at(
                    sums,
                    cells.ravel().astype(np.intp),
                    amounts[at : at + step].repeat(features),
                )
        return sums.reshape(features, self.length)


def _pack_weights(weights: np.ndarray) -> np.ndarray:
    """Up to three kinds of weight as one complex number: each part has one kind above half the digits of the third."""
    first, second, third, *_ = *(weights * (1 / FIXED_POINT_UNIT)), 0, 0
    high = np.rint(third * (1 / _HALF))
    packed = np.empty(len(first), np.complex128)
    packed.real, packed.imag = first * _UPPER + high, second * _UPPER + (
        third - high * _HALF
    )
    return packed


def _unpack_weight_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of `_packed` weights, in `UNIT`s: the first two kinds as a complex number, and the third."""
    parts = sums.view(np.float64)
    upper = np.rint(parts * (1 / _UPPER))
    lower = (parts - upper * _UPPER).view(np.complex128)
    return upper.view(np.complex128), lower.real * _HALF + lower.imag


def _compute_bin_edges(column: np.ndarray, most: int) -> np.ndarray:
    """One threshold between missing and present values, then one in the gap above each of evenly spaced quantiles."""
    levels, counts = np.unique(column[~np.isnan(column)], return_counts=True)
    gaps = np.arange(len(levels) - 1)
    if len(levels) > most:
        gaps = np.intersect1d(
            gaps,
            np.searchsorted(counts.cumsum(), np.arange(1, most) * counts.sum() / most),
        )
    low, high = levels[gaps], levels[gaps + 1]
    middle = np.nan_to_num(low) / 2 + np.nan_to_num(high) / 2
    return np.insert(np.where(middle < high, middle, low), 0, -np.inf)


def _choose_splits(
    tree: Trees,
    binned: _BinnedFeatures,
    weights: np.ndarray,
    settings: BoostingConfig,
    random: np.random.Generator,
) -> np.ndarray:
    """Give each node, from the root down, the split with the greatest second-order gain. Returns the splits' slots."""
    slots = np.full(tree.threshold.shape, binned.edges.shape[1] - 1, binned.slots.dtype)
    features = len(binned.edges)
    everyone = np.arange(weights.shape[1])
    waiting = [(0, everyone, binned.left_sums(everyone, weights))]
    while waiting:
        node, rows, sums = waiting.pop()
        if sums[0, 0, -1] < 2 * settings.min_leaf_weight:
            continue
        gains = _compute_split_gains(sums, settings)
        gains[
            random.permutation(features)[
                max(1, round(settings.feature_share * features)) :
            ]
        ] = 0
        feature, slot = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, slot] <= 0:
            continue
        # Of thresholds that divide the vessels alike, the middle one leaves the widest margin.
        equal = np.flatnonzero(gains[feature] == gains[feature, slot])
        slot = slots[0, node] = int(equal[len(equal) // 2])
        tree.feature[0, node], tree.threshold[0, node] = (
            feature,
            binned.edges[feature, slot],
        )
        if 2 * node + 1 < tree.feature.shape[1]:
            right = binned.slots[feature].take(rows) > slot
            children = (2 * node + 1, rows.compress(~right)), (
                2 * node + 2,
                rows.compress(right),
            )
            smaller, larger = sorted(children, key=lambda child: len(child[1]))
            part = binned.left_sums(smaller[1], weights)
            waiting += [(*smaller, part), (*larger, sums - part)]
    return slots


def _compute_split_gains(left: np.ndarray, settings: BoostingConfig) -> np.ndarray:
    def worth(side: np.ndarray) -> np.ndarray:
        residuals = side[1:]
        return (np.square(residuals).sum(axis=0) + np.square(residuals.sum(axis=0))) / (
            side[0] + settings.l2
        )

    whole = left[:, :1, -1:]
    left, right, whole = (
        side.astype(np.float32) for side in (left, whole - left, whole)
    )
    return (worth(left) + worth(right) - worth(whole)) * (
        np.minimum(left[0], right[0]) >= settings.min_leaf_weight
    )
