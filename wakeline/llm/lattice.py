"""A unigram language model over a SentencePiece vocabulary, marginalized over all segmentations (Kudo, ACL 2018)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The empty word marks the end of a text. Words never contain whitespace, so a newline can represent it in a lattice.
END_PIECE = ""
_END_PIECE_TEXT = "\n"


class PieceTrie(NamedTuple):
    """A vocabulary stored as a byte trie. Edge i leads to node i + 1 and is encoded as 256 * parent + byte."""

    spellings: tuple[bytes, ...]
    edges: np.ndarray
    piece_at: np.ndarray


def load_pieces(path: str) -> tuple[PieceTrie, np.ndarray]:
    """Load the pieces that can occur within a word from a model file, along with their natural log-probabilities.

    Unigram model scores are already log-probabilities. BPE model scores are integer ranks and are converted to
    probabilities using Zipf's law. Single bytes missing from the file and the end-of-text marker get the lowest score.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        index
        for index in range(model.vocab_size())
        if not any(check(index) for check in special_checks)
    )
    scores = {
        model.id_to_piece(index).replace("▁", " ").encode(): model.get_score(index)
        for index in regular_ids
    }
    return build_pieces_from_scores(
        {piece: score for piece, score in scores.items() if b" " not in piece[1:]}
    )


def build_pieces_from_scores(
    scores: dict[bytes, float],
) -> tuple[PieceTrie, np.ndarray]:
    """Like `load_pieces`, but from a mapping of piece bytes to scores. A leading space marks the start of a word."""
    byte_fallback = dict.fromkeys(
        (bytes([byte]) for byte in range(256)), min(scores.values(), default=0.0)
    )
    pieces, values = zip(*(byte_fallback | scores).items())
    values = np.array(values, np.float64)
    if (values == values.round()).all():
        values = -np.log(np.searchsorted(np.sort(-values), -values, side="right"))
    return _build_trie(pieces), values - np.logaddexp.reduce(values)


class Lattice:
    """A segmentation lattice for a batch of words. Nodes are byte boundaries, and each arc is a piece joining two.

    Boundaries that no piece spans are cut points shared by every segmentation. They split a word into independent
    sections whose probabilities multiply. Summation is vectorized across sections, so text without spaces takes as
    few steps as ordinary words.
    """

    def __init__(self, words: pa.Array, pieces: PieceTrie):
        prefixed = pc.binary_replace_slice(words, 0, 0, " ")
        word_bytes = pc.if_else(
            pc.equal(words, END_PIECE), _END_PIECE_TEXT, prefixed
        ).cast(pa.large_binary())
        offsets = np.frombuffer(word_bytes.buffers()[1], np.int64, len(words) + 1)
        content = np.frombuffer(word_bytes.buffers()[2], np.uint8, offsets[-1])
        starts, ends, self._pieces = _find_arcs(content, offsets, pieces)

        cut_points = np.flatnonzero(
            np.cumsum(np.bincount(starts + 1) - np.bincount(ends)) == 0
        )
        sections = np.arange(len(cut_points) - 1)
        lengths = np.diff(cut_points)
        self._words = np.searchsorted(offsets, cut_points[:-1], side="right") - 1
        # Each cut point becomes two nodes: the last of one section and the first of the next.
        shifts = np.repeat(sections, lengths)[starts]
        self._starts = starts + shifts
        self._ends = ends + shifts
        self._last = cut_points[1:] + sections
        self._sections = np.repeat(sections, lengths + 1)
        self._depths = (
            np.arange(len(self._sections)) - (self._last - lengths)[self._sections]
        )

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return np.bincount(
            self._words, self._forward(log_probabilities[self._pieces])[self._last]
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by `word_counts`."""
        weights = log_probabilities[self._pieces]
        forward = self._forward(weights)
        reverse_depths = self._last[self._sections] - np.arange(len(self._sections))
        backward = _log_sum_paths(self._ends, self._starts, weights, reverse_depths)
        sections = self._sections[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + weights
            + backward[self._ends]
            - forward[self._last][sections]
        )
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._words][sections],
            len(log_probabilities),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return _log_sum_paths(self._starts, self._ends, weights, self._depths)


def _find_arcs(
    content: np.ndarray, offsets: np.ndarray, pieces: PieceTrie
) -> list[np.ndarray]:
    """Return the starts, ends and ids of all pieces within words, using a vectorized trie traversal from every byte."""
    in_word = np.ones(len(content) + 1, bool)
    in_word[offsets] = False
    starts = np.arange(len(content))
    states = np.zeros(len(content), np.int32)
    length = 0
    arcs = []
    while len(starts):
        edge_keys = states * 256 + content[starts + length]
        edges = np.searchsorted(pieces.edges, edge_keys).astype(np.int32)
        has_edge = pieces.edges.take(edges, mode="clip") == edge_keys
        starts = starts[has_edge]
        states = edges[has_edge] + 1
        length = length + 1
        piece_ids = pieces.piece_at[states]
        arcs.append(
            (
                starts[piece_ids >= 0],
                starts[piece_ids >= 0] + length,
                piece_ids[piece_ids >= 0],
            )
        )
        can_extend = in_word[starts + length]
        starts = starts[can_extend]
        states = states[can_extend]
    return [np.concatenate(column) for column in zip(*arcs)]


def _log_sum_paths(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Compute the log-sum-exp of the weights of all paths from depth 0 to each node, in order of increasing depth."""
    order = np.argsort(depths[targets] * len(depths) + targets)
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    arc_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
    nodes = targets[arc_offsets[:-1]]
    log_sums = np.zeros(len(depths))
    for start, stop in pairwise(
        np.flatnonzero(np.diff(depths[nodes], prepend=-1, append=-1))
    ):
        arcs = slice(arc_offsets[start], arc_offsets[stop])
        path_weights = log_sums[sources[arcs]] + weights[arcs]
        log_sums[nodes[start:stop]] = np.logaddexp.reduceat(
            path_weights, arc_offsets[start:stop] - arcs.start
        )
    return log_sums


def _build_trie(pieces: tuple[bytes, ...]) -> PieceTrie:
    """Build a byte trie, numbering nodes breadth-first so that the edge array is sorted."""
    prefixes = {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    nodes = {
        prefix: node
        for node, prefix in enumerate(
            sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        )
    }
    edges = np.array(
        [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix], np.int32
    )
    piece_at = np.full(len(nodes), -1, np.int32)
    piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
    return PieceTrie(pieces, edges, piece_at)
