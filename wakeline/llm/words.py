"""Splitting Arrow batches of texts into words inside tasks. A word is a run of anything but ASCII white space."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The text that a task takes apart at once. Its working arrays are some tens of times as large.
CHUNK_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of several texts, one text after the other."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a number that is given per entry of the vocabulary."""
        return np.bincount(self.owners, per_word[self.codes], len(self.counts)).astype(
            np.float64
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Each word's index in the vocabulary and the index of its text, with the words per text. Null has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
    codes = coded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        coded.dictionary, codes, owners, np.bincount(owners, minlength=len(texts))
    )


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive runs of whole texts with about `size` bytes each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `size` bytes of one text column."""
    for batch in batches:
        if batch.num_rows:
            yield from (batch[rows] for rows in chunk_slices(batch[column], size))
    # A worker outlives its task, and Arrow would keep the freed memory from the rest of the executor.
    pa.default_memory_pool().release_unused()


def factorize(keys: np.ndarray) -> np.ndarray:
    """Number the distinct integers from zero, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
