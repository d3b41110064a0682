"""Word shingles and their b-bit MinHash signatures (Li and König, WWW 2010), computed on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wakeline.llm.words import split_words
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A signature stores the lowest 16 bits of each minimum hash.
SYMBOL_DTYPE = np.dtype("<u2")


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` ASCII-lowercased words, as sorted 64-bit hashes.

    A text with fewer than `width` words yields one shingle containing all of them. Null or blank text yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad each text so that shingles never cross text boundaries and a short text still fills one shingle.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])
    starts = np.cumsum(words.counts + width) - (words.counts + width)
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        _sorted_distinct(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], length: int, seed: int
) -> np.ndarray:
    """Return a signature of `length` symbols per set. The fraction of equal positions estimates Jaccard similarity."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = np.zeros((len(shingle_sets), length), SYMBOL_DTYPE)
    if sizes.any():
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        permuted = np.empty_like(shingles)
        factors = [
            np.uint32(xxhash.xxh32_intdigest(b"%d" % position, seed) | 1)
            for position in range(length)
        ]
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in factors
        ]
        signatures[sizes > 0] = np.stack(min_hashes, axis=1).astype(SYMBOL_DTYPE)
    return signatures


def signature_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode a binary column into a matrix with one signature per row."""
    return np.frombuffer(b"".join(column.to_pylist()), SYMBOL_DTYPE).reshape(
        len(column), length
    )


def is_similar(intersection_size, size_a, size_b, percent: int):
    """Check whether two sets have a Jaccard similarity of at least `percent`. Accepts ints, arrays or Spark columns."""
    return 100 * intersection_size >= percent * (size_a + size_b - intersection_size)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
