"""Exact word, character, line and repetition counts, computed over full texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wakeline.llm.words import TokenizedTexts, chunk_slices, factorize, split_words
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = "#*$%&|<>"
COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_short_words": "words of at most three code points",
    "n_upper_words": "words in capitals",
    "n_digits": "ASCII digits",
    "n_punctuation": "ASCII punctuation characters",
}


def text_statistics(text: str | Column) -> Column:
    """Return a struct column with the `COUNTS` fields for a text. All counts are zero for null or blank text."""
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    # Mark the UDF nondeterministic, or filtering on the counts makes the optimiser duplicate it and run it twice.
    return arrow_udf(_compute_statistics, schema).asNondeterministic()(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_chunk_statistics(texts[rows].fill_null(""))
            for rows in chunk_slices(texts)
        ]
    )


def _compute_chunk_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_short_words": words.total(lengths <= 3),
        "n_upper_words": words.total(
            pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        ),
        "n_symbols": words.total(_count_characters(words.vocabulary, SYMBOLS)),
        "n_digits": words.total(_count_characters(words.vocabulary, string.digits)),
        "n_punctuation": words.total(
            _count_characters(words.vocabulary, string.punctuation)
        ),
        **_line_counts(texts),
        **_repetition_counts(words),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNTS], list(COUNTS)
    )


def _count_characters(vocabulary: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each vocabulary word."""
    if not len(vocabulary):
        return np.zeros(0)
    _, offsets, data = vocabulary.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(vocabulary) + 1)
    byte_lookup = np.bincount(list(characters.encode()), minlength=256).astype(np.int32)
    return np.add.reduceat(
        byte_lookup[np.frombuffer(data, np.uint8, offsets[-1])], offsets[:-1]
    )


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[is_nonblank]
    codes = lines.filter(is_nonblank).dictionary_encode().indices.to_numpy()
    deduped_text_indices = np.unique(text_indices * len(lines) + codes) // len(lines)
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(deduped_text_indices, minlength=len(texts)),
    }


def _repetition_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    n_words = len(words.codes)
    # A term identifies a (text, word) pair, so trigrams of terms never match across texts.
    terms = factorize(words.owners * len(words.vocabulary) + words.codes)
    frequencies = np.bincount(terms)
    term_to_text = np.zeros(len(frequencies), np.int64)
    term_to_text[terms] = words.owners
    max_frequencies = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequencies, term_to_text, frequencies)

    repeated = frequencies[terms] > 1
    starts = np.flatnonzero(
        repeated[:-2]
        & repeated[1:-1]
        & repeated[2:]
        & (words.owners[:-2] == words.owners[2:])
    )
    trigrams = factorize(
        factorize(terms[starts] * n_words + terms[starts + 1]) * n_words
        + terms[starts + 2]
    )
    in_repeated_trigram = np.zeros(n_words, bool)
    in_repeated_trigram[
        starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_distinct_words": np.bincount(term_to_text, minlength=n_texts),
        "top_word_count": max_frequencies,
        "n_repeat_words": np.bincount(
            words.owners[in_repeated_trigram], minlength=n_texts
        ),
    }
