"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import re
import string
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wakeline.llm.words import split_words
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Memory limit for each worker's cache of words and their token ids.
_REMEMBERED_BYTES = 32 << 20
# Most words match this fast-path pattern: Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]++)([{re.escape(string.punctuation)}]{{0,8}})")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes full texts without special tokens and appends `end_id` to each. Null texts are treated as empty.

    The tokenizer file is read at construction and serialized with the encoder. Set `by_word` if the tokenizer discards
    whitespace and no token spans it: each distinct word is then encoded once, which is several times faster.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = by_word
        tokenizer = self._load()
        self.dtype = np.dtype(
            "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        )
        combined, *parts = tokenizer.encode_batch_fast(
            [" a \n b", "a", "b"], add_special_tokens=False
        )
        if by_word and combined.ids != [token for part in parts for token in part.ids]:
            raise ValueError(
                "This tokenizer encodes white space, so it cannot go word by word."
            )
        self._remembered = pa.table(
            {"word": pa.array([], pa.large_string()), "ids": self._lists([])}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self.by_word:
            words = split_words(texts.cast(pa.large_string()))
            id_lists = self._word_ids(words.vocabulary).take(words.codes)
            counts = words.counts
        else:
            id_lists = self._lists(
                list(map(self._ids, texts.fill_null("").to_pylist()))
            )
            counts = [1] * len(texts)
        ends = id_lists.offsets.to_numpy()[np.cumsum(counts)]
        return np.insert(
            id_lists.flatten().to_numpy(), ends, self.end_id
        ), ends + np.arange(1, len(ends) + 1)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_encode_word")
        }

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _lists(self, ids: list[list[int]]) -> pa.ListArray:
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.dtype)))

    def _word_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["word"], vocabulary)
        )
        uncached_words = vocabulary.filter(
            pc.invert(pc.is_in(vocabulary, cache_hits["word"]))
        )
        ids = self._lists(
            list(map(self._encode_word, uncached_words.to_numpy(zero_copy_only=False)))
        )
        new_entries = pa.table({"word": uncached_words, "ids": ids})
        if (
            len(new_entries)
            and self._remembered.nbytes + new_entries.nbytes <= _REMEMBERED_BYTES
        ):
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"].combine_chunks().take(pc.index_in(vocabulary, lookup["word"]))
        )

    @cached_property
    def _encode_word(self) -> Callable[[str], list[int]]:
        """A word encoder that passes the letters of `_PLAIN_WORD` matches directly to the model, halving the time.

        This fast path is used only if normalization and pre-tokenization map each letter independently and split
        letters from punctuation.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        if not (normalizer and pre_tokenizer):
            return self._ids
        pre_tokenized = {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )
            for letter in _LETTERS
        }
        char_map = {
            code: "".join(piece for piece, _ in pieces)
            for code, pieces in pre_tokenized.items()
        }
        encode_suffix = lru_cache(4096)(self._ids)

        def encode_fast(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in model.tokenize(match[1].translate(char_map))
                ] + encode_suffix(match[2])
            return self._ids(word)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = [
            _LETTERS + suffix for suffix in (*string.punctuation, *added_tokens)
        ]
        return (
            encode_fast
            if all(encode_fast(word) == self._ids(word) for word in probe_words)
            else self._ids
        )
