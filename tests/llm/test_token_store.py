import math
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import documents, edge_case_documents, read_rows
from wakeline.llm import encoding, queries
from wakeline.llm.elias_fano import EliasFano
from wakeline.llm.encoding import TextEncoder, tokenizer_path
from wakeline.llm.token_shards import ShardReader
from wakeline.llm.token_store import read_token_store, write_token_store


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(queries.TOKEN_VOCABULARY), end_id=1, by_word=True)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKEN_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 50) | st.integers(0, 10**6) | st.integers(0, 2**64 - 1)
    ).map(sorted)
)
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


@pytest.mark.parametrize("mean_length", [1, 40, 3000])
def test_elias_fano_overhead_is_under_three_bits_per_offset(mean_length):
    end_offsets = np.random.default_rng(0).geometric(1 / mean_length, 50_000).cumsum()
    end_offsets[25_000:] += 100 * mean_length**2
    encoded = EliasFano.encode(end_offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(end_offsets)
        < math.log2(end_offsets[-1] / len(end_offsets)) + 3
    )
    assert (encoded.select(np.arange(len(end_offsets))) == end_offsets).all()


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.text(" \t\n\x0b\x1c\x85 'sSΣİé<|>9!"), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, end_offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == list(
        map(plain_ids, texts)
    )


def test_fast_path_matches_tokenizer_when_cache_is_full(plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 100_000)
    encoder = TextEncoder(
        tokenizer_path(queries.TOKEN_VOCABULARY), end_id=1, by_word=True
    )
    assert encoder._encode_word != encoder._ids
    for first in map(chr, range(33, 256)):
        text = " ".join(
            f"{first}{second} the{second}{first}" for second in map(chr, range(33, 256))
        )
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\tand ü."
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(path, end_id=50256, by_word=True)
    ids, _ = TextEncoder(path, end_id=70_000).encode(pa.array([text]))
    assert ids[-1] == 70_000 and Tokenizer.from_file(path).decode(ids[:-1]) == text


def test_token_offsets_query_returns_offset_and_checksum_per_document(
    spark, sample_dir, plain_ids
):
    encoded = {
        doc_id: plain_ids(text)
        for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    }
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(
            encoded.items(), accumulate(map(len, encoded.values()), initial=0)
        )
    ]
    offsets_df = queries.token_offsets(spark, sample_dir)
    assert offsets_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(map(tuple, offsets_df.collect())) == expected


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, output, encoder, plain_ids
):
    rows = edge_case_documents()
    assert (
        write_token_store(
            documents(spark, rows), output, encoder, shard_tokens=100
        ).count()
        > 4
    )
    stored_rows = read_token_store(spark, output).orderBy("start").collect()
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == non_null_ids + [None] * 3
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    actual = [
        (str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual) == sorted(
        (str(doc_id), plain_ids(text)) for doc_id, text in rows
    )


def test_empty_input_writes_empty_store(spark, output, encoder):
    write_token_store(documents(spark, []), output, encoder)
    assert read_token_store(spark, output).count() == 0


def test_shards_support_random_access_and_orphan_files_are_ignored(
    spark, output, encoder, plain_ids
):
    write_token_store(
        documents(spark, [(5, "five"), (3, "three of them"), (9, None)]),
        output,
        encoder,
    )
    (shard_path,) = Path(output).glob("shards/*")
    assert ShardReader(pa.OSFile(str(shard_path)))[1].tolist() == plain_ids("five")
    orphan_path = shard_path.with_name("000000-0000-lost.tokens")
    orphan_path.write_bytes(shard_path.read_bytes()[:-1])
    assert read_token_store(spark, output).count() == 3
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.OSFile(str(orphan_path)))
