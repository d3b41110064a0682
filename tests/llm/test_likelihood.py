import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.made_up import documents, edge_case_documents, read_rows, tokenize
from wakeline.llm import likelihood, queries
from wakeline.llm.encoding import tokenizer_path
from wakeline.llm.lattice import (
    END_PIECE,
    Lattice,
    load_pieces,
    build_pieces_from_scores,
)
from wakeline.llm.likelihood import score_documents

# Synthetic subword vocabulary.
PIECES, SCORES = build_pieces_from_scores(
    {
        b" a": -1.5,
        b"a": -2.0,
        b"b": -2.5,
        b"ab": -2.2,
        b" abab": -4.0,
        "é".encode(): -6.0,
    }
)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(PIECES.spellings)}


def enumerate_segmentations(word_bytes: bytes) -> list[list[int]]:
    ends = [
        end for end in range(1, len(word_bytes) + 1) if word_bytes[:end] in PIECE_IDS
    ]
    return [
        [PIECE_IDS[word_bytes[:end]], *rest]
        for end in ends
        for rest in enumerate_segmentations(word_bytes[end:])
    ] or [[]]


def brute_force_expectations(word: str, scores: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute a word's marginal probability and expected piece counts by enumerating all segmentations."""
    paths = enumerate_segmentations(b"\n" if word == END_PIECE else f" {word}".encode())
    probs = [math.exp(scores[path].sum()) for path in paths]
    return sum(probs), sum(
        np.bincount(path, minlength=len(scores)) * p for path, p in zip(paths, probs)
    ) / sum(probs)


def reference_unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    doc_tokens = [[*tokenize(text, lower=True), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, doc_tokens)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            pytest.approx(
                sum(
                    math.log10(
                        (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
                    )
                    for token in tokens
                )
            ),
        )
        for (doc_id, _), tokens in zip(rows, doc_tokens)
    ]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(row[:6]) for row in rows), key=lambda row: str(row[:4]))


@settings(deadline=None)
@given(st.lists(st.text("abé\0", max_size=7), min_size=1, max_size=5))
def test_forward_backward_matches_brute_force(words):
    lattice, (probs, piece_counts) = Lattice(pa.array(words), PIECES), zip(
        *(brute_force_expectations(word, SCORES) for word in words)
    )
    assert np.allclose(lattice.log_marginals(SCORES), np.log(probs))
    assert np.allclose(
        lattice.expected_counts(SCORES, np.full(len(words), 3)), 3 * sum(piece_counts)
    )


def test_very_long_word_does_not_underflow():
    (log_marginal,) = Lattice(pa.array(["b" * 5000]), PIECES).log_marginals(SCORES)
    assert log_marginal == pytest.approx(
        SCORES[PIECE_IDS[b" "]] + 5000 * SCORES[PIECE_IDS[b"b"]]
    )


def test_pretrained_vocabulary_scores_real_word_above_scrambled_word():
    pieces, scores = load_pieces(tokenizer_path(queries.PIECE_VOCABULARY))
    real_score, scrambled_score = Lattice(
        pa.array(["information", "nmrfitoaoin"]), pieces
    ).log_marginals(scores)
    assert (
        np.exp(scores).sum() == pytest.approx(1) and real_score > scrambled_score + 10
    )


def test_document_score_sums_word_log_likelihoods_after_em(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "PRIOR_PIECES", 2)
    rows = [(0, "ABAB ab\nab"), (1, "é bab"), (2, "bbb abab"), (3, None)]
    doc_tokens, scores = [
        [*tokenize(text, lower=True), END_PIECE] for _, text in rows
    ], SCORES
    for _ in range(2):
        counts = 2 * np.exp(SCORES) + sum(
            brute_force_expectations(word, scores)[1]
            for word in doc_tokens[0] + doc_tokens[1]
        )
        scores = np.log(counts / counts.sum())
    scored = (
        score_documents(documents(spark, rows), PIECES, SCORES, col("doc_id") > 1)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        sum(math.log10(brute_force_expectations(word, scores)[0]) for word in tokens)
        for tokens in doc_tokens
    ]
    assert [row.score for row in scored] == pytest.approx(expected)


def test_query_counts_all_training_tokens_and_scores_low_quality_docs_lower(
    spark, sample_dir
):
    rows, scored = read_rows(
        sample_dir, "documents", "doc_id", "text"
    ), queries.document_likelihoods(spark, sample_dir)
    assert [dtype for _, dtype in scored.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    scored = scored.collect()
    assert sort_rows(scored) == sort_rows(
        reference_unigram_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
        )
    )
    quality = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    junk_scores, good_scores = (
        [
            r.score / r.n_tokens
            for r in scored
            if r.held_out and quality.get(r.doc_id) == q
        ]
        for q in (0, 1)
    )
    assert np.mean(junk_scores) < np.mean(good_scores) < 0


def test_edge_case_scores_match_for_broadcast_and_joined_words(spark, monkeypatch):
    rows, run_scores = edge_case_documents(), []
    for frequent_words in (1 << 18, 40):
        monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent_words)
        scored = score_documents(
            documents(spark, rows), PIECES, SCORES, col("doc_id") % 2 != 0
        ).collect()
        assert sort_rows(scored) == sort_rows(
            reference_unigram_scores(
                rows, lambda doc_id: doc_id is None or doc_id % 2 != 0
            )
        )
        run_scores.append(sorted(row.score for row in scored))
    assert (
        run_scores[0] == pytest.approx(run_scores[1])
        and -math.inf < run_scores[0][0]
        and run_scores[0][-1] < 0
    )


def test_uses_prior_scores_without_training_rows(spark):
    (row,) = score_documents(
        documents(spark, [(1, "ab")]), PIECES, SCORES, lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(
        math.log10(
            brute_force_expectations("ab", SCORES)[0]
            * brute_force_expectations(END_PIECE, SCORES)[0]
        )
    )


def test_text_without_spaces_matches_single_forward_pass():
    word = "".join(random.Random(0).choices("abé字", k=5000))
    word_bytes = f" {word}".encode()
    log_alphas = [0.0]
    for end in range(1, len(word_bytes) + 1):
        starts = [
            start
            for start in range(max(end - 5, 0), end)
            if word_bytes[start:end] in PIECE_IDS
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [
                    log_alphas[start] + SCORES[PIECE_IDS[word_bytes[start:end]]]
                    for start in starts
                ]
            )
        )
    lattice = Lattice(pa.array([word]), PIECES)
    assert lattice.log_marginals(SCORES) == pytest.approx(log_alphas[-1:])
    assert lattice.expected_counts(SCORES, np.ones(1)) @ list(
        map(len, PIECES.spellings)
    ) == pytest.approx(len(word_bytes))


def test_broadcasts_long_frequent_word_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", 10)
    broadcast_tables = []
    original_fn = likelihood._frequent_words
    monkeypatch.setattr(
        likelihood,
        "_frequent_words",
        lambda df: broadcast_tables.append(original_fn(df)) or broadcast_tables[-1],
    )
    rows = [(n, f"{'a' * 300} {'b' * 300 * (n % 2)} own{n}") for n in range(40)]
    scored_df = score_documents(documents(spark, rows), PIECES, SCORES, lit(False))
    assert scored_df.filter("n_known = n_tokens").count() == len(rows)
    assert set(broadcast_tables[0]["word"].to_pylist()) == {END_PIECE, "a" * 300}
