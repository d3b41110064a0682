import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    edge_case_documents,
    generate_words,
    read_rows,
    count_rows,
)
from wakeline.llm import decontamination, queries
from wakeline.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from wakeline.operators import skew

ITEM_WORDS = [f"w{n}" for n in range(13)]


def create_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """Return (doc_id, item_id) pairs where a 13-gram of the item matches the document with at most two mismatches."""
    vocab, corpus, token_doc_ids, pairs = {}, [], [], set()

    def encode(text: str) -> list[int]:
        return [
            vocab.setdefault(word, len(vocab))
            for word in regex.findall(decontamination.WORD_PATTERN, text.lower())
        ]

    for doc_id, text in docs:
        corpus += [-1, -1, *encode(text), -1, -1]
        token_doc_ids += [doc_id] * (len(corpus) - len(token_doc_ids))
    corpus = np.array(corpus, np.int32)
    for item_id, text in items:
        for window in sliding_window_view(encode(text), 13):
            match_counts = np.zeros(len(corpus) - 12, np.int8)
            for offset, word_id in enumerate(window.tolist()):
                match_counts += corpus[offset : offset + len(match_counts)] == word_id
            pairs.update(
                (token_doc_ids[start + 6], item_id)
                for start in np.flatnonzero(match_counts >= 11)
            )
    return pairs


def test_overlaps_allow_two_substitutions_at_any_position_but_not_three(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if n in positions else word for n, word in enumerate(ITEM_WORDS)
        )
        for positions in substitutions
    ]
    docs_df = documents(
        spark,
        [
            (n, f"Just before: {text.upper()}, and after.")
            for n, text in enumerate(texts)
        ],
    )
    overlaps_df = find_overlaps(
        docs_df, create_benchmark_df(spark, [(7, " ".join(ITEM_WORDS))])
    )
    expected = Counter(
        (n, 7, 2, 0, 13, len(positions))
        for n, positions in enumerate(substitutions)
        if len(positions) < 3
    )
    assert count_rows(overlaps_df, "key.doc_id", *overlaps_df.columns[1:]) == expected


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


@pytest.mark.parametrize("seeds_per_scan", [10**6, 200])
def test_overlaps_match_brute_force_for_edited_excerpts(
    spark, monkeypatch, seeds_per_scan
):
    monkeypatch.setattr(decontamination, "SEEDS_PER_SCAN", seeds_per_scan)
    rng = random.Random(0)
    items = [generate_words(rng, 40) for _ in range(8)]
    docs = []
    for doc_id in range(300):
        excerpt = replace_random_words(
            rng,
            rng.choice(items)[rng.randrange(20) :][: rng.randrange(9, 21)],
            rng.randrange(6),
        )
        words = (
            generate_words(rng, rng.choice([0, 1, 30]))
            + excerpt
            + generate_words(rng, rng.choice([0, 9]))
        )
        docs.append((doc_id, " ".join(words)))
    items = list(enumerate(map(" ".join, items)))
    overlaps = count_rows(
        find_overlaps(documents(spark, docs), create_benchmark_df(spark, items)),
        "key.doc_id",
        "item_id",
    )
    assert (
        set(overlaps) == brute_force_overlaps(docs, items) and 50 < len(overlaps) < 250
    )


def test_query_flags_match_brute_force(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id
        for doc_id, _ in brute_force_overlaps(
            docs, read_rows(sample_dir, "benchmark", "item_id", "text")
        )
    }
    flags = count_rows(
        queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    )
    assert expected and flags == Counter(
        (doc_id, doc_id in expected) for doc_id, _ in docs
    )


def test_short_items_require_exact_match_and_tiny_items_are_ignored(spark):
    docs_df = documents(
        spark, [(1, "so a b c d e f g h"), (2, "a b c d e f g x"), (3, "yes or no")]
    )
    overlaps_df = find_overlaps(
        docs_df, create_benchmark_df(spark, [(1, "a b c d e f g h"), (2, "yes or no")])
    )
    assert count_rows(overlaps_df, "key.doc_id", "doc_start", "n_words") == {
        (1, 1, 8): 1
    }


def test_edge_case_rows_are_flagged_and_dropped_by_text_not_id(spark, either_join):
    rows = edge_case_documents()
    (_, longest_text), (_, passage) = rows[10:12]
    items = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, longest_text[-150:]),
        (3, longest_text[-150:]),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    flags = count_rows(
        flag_contamination(docs_df, benchmark_df), "doc_id", "n_overlaps"
    )
    assert flags == Counter(
        (doc_id, int(text in (longest_text, passage))) for doc_id, text in rows
    )
    cleaned_df = drop_contaminated(docs_df, benchmark_df)
    assert count_rows(cleaned_df, "doc_id", "text") == Counter(
        row for row in rows if row[1] not in (longest_text, passage)
    )
    assert_columns_preserved(cleaned_df, docs_df)


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, " ".join(ITEM_WORDS))]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


@pytest.mark.parametrize("tile_rows", [1024, 8])
def test_finds_all_overlaps_when_seeds_are_skewed_on_both_sides(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "TILE_ROWS", tile_rows)
    rng = random.Random(0)
    instruction = generate_words(rng, 9)
    items = [instruction + generate_words(rng, 12) for _ in range(20)]
    doc_words = [
        generate_words(rng, 5) + rng.choice([items[0], instruction, rng.choice(items)])
        for _ in range(90)
    ]
    docs, items = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (doc_words, items)
    )
    overlaps = count_rows(
        find_overlaps(documents(spark, docs), create_benchmark_df(spark, items)),
        "key.doc_id",
        "item_id",
    )
    assert (
        overlaps == Counter(brute_force_overlaps(docs, items))
        and 40 < len(overlaps) < 80
    )
