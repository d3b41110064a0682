import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    edge_case_documents,
    generate_words,
    read_rows,
    count_rows,
    tokenize,
)
from wakeline.llm import crowds, queries
from wakeline.llm.hamming import MultiIndex
from wakeline.llm.minhash import compute_shingle_sets, compute_signatures
from wakeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wakeline.llm.statements import NEAR_DUPLICATE_GROUPS
from wakeline.operators import skew


def shingles(text: str | None) -> set[tuple]:
    words = tokenize(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_groups(rows: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    groups = np.arange(len(rows))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b))
            and 7 * len(a & b) >= 3 * (len(a) + len(b))
        ):
            groups[groups == groups[j]] = groups[i]
    id_group_pairs = sorted(
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    )
    min_ids = {group: doc_id for doc_id, group in reversed(id_group_pairs)}
    return Counter(
        (n, len(s), min_ids.get(g), n == min_ids.get(g))
        for (n, _), s, g in zip(rows, shingle_sets, groups)
    )


def assign_random_ids(
    rng: random.Random, texts: list[list[str]]
) -> list[tuple[int, str]]:
    return list(zip(rng.sample(range(len(texts)), len(texts)), map(" ".join, texts)))


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aAbéÉ \n"), min_size=1, max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    unhashed = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_signature_distances_have_binomial_mean_and_variance():
    hashes = np.random.default_rng(0).integers(0, 2**64, (2000, 80), np.uint64)
    left, right = (
        compute_signatures(list(part), 160, seed=0)
        for part in (hashes[:, :70], hashes[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(
        40, abs=0.5
    ) and distances.var() == pytest.approx(30, rel=0.15)
    assert MultiIndex().are_close(left, right).all()


@pytest.mark.parametrize(
    "index", [MultiIndex(4, 3, 0), MultiIndex(3, 4, 1), MultiIndex(2, 6, 2)]
)
def test_signatures_within_radius_share_an_index_key(index):
    error_patterns = (
        np.arange(1 << index.length)[:, None] >> np.arange(index.length) & 1
    ).astype(np.uint16)
    keys = index.keys(error_patterns)
    distances = error_patterns.sum(axis=1)
    shares_key = np.isin(keys, keys[0]).any(axis=1)
    assert distances[~shares_key].min() == index.radius + 1


def test_jaccard_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(400)]
    chain = [(100 - step, " ".join(words[10 * step :][:74])) for step in range(20)]
    rows = [*chain, (1, " ".join(words[201:][:74]))]
    actual = count_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert actual == Counter(
        [(doc_id, 70, 81, doc_id == 81) for doc_id, _ in chain] + [(1, 70, 1, True)]
    )


def test_near_duplicates_query_matches_brute_force_and_sql(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert count_rows(result_df) == brute_force_groups(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    sql_result = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", NEAR_DUPLICATE_GROUPS
    )
    assert count_rows(result_df) == Counter(sql_result.fetchall())


@pytest.mark.parametrize("crowd_size", [1, 8])
def test_large_buckets_near_threshold_match_brute_force(spark, monkeypatch, crowd_size):
    monkeypatch.setattr(crowds, "BLOCK_SETS", 16)
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    rng = random.Random(crowd_size)
    original = generate_words(rng, 120)
    passages = [generate_words(rng, 25) for _ in range(8)]
    texts = [replace_random_words(rng, original, rng.randrange(7)) for _ in range(200)]
    texts += [original + generate_words(rng, rng.randrange(60)) for _ in range(50)]
    texts += [
        passages[0] * 2 + generate_words(rng, rng.randrange(1, 12)) for _ in range(60)
    ]
    texts += [sum(rng.sample(passages, rng.choice([2, 3, 7])), []) for _ in range(150)]
    rows = assign_random_ids(rng, texts)
    result_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(crowd_size=crowd_size)
    )
    assert count_rows(result_df) == brute_force_groups(rows)


def test_large_groups_and_common_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    tiled_counts = []
    assign_tiles = crowds._deal_to_tiles
    monkeypatch.setattr(
        crowds,
        "_deal_to_tiles",
        lambda nodes, sets: tiled_counts.append(nodes.count())
        or assign_tiles(nodes, sets),
    )
    rng = random.Random(0)
    original = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    quoting_texts = [passage + generate_words(rng, 40) for _ in range(400)]
    texts = [
        replace_random_words(rng, words, 1)
        for words in [original] * 800 + quoting_texts * 2
    ] + [original] * 800
    groups = (
        find_near_duplicate_groups(documents(spark, assign_random_ids(rng, texts)))
        .groupBy("component_id")
        .count()
    )
    assert (
        count_rows(groups, "count") == {(1600,): 1, (2,): 400}
        and sum(tiled_counts) == 0
    )


def test_edge_case_rows_are_grouped_by_text(spark):
    rows = edge_case_documents()
    rows.append((30, rows[10][1].replace("a ", "A the ", 200)))
    assert count_rows(
        find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows)


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    rows = [(3, "a copy"), (2, "A  COPY"), (2, "A  COPY"), (None, "a copy")]
    rows += [(3, "other"), (4, None), (5, ""), (None, "x")]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert (
        count_rows(deduped_df, "doc_id", "text") == Counter([rows[1], *rows[4:]])
        and deduped_df.columns == docs.columns
    )
    assert_columns_preserved(deduped_df, docs)


def test_skewed_duplicate_and_blank_texts_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(3000).selectExpr(
        "id AS doc_id", "array('a copy', '', concat('own ', id))[id % 3] AS text"
    )
    rows = (
        find_near_duplicate_groups(docs)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert {row.doc_id: row.component_id for row in rows} == {
        n: n if n % 3 else 0 for n in range(3000)
    }
    assert len(rows) == 3000 and max(Counter(row.task for row in rows).values()) < 750
