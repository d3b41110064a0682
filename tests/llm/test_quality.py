import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_words,
    read_rows,
    count_rows,
    tokenize,
)
from tests.made_up import create_df
from wakeline.llm import queries, text_statistics
from wakeline.llm.corpus import sample_labelled_docs, read_corpus
from wakeline.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from wakeline.llm.quality import (
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_counts(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.text("aA #é\n\r\x0b\x1c ") | st.text("a \n"),
        min_size=1,
    )
)
def test_batch_statistics_match_per_text_reference(texts):
    stats = text_statistics._compute_statistics(
        pa.array(texts, pa.string())
    ).to_pylist()
    assert [tuple(counts[name] for name in BASE_COLUMNS[:-1]) for counts in stats] == [
        reference_base_counts(t)[:-1] for t in texts
    ]


def test_quality_query_matches_reference_counts(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    texts = read_rows(sample_dir, "documents", "doc_id", "text")
    assert [dtype for _, dtype in result_df.dtypes] == [
        *["bigint"] * 6,
        "boolean",
        "boolean",
        "string",
    ]
    assert count_rows(result_df, "doc_id", *BASE_COLUMNS) == Counter(
        (doc_id, *reference_base_counts(text)) for doc_id, text in texts
    )
    assert result_df.filter("kept != (NOT base_failed AND rule IS NULL)").isEmpty()


def test_base_word_count_and_repetition_thresholds_are_inclusive(spark):
    def build_text(n_repeated: int, n_distinct: int) -> str:
        return " ".join(["again"] * n_repeated + [f"w{n}" for n in range(n_distinct)])

    rows = list(
        enumerate(
            [
                build_text(0, 49),
                build_text(0, 50),
                build_text(30, 30),
                build_text(31, 30),
            ]
        )
    )
    assert sorted(
        row.doc_id for row in drop_low_quality(documents(spark, rows), []).collect()
    ) == [1, 2]


def test_learned_rules_generalize_to_held_out_labels(spark, large_dir):
    docs, labels = (
        read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert 0 < len(rules) < 10 and keep_rates[0] < 0.05 and keep_rates[1] > 0.99


@pytest.mark.parametrize("noise", [0, 0.05])
def test_learn_rules_recovers_conjunctions_and_prunes_noise(noise):
    rng = np.random.default_rng(1)
    training, held_out = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def compute_labels(x):
        return (x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] > 0.9)

    rules = learn_rules(training, compute_labels(training) ^ (rng.random(4000) < noise))
    assert len(rules) <= 4 and sum(len(rule.conditions) for rule in rules) <= 10
    assert (
        np.mean(
            np.any([rule.holds(held_out) for rule in rules], axis=0)
            == compute_labels(held_out)
        )
        > 0.99
    )


def test_returns_first_matching_rule_for_each_row(spark):
    rules = [
        Rule((Condition("x", True, 1), Condition("x", False, 2))),
        Rule((Condition("x", True, 0),)),
    ]
    matches = (
        spark.range(4).select(first_matching_rule(rules, {"x": col("id")})).collect()
    )
    assert [row[0] for row in matches] == [None, "x > 0", "x > 1 AND x <= 2", "x > 0"]


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_learns_no_rules_without_both_classes(spark, quality):
    docs = documents(
        spark,
        [(n, " ".join(generate_words(random.Random(n), 80))) for n in range(9)]
        + edge_case_documents(),
    )
    labels = create_df(
        spark, [(n, quality) for n in (None, 1, 1, 4, 5, 11, 20, 999)], LABELS_SCHEMA
    )
    assert learn_quality_rules(docs, labels) == []


def test_labelled_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark,
):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'text' AS text")
    labels = spark.range(1000, 9000).selectExpr("id AS doc_id", "id % 2 AS label")
    sample = count_rows(sample_labelled_docs(docs, labels, 25))
    assert sample.total() == 25 and sample == count_rows(
        sample_labelled_docs(docs.union(docs), labels.repartition(3), 25)
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    result_df = apply_quality_rules(
        docs.withColumn("kept", lit("mine")),
        [Rule((Condition("words_per_line", True, 999),))],
    )
    assert_columns_preserved(result_df, docs)
    assert count_rows(result_df, "doc_id", *BASE_COLUMNS) == Counter(
        (doc_id, *reference_base_counts(text)) for doc_id, text in rows
    )
    assert count_rows(result_df.filter("kept"), "doc_id") == {
        (11,): 1,
        (20,): 2,
        (None,): 1,
    }
    assert drop_low_quality(docs, []).columns == docs.columns
