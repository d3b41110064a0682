import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import index_by_key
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
from wakeline.llm import queries
from wakeline.llm.domains import domain_posteriors, fit_domains
from wakeline.llm.mixing import MixtureConfig, sample_mixture, fit_rates

LABELS_SCHEMA = "doc_id bigint, domain string"
DOMAINS = ["first", "second"]


def run_mixture_fit(spark, token_counts, first_posteriors, config: MixtureConfig):
    """Return the mixture fit and sampling rates for the given token counts and first-domain posteriors."""
    rows = [
        (key, 1, int(n), [float(p), 1 - float(p)])
        for key, (n, p) in enumerate(zip(token_counts, first_posteriors))
    ]
    posteriors_df = create_df(
        spark,
        rows,
        "key bigint, rows bigint, n_tokens bigint, posteriors array<double>",
    )
    fit = fit_rates(posteriors_df, DOMAINS, config)
    return fit, np.array([row.rate for row in fit.documents.orderBy("key").collect()])


@pytest.fixture(scope="module")
def model(spark):
    """A domain classifier trained on two synthetic languages with disjoint alphabets."""
    rng = random.Random(0)
    docs = [
        (n, " ".join(generate_words(rng, 200, "ab" if n % 2 else "yz")))
        for n in range(40)
    ]
    labels = [(n, "first" if n % 2 else "second") for n in range(40)] + [
        (None, "first"),
        (1, None),
        (3, "other"),
    ]
    return fit_domains(
        documents(spark, docs), create_df(spark, labels, LABELS_SCHEMA), DOMAINS
    )


def test_mixed_texts_get_intermediate_posteriors(spark, model):
    rows = [(1, "a b " * 99), (2, "y z " * 99), (3, "a b y z " * 99), (4, None)]
    scored = domain_posteriors(documents(spark, rows), model).orderBy("key").collect()
    first, second, mixed, blank = (row.posteriors[0] for row in scored)
    assert (
        first > 0.99
        and second < 0.01
        and 0.2 < mixed < 0.8
        and blank == pytest.approx(0.5)
    )


def test_training_set_is_capped_at_max_labelled(spark):
    docs_df = documents(spark, [(n, f"word{n}") for n in range(50)])
    labels = [(n, "first") for n in range(50)]
    assert (
        fit_domains(
            docs_df, create_df(spark, labels, LABELS_SCHEMA), DOMAINS, max_labelled=7
        ).weights.count()
        == 7
    )


def test_hard_assignment_rates_equal_target_over_available_tokens(spark):
    fit, rates = run_mixture_fit(
        spark,
        [500, 300, 200],
        [1, 1, 0],
        MixtureConfig({"first": 1, "second": 1}, tolerance=1e-5),
    )
    assert fit.reached and rates == pytest.approx([0.625, 0.625, 2.5], abs=1e-3)


def test_rare_domain_reaches_target(spark):
    fit, rates = run_mixture_fit(
        spark,
        [99_990, 10],
        [1, 0],
        MixtureConfig({"first": 0.9997, "second": 0.0003}, tolerance=1e-6),
    )
    assert fit.reached and rates[1] == pytest.approx(3, abs=0.02)


def test_soft_assignments_meet_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 2000)
    first_posteriors = rng.beta(3, 1, 2000)
    fit, rates = run_mixture_fit(
        spark,
        token_counts,
        first_posteriors,
        MixtureConfig({"first": 0.45, "second": 0.55}, budget=0.5),
    )
    assert fit.reached and rates.min() == 0 and rates.max() <= 4
    token_shares = [
        (rates * token_counts) @ p / token_counts.sum()
        for p in (first_posteriors, 1 - first_posteriors)
    ]
    assert token_shares == pytest.approx(
        [0.225, 0.275], abs=1e-3
    ) and token_shares == pytest.approx(list(fit.expected.values()))
    copies = np.array([row.copies for row in fit.documents.orderBy("key").collect()])
    assert (np.abs(copies - rates) < 1).all() and copies.sum() == pytest.approx(
        rates.sum(), rel=0.05
    )


def test_infeasible_targets_give_least_squares_fit(spark):
    fit, rates = run_mixture_fit(
        spark,
        [100, 100],
        [0.9, 0.6],
        MixtureConfig({"first": 0.1, "second": 0.9}, tolerance=1e-5),
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 4, 801)] * 2), axis=-1).reshape(-1, 2)
    squared_errors = np.square(
        grid @ np.array([[0.9, 0.1], [0.6, 0.4]]) / 2 - [0.1, 0.9]
    ).sum(axis=1)
    assert not fit.reached and rates == pytest.approx(
        grid[squared_errors.argmin()], abs=0.01
    )


def test_query_meets_targets_and_predicts_language_of_unlabelled_documents(
    spark, sample_dir
):
    rows_by_id = index_by_key(queries.mixture_rates(spark, sample_dir), "doc_id")
    docs = read_rows(sample_dir, "documents", "doc_id", "text", "lang")
    assert {doc_id: row.n_tokens for doc_id, row in rows_by_id.items()} == {
        n: len(tokenize(text)) for n, text, _ in docs
    }
    total_tokens = sum(row.n_tokens for row in rows_by_id.values())
    for domain, weight in queries.MIXTURE.weights.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row[f"p_{domain}"] for row in rows_by_id.values()
        )
        assert domain_tokens / total_tokens == pytest.approx(weight, abs=0.005)
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    is_correct = [
        rows_by_id[n][f"p_{lang}"] > 0.5
        for n, _, lang in docs
        if n not in labels and rows_by_id[n].p_junk < 0.5
    ]
    assert len(is_correct) > 400 and np.mean(is_correct) > 0.97


def test_edge_case_rows_are_sampled_according_to_copy_counts(spark, model, either_join):
    rows = edge_case_documents() + [(100, "a b a"), (100, "a b a"), (101, "y z")]
    docs_df = documents(spark, rows)
    fit = fit_rates(
        domain_posteriors(docs_df, model),
        DOMAINS,
        MixtureConfig({"first": 1, "second": 1}, 2.5, max_steps=2),
    )
    fitted_rows = fit.documents.collect()
    expected = Counter()
    assert sorted(row.n_tokens for row in fitted_rows) == sorted(
        len(tokenize(text)) for _, text in set(rows)
    )
    for row in fitted_rows:
        expected[row.key.doc_id,] += row.rows * row.copies
    sampled_df = sample_mixture(docs_df, fit)
    assert (
        count_rows(sampled_df, "doc_id") == expected
        and expected.total() > len(rows)
        and sampled_df.columns == docs_df.columns
    )
    assert_columns_preserved(sampled_df, docs_df)


def test_posteriors_are_uniform_without_labels(spark):
    docs_df = documents(spark, [(1, "a b")])
    untrained_model = fit_domains(docs_df, create_df(spark, [], LABELS_SCHEMA), DOMAINS)
    assert domain_posteriors(docs_df, untrained_model).first().posteriors == [0.5, 0.5]


def test_rejects_negative_weights_and_unknown_domains(spark):
    with pytest.raises(ValueError):
        MixtureConfig({"first": -1, "second": 2})
    with pytest.raises(ValueError, match="third"):
        run_mixture_fit(spark, [1], [1], MixtureConfig({"third": 1}))
