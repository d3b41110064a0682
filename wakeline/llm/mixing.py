"""Corpus resampling to target domain weights under soft domain membership, using only DataFrame functions.

A document with t tokens, posteriors p and sampling rate r contributes an expected r * t * p[d] tokens to domain d.
Rates are fitted by projected gradient descent on the squared error between the domain totals and the targets.
Gradients are normalised per token, so documents with the same posteriors get the same rate regardless of length.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from wakeline.llm.corpus import join_decisions
from wakeline.runtime import materialize

# Line search step sizes, evaluated in a single pass. Posteriors sum to one, so the first never increases the loss.
_STEP_SIZES = (1, 4, 32)
# The same pass tries these along the Newton direction, so that rare domains converge as fast as large ones.
_RESCALED_STEP_SIZES = (0.25, 1)
# Checkpoint interval in steps. In between, rates are recomputed from the last checkpoint.
_STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Target token share per domain, for a mixture of `budget` times the corpus's token count.

    `max_rate` caps each document's sampling rate. Fitting stops when every domain is within `tolerance` of its
    target, as a share of the corpus's tokens, or when a step changes every total by less than a tenth of `tolerance`.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        if (
            sum(self.weights.values()) <= 0
            or min(self.budget, self.max_rate, *self.weights.values()) < 0
        ):
            raise ValueError(
                "Weights, budget and rate must not be negative, and some weight must be positive."
            )


class FittedRates(NamedTuple):
    """Fit result: `documents` with `rate` and `copies`, and each domain's expected tokens as a share of the corpus."""

    documents: DataFrame
    expected: dict[str, float]
    steps: int
    reached: bool


def fit_rates(
    doc_posteriors: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> FittedRates:
    """Assign each row of `doc_posteriors` a sampling `rate` from 0 to `max_rate`, and that many `copies` on average.

    Each step runs two aggregations that collect a few values per domain. Domains without a weight have a target of
    zero. If the targets are infeasible, `reached` is false and the result is the least-squares fit. Documents without
    tokens do not affect the totals and get the rate implied by their posteriors. If no document has tokens, all rates
    stay at the budget. Documents with equal posteriors get equal rates, and empty input yields empty output.
    """
    if unknown := set(config.weights) - set(domains):
        raise ValueError(f"The classifier does not know the domains {sorted(unknown)}.")
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains])
    targets = config.budget * weights / weights.sum()
    doc_rates = materialize(
        doc_posteriors.withColumn(
            "rate", lit(float(min(config.budget, config.max_rate)))
        )
    )
    (shares,), steps = _compute_domain_shares(doc_rates, [col("rate")], len(domains)), 0
    while (
        steps < config.max_steps
        and np.abs(residuals := shares - targets).max() > config.tolerance
    ):
        gradient = _loss_gradient(residuals)
        is_free = ((col("rate") > 0) | (gradient < 0)) & (
            (col("rate") < config.max_rate) | (gradient > 0)
        )
        curvature = _compute_domain_shares(
            doc_rates,
            [
                is_free.cast("int") * _loss_gradient(unit)
                for unit in np.eye(len(residuals))
            ],
            len(domains),
        )
        with_gradients = doc_rates.withColumns(
            {
                "slope": gradient,
                "rescaled": _loss_gradient(
                    np.linalg.lstsq(curvature, residuals, 1e-6)[0]
                ),
            }
        )
        updates = [step_size * col("slope") for step_size in _STEP_SIZES]
        updates += [step_size * col("rescaled") for step_size in _RESCALED_STEP_SIZES]
        trial_rates = [
            _clip_rate(col("rate") - update, config.max_rate) for update in updates
        ]
        trial_shares = _compute_domain_shares(with_gradients, trial_rates, len(domains))
        best = np.square(trial_shares - targets).sum(axis=1).argmin()
        if np.abs(trial_shares[best] - shares).max() < config.tolerance / 10:
            break
        doc_rates = with_gradients.withColumn("rate", trial_rates[best]).select(
            doc_rates.columns
        )
        shares = trial_shares[best]
        steps = steps + 1
        if steps % _STEPS_PER_CHECKPOINT == 0:
            doc_rates = materialize(doc_rates)

    # Stochastic rounding uses a hash instead of a random number to stay deterministic across task retries.
    uniform_draw = pmod(xxhash64("key", lit(config.seed)), lit(1 << 40)) / (1 << 40)
    documents = doc_rates.withColumn(
        "copies", floor(col("rate") + uniform_draw).cast("int")
    )
    targets_reached = bool(np.abs(shares - targets).max() <= config.tolerance)
    return FittedRates(
        documents, dict(zip(domains, shares.tolist())), steps, targets_reached
    )


def sample_mixture(docs: DataFrame, rates: FittedRates) -> DataFrame:
    """Emit each row `copies` times, preserving all input columns regardless of their names."""
    joined, copies_col = join_decisions(
        docs, rates.documents.filter("copies != 1").select("key", "copies")
    )
    return joined.withColumn(
        copies_col, explode(array_repeat(lit(0), coalesce(copies_col, lit(1))))
    ).drop(copies_col)


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(float(max_rate)))


def _loss_gradient(residuals: np.ndarray) -> Column:
    """Return the per-token gradient of the loss with respect to a document's rate."""
    return sum(
        (
            col("posteriors")[k] * residual
            for k, residual in enumerate(residuals)
            if residual
        ),
        lit(0.0),
    )


def _compute_domain_shares(
    doc_rates: DataFrame, rates: Sequence[Column], n_domains: int
) -> np.ndarray:
    """Compute each domain's expected tokens as a share of all tokens, for each candidate column in `rates`."""
    tokens = col("rows") * col("n_tokens")
    sampled_tokens = [
        (rate * tokens).alias(f"drawn_{trial}") for trial, rate in enumerate(rates)
    ]
    sum_exprs = [
        f"sum(drawn_{trial} * posteriors[{k}])"
        for trial in range(len(rates))
        for k in range(n_domains)
    ]
    total_tokens, *domain_tokens = (
        doc_rates.select(tokens.alias("tokens"), "posteriors", *sampled_tokens)
        .selectExpr("sum(tokens)", *sum_exprs)
        .first()
    )
    shares = (
        np.array(domain_tokens, float) / total_tokens
        if total_tokens
        else np.zeros(len(sum_exprs))
    )
    # Round off floating-point noise from the summation order across tasks, so that reruns take the same steps.
    return shares.round(9).reshape(len(rates), n_domains)
