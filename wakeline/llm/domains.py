"""Soft domain classification of documents with naive Bayes over hashed words. Uses only DataFrame functions."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    isnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm.corpus import sample_labelled_docs
from wakeline.runtime import materialize

# Number of hashed word features. Bounds the size of the broadcast model.
NUM_FEATURES = 1 << 16
_SMOOTHING = 0.1


class DomainModel(NamedTuple):
    """A fitted model. `weights` has one row per observed `feature`, with domain log-probabilities `log_0`, `log_1`, ..."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    weights: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 20_000,
) -> DomainModel:
    """Fit a classifier for `domains` on at most `max_labelled` of the documents in `labels` (`doc_id`, `domain`).

    Null ids, null labels and labels outside `domains` are ignored. A domain with no examples gets probability zero. If
    there are no examples at all, the priors are uniform.
    """
    valid_labels = labels.select("doc_id", col("domain").alias("label")).filter(
        col("label").isin(*domains)
    )
    sample = materialize(sample_labelled_docs(docs, valid_labels, max_labelled))
    count_exprs = [
        count_if(col("label") == domain).alias(f"n_{k}")
        for k, domain in enumerate(domains)
    ]
    doc_counts = sample.agg(*count_exprs).first()
    feature_counts = materialize(
        _with_features(sample, "label").dropna().groupBy("feature").agg(*count_exprs)
    )
    totals = feature_counts.agg(
        *(F.sum(col(name) + _SMOOTHING) for name in feature_counts.columns[1:])
    ).first()
    log_probs = [
        log((col(f"n_{k}") + _SMOOTHING) / round(total or 1, 3)).alias(f"log_{k}")
        for k, total in enumerate(totals)
    ]
    priors = [
        count / sum(doc_counts) if any(doc_counts) else 1 / len(domains)
        for count in doc_counts
    ]
    return DomainModel(
        tuple(domains), tuple(priors), feature_counts.select("feature", *log_probs)
    )


def domain_posteriors(
    docs: DataFrame, model: DomainModel, evidence_words: float = 10.0
) -> DataFrame:
    """Return the row `key`, row count (`rows`), word count (`n_tokens`) and `posteriors` of each distinct document.

    Words are not independent, so standard naive Bayes is overconfident on long texts. The log-likelihood is therefore
    scaled to at most `evidence_words` times its per-word mean, so mixed-domain texts keep soft posteriors. Null or
    blank texts get the priors. Rows with the same id and text, including nulls, count as one document. Long texts are
    not truncated, other columns are ignored, and empty input gives an empty result.
    """
    domain_indices = range(len(model.domains))
    words = _with_features(
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash")),
        "doc_id",
        "text_hash",
    )
    log_likelihoods = (
        words.join(broadcast(model.weights), "feature", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            count_if("opens_row").alias("rows"),
            F.count("feature").alias("words"),
            *(zeroifnull(F.sum(f"log_{k}")).alias(f"log_{k}") for k in domain_indices),
        )
    )
    scale = least(1 / col("rows"), try_divide(lit(evidence_words), "words"))
    logits = [
        col(f"log_{k}") * scale + math.log(p) if p else lit(-math.inf)
        for k, p in enumerate(model.priors)
    ]
    scored = log_likelihoods.select(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash").alias("key"),
        "rows",
        expr("words DIV rows AS n_tokens"),
        array(*logits).alias("logits"),
    )
    odds = scored.withColumn(
        "odds", transform("logits", lambda logit: exp(logit - array_max("logits")))
    )
    return odds.select(
        "key",
        "rows",
        "n_tokens",
        _normalize_odds(col("odds"), len(domain_indices)).alias("posteriors"),
    )


def _with_features(docs: DataFrame, *columns: str) -> DataFrame:
    """Explode texts into one row per word, with its hashed `feature`.

    Every text yields exactly one row with `opens_row` set, whose feature may be null.
    """
    words = docs.select(
        *columns,
        posexplode(split(coalesce("text", lit("")), r"\s+")).alias("at", "word"),
    )
    feature = when(col("word") != "", pmod(xxhash64("word"), lit(NUM_FEATURES)))
    return words.select(
        *columns, (col("at") == 0).alias("opens_row"), feature.alias("feature")
    )


def _normalize_odds(odds: Column, length: int) -> Column:
    total = sum(odds[k] for k in range(length))
    return array(*(odds[k] / total for k in range(length)))
