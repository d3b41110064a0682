"""Word2Vec (skip-gram with negative sampling), trained on co-occurrence counts instead of the raw text.

The objective depends on a corpus only through its word-context co-occurrence counts (Levy and Goldberg, NIPS 2014).
Spark therefore counts the pairs once, and the cost of training no longer grows with the corpus. With the context
vectors fixed, fitting each word vector is a small independent logistic regression, and vice versa. Passes alternate
between the two, each joining the latest vectors to the pairs. Unlike MLlib's Word2Vec, whose concurrent tasks update
shared weights, training is deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from wakeline.learning.matrices import as_list_array, as_matrix
from wakeline.runtime import materialize, register_pickle_by_value, task_count

register_pickle_by_value(__name__)

WORDS_PER_TASK = (500, 100_000)
# Solver batch size, measured as the total number of contexts and noise words across the words in the batch.
_POINTS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SkipGramConfig:
    """Hyperparameters for training word vectors.

    Words up to `window` positions apart form a pair, and each pair has `negatives` negative samples. The noise
    distribution is approximated by a weighted sample of `noise_words` words. The `ridge` penalty is strong enough to
    keep spare dimensions from overfitting to random differences between rare words. Training stops when a sweep over
    contexts and words changes the loss by less than `tolerance`, and a word's `newton_steps` stop early when they
    improve its loss by less than that.
    """

    dimensions: int = 16
    window: int = 5
    negatives: int = 5
    noise_words: int = 256
    ridge: float = 0.05
    tolerance: float = 0.01
    max_sweeps: int = 15
    newton_steps: int = 20
    seed: int = 42


def learn_vectors(
    sentences: DataFrame, settings: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Train embeddings and return `word` and `vector` for every word. See `count_pairs` for the input format.

    Negative sampling shifts all vectors in the same direction, so the result is centred on the mean noise vector.
    """
    pairs = materialize(count_pairs(sentences, settings.window))
    vocabulary = pairs.groupBy("word").agg((F.sum("weight") + 1).alias("total"))
    init = ", ".join(
        f"float(xxhash64(word, {settings.seed}, {i}) / pow(2, 63))"
        for i in range(settings.dimensions)
    )
    vectors = materialize(
        vocabulary.selectExpr("word", "total", f"array({init}) AS vector", "0D AS loss")
    )
    if not (noise_probs := _sample_noise_distribution(vectors, settings)):
        return vectors.selectExpr("word", "cast(vector AS array<double>) AS vector")
    noise_vectors = sort_array(
        collect_list(when(col("word").isin(*noise_probs), struct("word", "vector")))
    )
    # Decimal sums are exact, so every run stops after the same pass.
    agg_exprs = (
        count("*"),
        expr("double(avg(cast(loss AS decimal(18, 6))))"),
        noise_vectors["vector"],
    )
    weights = np.array(list(noise_probs.values()))
    losses = []
    while True:
        vocab_size, loss, noise = vectors.agg(*agg_exprs).first()
        sweeps, is_word_pass = divmod(len(losses), 2)
        if is_word_pass and (
            sweeps == settings.max_sweeps
            or (sweeps and abs(loss - losses[-2]) < settings.tolerance)
        ):
            centre = lit((weights @ np.array(noise)).tolist())
            return vectors.select(
                "word",
                zip_with("vector", centre, lambda x, mean: x - mean).alias("vector"),
            )
        losses.append(loss)
        # Co-occurrence is symmetric, so the same pass fits words to contexts and contexts to words.
        contexts = pairs.join(
            vectors.selectExpr("word AS context", "vector"), "context"
        )
        contexts = contexts.repartition(
            task_count(pairs.sparkSession, vocab_size, *WORDS_PER_TASK), "word"
        ).groupBy("word")
        contexts = contexts.agg(
            expr("sort_array(collect_list(struct(context, weight, vector))) AS near")
        )
        fit = partial(
            _fit_words, np.array(noise), settings.negatives * weights, settings
        )
        vectors = materialize(
            contexts.mapInArrow(fit, "word string, vector array<float>, loss double")
        )


def count_pairs(sentences: DataFrame, window: int) -> DataFrame:
    """Return the co-occurrence `weight` of each `word` and `context` within `window`. Closer pairs weigh more.

    Every word is also paired with itself. A long sentence may be split into overlapping chunks: the first `repeated`
    of a row's `words` are the last words of the previous chunk.
    """
    offset = "greatest(repeated, apart)"
    slices = (
        f"slice(words, 1 + {offset} - {lag}, size(words) - {offset})"
        for lag in ("apart", 0)
    )
    return (
        sentences.selectExpr(
            "words",
            "repeated",
            f"explode(sequence(0, least({window}, size(words) - 1))) AS apart",
        )
        .selectExpr(
            f"if(apart = 0, 0, {window + 1} - apart) AS weight",
            f"inline(arrays_zip({', '.join(slices)}))",
        )
        .toDF("weight", "a", "b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr("stack(2, a, b, b, a) AS (word, context)", "weight")
        .groupBy("word", "context")
        .agg(F.sum("weight").alias("weight"))
    )


def _sample_noise_distribution(
    vocabulary: DataFrame, settings: SkipGramConfig
) -> dict[str, float]:
    """Return a priority sample (Duffield, Lund and Thorup, JACM 2007) of the words, sorted, with normalised weights."""
    priority = expr(
        f"total / (pmod(xxhash64(word, {settings.seed}), {1 << 40}) + 1) * {1 << 40} AS priority"
    )
    ranked = vocabulary.select("word", "total", priority).orderBy(
        desc("priority"), "word"
    )
    sample = ranked.take(settings.noise_words + 1)
    threshold = sample.pop().priority if len(sample) > settings.noise_words else 0
    weights = {row.word: max(row.total, threshold) for row in sorted(sample)}
    return {word: weight / sum(weights.values()) for word, weight in weights.items()}


def _fit_words(
    noise: np.ndarray,
    noise_weights: np.ndarray,
    settings: SkipGramConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit word vectors, batching words with similar context counts and padding with zero-weight contexts."""
    for batch in batches:
        entries = batch["near"].flatten()
        counts = batch["near"].value_lengths().to_numpy()
        contexts = as_matrix(entries.field("vector"), np.float64)
        pair_weights = entries.field("weight").to_numpy()
        offsets = counts.cumsum() - counts
        widths = 2 ** np.ceil(np.log2(counts)).astype(int)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            chunk_size = max(1, _POINTS_AT_ONCE // (width + len(noise)))
            for rows in np.split(bucket, range(chunk_size, len(bucket), chunk_size)):
                valid_mask = np.arange(width) < counts[rows, None]
                context_idx = offsets[rows, None] + np.arange(width) * valid_mask
                weights = pair_weights[context_idx] * valid_mask
                weights = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
                points = np.hstack(
                    [contexts[context_idx], np.tile(-noise, (len(rows), 1, 1))]
                )
                vectors, losses = _solve_newton(
                    points,
                    np.hstack([weights, np.tile(noise_weights, (len(rows), 1))]),
                    settings,
                )
                yield pa.record_batch(
                    {
                        "word": batch["word"].take(rows),
                        "vector": as_list_array(vectors),
                        "loss": losses,
                    }
                )


def _solve_newton(
    points: np.ndarray, weights: np.ndarray, settings: SkipGramConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each word's weighted logistic regression with Newton's method, and return the vectors and losses."""
    vectors = np.zeros((len(points), points.shape[2], 1))
    points_t = points.transpose(0, 2, 1)
    weights = weights[:, :, None]
    active = np.ones((len(points), 1, 1), bool)
    for _ in range(settings.newton_steps):
        error = (1 - np.tanh(points @ vectors / 2)) / 2
        gradient = points_t @ (weights * error) - settings.ridge * vectors
        hessian = points_t @ (
            points * (weights * error * (1 - error))
        ) + settings.ridge * np.eye(points.shape[2])
        step = np.linalg.solve(hessian, gradient)
        vectors += step * active
        active &= (step * gradient).sum(axis=1, keepdims=True) / 2 > settings.tolerance
        if not active.any():
            break
    log_loss = (weights * np.logaddexp(0, -points @ vectors)).sum(axis=(1, 2))
    return vectors[:, :, 0].astype(np.float32), log_loss + settings.ridge * np.square(
        vectors
    ).sum(axis=(1, 2))
