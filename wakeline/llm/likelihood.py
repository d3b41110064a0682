"""Document scoring by marginal probability under a subword unigram model, with a word-count model as a baseline.

No subword piece spans two words, so a document's lattice is a chain of word lattices and its log-probability is the sum
over its words. Each distinct word is therefore scored once. Frequent words would be hot keys in a join, so they are
looked up in a size-limited broadcast table, and only the remaining words are joined.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from wakeline.llm.lattice import END_PIECE, Lattice, PieceTrie
from wakeline.llm.words import chunk_slices, iter_chunks, split_words
from wakeline.runtime import register_pickle_by_value, stage_as_parquet

register_pickle_by_value(__name__)

# Maximum number of words to broadcast. A long word counts as one extra word per `_MAX_WORD_BYTES` bytes.
FREQUENT_WORDS = 1 << 18
_MAX_WORD_BYTES = 64
# Prior strength: the vocabulary's initial probabilities carry the weight of this many observed pieces.
PRIOR_PIECES = 10_000
_TEXT_CHUNK_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 17
_SCORE_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    pieces: PieceTrie,
    log_probabilities: np.ndarray,
    held_out: Column,
    iterations: int = 2,
) -> DataFrame:
    """Return `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

    A text's tokens are its ASCII-lowercased words plus an end token. `score` is their log10 probability marginalised
    over all segmentations, after `iterations` rounds of expectation maximisation fit the piece probabilities to the
    rows that are not `held_out`. The piece vocabulary is fixed. `base_score` is the sum of
    log10((c + 0.5) / (N + 0.5 * (V + 1))), where c is a token's count among the N `train_tokens`, V of them distinct.

    Null or blank text has only the end token, and texts and words are never truncated. Every row is scored and counted,
    including duplicates and rows with null ids, and a null `held_out` is treated as true. With no training rows, the
    initial probabilities are used and `n_known` is zero. Other columns are ignored, and empty input yields empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(True)).alias("held_out"),
        "text",
    )
    by_word = (
        texts.drop("doc_id")
        .mapInArrow(_count_words, "word string, trained bigint, seen bigint")
        .groupBy("word")
    )
    word_counts = stage_as_parquet(
        by_word.agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
    )
    train_tokens, vocab_size = word_counts.selectExpr(
        "zeroifnull(sum(trained))", "count_if(trained > 0)"
    ).first()
    fitted_log_probs = reestimate_piece_probabilities(
        word_counts.filter("trained > 0").select("word", "trained"),
        pieces,
        log_probabilities,
        iterations,
    )
    scored = stage_as_parquet(
        word_counts.select(
            "word",
            "seen",
            expr("int(trained > 0) AS n_known"),
            log10(
                (col("trained") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
            ).alias("base_score"),
            _log10_marginal("word", pieces, fitted_log_probs).alias("score"),
        )
    )
    doc_scores = _sum_word_scores(texts, scored).withColumn(
        "train_tokens", lit(train_tokens).cast("bigint")
    )
    count_columns = ["n_tokens", col("n_known").cast("bigint"), "train_tokens"]
    return doc_scores.select(
        "doc_id", "held_out", *count_columns, "base_score", "score"
    )


def reestimate_piece_probabilities(
    word_counts: DataFrame,
    pieces: PieceTrie,
    log_probabilities: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Re-estimate piece log-probabilities from each `word`'s `trained` count, collecting only one sum per piece."""
    prior = PRIOR_PIECES * np.exp(log_probabilities)
    for _ in range(iterations):
        e_step = partial(
            _expected_counts, pieces=pieces, log_probabilities=log_probabilities
        )
        expected = (
            word_counts.mapInArrow(e_step, "piece bigint, uses double")
            .groupBy("piece")
            .agg(F.sum("uses"))
            .toArrow()
        )
        counts = prior + np.bincount(
            expected[0].to_numpy(), expected[1].to_numpy(), len(prior)
        )
        log_probabilities = np.log(counts / counts.sum())
    return log_probabilities


def _log10_marginal(
    word: str, pieces: PieceTrie, log_probabilities: np.ndarray
) -> Column:
    def score_words(words: pa.Array) -> pa.Array:
        lattices = (
            Lattice(words[rows], pieces) for rows in chunk_slices(words, _LATTICE_BYTES)
        )
        return pa.array(
            np.concatenate(
                [lattice.log_marginals(log_probabilities) for lattice in lattices]
            )
            / np.log(10)
        )

    return arrow_udf(score_words, "double")(word)


def _sum_word_scores(texts: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each text's `n_tokens` and the sum of each score column over its tokens."""
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_words(scored))
    score_fields = ", ".join(f"{column} double" for column in _SCORE_COLUMNS)
    schema = f"doc_id bigint, held_out boolean, n_tokens bigint, {score_fields}, rare array<string>"
    partial_sums = texts.mapInArrow(
        partial(_sum_frequent_word_scores, frequent=frequent), schema
    )
    partial_sums = stage_as_parquet(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_scores = partial_sums.select("row", explode("rare").alias("word")).join(
        scored, "word"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(column).alias(f"rare_{column}") for column in _SCORE_COLUMNS)
    )
    total_exprs = (
        f"{column} + zeroifnull(rare_{column}) AS {column}" for column in _SCORE_COLUMNS
    )
    return partial_sums.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "held_out", "n_tokens", *total_exprs
    )


def _frequent_words(scored: DataFrame) -> pa.Table:
    """Collect scores for the end token and as many whole top-frequency buckets as fit the broadcast limit.

    A word is excluded only if words of similar or higher frequency fill the limit, so no joined word is a hot key.
    """
    bucketed = scored.withColumn("class", floor(4 * log2("seen")))
    size_expr = expr(f"sum(octet_length(word) DIV {_MAX_WORD_BYTES} + 1) AS room")
    bucket_sizes = sorted(
        bucketed.groupBy("class").agg(size_expr).collect(), reverse=True
    )
    cumulative_sizes = accumulate(row["room"] for row in bucket_sizes)
    top_buckets = [
        row["class"]
        for row, total in zip(bucket_sizes, cumulative_sizes)
        if total < FREQUENT_WORDS
    ]
    selected = bucketed.filter(
        col("class").isin(top_buckets) | (col("word") == END_PIECE)
    )
    return selected.select("word", *_SCORE_COLUMNS).toArrow().combine_chunks()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        train_mask = ~chunk["held_out"].to_numpy(zero_copy_only=False)
        train_counts = np.bincount(
            words.codes[train_mask[words.owners]], minlength=len(words.vocabulary)
        )
        yield pa.record_batch(
            {
                "word": pa.concat_arrays(
                    [words.vocabulary, pa.array([END_PIECE], words.vocabulary.type)]
                ),
                "trained": np.append(train_counts, train_mask.sum()),
                "seen": np.append(np.bincount(words.codes), len(train_mask)),
            }
        )


def _expected_counts(
    batches: Iterator[pa.RecordBatch], pieces: PieceTrie, log_probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(log_probabilities))
    for chunk in iter_chunks(batches, "word", _LATTICE_BYTES):
        counts += Lattice(chunk["word"], pieces).expected_counts(
            log_probabilities, chunk["trained"].to_numpy()
        )
    yield pa.record_batch({"piece": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _sum_frequent_word_scores(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    lookup = frequent.value
    end_index = pc.index(lookup["word"], END_PIECE).as_py()
    # Words missing from the lookup table get index -1, which selects the appended zero.
    scores = {
        column: np.append(lookup[column].to_numpy(), 0.0) for column in _SCORE_COLUMNS
    }
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        indices = pc.index_in(words.vocabulary, lookup["word"]).fill_null(-1).to_numpy()
        offsets = np.append(0, np.cumsum(words.total(indices < 0))).astype(np.int32)
        rare_words = words.vocabulary.take(words.codes[(indices < 0)[words.codes]])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": words.counts + 1,
                **{
                    column: words.total(values[indices]) + values[end_index]
                    for column, values in scores.items()
                },
                "rare": pa.ListArray.from_arrays(offsets, rare_words),
            }
        )
