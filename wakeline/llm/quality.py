"""Quality filtering with two fixed rules followed by a decision list learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from wakeline.functions.names import unique_column_name
from wakeline.llm.corpus import sample_labelled_docs, limit_arrow_batch_size
from wakeline.llm.decision_lists import Rule, first_matching_rule, learn_rules
from wakeline.llm.text_statistics import COUNTS, text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents similar to those with `quality` 0 in `labels`.

    Training samples at most `max_labelled` documents and excludes those that already fail the fixed rules.
    Null labels and ids are ignored, and a document with conflicting labels is treated as low quality.
    Returns no rules unless both classes are present.
    """
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", col("quality").alias("label")), max_labelled
    )
    counts = col("counts")
    training_docs = _with_counts(sample, "counts").filter(~_fails_fixed_rules(counts))
    feature_cols = [
        value.alias(name) for name, value in _build_feature_columns(counts).items()
    ]
    examples = training_docs.select(
        F.hash("doc_id").alias("lot"), "doc_id", "label", *feature_cols
    ).toArrow()
    examples = examples.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    return learn_rules(
        {name: examples[name].to_numpy() for name in FEATURES},
        examples["label"].to_numpy() == 0,
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics and quality filter results to every row in a single pass with no shuffle.

    `base_failed` is true if the text has fewer than 50 words (including null and blank texts) or if more than half of
    its words are in repeated trigrams. `rule` is the first matching rule in `rules`, or null. `kept` is true if
    neither check rejects the text. Long texts are not truncated. Each row is evaluated independently, including
    duplicates and rows with a null id, and empty input yields empty output. Existing columns with these names are
    overwritten, and all others are preserved.
    """
    counts_col = unique_column_name(docs, "counts")
    new_cols = {
        name: col(counts_col)[name] for name in COUNTS
    } | _build_verdict_columns(col(counts_col), rules)
    return _with_counts(docs, counts_col).withColumns(new_cols).drop(counts_col)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `apply_quality_rules` would mark as `kept`, with their columns unchanged."""
    temp_col = unique_column_name(docs, "counts")
    return (
        _with_counts(docs, temp_col)
        .filter(_build_verdict_columns(col(temp_col), rules)["kept"])
        .drop(temp_col)
    )


def _with_counts(docs: DataFrame, output_col: str) -> DataFrame:
    limit_arrow_batch_size(docs)
    return docs.withColumn(output_col, text_statistics("text"))


def _build_verdict_columns(counts: Column, rules: Sequence[Rule]) -> dict[str, Column]:
    base_failed = _fails_fixed_rules(counts)
    matched_rule = first_matching_rule(rules, _build_feature_columns(counts))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rule": matched_rule,
    }


def _fails_fixed_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _build_feature_columns(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numer] / greatest(counts[denom], lit(1))
        for name, (numer, denom) in FEATURES.items()
    }
