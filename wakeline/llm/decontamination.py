"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A seed is a hash of the words at the 1-positions of a mask (Ma, Tromp and Li, Bioinformatics 2002). The masks are
lossless: for any allowed set of substitutions in a window, at least one mask placement avoids them all. Seed matches
are then verified word by word, so the result is exact. Uses only DataFrame functions and shuffles only the matches.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
)

from wakeline.llm.corpus import row_key, join_decisions
from wakeline.operators.skew import join_in_tiles
from wakeline.runtime import materialize, stage_as_parquet

# Matching ignores case and punctuation: a word is a run of letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Approximate number of benchmark seeds broadcast per scan of the documents.
SEEDS_PER_SCAN = 4_000_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration for matching `window` consecutive words of an item with at most `substitutions` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} are substituted."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return every alignment between a benchmark item (`item_id`, `text`) and a document that has a matching window.

    Output columns: the document's row `key`, `item_id`, `doc_start` and `item_start` (0-based word offsets of the first
    matching window), `n_words` (through the end of the last matching window), and `substitutions` (the minimum over
    the matching windows).

    An item shorter than the window must match exactly and in full. Items shorter than every mask are too short to
    indicate contamination and never match, nor do null or empty texts on either side. Window positions outside the
    document count as substitutions. Null ids are treated as regular ids, duplicate rows count once, and other columns
    are ignored. Long texts are not truncated. The result is empty if either input is empty.
    """
    item_seeds = _explode_seeds(
        benchmark.select("item_id", "text").distinct(), "item_id", seeds
    )
    item_seeds = materialize(
        item_seeds.selectExpr(
            "seed",
            "item_id",
            "at AS item_at",
            "size(words) AS length",
            f"{_seed_context_sql(seeds)} AS expected",
        )
    )
    hits = _find_seed_matches(
        _explode_seeds(docs.select(row_key().alias("key"), "text"), "key", seeds),
        item_seeds,
        seeds,
    )
    # The join key can be skewed on either side, by a frequently quoted passage or a prompt prefix shared by all items.
    hits = join_in_tiles(hits, item_seeds, ["seed"], salt="key, at")

    windows = hits.withColumn("back", explode(sequence(lit(0), lit(seeds.reach))))
    windows = windows.filter(
        f"item_at - back BETWEEN 0 AND greatest(length - {seeds.window}, 0)"
    )
    index_exprs = [f"{seeds.reach + offset} - back" for offset in range(seeds.window)]
    mismatch_count_sql = " + ".join(
        f"int(expected[{i}] IS NOT NULL AND NOT found[{i}] <=> expected[{i}])"
        for i in index_exprs
    )
    matches = windows.withColumn("wrong", expr(mismatch_count_sql))
    matches = matches.filter(
        f"wrong <= if(length < {seeds.window}, 0, {seeds.substitutions})"
    )
    alignments = matches.groupBy("key", "item_id", expr("at - item_at AS shift")).agg(
        expr("min(greatest(at - back, 0)) AS doc_start"),
        expr(
            f"max(least(at - back + least(length, {seeds.window}), doc_length)) AS doc_end"
        ),
        F.min("wrong").alias("substitutions"),
    )
    span_exprs = [
        "doc_start",
        "doc_start - shift AS item_start",
        "doc_end - doc_start AS n_words",
    ]
    return alignments.selectExpr("key", "item_id", *span_exprs, "substitutions")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `n_overlaps` and the `longest` overlap (or null) for each input row.

    See `find_overlaps` for edge cases. Ties for the longest overlap are broken by the highest item id. No rows are
    flagged if the benchmark is empty.
    """
    overlap = struct("n_words", "item_id", "doc_start", "item_start", "substitutions")
    summary = struct(count("*").alias("n_overlaps"), F.max(overlap).alias("longest"))
    summaries = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("key")
        .agg(summary.alias("summary"))
    )
    joined, summary_col = join_decisions(docs.select("doc_id", "text"), summaries)
    count_sql = f"coalesce({summary_col}.n_overlaps, 0) AS n_overlaps"
    return joined.selectExpr(
        "doc_id",
        f"{summary_col} IS NOT NULL AS contaminated",
        count_sql,
        f"{summary_col}.longest",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving the input columns."""
    joined, count_col = join_decisions(
        docs, find_overlaps(docs, benchmark, seeds).groupBy("key").count()
    )
    return joined.filter(isnull(count_col)).drop(count_col)


def _explode_seeds(texts: DataFrame, name: str, seeds: SpacedSeeds) -> DataFrame:
    """Tokenize each text into `words` and emit one row per mask and valid position `at`, with its hash as `seed`."""
    tokenized = texts.select(
        name, regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    positions = tokenized.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS at"
    )
    hashes = []
    for mask_index, offsets in enumerate(seeds.offsets):
        words_sql = ", ".join(f"words[at + {offset}]" for offset in offsets)
        hashes.append(
            f"if(at + {offsets[-1]} < size(words), xxhash64({mask_index}, {words_sql}), NULL)"
        )
    return positions.selectExpr(
        "*", f"stack({len(hashes)}, {', '.join(hashes)}) AS seed"
    ).filter("seed IS NOT NULL")


def _seed_context_sql(seeds: SpacedSeeds) -> str:
    """Build SQL for the array of words covering all windows that contain the seed at `at`, padded with nulls."""
    return f"array({', '.join(f'get(words, at + {offset})' for offset in range(-seeds.reach, seeds.window))})"


def _find_seed_matches(
    positions: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return positions matching a benchmark seed, with context words in `found`. Large benchmarks take several scans."""
    n_scans = max(1, math.ceil(item_seeds.count() / SEEDS_PER_SCAN))
    columns = [
        "seed",
        "key",
        "at",
        "size(words) AS doc_length",
        f"{_seed_context_sql(seeds)} AS found",
    ]
    batches = (
        item_seeds.select("seed").filter(f"pmod(seed, {n_scans}) = {scan}").distinct()
        for scan in range(n_scans)
    )
    matches = [
        stage_as_parquet(
            positions.join(broadcast(batch), "seed", "semi").selectExpr(*columns)
        )
        for batch in batches
    ]
    return reduce(DataFrame.union, matches)
