"""Test data and helpers for the corpus tests. All texts, pages and hosts here are synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import create_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, plus some that require quoting in SQL.
CONFLICTING_COLUMNS = """
    _key _part _parts a at b bucket cleaned content copies count counts decision digest feature hashes host key label
    labels lowered matched node parents rate row seed size slots word words Held_Out
""".split() + ["dotted.name", "with space"]


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words. About a third are short and frequent; the rest rarely repeat."""
    return [
        "".join(rng.choices(alphabet, k=rng.choice([1, 5, 8]))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_replacements))
    return [
        f"new{rng.randrange(10**9)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, tiny, repetitive and very long texts, and null, extreme and duplicate ids."""
    rng = random.Random(0)
    passage = " ".join(generate_words(rng, 70))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "Ünï ÇÖDÉ 😀 字 x\x1fy\x00z é ΟΔΟΣ \x85 ▁",
    ]
    texts += [
        "a b c " * 40,
        "line\n\nline\r\nline\n \n \n#*$%&|<>",
        "x" * 20_000,
        "it's <|endoftext|> 1234!?",
    ]
    texts += [" ".join(generate_words(rng, 200_000)), passage]
    duplicate_id_rows = [
        (None, None),
        (None, passage),
        (None, "nameless"),
        (20, passage),
        (20, passage),
        (20, "same id"),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> None:
    assert result_df.columns[: len(source_df.columns)] == source_df.columns
    assert all(
        row[name] == f"my {name}"
        for row in result_df.take(1)
        for name in CONFLICTING_COLUMNS
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over `columns` (all columns by default)."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )
