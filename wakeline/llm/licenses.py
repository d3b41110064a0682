"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010), using only DataFrame functions.

Each text is split into sentences, which are normalised and mapped to the ids of known licence sentences. The id
sequence is then matched against ordered rules. All operations are per row, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from wakeline.functions.names import unique_column_name
from wakeline.llm import license_catalog as catalog
from wakeline.llm.license_catalog import LicenseRule

# Sentences end at punctuation before a space (but not in "v. 2.0"), at an empty line, and after an SPDX tag's line.
_SENTENCE_END = r"(?<!\bv)[.!?]\s|(?<!identifier):\s|\n[^\n\p{L}\p{N}]*+\n"
_SPDX_LINE = r"(spdx-license-identifier:[^\n]*+)\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = catalog.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = catalog.RULES,
    keywords: Sequence[str] = catalog.KEYWORDS,
) -> DataFrame:
    """Detect licences in each row's `text` and add the results as columns.

    `sentence_ids` lists the known sentences in order, skipping unknown ones. `licenses` lists the distinct matched
    licences in order of appearance, and `terms` is their most restrictive category, or null. `unmatched_ids` lists
    known sentences that no rule consumed, which suggest a malformed or unusual licence.

    Null or empty text yields empty arrays, and long text is never truncated. If several patterns or rules match, the
    first takes precedence. Rows are scanned independently, including duplicates and rows with null ids, and empty input
    yields empty output. Existing columns with these names are overwritten, and all others are preserved. Every
    sentence that `sentence_patterns` should match must contain one of the `keywords`.
    """
    lower_col = unique_column_name(docs, "lowered")
    matches_col = unique_column_name(docs, "matched")
    sentence_ids = _identify_sentences(col(lower_col), sentence_patterns, keywords)
    scanned = docs.withColumn(lower_col, lower("text")).withColumn(
        "sentence_ids", sentence_ids
    )
    scanned = scanned.withColumn(matches_col, _apply_rules(col("sentence_ids"), rules))

    def extract_all(pattern: str) -> Column:
        return regexp_extract_all(matches_col, lit(pattern), 1)

    result_columns = {
        "licenses": array_distinct(extract_all(r"\[\d+:([^\]]+)\]")),
        "terms": get(
            lit(list(catalog.LICENSE_CATEGORIES)),
            array_max(extract_all(r"\[(\d+):").cast("array<int>")),
        ),
        "unmatched_ids": extract_all(r"<(\w+)>"),
    }
    return scanned.withColumns(result_columns).drop(lower_col, matches_col)


def _identify_sentences(
    lower_text: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def has_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in keywords))

    def identify(sentence: Column) -> Column:
        return coalesce(
            *(when(sentence.rlike(pattern), name) for name, pattern in patterns.items())
        )

    sentences = split(regexp_replace(lower_text, _SPDX_LINE, "$1\n\n"), _SENTENCE_END)
    ids = array_compact(
        transform(
            transform(F.filter(sentences, has_keyword), _normalize_sentence), identify
        )
    )
    return when(has_keyword(lower_text), ids).otherwise(array().cast("array<string>"))


def _normalize_sentence(sentence: Column) -> Column:
    """Words and numbers between single spaces, without comment marks or punctuation, and in one spelling."""
    cleaned = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    expanded = regexp_replace(cleaned, r"(?: |(?<=pl))v(?:er)? ?(?=\d)", " version ")
    return replace(expanded, lit("licenc"), lit("licens"))


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Encode the ids as a string of `<Name>` tokens and replace each rule match with `[category rank:licence]`."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        names = f"{rule.sentences} {catalog.CLOSING_SENTENCES}".split()
        pattern = "".join(
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in names
        )
        sequence = regexp_replace(
            sequence,
            pattern,
            f"[{catalog.LICENSE_CATEGORIES.index(rule.terms)}:{rule.license}]",
        )
    return when(size(sentence_ids) > 0, sequence).otherwise("")
