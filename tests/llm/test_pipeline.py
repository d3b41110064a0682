import random
import re
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.made_up import (
    replace_random_words,
    edge_case_documents,
    generate_words,
    count_rows,
    with_conflicting_columns,
)
from tests.made_up import create_arrow_table
from wakeline.llm import queries
from wakeline.llm.corpus import SCHEMAS, read_corpus
from wakeline.llm.token_store import read_token_store
from wakeline.runtime import run_concurrently

# The alphabet used to generate words for each synthetic language.
LANGUAGE_ALPHABETS = {"en": "abcdef", "de": "ghijkl", "fr": "mnopqr", "es": "stuvwx"}


def write_corpus(folder, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_filters_expected_rows_from_previous_output(spark, tmp_path, output):
    rng = random.Random(0)
    languages = list(LANGUAGE_ALPHABETS) * 100
    words = {
        n: generate_words(rng, 100, LANGUAGE_ALPHABETS[languages[n]])
        for n in range(380)
    }
    clean = range(300)
    low_quality = range(300, 360)
    contaminated = range(360, 380)
    duplicates = range(380, 400)
    benchmark_rows = [
        (n, " ".join(replace_random_words(rng, words[n][40:70], 2)))
        for n in contaminated
    ]
    words |= {
        n: words[n][:20] if n % 3 == 0 else [f"{word}###" for word in words[n]]
        for n in low_quality
    }
    words |= {n: replace_random_words(rng, words[n - 380], n % 2) for n in duplicates}
    docs = [
        (n, " ".join(doc_words), languages[n], "web", 0)
        for n, doc_words in words.items()
    ]
    labels = [(n, int(n not in low_quality), 0) for n in words if n % 5]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=benchmark_rows
    )
    result_df = corpus_pipeline.run(spark, data_dir, output)

    def read_stage_ids(stage: str) -> list[int]:
        stage_df = spark.read.parquet(f"{output}/{stage}")
        assert set(count_rows(stage_df)) <= set(docs)
        return sorted(row.doc_id for row in stage_df.collect())

    assert read_stage_ids("quality_rules") == [*clean, *contaminated, *duplicates]
    assert read_stage_ids("near_duplicates") == [*clean, *contaminated]
    assert read_stage_ids("decontamination") == [*clean]
    mixed_ids = read_stage_ids("mixing")
    shares = {
        language: count / len(mixed_ids)
        for language, count in Counter(languages[n] for n in mixed_ids).items()
    }
    assert shares | {"junk": 0} == pytest.approx(
        queries.MIXTURE.weights, abs=0.04
    ) and set(mixed_ids) < set(clean)
    assert [row.doc_id for row in result_df.orderBy("start").collect()] == mixed_ids
    assert read_token_store(spark, f"{output}/token_store").count() == len(mixed_ids)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    rows = [
        (*row, "en" if n % 2 else None) for n, row in enumerate(edge_case_documents())
    ]
    labels = [
        (None, None, None),
        (11, 1, None),
        (11, None, 0),
        (20, 1, 0),
        (20, 0, 0),
        (6, 0, 1),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(None, None), (1, rows[11][1])],
    )
    docs = with_conflicting_columns(read_corpus(spark, data_dir, "documents"))

    def run_stage(stage):
        return stage(spark, docs, data_dir).toArrow()

    results = run_concurrently(
        spark, *(partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES)
    )
    assert all(result.column_names == docs.columns for result in results[:-1])
    n_high_quality, n_deduped, n_uncontaminated, _, n_stored = map(len, results)
    assert (n_high_quality, n_deduped, n_uncontaminated, n_stored) == (
        5,
        len(rows) - 4,
        len(rows) - 4,
        len(rows),
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    all_queries = [
        corpus_pipeline.run,
        queries.benchmark_contamination,
        queries.document_licenses,
        queries.document_likelihoods,
        queries.main_texts,
        queries.mixture_rates,
        queries.near_duplicates,
        queries.pages_without_boilerplate,
        queries.quality_verdicts,
        queries.token_offsets,
    ]
    results = run_concurrently(
        spark,
        *(
            lambda query=query: query(spark, data_dir).collect()
            for query in all_queries
        ),
    )
    assert results == [[]] * len(all_queries)


def test_row_wise_operators_avoid_shuffle_and_prune_columns(spark, sample_dir, capsys):
    for query, expected_python_nodes in (
        (queries.document_licenses, 0),
        (queries.quality_verdicts, 1),
    ):
        query(spark, sample_dir).filter(col("doc_id") >= 0).explain("formatted")
        plan = capsys.readouterr().out
        assert (
            "Exchange" not in plan
            and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
        )
        assert (
            len(re.findall(r"\(\d+\) \w*(?:Python|Arrow)", plan))
            == expected_python_nodes
        )
