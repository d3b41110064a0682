"""From raw documents to token ids: quality rules, near-duplicates, benchmark passages, mixing and binary output.

Run it as `python corpus_pipeline.py DATA_DIR OUTPUT`, or call `run`. Each stage reads the previous stage's full output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.corpus import read_corpus
from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.mixing import sample_mixture
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.quality import drop_low_quality, learn_quality_rules
from wakeline.llm.queries import fit_mixture, store_tokens
from wakeline.runtime import scratch_folder
from wakeline.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the fixed or learned quality rules, including null and empty texts, regardless of id."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows, keeping the lowest id in each near-duplicate group. Blank texts are never near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to each domain's target token share. Identical rows get the same number of copies."""
    return sample_mixture(docs, fit_mixture(docs, read_corpus(spark, sf_dir, "labels")))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids and return each row's location in the store. Null text is treated as empty; null ids go last."""
    return store_tokens(docs, folder or scratch_folder(spark, "tokens"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_domains),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's result.

    Each result is written as Parquet to `output/<stage name>` and read back by the next stage. Token ids are written
    to `output/token_store`. `output` defaults to a new folder under `spark.checkpoint.dir`. All stages except the last
    preserve every column, and empty input produces an empty result.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"folder": f"{output}/token_store"} if stage is write_token_ids else {}
        )
        result = stage(spark, docs, sf_dir, **stage_kwargs)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the stages' results and the token store"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
