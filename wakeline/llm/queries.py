"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from wakeline.llm.boilerplate import find_boilerplate_lines, drop_boilerplate
from wakeline.llm.corpus import read_corpus
from wakeline.llm.decontamination import flag_contamination
from wakeline.llm.domains import domain_posteriors, fit_domains
from wakeline.llm.encoding import TextEncoder, tokenizer_path
from wakeline.llm.lattice import load_pieces
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.likelihood import score_documents
from wakeline.llm.mixing import FittedRates, MixtureConfig, fit_rates
from wakeline.llm.near_duplicates import find_near_duplicate_groups
from wakeline.llm.quality import apply_quality_rules, learn_quality_rules
from wakeline.llm.token_store import read_token_store, write_token_store
from wakeline.llm.wrappers import (
    extract_main_text,
    induce_wrappers,
    extract_visible_text,
)
from wakeline.runtime import scratch_folder, stage_as_parquet

TOKEN_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
PIECE_VOCABULARY = "piece_bpe_32k.model"
# One domain per language for high-quality text, plus a junk domain for low-quality text in any language.
MIXTURE = MixtureConfig({"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14, "junk": 0.0})


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's offset and a checksum of the token ids read back."""
    return store_tokens(
        read_corpus(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the ids of the supporting sentences."""
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "licenses", "terms", "sentence_ids", "unmatched_ids"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on an 80% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    pieces, log_probabilities = load_pieces(tokenizer_path(PIECE_VOCABULARY))
    return score_documents(
        read_corpus(spark, data_dir, "documents"), pieces, log_probabilities, held_out
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate needed to reach the target domain weights."""
    rates = fit_mixture(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )
    posteriors = [
        col("posteriors")[k].alias(f"p_{domain}")
        for k, domain in enumerate(MIXTURE.weights)
    ]
    return rates.documents.select(
        "key.doc_id", "n_tokens", *posteriors, "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_corpus(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, excluding lines that appear on more than 10% of its host's pages."""
    pages = stage_as_parquet(
        extract_visible_text(read_corpus(spark, data_dir, "pages")).drop("html")
    )
    return drop_boilerplate(pages, find_boilerplate_lines(pages))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and locate the longest match."""
    return flag_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding its host's template."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, induce_wrappers(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def store_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Write a token store, and read back each document's `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    write_token_store(
        docs,
        folder,
        TextEncoder(tokenizer_path(TOKEN_VOCABULARY), END_ID, by_word=True),
    )
    stored = read_token_store(docs.sparkSession, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def fit_mixture(docs: DataFrame, labels: DataFrame) -> FittedRates:
    """Train a `MIXTURE` domain classifier on quality-labelled documents, then fit sampling rates for all documents."""
    quality_labels = (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    examples = quality_labels.join(docs.select("doc_id", "lang"), "doc_id")
    domains = list(MIXTURE.weights)
    model = fit_domains(
        docs,
        examples.selectExpr("doc_id", "if(quality = 0, 'junk', lang) AS domain"),
        domains,
    )
    return fit_rates(domain_posteriors(docs, model), domains, MIXTURE)
