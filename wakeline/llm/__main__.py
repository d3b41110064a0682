"""Run one corpus operator and write its result as Parquet: `python -m wakeline.llm <command> --help`."""

import argparse
from collections.abc import Sequence

from wakeline.llm import queries
from wakeline.llm.corpus import read_corpus
from wakeline.llm.fixity import build_merkle_trees, locate_corruption
from wakeline.session import build_session

_QUERIES = {
    "extract": queries.main_texts,
    "boilerplate": queries.pages_without_boilerplate,
    "quality": queries.quality_verdicts,
    "licenses": queries.document_licenses,
    "likelihood": queries.document_likelihoods,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "mixture": queries.mixture_rates,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wakeline.llm", description="Preparing text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    help_texts = {name: query.__doc__ for name, query in _QUERIES.items()} | {
        "tokens": "Write a store of token ids."
    }
    for name, help_text in help_texts.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("data_dir", help="folder with the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
    audit = subparsers.add_parser(
        "audit", help="Locate the records on which replicas of a WARC archive disagree."
    )
    audit.add_argument(
        "replicas", nargs="+", help="folders that should hold the same WARC files"
    )
    audit.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "tokens":
        queries.store_tokens(
            read_corpus(spark, args.data_dir, "documents"), args.output
        )
    elif args.command == "audit":
        trees = build_merkle_trees(spark, {folder: folder for folder in args.replicas})
        locate_corruption(trees).write.parquet(args.output)
    else:
        _QUERIES[args.command](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
