"""Command-line interface. Run `python -m wakeline <command> --help` for usage; also works through spark-submit."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import (
    blending,
    classification,
    promotion,
    selection,
    tracks,
    unsupervised,
)
from wakeline.jobs.classification import DEFAULT_CONFIG, PROJECTED_CONFIG, Recipe
from wakeline.jobs.exploration import explore
from wakeline.learning.forest import random_forest
from wakeline.operators.labels import training_labels
from wakeline.plans import (
    exploration,
    features,
    labelling,
    live,
    loading,
    models,
    movement,
    patterns,
    waters,
)
from wakeline.session import build_session
from wakeline.sources.inputs import (
    FIX_FEED_SCHEMA,
    FIXES_SCHEMA,
    LABEL_REPORTS_SCHEMA,
    TRACK_FILES_SCHEMA,
    read_path,
    stream_path,
)
from wakeline.sources.table import Table
from wakeline.streaming import landing, steps, traffic, vessels

QUERIES = {
    name: query
    for module in (
        loading,
        labelling,
        exploration,
        features,
        movement,
        waters,
        models,
        patterns,
        live,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
FEED_JOBS = {
    "ingest": landing.ingest_reports,
    "positions": vessels.track_latest_positions,
    "moments": vessels.track_moments,
    "sessions": vessels.track_sessions,
    "steps": steps.track_step_features,
    "traffic": traffic.count_cell_traffic,
}

_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": f"one of: {', '.join(QUERIES)}",
    },
    "job": {"choices": FEED_JOBS},
    "data_dir": {"help": "folder with the input tables"},
    "train_folder": {"help": "folder of labelled CSV track files"},
    "test_folder": {"help": "folder of unlabelled CSV track files"},
    "train": {"help": "table of labelled fixes"},
    "test": {"help": "table of fixes to classify"},
    "fixes": {"help": "table of fixes"},
    "feed": {"help": "Parquet folder of live reports"},
    "files": {"help": "Parquet folder of delivered files"},
    "reports": {"help": "table of gear reports"},
    "models": {"help": "the `models` table of a training run"},
    "output": {
        "help": "folder for the job's tables; use the same one to resume or update"
    },
    "--labels": {
        "help": "the `labels` table of apply-labels, to use in place of the labels in the tracks"
    },
    "--projected": {
        "action": "store_true",
        "help": "use the 73 features with positions in metres",
    },
    "--embeddings": {
        "action": "store_true",
        "help": "add learned track vectors to the features",
    },
    "--carry": {
        "action": "store_true",
        "help": "take steps down each whole table, as from concatenated files",
    },
    "--folds": {"type": int},
    "--seed": {"type": int, "dest": "fold_seed", "help": "seed of the folds"},
    "--boosting-seed": {
        "type": int,
        "dest": "seed",
        "help": "seed of the features drawn by --feature-share",
    },
    "--feature-share": {
        "type": float,
        "help": "share of the features that each split of a boosted tree may use",
    },
    "--depth": {"type": int, "help": "depth of the boosted trees"},
    "--max-fitted": {
        "type": int,
        "help": "the most labelled vessels that boosted trees are fitted to",
    },
    "--forest-trees": {"type": int},
    "--forest-depth": {"type": int},
    "--forest-seed": {"type": int},
    "--learning-rate": {"type": float},
    "--max-rounds": {"type": int},
    "--patience": {
        "type": int,
        "help": "rounds without validation gain after which training stops",
    },
    "--result-file": {
        "help": "also leave the result as one CSV file at exactly this path"
    },
    "--keep": {
        "type": int,
        "default": selection.NUM_SELECTED_FEATURES,
        "help": "number of features to keep",
    },
    "--ships": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "by default the lowest ship of each gear",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "replace only these dates",
    },
    "--interval": {
        "help": "such as '1 minute'; without it the stream ends once it has caught up"
    },
    "--files-per-batch": {"type": int},
}
_BOOSTING_OPTIONS = (
    "--max-rounds --patience --depth --feature-share --boosting-seed --max-fitted"
)
_TRAINING_OPTIONS = f"--carry --folds --seed --learning-rate {_BOOSTING_OPTIONS}"
_FOREST_OPTIONS = "--forest-trees --forest-depth --forest-seed"
_STREAMING_OPTIONS = "--interval --files-per-batch"

Handler = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Handler, str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Vessel track analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    args.handler(build_session(), args)


def _command(name: str, arg_names: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arg_names
        return handler

    return register


@_command("query", "name data_dir output")
def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query on a data directory and write the result."""
    print(
        Table(spark, given.output)
        .replace(QUERIES[given.name](spark, given.data_dir))
        .folders()[0]
    )


@_command("ingest", "train_folder test_folder output")
def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Load CSV track files into a fix table, quarantining malformed lines."""
    tracks.ingest_folders(
        spark, {"train": given.train_folder, "test": given.test_folder}, given.output
    )


@_command("clean", "fixes output")
def _clean(spark: SparkSession, given: Namespace) -> None:
    """Drop invalid and duplicate fixes and write time-ordered tracks."""
    tracks.clean(_fixes(spark, given.fixes), given.output)


@_command("merge-feed", "fixes feed output")
def _merge_feed(spark: SparkSession, given: Namespace) -> None:
    """Merge live reports into the stored tracks and refresh features for the affected vessels."""
    reports_df = read_path(spark, given.feed, FIX_FEED_SCHEMA)
    merged = tracks.merge_feed(_fixes(spark, given.fixes), reports_df, given.output)
    tracks.refresh_features(merged, reports_df, given.output)


@_command("apply-labels", "fixes reports output")
def _apply_labels(spark: SparkSession, given: Namespace) -> None:
    """Upsert gear reports into the stored vessel labels."""
    reports_df = read_path(spark, given.reports, LABEL_REPORTS_SCHEMA)
    tracks.apply_label_reports(_fixes(spark, given.fixes), reports_df, given.output)


@_command("daily-summary", "fixes output --dates")
def _daily_summary(spark: SparkSession, given: Namespace) -> None:
    """Write a daily summary for each vessel, partitioned by date."""
    tracks.summarize_days(_fixes(spark, given.fixes), given.output, given.dates)


@_command("trips", "fixes output")
def _trips(spark: SparkSession, given: Namespace) -> None:
    """Write each vessel's port-to-port trips."""
    tracks.write_trips(_fixes(spark, given.fixes), given.output)


@_command("explore", "fixes output --ships")
def _explore(spark: SparkSession, given: Namespace) -> None:
    """Write the track, correlations, histograms and path for selected vessels."""
    explore(_fixes(spark, given.fixes), given.output, given.ships)


@_command(
    "classify",
    f"train test output --projected --embeddings --result-file {_TRAINING_OPTIONS}",
)
def _classify(spark: SparkSession, given: Namespace) -> None:
    """Predict the gear of unlabelled vessels from train and test fix tables."""
    job = (
        classification.classify_with_embeddings
        if given.embeddings
        else classification.classify_tracks
    )
    job(
        _fixes(spark, given.train),
        _fixes(spark, given.test),
        given.output,
        _build_training_config(given),
        given.result_file,
    )


@_command(
    "classify-files",
    f"train_folder test_folder output --projected --result-file {_TRAINING_OPTIONS}",
)
def _classify_files(spark: SparkSession, given: Namespace) -> None:
    """Predict the gear of unlabelled vessels from train and test directories of CSV track files."""
    input_dirs = given.train_folder, given.test_folder
    classification.classify_folders(
        spark,
        *input_dirs,
        given.output,
        _build_training_config(given),
        given.result_file,
    )


@_command(
    "classify-forest",
    f"train test output --result-file --folds --seed {_FOREST_OPTIONS}",
)
def _classify_forest(spark: SparkSession, given: Namespace) -> None:
    """Predict the gear of unlabelled vessels with random forests, using 30 folds by default."""
    input_dfs = _fixes(spark, given.train), _fixes(spark, given.test)
    options = _get_provided_options(given, "folds", "fold_seed", "result_file")
    classification.classify_with_estimator(
        *input_dfs, given.output, _build_forest(given), **options
    )


@_command(
    "blend", f"train test output --result-file {_TRAINING_OPTIONS} {_FOREST_OPTIONS}"
)
def _blend(spark: SparkSession, given: Namespace) -> None:
    """Predict the gear of unlabelled vessels with the best blend of boosted trees and random forests."""
    input_dfs = _fixes(spark, given.train), _fixes(spark, given.test)
    blending.blend_learners(
        *input_dfs,
        given.output,
        _build_training_config(given),
        _build_forest(given),
        given.result_file,
    )


@_command("retrain", f"train feed reports output {_TRAINING_OPTIONS}")
def _retrain(spark: SparkSession, given: Namespace) -> None:
    """Retrain with new position and gear reports, and promote the better model on held-out vessels to `models`."""
    report_dfs = read_path(spark, given.feed, FIX_FEED_SCHEMA), read_path(
        spark, given.reports, LABEL_REPORTS_SCHEMA
    )
    promotion.retrain_and_promote(
        _fixes(spark, given.train),
        *report_dfs,
        given.output,
        _build_training_config(given),
    )


@_command("embed", "train test output")
def _embed(spark: SparkSession, given: Namespace) -> None:
    """Train and write embeddings for each grid cell and track."""
    unsupervised.embed_tracks(
        _fixes(spark, given.train), _fixes(spark, given.test), given.output
    )


@_command("cluster", "fixes output")
def _cluster(spark: SparkSession, given: Namespace) -> None:
    """Group vessels into three clusters by speed profile, and write the cluster assignments and centroids."""
    unsupervised.cluster_by_speed(_fixes(spark, given.fixes), given.output)


@_command("train", f"train output --labels --projected {_TRAINING_OPTIONS}")
def _train(spark: SparkSession, given: Namespace) -> None:
    """Train and save the fold models."""
    labels_df = (
        read_path(spark, given.labels, "ship bigint, type string")
        if given.labels
        else None
    )
    print(
        classification.train_models(
            _fixes(spark, given.train),
            given.output,
            _build_training_config(given),
            labels_df,
        )
    )


@_command("score", "fixes models output --result-file")
def _score(spark: SparkSession, given: Namespace) -> None:
    """Predict vessels' gear with saved models."""
    classification.score_tracks(
        _fixes(spark, given.fixes), given.models, given.output, given.result_file
    )


@_command("select-features", f"train output --keep {_TRAINING_OPTIONS}")
def _select_features(spark: SparkSession, given: Namespace) -> None:
    """Select the most important projected features, and compare scores before and after."""
    config = _build_training_config(given, selection.ELIMINATION_CONFIG)
    selection.eliminate_features(
        _fixes(spark, given.train), given.output, given.keep, config
    ).show(given.keep)


@_command("compare-settings", f"train output --folds --seed {_BOOSTING_OPTIONS}")
def _compare_settings(spark: SparkSession, given: Namespace) -> None:
    """Cross-validate both feature sets at two learning rates."""
    selection.compare_settings(
        _fixes(spark, given.train), given.output, recipe=_build_training_config(given)
    ).show()


@_command("stream", f"job feed output {_STREAMING_OPTIONS}")
def _stream(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update a table from the live feed."""
    FEED_JOBS[given.job](
        _read_feed_stream(spark, given), given.output, given.interval
    ).result()


@_command("stream-activity", f"feed train output {_STREAMING_OPTIONS}")
def _stream_activity(spark: SparkSession, given: Namespace) -> None:
    """Count reporting and moving vessels per class over sliding windows."""
    labels_df = training_labels(_fixes(spark, given.train))
    traffic.watch_class_activity(
        _read_feed_stream(spark, given), labels_df, given.output, given.interval
    ).result()


@_command("stream-gear", f"feed models output {_STREAMING_OPTIONS}")
def _stream_gear(spark: SparkSession, given: Namespace) -> None:
    """Maintain a gear prediction for each vessel in the live feed."""
    vessels.track_gear(
        _read_feed_stream(spark, given), given.models, given.output, given.interval
    ).result()


@_command("stream-files", f"files output {_STREAMING_OPTIONS}")
def _stream_files(spark: SparkSession, given: Namespace) -> None:
    """Maintain one summary per vessel as track files arrive."""
    files_df = stream_path(
        spark, given.files, TRACK_FILES_SCHEMA, given.files_per_batch
    )
    landing.summarize_files(files_df, given.output, given.interval).result()


def _fixes(spark: SparkSession, path: str) -> DataFrame:
    return read_path(spark, path, FIXES_SCHEMA)


def _read_feed_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    return stream_path(spark, given.feed, FIX_FEED_SCHEMA, given.files_per_batch)


def _build_training_config(
    given: Namespace, base_config: Recipe = DEFAULT_CONFIG
) -> Recipe:
    base_config = (
        PROJECTED_CONFIG if getattr(given, "projected", False) else base_config
    )
    boosting = replace(
        base_config.boosting,
        **_get_provided_options(given, *vars(base_config.boosting)),
    )
    return replace(
        base_config,
        boosting=boosting,
        **_get_provided_options(given, "folds", "fold_seed", "carry"),
    )


def _build_forest(given: Namespace) -> Estimator:
    return random_forest(
        **_get_provided_options(given, "trees", "depth", "seed", prefix="forest_")
    )


def _get_provided_options(given: Namespace, *names: str, prefix: str = "") -> dict:
    """Return the named options from the parsed arguments, skipping any that are missing or None."""
    return {
        name: value
        for name in names
        if (value := getattr(given, prefix + name, None)) is not None
    }
