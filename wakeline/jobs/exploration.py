"""Exploratory data analysis: tables for plotting a small sample of vessels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wakeline.functions.clock import TIME_PARTS
from wakeline.jobs.reports import store_tables
from wakeline.operators.labels import training_labels, vessel_labels
from wakeline.operators.paths import chunk_paths
from wakeline.operators.profiling import correlation_matrices, histograms
from wakeline.operators.steps import MEASURES, with_measures, with_time_parts
from wakeline.sources.table import Table


def select_example_ships(fixes: DataFrame) -> list[int]:
    """Return the lowest ship ID for each gear type."""
    return sorted(
        ship for _, ship in training_labels(fixes).groupBy("type").min("ship").collect()
    )


def explore(fixes: DataFrame, output: str, ships: Sequence[int] = ()) -> DataFrame:
    """Write `tracks`, `correlations`, `histograms` and `paths` for the given ships, by default one per gear type."""
    selected_fixes = fixes.filter(
        col("ship").isin(list(ships or select_example_ships(fixes)))
    )
    # The labels are small enough to broadcast: one row per selected ship.
    labelled_fixes = selected_fixes.join(
        broadcast(vessel_labels(selected_fixes).withColumnRenamed("type", "label")),
        "ship",
    )
    columns = "ship", "seq", "label", *MEASURES, "fix_time", "fix_date", *TIME_PARTS
    tracks = with_time_parts(with_measures(labelled_fixes)).select(*columns)
    tracks = Table(fixes.sparkSession, f"{output}/tracks").replace(tracks).read()
    store_tables(
        output,
        {
            "correlations": correlation_matrices(tracks, MEASURES),
            "histograms": histograms(tracks, ("v", "d", *TIME_PARTS)),
            "paths": chunk_paths(tracks),
        },
    )
    return tracks
