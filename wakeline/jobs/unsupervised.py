"""Unsupervised learning jobs: track embeddings and clustering."""

from pyspark.sql import DataFrame

from wakeline.jobs.reports import store_tables
from wakeline.learning import embeddings
from wakeline.learning.clustering import k_means
from wakeline.learning.skipgram import SkipGramConfig
from wakeline.operators.labels import vessel_labels
from wakeline.operators.speeds import speed_profiles
from wakeline.sources.inputs import union_splits
from wakeline.sources.table import Table


def embed_tracks(
    train: DataFrame,
    test: DataFrame,
    output: str,
    settings: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Train and write `cell_vectors` using both splits, then write and return the `track_vectors`."""
    spark = train.sparkSession
    fixes = union_splits(train, test)
    cell_vectors_table = Table(spark, f"{output}/cell_vectors").replace(
        embeddings.learn_cell_vectors(fixes, settings)
    )
    track_vectors = embeddings.track_vectors(
        fixes, cell_vectors_table.read(), settings.dimensions
    )
    return Table(spark, f"{output}/track_vectors").replace(track_vectors).read()


def cluster_by_speed(
    fixes: DataFrame, output: str, k: int = 3, seed: int = 42
) -> DataFrame:
    """Run k-means on speed profiles, write the `centres` and labelled `members`, and return the members."""
    members, centroids = k_means(speed_profiles(fixes).drop("gear"), k, seed)
    labelled_members = members.join(vessel_labels(fixes), "ship").select(
        "ship", "type", "cluster", "distance"
    )
    return store_tables(output, {"members": labelled_members, "centres": centroids})[
        "members"
    ].read()
