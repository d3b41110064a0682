"""Track embeddings: Word2Vec over sequences of grid cells, averaged per track."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from wakeline.functions.geo import cell_token
from wakeline.functions.readings import is_valid_position
from wakeline.learning.skipgram import SkipGramConfig, learn_vectors
from wakeline.operators.paths import cell_sentences
from wakeline.operators.skew import join_lookup

# Fixed-point scale for vector components, which makes a track's mean independent of the summation order.
_RESOLUTION = 2**24


def learn_cell_vectors(
    fixes: DataFrame, settings: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Train an embedding (`word`, `vector`) for every cell that contains a valid position from either split."""
    return learn_vectors(cell_sentences(fixes, overlap=settings.window), settings)


def track_vectors(
    fixes: DataFrame, cell_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Return the token count (`tokens`) and mean `vector` per split and vessel, all zeros if there are no tokens."""
    cell_counts_df = fixes.groupBy(
        "split", "ship", when(is_valid_position(), cell_token()).alias("word")
    ).count()
    joined_df = join_lookup(cell_counts_df, cell_vectors, ["word"], "left", "ship")
    token_count_sql = "sum(if(vector IS NULL, 0, count))"
    mean_exprs = [
        f"coalesce(try_divide(sum(count * rint(vector[{i}] * {_RESOLUTION})), {token_count_sql}) / {_RESOLUTION}, 0)"
        for i in range(dimensions)
    ]
    return joined_df.groupBy("split", "ship").agg(
        expr(f"{token_count_sql} AS tokens"),
        expr(f"array({', '.join(mean_exprs)}) AS vector"),
    )


def vector_features(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Expand the output of `track_vectors` into one feature column per dimension."""
    return vectors.selectExpr(
        "split", "ship", *(f"vector[{i}] AS embedding_{i}" for i in range(dimensions))
    )
