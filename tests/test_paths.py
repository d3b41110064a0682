from tests.compare import assert_same_rows
from wakeline.operators import paths


def test_paths_are_simplified_in_bounded_batches(spark, monkeypatch):
    def run_simplify(session):
        df = session.range(6000).selectExpr(
            "id % 7 AS ship", "id AS seq", "sin(id) / 99 AS lat", "id / 1e4 AS lon"
        )
        return paths.simplify(paths.chunk_paths(df, points=100)).toArrow()

    def simplify_with_size_limit(
        positions, path_ids, tolerance, original=paths._douglas_peucker
    ):
        if len(positions) > 100 + 30:
            raise MemoryError
        return original(positions, path_ids, tolerance)

    expected = run_simplify(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    monkeypatch.setattr(paths, "_douglas_peucker", simplify_with_size_limit)
    assert_same_rows(run_simplify(session), expected, tolerance=0)
