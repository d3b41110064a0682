from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from wakeline.operators import skew
from wakeline.operators.movement import trailing_speed


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "SORTED_ROWS", (1, 1000), raising=False)
    fix_time_sql = (
        "TIMESTAMP_NTZ '1900-01-01' + make_dt_interval(0, 0, id % 10) AS fix_time"
    )
    for num_fixes in (5_000, 15_000):
        smoothed_df = trailing_speed(
            spark.range(num_fixes).selectExpr(
                "id div 10 AS ship", fix_time_sql, "1D AS v"
            )
        )
        partition_stats = (
            smoothed_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("n"))
            .collect()
        )
        assert max(row_count for _, row_count, _ in partition_stats) < 1000
        assert (
            sum(speed_count for _, _, speed_count in partition_stats) == 5.5 * num_fixes
        )
