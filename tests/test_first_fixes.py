from pyspark.sql.functions import expr

from wakeline.operators.labels import get_first_fixes


def test_later_fixes_are_filtered_before_sort(spark):
    keys_df = spark.range(5000).selectExpr("nullif(id % 10, 0) AS ship", "id AS seq")
    fixes_df = keys_df.withColumn(
        "type", expr("if(seq < 10, string(seq), raise_error('a later line was read'))")
    )
    assert set(get_first_fixes(fixes_df).collect()) == {
        (seq or None, seq, str(seq)) for seq in range(10)
    }
