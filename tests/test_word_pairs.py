from tests.test_scale import get_query_plan
from wakeline.learning.skipgram import count_pairs


def test_pairs_are_aggregated_before_adding_reverse_pairs(spark, capsys):
    sentences_df = spark.createDataFrame(
        [(list("abab"), 0)] * 2, "words array<string>, repeated int"
    )
    pairs_df = count_pairs(sentences_df, window=2)
    plan = get_query_plan(pairs_df, capsys)
    assert plan.index("partial_sum") < plan.index("stack(")
    assert sorted(map(tuple, pairs_df.collect())) == [
        ("a", "a", 4),
        ("a", "b", 12),
        ("b", "a", 12),
        ("b", "b", 4),
    ]
