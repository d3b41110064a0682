import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tests.compare import index_by_key, parametrize_queries, run_reference_query
from tests.made_up import THREE_VESSELS, create_df
from wakeline.operators import feature_sets, skew
from wakeline.operators.features import build_features
from wakeline.operators.ordering import with_table_position
from wakeline.operators.profiling import histograms
from wakeline.operators.quantiles import Quantile, quantiles_by_counting
from wakeline.operators.steps import with_measures, with_carried_steps

EXPECTED_FEATURES = {
    "v_mean": [4, 0, 3],
    "v_std": [3.559026, 0, None],
    "v_skew": [1.330938, 0, None],
    "v_50": [3, 0, 3],
    "v_75": [5.25, 0, 3],
    "lon_lat_cov": [4.25, 0, None],
    "lon_lat_corr": [0.996558, None, None],
    "lat_lon_slope": [0.666667, 0, 0],
    "lat_lon_area": [13.5, 0, 0],
    "mode_hour": [10, 8, 23],
    "day_nunique": [2, 1, 1],
    "dif_time": [176400, 600, 0],
    "dif_second": [3600, 600, 0],
    "diff_dis_mean": [1.833333, 0, None],
    "diff_lon_per_lat_mean": [167.111111, 0, None],
    "diff_d_time_seconds_mean": [0.232222, 0, None],
    "diff_lat_zero_mean": [0.5, 0.666667, 0],
    "lat_zero_mean": [0.666667, 1, None],
    "diff_v_pos_mean": [0.75, 0, 0],
}
EXPECTED_CARRY_FEATURES = {
    "v_50": [3, 0, 3],
    "diff_dis_mean": [1.833333, 3.236081, 5.830952],
    "diff_lon_per_lat_mean": [167.111111, 0.229167, 1.666667],
    "diff_v_pos_mean": [0.75, 0, 1],
}


@pytest.mark.parametrize(
    ("expected", "carry"), [(EXPECTED_FEATURES, False), (EXPECTED_CARRY_FEATURES, True)]
)
def test_features_match_hand_computed_values(spark, expected, carry):
    features_by_ship = index_by_key(
        build_features(create_df(spark, THREE_VESSELS), list(expected), carry=carry),
        "ship",
    )
    for name, values in expected.items():
        assert [features_by_ship[ship][name] for ship in (1, 2, 3)] == pytest.approx(
            values, abs=1e-6
        ), name


@parametrize_queries("vessel_features_carry")
def test_carry_features_aggregate_carried_steps(result, data_dir):
    steps_pdf = run_reference_query("track_steps_carry", data_dir).to_pandas()
    steps_pdf = steps_pdf.assign(rose=steps_pdf.diff_v > 0).groupby("ship")
    expected = pd.DataFrame(
        {
            "diff_dis_mean": steps_pdf.diff_dis.mean(),
            "diff_v_pos_mean": steps_pdf.rose.mean(),
        }
    )
    pd.testing.assert_frame_equal(
        result.to_pandas().set_index("ship").sort_index()[expected.columns], expected
    )


def test_feature_sets_have_expected_sizes_and_column_order():
    assert len(set(feature_sets.GEOGRAPHIC)) == 36
    assert len(set(feature_sets.PROJECTED)) == 73
    assert feature_sets.GEOGRAPHIC == tuple(
        f for f in feature_sets.GEOGRAPHIC_TABLE if f in feature_sets.GEOGRAPHIC
    )


def test_unknown_feature_error_includes_feature_name(spark):
    with pytest.raises(ValueError, match="v_kurtosis"):
        build_features(create_df(spark, THREE_VESSELS), ["v_mean", "v_kurtosis"])


@pytest.mark.parametrize("sorted_at_most", [0, 1000])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6, width=32), min_size=1, max_size=30),
        min_size=5,
        max_size=12,
    )
)
@example(
    [
        [120 + n * 1e-13 for n in range(20)] + [-1e300, 1e300],
        [0.0, -0.0, 5e-324, 1e-323],
        [7.0] * 9,
    ]
)
def test_quantiles_by_counting_match_numpy(spark, monkeypatch, sorted_at_most, groups):
    monkeypatch.setattr(skew, "GROUP_ROWS", sorted_at_most)
    rows = [
        (group, value)
        for group, values in enumerate(groups)
        for value in (*values, None)
    ]
    levels = {"lowest": 0, "quartile": 0.25, "median": 0.5, "highest": 1}
    quantiles = {name: Quantile("x", level) for name, level in levels.items()}
    actual = index_by_key(
        quantiles_by_counting(
            create_df(spark, rows, "g int, x double"), ["g"], quantiles
        ),
        "g",
    )
    for group, values in enumerate(groups):
        assert actual[group][1:] == pytest.approx(
            tuple(np.quantile(values, list(levels.values()))), rel=1e-14, abs=1e-9
        )


def test_histogram_edges_and_constant_ranges(spark):
    rows = [(1, 1, 0.0), (1, 2, 0.3), (1, 3, 1.0), (2, 1, 3.0), (2, 2, 3.0)]
    fixes_df = create_df(spark, rows, "ship bigint, seq bigint, v double")
    bins = index_by_key(histograms(fixes_df, ["v"]), "ship", "bin")
    assert {key: row.n for key, row in bins.items() if row.n} == {
        (1, 0): 1,
        (1, 2): 1,
        (1, 9): 1,
        (2, 5): 2,
    }
    assert (bins[2, 0].lo, bins[2, 9].hi, len(bins)) == (2.5, 3.5, 20)


def test_global_ordering_spans_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fixes_df = create_df(
        session,
        [((v // 2) ** 3, v % 2, 1.0, 1.0, v, 0.0, None, None) for v in range(120)],
    )
    numbered_rows = with_table_position(
        with_carried_steps(with_measures(fixes_df)), "place", "-v"
    ).collect()
    assert sorted((row.place, row.v, row.diff_v) for row in numbered_rows) == [
        (120 - v, v, 1 if v else None) for v in reversed(range(120))
    ]
