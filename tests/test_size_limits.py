"""Query plans for input above the size thresholds must return the same rows as the plans for small input."""

import pytest

from tests.compare import assert_same_rows, parametrize_queries, run_reference_query
from wakeline.operators import skew


@pytest.fixture(scope="module", autouse=True)
def tight_limits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "BROADCAST_ROWS", 0)
        patch.setattr(skew, "GROUP_ROWS", 8)
        patch.setattr(skew, "TILE_ROWS", 2)
        yield


@parametrize_queries(
    "anchorages",
    "audit_track_files",
    "cell_class_shares",
    "class_feature_profile",
    "encode_labels",
    "fishing_grounds",
    "merge_feed_into_tracks",
    "similar_tracks",
    "vessel_features_projected",
    "vessel_fleets",
    "vessel_quartiles",
    on=("awkward_dir",),
)
def test_query_matches_reference_sql_above_size_thresholds(result, query, data_dir):
    assert_same_rows(result, run_reference_query(query, data_dir))
