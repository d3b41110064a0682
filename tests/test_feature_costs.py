"""Feature building shuffles narrow rows and uses whole-stage codegen. All tracks are synthetic."""

import re

import pytest

from tests.compare import assert_same_rows
from tests.test_scale import get_query_plan
from wakeline.operators import features, skew
from wakeline.operators.feature_sets import GEOGRAPHIC, PROJECTED
from wakeline.operators.ordering import SPLIT_FILE_ORDER
from wakeline.operators.steps import with_measures, with_carried_steps


def create_tracks_df(spark):
    """Create tracks with twelve fixes per split for ship 0 and three for every other ship."""
    return spark.range(60).selectExpr(
        "if(id < 30, 'train', 'test') AS split",
        "greatest(id % 30 div 3 - 3, 0) AS ship",
        "id AS seq",
        "if(id % 7 = 0, double('nan'), 20 + sin(id)) AS lat",
        "120 + cos(id) AS lon",
        "double(nullif(id % 5, 2)) AS v",
        "id * 5D AS d",
        "format_string('0101 10:%02d:00', id) AS time",
        "'拖网' AS type",
    )


def test_shuffle_excludes_time_and_type_and_sorts_by_ship_first(spark, capsys):
    plan = get_query_plan(
        features.build_split_matrix(create_tracks_df(spark), GEOGRAPHIC), capsys
    )
    (exchange,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert not re.search(r"\b(time|type)#", exchange)
    assert re.search(r"\) Sort\nInput.*\nArguments: \[ship#", plan)


def test_projected_features_use_codegen_unless_session_limits_max_fields(spark, capsys):
    def uses_codegen(session) -> bool:
        capsys.readouterr()
        features.build_split_matrix(create_tracks_df(session), PROJECTED).explain()
        return "- HashAggregate" not in capsys.readouterr().out

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.maxFields", "100")
    assert not uses_codegen(session)
    session.conf.unset("spark.sql.codegen.maxFields")
    assert uses_codegen(session)


def test_carry_features_shuffle_once_without_materializing_steps(spark, capsys):
    plan = get_query_plan(
        features.build_split_matrix(create_tracks_df(spark), GEOGRAPHIC, carry=True),
        capsys,
    )
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "Scan parquet" not in plan
    )


@pytest.mark.parametrize(
    ("group_rows", "quartiles"), [(100, ["v_50"]), (8, ["v_50"]), (100, [])]
)
def test_carry_features_match_features_built_from_carried_steps(
    spark, monkeypatch, group_rows, quartiles
):
    names = [
        "fixes",
        "gear",
        "lon",
        "time",
        "dif_time",
        "dis_max",
        "x_sec_mean",
        "d_pos_mean",
        *quartiles,
    ]
    steps_df = with_carried_steps(
        with_measures(create_tracks_df(spark)), SPLIT_FILE_ORDER
    )
    expected_df = features.build_features(steps_df, names, SPLIT_FILE_ORDER)
    monkeypatch.setattr(skew, "GROUP_ROWS", group_rows)
    assert_same_rows(
        features.build_features(
            create_tracks_df(spark), names, SPLIT_FILE_ORDER, carry=True
        ),
        expected_df,
    )
