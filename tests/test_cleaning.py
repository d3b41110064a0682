import pytest

from tests.compare import assert_same_rows
from wakeline.jobs import tracks
from wakeline.operators import skew
from wakeline.operators.ordering import TIME_ORDER, with_position
from wakeline.operators.quality import clean_fixes, dropped_fixes, validate_short_tracks
from wakeline.sources.inputs import train_fixes
from wakeline.sources.table import Table


def test_short_tracks_are_cleaned_with_one_shuffle_and_one_sort(
    spark, sample_dir, capsys
):
    validate_short_tracks(train_fixes(spark, sample_dir)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("longest", [8, 10**6])
def test_cleaning_is_consistent_for_short_and_long_tracks(
    spark, awkward_dir, output, monkeypatch, longest
):
    monkeypatch.setattr(skew, "GROUP_ROWS", longest)
    fixes_df = train_fixes(spark, awkward_dir)
    tracks.clean(fixes_df, output)
    clean_df, dropped_df = (
        Table(spark, f"{output}/{name}_fixes").read() for name in ("clean", "dropped")
    )
    assert_same_rows(
        clean_df,
        with_position(clean_fixes(fixes_df), TIME_ORDER, "place").select(
            clean_df.columns
        ),
    )
    assert_same_rows(dropped_df, dropped_fixes(fixes_df, clean_fixes(fixes_df)))
