import pytest

from tests.compare import assert_same_rows, run_reference_query
from wakeline.cli import main
from wakeline.functions.gear import GEARS
from wakeline.sources.results import read_result
from wakeline.sources.table import Table


def test_classifies_csv_folders_end_to_end(spark, tmp_path, output):
    # Synthetic vessels whose gear type is separable by speed alone.
    for folder, ships in {"train": range(30), "test": range(30, 36)}.items():
        (tmp_path / folder).mkdir()
        for ship in ships:
            label = GEARS[ship % 3] if folder == "train" else ""
            lines = [
                f"{ship},30,120,{ship % 3 * 4 + n / 10},0,0601 10:0{n}:00,{label}"
                for n in range(5)
            ]
            (tmp_path / folder / f"{ship}.csv").write_text(
                "\n".join(["header", *lines, "cut,off"]), encoding="utf-8"
            )
    folders = [str(tmp_path / "train"), str(tmp_path / "test")]
    result_file = tmp_path / "result.csv"
    main(
        [
            "classify-files",
            *folders,
            output,
            "--max-rounds",
            "30",
            "--folds",
            "2",
            "--result-file",
            str(result_file),
        ]
    )
    assert sorted(result_file.read_text(encoding="utf-8").split()) == [
        f"{ship},{GEARS[ship % 3]}" for ship in range(30, 36)
    ]

    main(["score", f"{output}/fixes", f"{output}/models", str(tmp_path / "scored")])
    assert dict(read_result(spark, f"{tmp_path}/scored/result").collect()) == {
        n: GEARS[n % 3] for n in range(36)
    }


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        ("query first_fix {data}", "", "first_fix"),
        ("clean {data}/train_fixes.parquet", "clean_fixes", "clean_tracks"),
        (
            "daily-summary {data}/train_fixes.parquet",
            "daily_summary",
            "vessel_daily_summary",
        ),
        ("trips {data}/train_fixes.parquet", "trips", "fishing_trips"),
        (
            "merge-feed {data}/train_fixes.parquet {data}/fix_feed.parquet",
            "features",
            "refresh_vessel_features",
        ),
        (
            "stream positions {data}/fix_fee[d].parquet",
            "latest_positions",
            "stream_latest_position",
        ),
    ],
)
def test_commands_write_output_tables(
    spark, awkward_dir, output, command, table, statement
):
    main([*command.format(data=awkward_dir).split(), output])
    expected = run_reference_query(statement, awkward_dir)
    expected = expected.select(
        [name for name in expected.column_names if name != "refreshed"]
    )
    assert_same_rows(
        Table(spark, f"{output}/{table}").read().select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("command", "models"),
    [("classify-forest", 1), ("blend --max-rounds 3 --depth 2", 3)],
)
def test_forest_commands_accept_fold_seed_and_tree_options(
    spark, awkward_dir, tmp_path, output, command, models
):
    input_paths = [
        f"{awkward_dir}/{split}_fixes.parquet" for split in ("train", "test")
    ]
    options = f"--folds 2 --seed 7 --forest-trees 3 --forest-depth 2 --forest-seed 1 --result-file {tmp_path}/gear.csv"
    main([*command.split(), *input_paths, output, *options.split()])
    scores_df = Table(spark, f"{output}/reports/scores").read()
    assert dict(scores_df.groupBy("fold").count().collect()) == dict.fromkeys(
        [-1, 0, 1], models * len(GEARS)
    )
    assert len((tmp_path / "gear.csv").read_text(encoding="utf-8").split()) == 6


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "data", "output"])
    assert "vessel_features" in capsys.readouterr().err
