from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.made_up import GILLNET, create_df
from wakeline.runtime import shared_folder
from wakeline.sources import table as table_module
from wakeline.sources.results import read_result, write_result
from wakeline.sources.table import Table

SCHEMA = "ship bigint, pred string"


def content(table: Table) -> list[tuple]:
    return sorted(map(tuple, Table(table.spark, table.path).read().collect()))


def test_failed_write_preserves_existing_table(spark, output):
    table = Table(spark, output).replace(create_df(spark, [(1, "old")], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "id AS ship", "if(id = 7, raise_error('lost'), 'new') AS pred"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert content(table) == [(1, "old")]
    assert content(
        table.replace(table.read().selectExpr("ship + 1 AS ship", "pred"))
    ) == [(2, "old")]
    assert table.superseded() and not set(table.superseded()) & set(table.folders())


def test_upsert_replaces_all_rows_for_key_and_compacts(spark, output, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 3)
    table = Table(spark, output, key=["ship"])
    for batch_id, rows in enumerate(
        [[(1, "a"), (1, "b"), (2, "c")], [(1, "d"), (3, "e")], [(3, "f"), (3, "g")]]
    ):
        table.upsert(create_df(spark, rows, SCHEMA), batch_id)
    assert content(table) == [(1, "d"), (2, "c"), (3, "f"), (3, "g")]
    assert content(table.upsert(create_df(spark, [], SCHEMA), 3)) == [
        (1, "d"),
        (2, "c"),
        (3, "f"),
        (3, "g"),
    ]
    assert len(table.folders()) == 1 and table.has_batch(3) and not table.has_batch(4)


def test_append_is_idempotent_for_replayed_batch(spark, output):
    table = Table(spark, output, partition_by="pred")
    for batch_id, rows in [(0, []), (1, [(1, "a")]), (1, [(1, "a")]), (2, [(2, "b")])]:
        table.append(create_df(spark, rows, SCHEMA), batch_id)
    assert (
        content(table)
        == content(Table(spark, output).compact())
        == [(1, "a"), (2, "b")]
    )
    assert (Path(table.folders()[0]) / "pred=b").is_dir()


def test_replace_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(create_df(spark, [(1, "a")], SCHEMA))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_missing_table_error_includes_path(spark, output):
    with pytest.raises(FileNotFoundError, match=output):
        Table(spark, output).read()


def test_labels_round_trip_through_result_file(spark, output):
    # Synthetic labels covering CSV quoting, escaping and encoding edge cases.
    labels = [GILLNET, " pad\u3000", " ", "\t", "l\nf", "c\rr", "cr\r\nlf", "end\r"]
    labels += ["a,b", 'say "x"', '"', '""', "\\", '\\"']
    labels += ["null", "#x", "\ufeffx", "nul\0", "😀"]
    write_result(
        create_df(spark, [*enumerate(labels), (-1, None), (-2, "")], SCHEMA), output
    )
    assert dict(read_result(spark, output).collect()) == {
        **dict(enumerate(labels)),
        -1: None,
        -2: None,
    }


def test_result_file_format_and_overwrite(spark, tmp_path, output):
    file = tmp_path / "delivery" / "result.csv"
    write_result(create_df(spark, [(1, "earlier")], SCHEMA), output, str(file))
    write_result(
        create_df(spark, [(20010, GILLNET), (7, None), (8, "a,b")], SCHEMA),
        output,
        str(file),
    )
    assert sorted(file.read_bytes().splitlines(keepends=True)) == [
        f"20010,{GILLNET}\n".encode(),
        b"7,\n",
        b'8,"a,b"\n',
    ]
    assert read_result(spark, output).count() == 3
    write_result(create_df(spark, [], SCHEMA), output, str(file))
    assert list(file.parent.glob("[!.]*")) == [file] and file.read_bytes() == b""


def test_result_file_does_not_overwrite_directory(spark, tmp_path, output):
    (tmp_path / "mine").mkdir()
    with pytest.raises(Exception, match="mine"):
        write_result(
            create_df(spark, [(1, "a")], SCHEMA), output, str(tmp_path / "mine")
        )
    assert (tmp_path / "mine").is_dir()


def test_compacts_only_fragmented_partitions_and_prunes_on_read(
    spark, output, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    table = Table(spark, output, key=["ship"], partition_by="ship")
    cold_df, hot_df = (create_df(spark, [(ship, "old")], SCHEMA) for ship in (1, 2))
    cold_files = (
        table.upsert(cold_df.union(hot_df)).read(partitions_of=cold_df).inputFiles()
    )
    for pred in "abcde":
        assert (
            len(
                table.upsert(create_df(spark, [(2, pred)], SCHEMA))
                .read(partitions_of=hot_df)
                .inputFiles()
            )
            <= 2
        )
    assert (
        len(cold_files) == 1
        and table.read(partitions_of=cold_df).inputFiles() == cold_files
    )
    assert content(table) == [(1, "old"), (2, "e")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
