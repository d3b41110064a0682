from tests.llm.made_up import read_rows, count_rows
from tests.llm.test_fixity import make_archive
from wakeline.llm.__main__ import main
from wakeline.llm.token_store import read_token_store


def test_commands_write_one_row_per_document(spark, sample_dir, tmp_path):
    for command in ("licenses", "tokens"):
        main([command, sample_dir, f"{tmp_path}/{command}"])
    for output_df in (
        spark.read.parquet(f"{tmp_path}/licenses"),
        read_token_store(spark, f"{tmp_path}/tokens"),
    ):
        assert sorted(count_rows(output_df, "doc_id").elements()) == sorted(
            read_rows(sample_dir, "documents", "doc_id")
        )


def test_audit_command_reports_replica_with_missing_record(spark, tmp_path, output):
    for replica, n_records in (("whole", 2), ("cut", 1)):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "a.warc.gz").write_bytes(
            b"".join(make_archive(n_records))
        )
    main(["audit", f"{tmp_path}/whole", f"{tmp_path}/cut", output])
    assert count_rows(
        spark.read.parquet(output).filter("status = 'missing'"), "replica"
    ) == {(f"{tmp_path}/cut",): 1}
