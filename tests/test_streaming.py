"""Streaming jobs must produce the same tables regardless of micro-batch boundaries, restarts and crashes."""

import os
import random
import re
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_same_rows,
    index_by_key,
    parametrize_queries,
    run_reference_query,
)
from tests.made_up import create_arrow_table, generate_edge_case_tables
from tests.test_classification import (
    FAST_CONFIG,
    MIN_F1,
    assert_pred_is_argmax,
    macro_f1,
)
from wakeline.jobs.classification import train_models
from wakeline.learning.ensemble import Ensemble
from wakeline.operators.features import build_features
from wakeline.operators.labels import training_labels
from wakeline.runtime import run_concurrently
from wakeline.sources.inputs import (
    SCHEMAS,
    read_input,
    stream_input,
    stream_path,
    train_fixes,
)
from wakeline.sources.table import Table
from wakeline.streaming import landing, steps, traffic, vessels


def replay(spark, folder: Path, job, table: str = "fix_feed", between=lambda: None):
    """Stream a table as three files, simulating a crash between the second batch's writes and its checkpoint commit."""
    rows = generate_edge_case_tables()[table]
    input_dir = folder / "inbox"
    output_dir = folder / "output"
    random.Random(0).shuffle(rows)
    input_dir.mkdir(parents=True)

    def write_parts_and_run(parts):
        for part in parts:
            file = input_dir / f"{part}.parquet"
            pq.write_table(
                create_arrow_table(
                    rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3],
                    SCHEMAS[table],
                ),
                file,
            )
            os.utime(file, (1000 + part, 1000 + part))
        job_run = job(
            stream_path(spark, str(input_dir), SCHEMAS[table], files_per_batch=1),
            output=str(output_dir),
        )
        job_run.result()
        return job_run

    write_parts_and_run([0, 1])
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)
    between()
    return write_parts_and_run([2])


def test_vessel_streams_handle_out_of_order_input_and_crash(
    spark, tmp_path, awkward_dir
):
    jobs = {
        "stream_latest_position": vessels.track_latest_positions,
        "stream_vessel_moments": vessels.track_moments,
        "stream_step_stats": steps.track_step_features,
        "stream_track_sessions": vessels.track_sessions,
    }
    completed_jobs = run_concurrently(
        spark,
        *(partial(replay, spark, tmp_path / name, job) for name, job in jobs.items()),
    )
    for query_name, job in zip(jobs, completed_jobs):
        assert_same_rows(job.result(), run_reference_query(query_name, awkward_dir))


def test_every_report_is_ingested_or_rejected_exactly_once(
    spark, tmp_path, awkward_dir, output
):
    ingested_df = (
        replay(spark, tmp_path, landing.ingest_reports).result().drop("received_date")
    )
    assert_same_rows(
        ingested_df, run_reference_query("stream_ingest_feed", awkward_dir)
    )
    all_ids_df = ingested_df.select("report_id").union(
        Table(spark, f"{output}/rejected_reports").read().select("report_id")
    )
    assert_same_rows(
        all_ids_df,
        read_input(spark, awkward_dir, "fix_feed").select("report_id").distinct(),
    )
    assert list(Path(output).glob("reports/*/received_date=2026-03-08"))


def test_crash_between_table_writes_creates_no_duplicates(
    spark, awkward_dir, output, monkeypatch
):
    reports_df = stream_input(spark, awkward_dir, "fix_feed")
    original_append = Table.append

    def fail_on_reports_table(table, df, batch):
        if table.path.endswith("/reports"):
            raise InterruptedError
        return original_append(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(Table, "append", fail_on_reports_table)
        landing.ingest_reports(reports_df, output).result()
    ingested = index_by_key(
        landing.ingest_reports(reports_df, output).result(), "report_id"
    )
    rejected = index_by_key(
        Table(spark, f"{output}/rejected_reports").read(), "report_id"
    )
    assert len(ingested) + len(rejected) == len(
        run_reference_query("reports", awkward_dir)
    )


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, awkward_dir, output):
    Table(spark, f"{output}/latest_positions").replace(spark.range(1), batch=5)
    with pytest.raises(Exception, match="ahead of the stream's checkpoint"):
        vessels.track_latest_positions(
            stream_input(spark, awkward_dir, "fix_feed"), output
        ).result()


def test_later_files_replace_earlier_ones(spark, tmp_path, awkward_dir, output):
    summaries_df = (
        replay(spark, tmp_path, landing.summarize_files, "track_files")
        .result()
        .drop("delivered_at")
    )
    assert_same_rows(
        summaries_df, run_reference_query("stream_track_files", awkward_dir)
    )
    rejected = index_by_key(
        Table(spark, f"{output}/rejected_lines").read(), "path", "seq"
    )
    assert len(rejected) == len(
        run_reference_query("file_lines", awkward_dir)
        .to_pandas()
        .query("outcome != 'accepted'")
    )


def test_cell_traffic_counts_or_rejects_every_report_from_out_of_order_files(
    spark, tmp_path, awkward_dir, output
):
    job = replay(spark, tmp_path, traffic.count_cell_traffic)
    expected = run_reference_query("stream_cell_traffic", awkward_dir)
    assert_same_rows(job.result(), expected)
    assert not job.query.lastProgress.stateOperators
    rejected = index_by_key(
        Table(spark, f"{output}/rejected_reports").read(), "report_id"
    )
    assert {row.reason for row in rejected.values()} == {
        "no_time",
        "too_late",
        "too_early",
        "bad_position",
    }
    assert len(rejected) + sum(expected["reports"].to_pylist()) == len(
        run_reference_query("reports", awkward_dir)
    )


def test_streams_are_stateless_and_prune_partitions_per_batch(
    spark, tmp_path, awkward_dir, monkeypatch
):
    (input_dir := tmp_path / "inbox").mkdir()
    for day in range(1, 6):
        timestamp = datetime(2026, 3, day, 12)
        file = input_dir / f"{day}.parquet"
        pq.write_table(
            create_arrow_table(
                [(day, day, 30.0, 120.0, 3.0, 0.0, timestamp, timestamp)],
                SCHEMAS["fix_feed"],
            ),
            file,
        )
    fixes_df = train_fixes(spark, awkward_dir)
    original_read = Table.read
    partitions_read = []
    jobs = [
        vessels.track_moments,
        vessels.track_sessions,
        traffic.count_cell_traffic,
        partial(traffic.watch_class_activity, labels=training_labels(fixes_df)),
        partial(
            vessels.track_gear,
            models=train_models(fixes_df, str(tmp_path / "training"), FAST_CONFIG),
        ),
    ]

    def read_and_record_partitions(table, partitions_of=None):
        df = original_read(table, partitions_of)
        partitions_read.append(
            set(re.findall(r"/(\w+_date=[^/]+|bucket=\d+)", " ".join(df.inputFiles())))
        )
        return df

    def run_job(job_index: int):
        reports_df = stream_path(
            spark, str(input_dir), SCHEMAS["fix_feed"], files_per_batch=1
        )
        query = jobs[job_index](reports_df, output=f"{tmp_path}/{job_index}").query
        query.awaitTermination()
        return query.recentProgress

    monkeypatch.setattr(Table, "read", read_and_record_partitions)
    for batches in run_concurrently(
        spark, *(partial(run_job, job_index) for job_index in range(len(jobs)))
    ):
        assert len(batches) == 5 and not any(batch.stateOperators for batch in batches)
    assert max(map(len, partitions_read)) == 1


def test_late_reports_update_class_activity_windows(spark, tmp_path, awkward_dir):
    job = partial(
        traffic.watch_class_activity,
        labels=training_labels(train_fixes(spark, awkward_dir)),
    )
    assert_same_rows(
        replay(spark, tmp_path, job).result(),
        run_reference_query("stream_class_activity", awkward_dir),
    )


def test_streaming_predictions_match_batch_scoring_with_initial_models(
    spark, tmp_path, awkward_dir
):
    fixes_df = train_fixes(spark, awkward_dir)
    training_dir = str(tmp_path / "training")
    models_path = train_models(fixes_df, training_dir, FAST_CONFIG)
    initial_ensemble = Ensemble.load(spark, models_path)
    retrain = partial(
        train_models, fixes_df.where("ship > 9"), training_dir, FAST_CONFIG
    )
    predictions_df = replay(
        spark,
        tmp_path,
        partial(vessels.track_gear, models=models_path),
        between=retrain,
    ).result()
    tracks_df = vessels.build_live_tracks(read_input(spark, awkward_dir, "fix_feed"))
    assert_same_rows(
        predictions_df,
        initial_ensemble.predict(
            build_features(tracks_df, ("fixes", *initial_ensemble.features))
        ),
    )


@parametrize_queries("stream_classify_vessels", on=("large_dir",))
def test_streaming_predictions_meet_min_f1_on_training_labels(result, large_dir):
    predictions_pdf = result.to_pandas()
    assert_pred_is_argmax(predictions_pdf)
    fix_count_columns = ["ship", "fixes"]
    assert_same_rows(
        result.select(fix_count_columns),
        run_reference_query("stream_step_stats", large_dir).select(fix_count_columns),
    )
    labelled_pdf = predictions_pdf.merge(
        run_reference_query("training_labels", large_dir).to_pandas()
    )
    assert (
        len(labelled_pdf) >= 300
        and macro_f1(labelled_pdf.type, labelled_pdf.pred) >= MIN_F1
    )
