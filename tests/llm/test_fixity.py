"""Fixity tests on synthetic, deliberately corrupted WARC archives."""

import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import count_rows
from wakeline.llm import fixity
from wakeline.llm.fixity import (
    LEAF_DEPTH,
    build_merkle_trees,
    locate_corruption,
    find_mismatched_branches,
)
from wakeline.llm.warc import scan_extents


def make_record(record_id: int, block: bytes, gzipped: bool = True) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Target-URI: http://a.example/{record_id}\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    uncompressed = header.encode() + block + b"\r\n\r\n"
    return gzip.compress(uncompressed, mtime=0) if gzipped else uncompressed


def make_archive(n_records: int, size: int = 900, gzipped: bool = True) -> list[bytes]:
    return [
        make_record(record_id, random.Random(record_id).randbytes(size), gzipped)
        for record_id in range(n_records)
    ]


def offsets(records: list[bytes]) -> list[int]:
    return list(accumulate(map(len, records), initial=0))


def flip_bit(content: bytes, position: int) -> bytes:
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def scan_bytes(content: bytes, gzipped: bool):
    return list(scan_extents(io.BytesIO(content), len(content), gzipped))


def build_hash_trees(spark, folder, **replicas: dict[str, bytes]):
    for replica, files in replicas.items():
        for name, content in files.items():
            (folder / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / replica / name).write_bytes(content)
    return build_merkle_trees(
        spark, {replica: str(folder / replica) for replica in replicas}
    )


@pytest.mark.parametrize("gzipped", [False, True])
def test_scan_finds_boundaries_of_empty_huge_duplicate_and_nested_records(gzipped):
    blocks = [
        b"",
        b"x" * 5_000_000,
        b"same",
        b"same",
        make_record(9, b"inner", False),
        make_record(9, b"inner"),
    ]
    records = [make_record(1, block, gzipped) for block in blocks]
    extents = [extent[:4] for extent in scan_bytes(b"".join(records), gzipped)]
    assert extents == [
        (offset, len(record), hashlib.sha256(record).digest(), True)
        for offset, record in zip(offsets(records), records)
    ]


@settings(deadline=None, max_examples=300)
@given(st.booleans(), st.integers(0, 10**6))
def test_bit_flip_changes_only_the_containing_extent(gzipped, position):
    content = b"".join(make_archive(4, 40, gzipped))
    position %= len(content)
    before = scan_bytes(content, gzipped)
    after = scan_bytes(flip_bit(content, position), gzipped)
    assert [extent[:2] for extent in after] == [extent[:2] for extent in before]
    assert [a != b for a, b in zip(after, before)] == [
        0 <= position - extent.offset < extent.length for extent in before
    ]


def test_identical_replicas_are_compared_at_root_only(spark, tmp_path):
    files = {
        "a.warc.gz": b"".join(make_archive(50)),
        "sub/_empty.warc": b"",
        "notes.txt": b"no archive",
    }
    trees_df = build_hash_trees(spark, tmp_path, one=files, other=files)
    assert all(
        branches_df.isEmpty() for branches_df in find_mismatched_branches(trees_df)
    )
    assert count_rows(trees_df.filter(f"depth = {LEAF_DEPTH}"), "intact") == {
        (True,): 100,
        (False,): 4,
    }


def test_locates_bit_flip_along_single_branch_of_persisted_trees(
    spark, tmp_path, output
):
    records = make_archive(500)
    files = {f"{i}.warc.gz": b"".join(records) for i in range(6)}
    corrupted_files = files | {
        "4.warc.gz": flip_bit(files["4.warc.gz"], offsets(records)[321] + 500)
    }
    build_hash_trees(spark, tmp_path, good=files, bad=corrupted_files).write.parquet(
        output
    )
    trees_df = spark.read.parquet(output)
    assert [
        branches_df.count() for branches_df in find_mismatched_branches(trees_df)
    ] == [1] * (LEAF_DEPTH + 1)
    assert count_rows(
        locate_corruption(trees_df), "file", "offset", "uri", "replica", "status"
    ) == {
        ("4.warc.gz", offsets(records)[321], "http://a.example/321", *replica_status): 1
        for replica_status in (("good", "sound"), ("bad", "damaged"))
    }


def test_majority_vote_flags_altered_record_and_reports_missing_record(spark, tmp_path):
    records = make_archive(3, gzipped=False)
    original, (_, second_offset, third_offset, _) = b"".join(records), offsets(records)
    altered = records[0] + make_record(1, bytes(900), gzipped=False) + records[2]
    trees_df = build_hash_trees(
        spark,
        tmp_path,
        a={"x.warc": original, "y.warc": records[0]},
        b={"x.warc": altered, "y.warc": records[1]},
        c={"x.warc": original[:-10]},
    )
    statuses = {}
    for row in locate_corruption(trees_df).orderBy("replica").collect():
        statuses.setdefault((row.file, row.offset), []).append(row.status)
    assert statuses == {
        ("x.warc", second_offset): ["sound", "altered", "sound"],
        ("x.warc", third_offset): ["sound", "sound", "damaged"],
        ("y.warc", 0): ["disputed", "disputed", "missing"],
    }


def test_reports_all_records_missing_for_lost_replica(spark, tmp_path):
    corruption_df = locate_corruption(
        build_hash_trees(
            spark, tmp_path, kept={"a.warc.gz": b"".join(make_archive(3))}, lost={}
        )
    )
    assert count_rows(corruption_df, "replica", "status") == {
        ("kept", "sound"): 3,
        ("lost", "missing"): 3,
    }


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(1, 1500),
    st.lists(st.integers(0, 10**6), max_size=4),
    st.integers(0, 300),
)
def test_split_scan_matches_full_scan_for_any_span_size(
    gzipped, span_bytes, positions, truncated_bytes
):
    content = b"".join(make_archive(6, 40, gzipped))
    for position in positions:
        content = flip_bit(content, position % len(content))
    content = content[: len(content) - truncated_bytes]
    spans = [
        range(start, start + span_bytes) for start in range(0, len(content), span_bytes)
    ]
    extents = [
        extent
        for span in spans
        for extent in scan_extents(io.BytesIO(content), len(content), gzipped, span)
    ]
    assert extents == scan_bytes(content, gzipped)


def test_split_scan_leaves_match_full_scan_with_nested_archives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fixity, "SPAN_BYTES", 1700)
    files = {"empty.warc": b"", "notes.txt": b"no archive" * 900}
    for name, gzipped in (("a.warc", False), ("a.warc.gz", True)):
        outer = make_record(
            99, b"".join(make_archive(9, gzipped=gzipped)), gzipped=False
        )
        outer = gzip.compress(outer, compresslevel=0, mtime=0) if gzipped else outer
        records = b"".join(make_archive(10, gzipped=gzipped))
        files[name] = (
            bytes(4000)
            + records
            + outer
            + flip_bit(records, 3000)
            + outer
            + bytes(6000)
            + records[:-7]
        )
    leaves_df = build_hash_trees(spark, tmp_path, only=files).filter(
        f"depth = {LEAF_DEPTH}"
    )
    expected = {
        (name, *extent[:4]): 1
        for name, content in files.items()
        for extent in scan_bytes(content, name.endswith(".gz"))
    }
    assert (
        count_rows(leaves_df, "file", "offset", "length", "digest", "intact")
        == expected
    )
