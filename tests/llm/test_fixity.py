"""Tests for WARC I/O and fixity audits, using synthetic pages and deliberately corrupted replicas."""

import gzip
import hashlib
import re
import shutil
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr, lit

from ratecast.llm.fixity import (
    MerkleTreeConfig,
    audit_replicas,
    compare_trees,
    build_merkle_trees,
)
from ratecast.llm.warc import read_warc, write_warc
from ratecast.session import session_settings
from ratecast.sources.workspace import staging
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=UTC)
SMALL_TREE_SHAPE = MerkleTreeConfig(range_bytes=1024, fanout=4, range_levels=2)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "9k",
    "spark.sql.files.openCostInBytes": "1",
}


def parse_warc(content: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Parse each record's header fields and content block, strictly following ``Content-Length``."""
    records = []
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        records.append((fields, content[:length]))
        content = content[length + 4 :]
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> bytes:
    folder = tmp_path_factory.mktemp("archive") / "warc"
    pages = [
        (n, f"https://example.com/{n}", f"<p>{random_text(n, 20)}</p>")
        for n in range(60)
    ]
    write_warc(
        create_dataframe(spark, PAGES_SCHEMA, pages).coalesce(1),
        str(folder),
        CAPTURE_TIME,
    )
    return next(folder.glob("part-*")).read_bytes()


@pytest.fixture(scope="module")
def starts(archive) -> list[int]:
    return [match.start() for match in re.finditer(b"WARC/1.1", archive)]


def read_replicas(spark, folder, **replicas: dict[str, bytes]) -> dict:
    for replica, files in replicas.items():
        (folder / replica).mkdir()
        for name, content in files.items():
            (folder / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / replica / name).write_bytes(content)
    return {replica: read_warc(spark, str(folder / replica)) for replica in replicas}


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0x80]) + content[offset + 1 :]


def test_edge_case_pages_produce_valid_records_that_pass_audit(spark, tmp_path):
    pages = [(1, "https://example.com/é", "é\r\n\r\nWARC/1.1\r\n\0")] * 2
    pages += [
        (None, None, None),
        (2, "https://example.com/\r\nX: y", random_text(1, 100_000)),
    ]
    write_warc(
        with_conflicting_columns(documents(spark, pages, PAGES_SCHEMA)),
        f"{tmp_path}/warc",
        CAPTURE_TIME,
    )
    records = [
        record
        for file in tmp_path.glob("warc/part-*")
        for record in parse_warc(file.read_bytes())
    ]
    expected_uris = [
        pages[0][1],
        pages[0][1],
        "about:blank",
        "https://example.com/%0D%0AX: y",
    ]
    expected = Counter(
        zip(expected_uris, [(html or "").encode() for *_, html in pages])
    )
    assert (
        Counter((fields["WARC-Target-URI"], block) for fields, block in records)
        == expected
    )
    for fields, block in records:
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    replicas = dict.fromkeys("ab", read_warc(spark, f"{tmp_path}/warc"))
    assert {row.status for row in audit_replicas(replicas).collect()} == {"intact"}


def test_audit_locates_affected_records_for_each_corruption_type(
    spark, tmp_path, archive, starts
):
    corrupted_files = {
        "same": archive,
        "block": flip_bit(archive, starts[31] - 9),
        "record id": flip_bit(archive, archive.index(b"urn:uuid", starts[7])),
        "first byte": flip_bit(archive, 0),
        "last byte": flip_bit(archive, len(archive) - 1),
        "marker": flip_bit(archive, starts[20]),
        "cut short": archive[: starts[59] - 20],
        "record lost": archive[: starts[57]] + archive[starts[58] :],
    }
    missing_files = {"file lost": archive[: starts[1]]}
    with session_settings(spark, SMALL_SPLITS_CONF):
        replicas = read_replicas(
            spark,
            tmp_path,
            good=dict.fromkeys(corrupted_files, archive) | missing_files,
            bad=corrupted_files,
        )
        report_df = audit_replicas(replicas, SMALL_TREE_SHAPE)

    def expected_altered_rows(name: str, record_index: int) -> list[tuple]:
        return [
            (name, "altered", replica, starts[record_index])
            for replica in ("good", "bad")
        ]

    offset_shift = starts[58] - starts[57]
    assert set(
        collect_sorted_rows(report_df.select("archive", "status", "replica", "offset"))
    ) == {
        ("same", "intact", None, None),
        *expected_altered_rows("block", 30),
        *expected_altered_rows("record id", 7),
        *expected_altered_rows("first byte", 0),
        *expected_altered_rows("last byte", 59),
        *expected_altered_rows("marker", 19),
        ("marker", "unmatched", "good", starts[20]),
        *expected_altered_rows("cut short", 58),
        ("cut short", "unmatched", "good", starts[59]),
        ("record lost", "unmatched", "good", starts[57]),
        *(("record lost", "moved", "good", start) for start in starts[58:]),
        *(
            ("record lost", "moved", "bad", start - offset_shift)
            for start in starts[58:]
        ),
        ("file lost", "unmatched", "good", 0),
    }
    assert (
        report_df.filter("archive = 'block'").first().target_uri
        == "https://example.com/30"
    )


def test_truncated_gzip_is_reported_from_truncation_onward(
    spark, tmp_path, archive, starts
):
    members = [
        gzip.compress(archive[start:stop])
        for start, stop in pairwise([*starts, len(archive)])
    ]
    intact = b"".join(members)
    truncated = b"".join(members[:58]) + members[58][:30]
    report_df = audit_replicas(
        read_replicas(
            spark, tmp_path, good={"x.warc.gz": intact}, bad={"x.warc.gz": truncated}
        )
    )
    assert collect_sorted_rows(report_df.select("status", "replica", "offset")) == [
        ("unmatched", "good", offset) for offset in starts[57:]
    ]


def test_copy_counts_identify_corrupted_replica_among_three(
    spark, tmp_path, archive, starts
):
    corrupted = flip_bit(archive, starts[5] - 9)
    replicas = read_replicas(
        spark, tmp_path, a={"x": archive}, b={"x": corrupted}, c={"x": archive}
    )
    assert collect_sorted_rows(
        audit_replicas(replicas).select("replica", "copies")
    ) == [("a", 2), ("b", 1), ("c", 2)]


def test_tree_comparison_skips_matching_subtrees(spark, tmp_path, archive, starts):
    replicas = read_replicas(
        spark, tmp_path, a={"x": archive}, b={"x": flip_bit(archive, starts[1] - 9)}
    )
    replica_a_df, replica_b_df = (
        records_df.withColumn("replica", lit(name))
        for name, records_df in replicas.items()
    )
    with staging(spark, "trees") as store:
        leaves_df, *upper_levels = build_merkle_trees(
            replica_a_df.union(replica_b_df), store, SMALL_TREE_SHAPE
        )
        tampered_leaves_df = leaves_df.withColumn(
            "digest", expr("IF(offset < 1024, digest, replica)")
        )
        assert collect_sorted_rows(
            compare_trees(
                [tampered_leaves_df, *upper_levels], 2, SMALL_TREE_SHAPE
            ).select("offset")
        ) == [(0,), (0,)]


def test_empty_input_returns_empty_report(spark, tmp_path):
    write_warc(documents(spark, [], PAGES_SCHEMA), f"{tmp_path}/warc", CAPTURE_TIME)
    assert audit_replicas(
        dict.fromkeys("ab", read_warc(spark, f"{tmp_path}/warc"))
    ).isEmpty()


def test_nested_files_are_audited_by_relative_path(spark, tmp_path, archive, starts):
    good = {
        "top": archive,
        "day=1/a+b 100%": archive,
        "day=2/a+b 100%": archive,
        "x/y/z.gz": gzip.compress(archive),
    }
    bad = good | {"day=2/a+b 100%": flip_bit(archive, starts[31] - 9)}
    report_df = audit_replicas(
        read_replicas(spark, tmp_path, good=good, bad=bad), SMALL_TREE_SHAPE
    )
    assert set(
        collect_sorted_rows(report_df.select("archive", "status", "offset"))
    ) == {
        ("top", "intact", None),
        ("day=1/a+b 100%", "intact", None),
        ("day=2/a+b 100%", "altered", starts[30]),
        ("x/y/z.gz", "intact", None),
    }
    assert collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/good/top").select("archive").distinct()
    ) == [("top",)]


def test_audit_locates_corruption_in_replica_with_checksum_files(spark, tmp_path):
    pages = [(n, f"https://example.com/{n}", random_text(n, 200)) for n in range(60)]
    write_warc(
        create_dataframe(spark, PAGES_SCHEMA, pages).coalesce(1),
        f"{tmp_path}/good",
        CAPTURE_TIME,
    )
    file = next(shutil.copytree(tmp_path / "good", tmp_path / "bad").glob("part-*"))
    file.write_bytes(
        flip_bit(file.read_bytes(), file.read_bytes().index(pages[40][2].encode()))
    )
    report_df = audit_replicas(
        {name: read_warc(spark, f"{tmp_path}/{name}") for name in ("good", "bad")},
        SMALL_TREE_SHAPE,
    )
    assert (
        collect_sorted_rows(report_df.select("status", "target_uri"))
        == [("altered", pages[40][1])] * 2
    )
