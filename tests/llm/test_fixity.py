"""Fixity tests on WARC archives of synthetic pages, with deliberately injected corruption."""

from __future__ import annotations

import gzip
import hashlib
import random
import shutil

import pytest

from citeloom.llm import fixity, warc
from tests.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    rows = [
        (page_id, f"http://example.org/{page_id}", rng.randbytes(3000).hex())
        for page_id in range(400)
    ]
    large_html = rng.randbytes(5 << 20).hex()
    edge_cases = [
        (400, None, None),
        (None, "a b\r\nWARC-Type: x", "WARC/1.1\r\n\r\né"),
        (401, "", large_html),
    ]
    return [*rows, rows[0], *edge_cases]


@pytest.fixture(scope="module")
def archive(cluttered, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("replicas") / "first copy"
    index = warc.write_warc(cluttered(pages, PAGES_SCHEMA), str(archive_dir), DATE)
    return archive_dir, collect_sorted_rows(
        index.select("file", "offset", "length", "page_id")
    )


def test_pages_round_trip_through_warc_records(archive, pages):
    archive_dir, index = archive
    file_contents = {path.name: path.read_bytes() for path in archive_dir.iterdir()}
    html_by_id = {page[0]: page[2] for page in pages}
    assert len(index) == len(pages)
    for name, offset, length, page_id in index:
        header, _, body = gzip.decompress(
            file_contents[name][offset : offset + length]
        ).partition(b"\r\n\r\n")
        assert (
            body == (html_by_id[page_id] or "").encode() + b"\r\n\r\n"
            and header.count(b"\r\nWARC-Type:") == 1
        )
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        )


@pytest.mark.parametrize(
    "split_bytes, chunk_bytes", [(50_001, 4096), (64 << 20, 4 << 20)]
)
def test_scanned_records_are_independent_of_split_size(
    spark, archive, monkeypatch, split_bytes, chunk_bytes
):
    monkeypatch.setattr(warc, "_CHUNK_BYTES", chunk_bytes)
    archive_dir, index = archive
    file_contents = {path.name: path.read_bytes() for path in archive_dir.iterdir()}
    assert collect_sorted_rows(
        warc.hash_records(spark, str(archive_dir), split_bytes)
    ) == [
        (
            name,
            offset,
            length,
            hashlib.sha256(file_contents[name][offset : offset + length]).digest(),
        )
        for name, offset, length, _ in index
    ]


def test_audit_locates_every_corruption_type(spark, table, pages, tmp_path):
    index = warc.write_warc(
        table(PAGES_SCHEMA, pages[:400]),
        str(tmp_path / "good"),
        DATE,
        file_bytes=300_000,
    )
    index = collect_sorted_rows(index.select("file", "offset", "length", "page_id"))
    names = sorted({name for name, *_ in index})
    bit_flipped, bad_header, truncated, shifted, missing = (
        [row for row in index if row[0] == name] for name in names[:5]
    )
    file_contents = {
        name: bytearray((tmp_path / "good" / name).read_bytes())
        for name in names
        if name != names[4]
    }
    file_contents[names[0]][bit_flipped[2][1] + 2500] ^= 1
    file_contents[names[1]][bad_header[2][1]] ^= 1
    del file_contents[names[2]][truncated[-1][1] - 10 :]
    file_contents[names[3]].insert(shifted[-1][1] - 100, 0)
    (tmp_path / "bad").mkdir()
    for name, content in file_contents.items():
        (tmp_path / "bad" / name).write_bytes(content)

    replicas = {name: str(tmp_path / name) for name in ("good", "bad")}
    report = collect_sorted_rows(
        fixity.audit_replicas(spark, replicas).select(
            "replica", "file", "offset", "state", "url"
        )
    )
    moved_record = (names[3], shifted[-1][1] + 1, 0, shifted[-1][3])
    findings = [
        (bit_flipped[2], "damaged"),
        (bad_header[1], "trailing_bytes"),
        (bad_header[2], "absent"),
        (truncated[-2], "damaged"),
    ]
    findings += [
        (truncated[-1], "absent"),
        (shifted[-2], "damaged"),
        (shifted[-1], "moved"),
    ]
    findings += [(row, "absent") for row in missing]
    states = [(row, {"good": "intact", "bad": state}) for row, state in findings]
    assert report == sorted(
        (replica, name, offset, state, f"http://example.org/{page_id}")
        for (name, offset, _, page_id), by_replica in [
            *states,
            (moved_record, {"good": "moved", "bad": "intact"}),
        ]
        for replica, state in by_replica.items()
    )


def test_identical_and_empty_replicas_have_no_findings(
    spark, cluttered, archive, tmp_path
):
    shutil.copytree(archive[0], tmp_path / "copy")
    assert (
        fixity.audit_replicas(
            spark, {"a": str(archive[0]), "b": str(tmp_path / "copy")}
        ).count()
        == 0
    )
    assert (
        warc.write_warc(
            cluttered([], PAGES_SCHEMA), str(tmp_path / "empty"), DATE
        ).count()
        == 0
    )
    assert (
        fixity.audit_replicas(
            spark, dict.fromkeys("abc", str(tmp_path / "empty"))
        ).count()
        == 0
    )


def test_matching_merkle_subtrees_are_skipped(table):
    locations = [
        (name, offset) for name in "xy" for offset in (0, 10, 1 << 20, 1 << 30)
    ]
    digests = {
        (replica, *location): b"same" for replica in "abc" for location in locations
    } | {("c", "x", 10): b"other"}
    rows = [(*location, 1, digest) for location, digest in digests.items()]
    leaves = table(
        "replica string, file string, offset bigint, length int, digest binary", rows
    )
    records, *upper_levels = fixity.build_merkle_trees(leaves)
    assert collect_sorted_rows(
        fixity.find_mismatched_records([records, *upper_levels], 3)
    ) == [("x", 10)]
    all_mismatched = records.withColumn("digest", records["replica"])
    assert collect_sorted_rows(
        fixity.find_mismatched_records([all_mismatched, *upper_levels], 3)
    ) == [("x", 0), ("x", 10)]


def test_existing_archive_is_never_overwritten(cluttered, archive):
    with pytest.raises(FileExistsError):
        warc.write_warc(cluttered([], PAGES_SCHEMA), str(archive[0]), DATE)
