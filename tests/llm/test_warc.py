import gzip
import io
import shutil
import tracemalloc
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantline.llm.fixity import audit_replica, build_tree
from grantline.llm.warc import iter_extents, read_warc, serialise_record, write_warc
from tests.llm.made_up import as_multiset, random_text

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


@pytest.fixture(scope="module")
def pages(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/pages.parquet")


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    return Path(
        write_warc(
            pages,
            str(tmp_path_factory.mktemp("archive")),
            CAPTURED_AT,
            file_bytes=120_000,
        )
    )


@pytest.fixture(scope="module")
def tree(spark, archive):
    return build_tree(spark, str(archive))


def read_record_extents(path):
    return list(iter_extents(io.BytesIO(path.read_bytes())))


def test_pages_round_trip_through_warc(spark, pages, archive):
    assert as_multiset(
        read_warc(spark, str(archive)).selectExpr("url", "string(content)")
    ) == as_multiset(pages.select("url", "html"))
    decompressed = gzip.decompress(next(archive.glob("*.warc.gz")).read_bytes())
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
    assert b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in decompressed


@settings(deadline=None, database=None)
@given(st.data())
def test_bit_flip_changes_only_the_containing_extent_hash(data):
    # The corruption is synthetic.
    original = b"".join(
        serialise_record(
            {"WARC-Record-ID": f"<{n}>"}, random_text(n, 20 * n**6).encode()
        )
        for n in (2, 0, 3, 1)
    )
    corrupted = bytearray(original)
    flip_offset = data.draw(st.integers(0, len(original) - 1))
    corrupted[flip_offset] ^= 1 << data.draw(st.integers(0, 7))
    before, after = (
        list(iter_extents(io.BytesIO(warc_bytes)))
        for warc_bytes in (original, corrupted)
    )
    assert [(extent.offset, extent.length) for extent in after] == [
        (extent.offset, extent.length) for extent in before
    ]
    for old, new in zip(before, after):
        assert (old.sha256 != new.sha256) == (
            old.offset <= flip_offset < old.offset + old.length
        )
    assert list(iter_extents(io.BytesIO(corrupted), with_content=False)) == [
        replace(extent, content=None) for extent in after
    ]


def test_large_record_is_hashed_with_bounded_memory():
    stream = io.BytesIO(
        serialise_record({"WARC-Record-ID": "<huge>"}, b"line\r\n\r\n" * 2**24)
    )
    tracemalloc.start()
    [extent] = iter_extents(stream, with_content=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert extent.headers["content-length"] == str(2**27) and peak_bytes < 2**24


@pytest.mark.parametrize("with_content", [True, False])
@pytest.mark.parametrize(
    "stated, body", [(4, b"abc\r\n\r\n"), (3, b"abc\r\n"), (0, b""), (0, b"a\r\n\r\n")]
)
def test_invalid_content_length_or_terminator_yields_corrupt_extent(
    with_content, stated, body
):
    # The malformed records are synthetic.
    warc_bytes = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b" % (stated, body)
    )
    assert [
        (extent.length, extent.headers)
        for extent in iter_extents(io.BytesIO(warc_bytes), with_content)
    ] == [(len(warc_bytes), {})]


def test_identical_replicas_are_compared_by_root_hash_only(
    spark, pages, tree, tmp_path, monkeypatch
):
    replica_tree = build_tree(
        spark,
        write_warc(
            pages.repartition(5), str(tmp_path), CAPTURED_AT, file_bytes=120_000
        ),
    )
    assert replica_tree.root() == tree.root()
    visited_levels = []
    original_level = replica_tree.level
    monkeypatch.setattr(
        replica_tree,
        "level",
        lambda name: visited_levels.append(name) or original_level(name),
    )
    assert (
        audit_replica(tree, replica_tree).collect() == []
        and "shelf" not in visited_levels
    )


def test_audit_locates_every_corruption_type(spark, archive, tree, tmp_path):
    # All corruption is synthetic.
    corrupted, truncated, tampered, shortened, deleted, *_ = sorted(
        archive.glob("*.warc.gz")
    )
    replica = Path(
        shutil.copytree(
            archive, tmp_path / "a copy", ignore=shutil.ignore_patterns(deleted.name)
        )
    )

    def splice(path, start, end, replacement=b""):
        (replica / path.name).write_bytes(
            path.read_bytes()[:start] + replacement + path.read_bytes()[end:]
        )

    corrupted_extent = read_record_extents(corrupted)[3]
    truncated_extent = read_record_extents(truncated)[-1]
    tampered_extent = read_record_extents(tampered)[-1]
    *_, removed_extent, moved_extent = read_record_extents(shortened)
    tampered_record = serialise_record(
        {"WARC-Record-ID": tampered_extent.headers["warc-record-id"]}, b"new"
    )
    splice(
        corrupted, corrupted_extent.offset + 40, corrupted_extent.offset + 44, b"oops"
    )
    splice(
        truncated,
        truncated_extent.offset + 30,
        truncated_extent.offset + truncated_extent.length,
    )
    splice(
        tampered,
        tampered_extent.offset,
        tampered_extent.offset + tampered_extent.length,
        tampered_record,
    )
    splice(shortened, removed_extent.offset, moved_extent.offset)
    (replica / "extra.warc.gz").write_bytes(
        serialise_record({"WARC-Record-ID": "<extra>"}, b"")
    )

    findings_df = audit_replica(
        tree, build_tree(spark, str(replica), str(tmp_path / "tree"))
    )

    assert as_multiset(
        findings_df.select("file", "finding", "offset", "replica_offset")
    ) == as_multiset(
        [
            (corrupted.name, "missing", corrupted_extent.offset, None),
            (corrupted.name, "unreadable", None, corrupted_extent.offset),
            (truncated.name, "missing", truncated_extent.offset, None),
            (truncated.name, "unreadable", None, truncated_extent.offset),
            (tampered.name, "altered", tampered_extent.offset, tampered_extent.offset),
            (shortened.name, "missing", removed_extent.offset, None),
            (shortened.name, "moved", moved_extent.offset, removed_extent.offset),
            ("extra.warc.gz", "unexpected", None, 0),
            *[
                (deleted.name, "missing", extent.offset, None)
                for extent in read_record_extents(deleted)
            ],
        ]
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    embedded_record = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    rows = [(1, "http://a.example/", "é")] * 5 + [
        (3, "http://long.example/", random_text(0, 200_000))
    ]
    expected = [row[1:] for row in rows]
    rows += [
        (None, None, None),
        (2, "http://a.example/x y\r\nZ: 1", ""),
        (3, "", embedded_record),
    ]
    expected += [
        ("about:blank", ""),
        ("http://a.example/x%20y%0D%0AZ:%201", ""),
        ("about:blank", embedded_record),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 file", "2 count")
    records_df = read_warc(
        spark, write_warc(pages, str(tmp_path), CAPTURED_AT, file_bytes=500_000)
    )
    assert as_multiset(records_df.selectExpr("url", "string(content)")) == as_multiset(
        expected
    )
    assert records_df.select("record_id").distinct().count() == len(rows)

    empty_tree = build_tree(
        spark, write_warc(pages.limit(0), str(tmp_path), CAPTURED_AT)
    )
    assert (
        empty_tree.root() is None
        and audit_replica(empty_tree, empty_tree).collect() == []
    )


def test_skewed_duplicate_rows_are_distributed_evenly_across_files(spark, tmp_path):
    pages = spark.range(1_000).selectExpr(
        "greatest(id, 899) AS page_id", "string(page_id) AS url", "'same' AS html"
    )
    records = read_warc(
        spark, write_warc(pages, str(tmp_path), CAPTURED_AT, file_bytes=40_000)
    ).collect()
    assert as_multiset([(record.url,) for record in records]) == as_multiset(
        pages.select("url")
    )
    assert set(
        as_multiset(
            [(record.file,) for record in records if record.url == "899"]
        ).values()
    ) == {128, 129}
