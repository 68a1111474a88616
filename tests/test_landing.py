import random

import pytest

from grantline.plans import ingestion, snapshots
from grantline.schema import FIELDS
from grantline.sources.csv_files import TruncatedFileError, read_lines
from grantline.sources.landing import land_flat_files, land_snapshot
from tests.support import by_hand, made_up
from tests.support.tables import assert_same_rows


def read_line_texts(spark, path):
    return [
        line.line_text
        for line in read_lines(spark, str(path)).orderBy("line_no").collect()
    ]


@pytest.mark.parametrize("split_bytes", ["37", "211", "128m"])
def test_read_lines_is_independent_of_split_boundaries(
    spark, configure, tmp_path, split_bytes
):
    rng = random.Random(3)
    # Synthetic input: multiline cells whose lines resemble records, plus lines with stray or malformed quotes.
    cells = [
        *made_up.SAMPLE_TEXTS,
        "\n",
        "\n,\n",
        'a\n"b",c\n',
        '","\n"',
        "a long cell\n" * 12,
    ]
    lines = [
        made_up.csv_line(rng.choices(cells, k=3), quote_all=rng.random() < 0.3)
        for _ in range(60)
    ]
    lines = rng.sample(lines + ["", 'a"b,c', '"a"b,"c', 'x,y"'], k=64)
    (tmp_path / "list.csv").write_bytes(
        "".join(line + rng.choice(["\n", "\r\n"]) for line in lines).encode()
    )
    # Force multiple splits per task and multiple Arrow batches per split.
    configure(
        {
            "spark.sql.files.maxPartitionNum": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    assert read_line_texts(spark, tmp_path / "list.csv") == lines


def test_unterminated_quote_raises_truncated_file_error(spark, tmp_path):
    (tmp_path / "list.csv").write_text('acteur\n"cut\noff\n')
    with pytest.raises(TruncatedFileError, match="list.csv"):
        read_line_texts(spark, tmp_path)


def test_multipart_download_lands_as_single_poll(spark, tmp_path):
    header = ["Code projet", "Description courte"]
    tables_dir = str(tmp_path / "tables")
    download_dir = tmp_path / "download"
    rows = [
        [f"P{index}", text]
        for index, text in enumerate([*made_up.SAMPLE_TEXTS, made_up.LONG_TEXT])
    ]
    download_dir.mkdir()
    for name, part in (("a.csv", rows[:5]), ("b.csv", rows[5:])):
        (download_dir / name).write_bytes(
            (made_up.BOM + "\r\n".join(map(made_up.csv_line, [header, *part]))).encode()
        )
    poll_id = land_snapshot(spark, str(download_dir), tables_dir)
    records = (
        snapshots.csv_snapshot_read(spark, tables_dir)
        .orderBy("line_no")
        .select("poll_id", *FIELDS)
        .collect()
    )
    assert [record.asDict() for record in records] == [
        {"poll_id": poll_id, **by_hand.parse_csv_record(header, cells)}
        for cells in rows
    ]

    (download_dir / "c.csv").write_text("another header\nP1\n")
    with pytest.raises(ValueError, match="same header"):
        land_snapshot(spark, str(download_dir), tables_dir)


def test_missing_truncated_empty_and_http_error_downloads_are_failed_polls(
    spark, tmp_path
):
    tables_dir = str(tmp_path / "tables")
    for name, text in {
        "cut": 'acteur\n"A',
        "empty": "",
        "error": "<html>\nbusy",
        "good": "acteur\nA\n",
    }.items():
        (tmp_path / name).write_text(text)
    for name, status in (
        ("absent", 200),
        ("cut", 200),
        ("empty", 200),
        ("error", 503),
        ("good", 200),
    ):
        land_snapshot(spark, str(tmp_path / name), tables_dir, status)
    outcomes = [
        poll.outcome
        for poll in snapshots.publish_metrics(spark, tables_dir)
        .orderBy("poll_id")
        .collect()
    ]
    assert outcomes == ["failed"] * 4 + ["sent"]


def test_each_flat_file_is_ingested_once(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "a.csv").write_text("Code projet;Acteur\nP1;É\n", encoding="utf-8")
    assert land_flat_files(spark, str(inbox_dir), tables_dir) == 1
    (inbox_dir / "b.csv").write_text('acteur;code_projet\n"x;y";P2\n')
    assert [land_flat_files(spark, str(inbox_dir), tables_dir) for _ in range(2)] == [
        1,
        0,
    ]
    expected = [
        {"code_projet": "P1", "acteur": "É"},
        {"code_projet": "P2", "acteur": "x;y"},
    ]
    assert_same_rows(
        ingestion.flat_file_clean_load(spark, tables_dir).select(
            "code_projet", "acteur"
        ),
        expected,
    )
