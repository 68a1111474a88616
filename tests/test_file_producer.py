import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from grantline.functions.json import get_header
from grantline.sources.batch_tables import MergeOnReadTable
from grantline.sources.landing import land_flat_files
from grantline.sources.log import FileLog
from grantline.sources.tables import stream_table
from grantline.streaming.delivery import StreamTrigger
from grantline.streaming.file_producer import FileProducer, publish_large_file
from tests.support import by_hand, made_up
from tests.support.tables import Tables


@pytest.fixture
def log(folder):
    return FileLog(folder / "log")


@pytest.fixture
def produce(spark, folder, log):
    def run(data_dir):
        files_df = stream_table(spark, str(data_dir), "flat_files")
        return FileProducer(log, folder / "state").run(
            files_df, StreamTrigger(attempts=1)
        )

    return run


def refuse(*_):
    raise OSError("made-up outage")


def test_landed_files_are_published_exactly_once_across_a_crash(
    spark, tmp_path, monkeypatch, log, produce
):
    def land_file(name, text):
        (tmp_path / name).write_text(text)
        land_flat_files(spark, str(tmp_path / name), str(tmp_path / "data"))

    land_file("a.csv", "acteur\nA\n")
    assert produce(tmp_path / "data").n_sent == 1
    land_file("b.csv", "acteur\nB\n")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(MergeOnReadTable, "append", refuse)
        produce(tmp_path / "data")
    assert log.read().count() == 2
    land_file("c.csv", "acteur\nC;surplus\n")
    assert [row.defect for row in produce(tmp_path / "data").defects.collect()] == [
        "over_long"
    ]
    idle_report = produce(tmp_path / "data")
    assert (idle_report.n_sent, idle_report.defects.count(), log.read().count()) == (
        0,
        0,
        2,
    )


def test_files_are_deduplicated_by_id_not_content(tmp_path, produce):
    file = {
        "file_id": 1,
        "file_name": "a.csv",
        "received_at": made_up.BASE_TIMESTAMP,
        "file_text": "acteur\nA",
    }
    tables = Tables.write(tmp_path / "data", flat_files=[file])
    assert produce(tables.dir).n_sent == 1
    tables.add("flat_files", [file, file | {"file_id": 2}])
    assert produce(tables.dir).n_sent == 1


def test_replayed_or_empty_batch_publishes_and_reports_nothing(tmp_path, log, produce):
    file = {
        "file_id": 1,
        "file_name": "a.csv",
        "received_at": made_up.BASE_TIMESTAMP,
        "file_text": "acteur\nA",
    }
    files = [
        file,
        file,
        file | {"file_id": 2, "file_text": None},
        file | {"file_id": 3, "file_text": ""},
    ]
    tables = Tables.write(tmp_path / "data", flat_files=files)
    first_report = produce(tables.dir)
    assert (
        first_report.n_sent,
        sorted(row.defect for row in first_report.defects.collect()),
    ) == (2, ["absent", "no_header"])
    for batch in (files, []):
        tables.add("flat_files", batch)
        report = produce(tables.dir)
        assert (report.n_sent, report.defects.count(), log.read().count()) == (0, 0, 2)


def test_files_are_scanned_once_for_text_and_once_for_ids(
    tmp_path, log, produce, work_of
):
    file = {
        "file_name": "a.csv",
        "received_at": made_up.BASE_TIMESTAMP,
        "file_text": "acteur\nA",
    }
    tables = Tables.write(
        tmp_path / "data", flat_files=[file | {"file_id": n} for n in range(500)]
    )
    assert work_of(lambda: produce(tables.dir))["rows_read"] < 2.1 * 500
    assert log.read().count() == 500


def test_multi_split_file_with_quoted_newlines_is_published_once(
    configure, tmp_path, folder, log
):
    rng = random.Random(0)
    headers = ["Acteur", "volet", "x;y", "volet"]
    rows = [
        [
            f"A{n}",
            *rng.choices(
                [*made_up.SAMPLE_TEXTS, 'a\n"b";c\n', "\n;\n"], k=rng.randint(1, 3)
            ),
        ]
        for n in range(80)
    ]
    lines = ["", *[made_up.csv_line(cells, ";") for cells in (headers, *rows)], "  "]
    (tmp_path / "large.csv").write_bytes((made_up.BOM + "\r\n".join(lines)).encode())
    configure({"spark.sql.files.maxPartitionBytes": "300"})

    sent_counts = [
        publish_large_file(str(tmp_path / "large.csv"), log, folder / "defects").n_sent
        for _ in range(2)
    ]

    assert sent_counts == [80, 0]
    messages = (
        log.read()
        .select(get_header("line_no", "bigint"), "msg_value")
        .orderBy("line_no")
        .collect()
    )
    assert [json.loads(value) for _, value in messages] == [
        by_hand.map_cells_to_headers(headers, cells) for cells in rows
    ]


def test_large_file_and_its_materialised_chunks_are_each_scanned_once(
    tmp_path, folder, log, work_of
):
    text = "acteur;volet\n" + "".join(
        f'A{n};"two\nlines"\nB{n};one\n' for n in range(1_000)
    )
    (tmp_path / "large.csv").write_text(text)
    metrics = work_of(
        lambda: publish_large_file(str(tmp_path / "large.csv"), log, folder / "defects")
    )
    assert log.read().count() == 2_000
    assert metrics["rows_read"] < 2.1 * text.count("\n")


@pytest.mark.parametrize("split_bytes", ["9", "128m"])
def test_large_file_preserves_duplicate_empty_and_undecodable_lines(
    configure, tmp_path, folder, log, split_bytes
):
    # Synthetic input: one line contains an invalid UTF-8 byte.
    (tmp_path / "large.csv").write_bytes(
        b'\r\na;b\n1;2\n1;2\n \r\n;\n"x\n\n\ny";\n"x\n\n\ny";\n\xff;2'
    )
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    publish_large_file(str(tmp_path / "large.csv"), log, folder / "defects")
    messages = (
        log.read()
        .select(get_header("line_no", "bigint"), "msg_value")
        .orderBy("line_no")
        .collect()
    )
    assert [(line_no, *json.loads(value).values()) for line_no, value in messages] == [
        (2, "1", "2"),
        (3, "1", "2"),
        (5, None, None),
        (6, "x\n\n\ny", None),
        (7, "x\n\n\ny", None),
        (8, "\N{REPLACEMENT CHARACTER}", "2"),
    ]


@pytest.mark.parametrize(
    "text, defects",
    [
        (None, ["absent"]),
        ("", ["no_header"]),
        (" \n", ["no_header"]),
        ('a;b\n1;"cut\noff', ["broken"]),
        ('a;b\n1;2\n"x"y;2\n1;2;\n', ["broken", "over_long"]),
    ],
)
def test_invalid_large_file_is_reported_and_not_published(
    tmp_path, folder, log, text, defects
):
    if text is not None:
        (tmp_path / "large.csv").write_text(text)
    report = publish_large_file(str(tmp_path / "large.csv"), log, folder / "defects")
    assert sorted(row.defect for row in report.defects.collect()) == defects
    assert report.n_sent == log.read().count() == 0
