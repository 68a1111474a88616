import csv
import itertools
import math
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from grantline.operators.star import (
    DIMENSIONS,
    ReferentialIntegrityError,
    StarSchema,
    build_star_schema,
)
from grantline.plans import exports as jobs
from grantline.schema import NOTIFICATION_DATE, FUNDINGS_SCHEMA, STRING_FIELDS
from grantline.sources import folders
from grantline.sources.csv_export import write_csv
from grantline.sources.folders import Folder
from grantline.sources.tables import read_table
from tests.support import by_hand
from tests.support.tables import Tables, assert_same_rows, select_columns, collect_rows


def read_with_csv_module(path: Path) -> list[dict]:
    with path.open(encoding="utf-8", newline="") as file:
        reader = csv.DictReader(file)
        assert reader.fieldnames == FUNDINGS_SCHEMA.names
        return list(reader)


def test_export_round_trips_except_for_nan_and_empty_strings(spark, data):
    def nullify_empty_or_nan(value):
        return (
            None
            if value == "" or (isinstance(value, float) and math.isnan(value))
            else value
        )

    fundings = data["fundings"]
    expected = [
        {name: nullify_empty_or_nan(value) for name, value in row.items()}
        | {"exported_rows": len(fundings)}
        for row in fundings
    ]
    assert_same_rows(jobs.table_export_csv(spark, data.dir), expected)


def test_export_round_trips_special_character_sequences(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "a",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [{"uuid": text, "acteur": text, "code_epci": text} for text in texts]
    exported_df = jobs.table_export_csv(
        spark, Tables.write(tmp_path, fundings=rows).dir
    )
    assert_same_rows(exported_df.select(*rows[0]), rows)


def test_single_file_export_is_readable_by_standard_csv_parser(
    spark, odd, folder, tmp_path
):
    fundings = odd["fundings"]
    tables = Tables.write(tmp_path / "in", fundings=fundings[:100])
    tables.add("fundings", fundings[100:])
    jobs.table_export_csv(spark, tables.dir, folder.path, single_file=True)
    [file] = Path(folder.current_version().path).glob("*.csv")
    string_columns = ("uuid", *STRING_FIELDS)
    expected = [{name: row[name] or "" for name in string_columns} for row in fundings]
    assert_same_rows(
        [select_columns(row, *string_columns) for row in read_with_csv_module(file)],
        expected,
    )


def export_single_file_bytes(df, folder: Folder, path: Path | None = None) -> bytes:
    assert write_csv(df, folder, single_file=True, separator=";") == df.count()
    success_marker, file = sorted(
        entry for entry in Path(path or folder.path).iterdir() if entry.suffix != ".crc"
    )
    assert success_marker.name == "_SUCCESS" and file.match("part-*.csv")
    return file.read_bytes()


def test_single_file_export_is_written_by_multiple_tasks(spark, folder):
    task_id_udf = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    _, *task_ids = export_single_file_bytes(
        spark.range(12, numPartitions=12).select(task_id_udf("id").alias("task")),
        folder,
    ).split()
    assert len(set(task_ids)) == 12


@pytest.mark.parametrize(
    "n_rows, block_bytes", [(0, 4), (3, 7), (200, 101), (200, 2**20)]
)
def test_single_file_export_is_independent_of_partition_and_block_boundaries(
    spark, folder, monkeypatch, n_rows, block_bytes
):
    monkeypatch.setattr(folders, "JOIN_BLOCK_BYTES", block_bytes)
    df = spark.range(n_rows, numPartitions=11).select(
        "id", F.lit('é;"\r\n').alias("a;b")
    )
    expected = 'id;"a;b"\n' + "".join(f'{n};"é;""\r\n"\n' for n in range(n_rows))
    assert export_single_file_bytes(df, folder / "100% [é]") == expected.encode()


def test_part_files_are_concatenated_on_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./data", tmp_path.as_uri()
    )
    viewfs_folder = Folder(spark, "viewfs://exports/data/new/out")
    assert folders.MultipartFile(viewfs_folder).can_join()
    assert (
        export_single_file_bytes(
            spark.range(3, numPartitions=5), viewfs_folder, tmp_path / "new/out"
        )
        == b"id\n0\n1\n2\n"
    )


@pytest.mark.parametrize("concatenates", [True, False])
def test_single_file_export_without_random_access_writes(
    spark, folder, monkeypatch, concatenates
):
    # Simulate a remote file system with Hadoop's local one, which supports concat only without its checksum layer.
    def resolve_as_remote(folder, original_resolve=folders._behind_mounts):
        fs, path = original_resolve(folder)
        return fs.getRawFileSystem() if concatenates else fs, path

    monkeypatch.setattr(folders, "_behind_mounts", resolve_as_remote)
    monkeypatch.setattr(folders, "_is_local", lambda _: False)
    assert folders.MultipartFile(folder).can_join() == concatenates
    assert (
        export_single_file_bytes(spark.range(3, numPartitions=5), folder)
        == b"id\n0\n1\n2\n"
    )


def test_single_file_export_is_atomic_and_never_overwrites(spark, folder, monkeypatch):
    def copy_then_fail(*args, original_copy=folders._copy_in_blocks):
        original_copy(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(folders, "_copy_in_blocks", copy_then_fail)
        write_csv(spark.range(3), folder / "failed", single_file=True)
    assert not any(Path((folder / "failed").path).iterdir())

    original_bytes = export_single_file_bytes(spark.range(3), folder / "done")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), folder / "done", single_file=True)
    assert [
        file.read_bytes() for file in Path((folder / "done").path).glob("*.csv")
    ] == [original_bytes]


def test_region_year_partition_paths_are_unique_ignoring_case(spark, odd, folder):
    manifest_df = jobs.export_by_region_year(spark, odd.dir, folder.path)
    row_partitions = [
        (
            str(file.parent).lower(),
            row["libelle_region"],
            getattr(by_hand.valid_day(row[NOTIFICATION_DATE]), "year", None),
        )
        for file in Path(folder.current_version().path).rglob("*.csv")
        for row in read_with_csv_module(file)
    ]
    assert len(row_partitions) == len(odd["fundings"])
    partition_dirs = {partition[0] for partition in row_partitions}
    partition_keys = {partition[1:] for partition in row_partitions}
    assert (
        len(set(row_partitions))
        == len(partition_dirs)
        == len(partition_keys)
        == manifest_df.count()
    )


@pytest.mark.parametrize(
    "job", [jobs.table_export_csv, jobs.dashboard_refresh, jobs.export_by_region_year]
)
def test_rerun_replaces_previous_output(spark, odd, folder, tmp_path, job):
    subset_tables = Tables.write(tmp_path / "in", fundings=odd["fundings"][:5])
    job(spark, odd.dir, folder.path)
    assert_same_rows(
        job(spark, subset_tables.dir, folder.path),
        collect_rows(job(spark, subset_tables.dir)),
        tolerance=1e-9,
    )


def test_star_schema_reconstructs_source_table_with_unique_surrogate_keys(spark, data):
    joined_rows = collect_rows(jobs.star_schema_build(spark, data.dir))
    for dimension, fields in DIMENSIONS.items():
        members = {
            (row.pop(f"{dimension}_key"), tuple(row[field] for field in fields))
            for row in joined_rows
        }
        assert (
            len(members)
            == len({key for key, _ in members} - {None})
            == len({values for _, values in members})
        )
    assert_same_rows(joined_rows, by_hand.nullify_nan_markers(data["fundings"]))


def test_orphaned_fact_raises_referential_integrity_error(spark, odd):
    star = build_star_schema(read_table(spark, odd.dir, "fundings"))
    invalid_star = StarSchema(
        star.facts,
        star.dimensions
        | {"actor": star.dimensions["actor"].filter("acteur IS NOT NULL")},
    )
    with pytest.raises(ReferentialIntegrityError, match="actor"):
        invalid_star.check()
