import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grantline.operators.messages import POSITION_COLUMNS
from grantline.schema import LONG, make_schema
from grantline.sources import log as logs
from grantline.sources.batch_tables import MergeOnReadTable
from grantline.sources.catalog import CatalogTable
from grantline.sources.folders import Folder, Manifest, ScratchSpace, materialise
from grantline.sources.tables import read_table
from tests.support.tables import assert_same_rows

COUNTS_SCHEMA = make_schema(key=LONG, n=LONG)


def test_failed_write_keeps_previous_version_current(spark, folder):
    folder.publish(spark.range(3))
    with pytest.raises(OSError, match="outage"), folder.new_version() as staging:
        staging.write(spark.range(5))
        raise OSError("made-up outage")
    assert [path.name for path in Path(folder.path).iterdir()] == ["version-1"]
    assert folder.current_version().read(make_schema(id=LONG)).count() == 3


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_deletes_only_its_own_tables_on_release_or_exit(spark, folder):
    published_df = folder.publish(spark.range(3))
    with ScratchSpace() as scratch:
        released_df = scratch.store(published_df)
        retained_df = scratch.store(published_df)
        files = [
            Folder(spark, df.inputFiles()[0])
            for df in (published_df, released_df, retained_df)
        ]
        scratch.release(released_df, published_df)
        assert [file.exists() for file in files] == [True, False, True]
    assert [file.exists() for file in files] == [True, False, False]


def test_manifest_returns_last_written_value(folder):
    assert Manifest(folder).read("nothing") == "nothing"
    for number in range(20):
        Manifest(folder).write([number, "é"])
        assert Manifest(folder).read() == [number, "é"]


def test_compacted_parts_replace_their_batches_and_appends_are_idempotent(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        Folder, "names", lambda *_: pytest.fail("the folder was listed")
    )
    table = MergeOnReadTable(
        folder,
        COUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        fan_in=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.append(spark.range(4).selectExpr("id % 2 AS key", "1L AS n"), batch_id)
    assert table.live_parts() == [(0, 3), (4, 4)]
    assert_same_rows(table.read(), [{"key": 0, "n": 10}, {"key": 1, "n": 10}])


def test_recreating_catalog_table_keeps_rows_queryable(spark, folder):
    table = CatalogTable(folder, COUNTS_SCHEMA)
    table.create()
    table.append(spark.range(4).selectExpr("id AS key", "id AS n"), 0)
    CatalogTable(folder, COUNTS_SCHEMA).create()
    assert spark.sql(f"SELECT sum(n) FROM {table.name}").first()[0] == 6


def test_file_log_appends_are_idempotent_and_positions_are_unique(spark, odd, folder):
    log = logs.open_log(spark, folder.path)
    messages_df = read_table(spark, odd.dir, "topic_messages").repartition(3)
    n_messages = messages_df.count()
    assert [log.append(name, messages_df) for name in ("first", "first", "second")] == [
        n_messages,
        0,
        n_messages,
    ]
    assert (
        log.read().count()
        == log.read().select(*POSITION_COLUMNS).distinct().count()
        == 2 * n_messages
    )


def test_kafka_round_trip_preserves_content_and_utc_timestamps(spark, odd):
    kafka_df = logs.to_kafka(read_table(spark, odd.dir, "topic_messages"))
    latest_time = max(message["msg_time"] for message in odd["topic_messages"]).replace(
        tzinfo=datetime.UTC
    )
    assert kafka_df.agg(F.unix_seconds(F.max("timestamp"))).first()[0] == int(
        latest_time.timestamp()
    )
    assert_same_rows(logs.from_kafka(kafka_df), odd["topic_messages"])


def test_kafka_url_is_parsed_into_servers_and_topic(spark):
    # Placeholder URL; no connection is made.
    log = logs.open_log(spark, "kafka://one.invalid:9092,two.invalid:9092/fundings")
    assert (log.servers, log.topic) == ("one.invalid:9092,two.invalid:9092", "fundings")


def test_wait_until_reachable_retries_until_success_or_timeout(
    spark, tmp_path, monkeypatch
):
    blocking_file = tmp_path / "volume"
    blocking_file.touch()
    log = logs.open_log(spark, str(blocking_file / "log"))
    with pytest.raises(logs.LogUnreachableError):
        logs.wait_until_reachable(log, seconds=0)
    monkeypatch.setattr(
        logs.time, "sleep", lambda _: blocking_file.unlink(missing_ok=True)
    )
    logs.wait_until_reachable(log, seconds=60)
