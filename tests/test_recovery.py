import logging
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from grantline.functions.json import get_header
from grantline.operators.messages import POSITION_COLUMNS
from grantline.operators.snapshots import LINE_KEY
from grantline.sources.batch_tables import BatchTable
from grantline.sources.log import FileLog
from grantline.sources.tables import stream_table
from grantline.streaming import delivery
from grantline.streaming.consumer import (
    CONSUMED_SCHEMA,
    KeyedTable,
    consume_log,
    repeatable_uuid,
    upsert_writes,
)
from grantline.streaming.delivery import StreamTrigger
from grantline.streaming.producer import SavedSnapshot, SnapshotProducer
from tests.support import by_hand, made_up
from tests.support.tables import Tables, assert_same_rows, select_columns

SINGLE_ATTEMPT_DELIVERY = StreamTrigger(attempts=1)


def refuse(*_):
    raise OSError("made-up outage")


def test_write_is_attempted_three_times_with_five_second_delay(monkeypatch):
    events = []
    monkeypatch.setattr(delivery.time, "sleep", events.append)
    with pytest.raises(OSError, match="outage"):
        StreamTrigger().attempt(lambda *_: refuse(events.append("write")), None, 0)
    assert events == ["write", 5, "write", 5, "write"]


def test_running_consumer_stores_new_messages_and_skips_empty_batches(
    spark, folder, tmp_path
):
    tables = Tables.write(tmp_path / "in")
    stream_df = stream_table(spark, tables.dir, "topic_messages")
    consumer = consume_log(
        stream_df,
        BatchTable(folder, CONSUMED_SCHEMA),
        delivery=StreamTrigger(interval="200 milliseconds"),
    )
    try:
        consumer.query.processAllAvailable()
        assert folder.names("batches-") == []
        tables.add("topic_messages", [made_up.make_message(0, {"acteur": "A"})])
        deadline = time.monotonic() + 60
        while consumer.read().isEmpty() and time.monotonic() < deadline:
            consumer.query.processAllAvailable()
        assert [row.acteur for row in consumer.read().collect()] == ["A"]
    finally:
        consumer.query.stop()


def test_batch_replayed_after_crash_is_not_duplicated_and_keeps_its_keys(
    spark, odd, folder, tmp_path
):
    class CrashingTable(BatchTable):
        def append(self, df, batch_id):
            refuse(super().append(df, batch_id))

    def consume(table_cls):
        stream_df = stream_table(spark, tables.dir, "topic_messages")
        return consume_log(
            stream_df,
            table_cls(folder, CONSUMED_SCHEMA),
            delivery=SINGLE_ATTEMPT_DELIVERY,
        ).final()

    messages = odd["topic_messages"]
    tables = Tables.write(tmp_path / "in", topic_messages=messages[:80])
    with pytest.raises(StreamingQueryException, match="outage"):
        consume(CrashingTable)
    pre_crash_rows = set(
        BatchTable(folder, CONSUMED_SCHEMA)
        .read()
        .select(*POSITION_COLUMNS, "uuid")
        .collect()
    )
    tables.add("topic_messages", messages[80:])
    stored_df = consume(BatchTable)
    assert_same_rows(
        stored_df.select(*POSITION_COLUMNS),
        [select_columns(message, *POSITION_COLUMNS) for message in messages],
    )
    assert len(pre_crash_rows) == 80 and pre_crash_rows <= set(
        stored_df.select(*POSITION_COLUMNS, "uuid").collect()
    )


def test_deterministic_uuid_uses_message_key_and_falls_back_to_position(
    spark, folder, tmp_path
):
    messages = [
        made_up.make_message(n, {}) | {"msg_key": key}
        for n, key in enumerate([b"a", b"a", b"b", None, None])
    ]
    stream_df = stream_table(
        spark,
        Tables.write(tmp_path / "in", topic_messages=messages).dir,
        "topic_messages",
    )
    stored_df = consume_log(
        stream_df, BatchTable(folder, CONSUMED_SCHEMA), row_key=repeatable_uuid
    ).final()
    keys = [row.uuid for row in stored_df.orderBy("msg_offset").collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 4


@pytest.mark.parametrize(
    "broken, method", [(SavedSnapshot, "replace"), (FileLog, "append")]
)
def test_producer_sends_each_new_line_exactly_once_after_crash(
    odd, folder, monkeypatch, broken, method
):
    log = FileLog(folder / "log")

    def make_producer():
        return SnapshotProducer(
            odd.dir, log, SavedSnapshot(folder / "state"), polls_per_step=6
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(broken, method, refuse)
        make_producer().run(SINGLE_ATTEMPT_DELIVERY)
    assert make_producer().run() > 0 and make_producer().run() == 0
    sent_df = log.read().select(*[get_header(name, "bigint") for name in LINE_KEY])
    assert_same_rows(
        sent_df,
        [
            select_columns(record, *LINE_KEY)
            for record in by_hand.get_published_records(odd)
        ],
    )
    n_sent = Counter(record["poll_id"] for record in by_hand.get_published_records(odd))
    expected = [
        {"poll_id": poll["poll_id"], "n_sent": n_sent[poll["poll_id"]]}
        for poll in odd["polls"]
    ]
    assert_same_rows(
        make_producer().reports.read().select("poll_id", "n_sent"), expected
    )


def test_restored_record_is_resent_only_if_saved_snapshot_advanced(
    folder, tmp_path, caplog
):
    tables, n_sent = Tables.write(tmp_path / "in"), []
    caplog.set_level(logging.INFO, logger="grantline")
    for poll_id, codes in enumerate(["122", "1", "1233", "14", "12"]):
        tables.add("snapshot_lines", made_up.make_snapshot_lines(poll_id, list(codes)))
        tables.add("polls", [made_up.make_poll(poll_id, "code_projet")])
        n_sent.append(
            SnapshotProducer(
                tables.dir, FileLog(folder / "log"), SavedSnapshot(folder / "state")
            ).run()
        )
    assert n_sent == [3, 0, 2, 1, 1]
    assert "poll 1: nothing_new, 0 records sent" in caplog.messages
    assert len((folder / "log").names("polls-")) == 4


def test_out_of_order_poll_is_reported_as_late(folder, tmp_path):
    tables = Tables.write(tmp_path / "in")
    producer = SnapshotProducer(
        tables.dir, FileLog(folder / "log"), SavedSnapshot(folder / "state")
    )
    for poll_id in (5, 4):
        tables.add(
            "snapshot_lines", made_up.make_snapshot_lines(poll_id, [f"P{poll_id}"])
        )
        tables.add("polls", [made_up.make_poll(poll_id, "code_projet")])
        producer.run()
    reports_df = producer.reports.read().select(
        "poll_id", "outcome", "n_sent", "saved_poll_id"
    )
    assert sorted(reports_df.collect()) == [(4, "late", 0, 5), (5, "sent", 1, 5)]


def test_upsert_recovers_from_transient_failures_and_exhausted_retries(
    spark, odd, folder, tmp_path
):
    outcomes = iter(["fails", "fails", "works", "fails", "fails", "fails", "works"])

    class FlakyTable(KeyedTable):
        def append(self, df, batch_id):
            (super().append if next(outcomes) == "works" else refuse)(df, batch_id)

    def upsert():
        return upsert_writes(
            stream_table(spark, tables.dir, "funding_writes"),
            table,
            StreamTrigger(pause_seconds=0),
        ).final()

    writes = odd["funding_writes"]
    table = FlakyTable(folder)
    tables = Tables.write(tmp_path / "in", funding_writes=writes[:70])
    upsert()
    tables.add("funding_writes", writes[70:])
    with pytest.raises(StreamingQueryException, match="outage"):
        upsert()
    assert_same_rows(table.read(), by_hand.apply_writes([], writes[:70]))
    assert_same_rows(upsert(), by_hand.apply_writes([], writes))
    assert_same_rows(
        table.keyless_writes.read(),
        [write for write in writes if write["uuid"] is None],
    )
