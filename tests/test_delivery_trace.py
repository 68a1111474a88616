from grantline.plans import monitoring
from grantline.schema import PARTICIPATION_KEY
from tests.support import by_hand
from tests.support.tables import assert_same_rows


def get_input_records(tables) -> list[dict]:
    fetched_at = {poll["poll_id"]: poll["fetched_at"] for poll in tables["polls"]}
    records = [
        record | {"file_id": None, "at": fetched_at[poll_id]}
        for poll_id, snapshot in by_hand.get_snapshot_records(tables).items()
        for record in snapshot
    ]
    for file in tables["flat_files"]:
        lines, file_metadata = by_hand.file_lines(file["file_text"]), {
            "file_id": file["file_id"],
            "at": file["received_at"],
        }
        valid_lines = (
            []
            if None in lines
            else [cells for cells in lines[1:] if len(cells) <= len(lines[0])]
        )
        records += [
            by_hand.parse_csv_record(lines[0], cells)
            | file_metadata
            | {"poll_id": None}
            for cells in valid_lines
        ]
    return by_hand.nullify_nan_markers(records)


def test_traces_every_source_participation(spark, data):
    messages_by_key = by_hand.group_rows(
        by_hand.get_parseable_messages(data["topic_messages"]), *PARTICIPATION_KEY
    )
    fundings_by_key = by_hand.group_rows(data["fundings"], *PARTICIPATION_KEY)
    expected = [
        {
            **dict(zip(PARTICIPATION_KEY, key)),
            "first_poll_id": min(
                {record["poll_id"] for record in records} - {None}, default=None
            ),
            "last_poll_id": max(
                {record["poll_id"] for record in records} - {None}, default=None
            ),
            "n_files": len({record["file_id"] for record in records} - {None}),
            "first_offered": min(record["at"] for record in records),
            "n_messages": len(messages_by_key[key]),
            "first_sent": min(
                (message["msg_time"] for message in messages_by_key[key]), default=None
            ),
            "n_stored": len(fundings_by_key[key]),
            "reached": (
                "table"
                if fundings_by_key[key]
                else "log" if messages_by_key[key] else "source"
            ),
        }
        for key, records in by_hand.group_rows(
            get_input_records(data), *PARTICIPATION_KEY
        ).items()
        if None not in key
    ]
    assert_same_rows(monitoring.source_delivery_trace(spark, data.dir), expected)
