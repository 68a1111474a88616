from collections import Counter, defaultdict

from grantline.operators.messages import POSITION_COLUMNS
from grantline.plans import monitoring as jobs
from grantline.schema import FIELDS, NUMERIC_FIELDS, PARTICIPATION_KEY
from tests.support import by_hand
from tests.support.tables import assert_same_rows, select_columns


def test_invalid_messages_are_quarantined_with_raw_bytes(spark, data):
    expected = []
    for message in by_hand.decoded(data["topic_messages"]):
        value = message["msg_value"]
        payload = message["sent"]
        if payload is None:
            reason = (
                "null"
                if value is None
                else "unreadable" if value.strip(b" \t\r\n") else "blank"
            )
        elif payload.keys().isdisjoint(FIELDS):
            reason = "no_known_key"
        else:
            continue
        raw_hex = None if value is None else value.hex().upper()
        expected.append(
            {
                **select_columns(message, *POSITION_COLUMNS, "msg_time", "source_type"),
                "reason": reason,
                "raw_hex": raw_hex,
            }
        )
    assert_same_rows(jobs.log_quarantine(spark, data.dir), expected)


def test_type_loss_audit_assigns_each_numeric_value_one_category(spark, data):
    def classify_value(payload, field):
        value = payload.get(field)
        conditions = {
            "absent": field not in payload,
            "null": value is None,
            "nan": value == by_hand.RawJsonLiteral("NaN"),
            "strict": by_hand.parse_json_field(field, value, strict=True) is not None,
            "recoverable": by_hand.parse_json_field(field, value) is not None,
        }
        return next(
            (name for name, matches in conditions.items() if matches), "unusable"
        )

    expected = []
    for (source_type,), messages in by_hand.group_rows(
        by_hand.get_parseable_messages(data["topic_messages"]), "source_type"
    ).items():
        for field in NUMERIC_FIELDS:
            category_counts = Counter(
                classify_value(message["sent"], field) for message in messages
            )
            count_columns = {
                f"n_{name}": category_counts[name]
                for name in (
                    "absent",
                    "null",
                    "nan",
                    "strict",
                    "recoverable",
                    "unusable",
                )
            }
            expected.append(
                {"source_type": source_type, "field": field, **count_columns}
            )
    assert_same_rows(jobs.log_type_loss_audit(spark, data.dir), expected)


def test_top_level_keys_are_counted_per_source_type(spark, data):
    timestamps_by_key = defaultdict(list)
    for message in by_hand.get_parseable_messages(data["topic_messages"]):
        for key in message["sent"]:
            timestamps_by_key[message["source_type"], key].append(message["msg_time"])
    expected = [
        {
            "source_type": source_type,
            "json_key": key,
            "n_messages": len(timestamps),
            "first_time": min(timestamps),
            "last_time": max(timestamps),
            "is_field": key in FIELDS,
            "likely_field": (
                by_hand.normalised(key) if by_hand.normalised(key) in FIELDS else None
            ),
        }
        for (source_type, key), timestamps in timestamps_by_key.items()
    ]
    assert_same_rows(jobs.log_key_drift(spark, data.dir), expected)


def test_log_and_table_are_reconciled_by_participation_key(spark, data):
    stored_by_key = by_hand.group_rows(
        by_hand.nullify_nan_markers(data["fundings"]), *PARTICIPATION_KEY
    )
    expected = []
    for key, messages in by_hand.group_rows(
        by_hand.get_parseable_messages(data["topic_messages"]), *PARTICIPATION_KEY
    ).items():
        if None not in key:
            amounts = [row["total_autorise"] for row in stored_by_key[key]]
            count_diff = len(amounts) - len(messages)
            expected.append(
                {
                    **dict(zip(PARTICIPATION_KEY, key)),
                    "n_messages": len(messages),
                    "n_stored": len(amounts),
                    "status": (
                        "absent"
                        if not amounts
                        else (
                            "fewer"
                            if count_diff < 0
                            else "more" if count_diff else "equal"
                        )
                    ),
                    "n_unstored_amounts": sum(
                        message["total_autorise"] not in amounts for message in messages
                    ),
                }
            )
    assert_same_rows(jobs.log_table_reconcile(spark, data.dir), expected)
