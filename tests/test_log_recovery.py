from grantline.operators.log_audit import reconcile_log_with_table
from grantline.operators.messages import MESSAGE_ORDER, POSITION_COLUMNS
from grantline.plans import monitoring as jobs
from grantline.schema import CODE_WIDTHS, FIELDS, PARTICIPATION_KEY, FUNDINGS_SCHEMA
from grantline.sources.tables import read_table
from tests.support import by_hand, made_up
from tests.support.tables import Tables, assert_same_rows, select_columns

COMPARED_COLUMNS = (*PARTICIPATION_KEY, "total_autorise")


def test_values_under_misspelled_keys_are_recovered(spark, data):
    expected = []
    for message in by_hand.get_parseable_messages(data["topic_messages"]):
        normalised_payload = {
            by_hand.normalised(key): value for key, value in message["sent"].items()
        }
        candidates = {
            name: by_hand.parse_json_field(name, normalised_payload.get(name))
            for name in FIELDS
            if name not in message["sent"]
        }
        if recovered := sorted(
            name for name, value in candidates.items() if value is not None
        ):
            expected.append(
                select_columns(message, *POSITION_COLUMNS, *FIELDS)
                | candidates
                | {"recovered_fields": ",".join(recovered)}
            )
    assert_same_rows(jobs.log_field_recovery(spark, data.dir), expected)


def test_exact_key_takes_precedence_over_misspelled_key(spark, tmp_path):
    payload = {
        "acteur": "exact",
        "Acteur": "stray",
        "volet": None,
        "VOLET": "stray",
        "Durée du projet (mois)": "84.0",
    }
    tables = Tables.write(tmp_path, topic_messages=[made_up.make_message(0, payload)])
    [row] = jobs.log_field_recovery(spark, tables.dir).collect()
    assert (row.acteur, row.volet, row[row.recovered_fields]) == ("exact", None, 84)


def test_backfill_returns_latest_message_per_amount_missing_from_table(spark, data):
    stored_by_key = by_hand.group_rows(
        by_hand.nullify_nan_markers(data["fundings"]), *COMPARED_COLUMNS
    )
    expected = []
    sorted_messages = sorted(
        by_hand.get_parseable_messages(data["topic_messages"]),
        key=lambda message: [message[key] for key in MESSAGE_ORDER],
    )
    for key, messages in by_hand.group_rows(sorted_messages, *COMPARED_COLUMNS).items():
        if None not in key[:2] and key not in stored_by_key:
            row = select_columns(messages[-1], *POSITION_COLUMNS, *FIELDS)
            codes = {
                code: by_hand.restored(row[code], CODE_WIDTHS[code])
                for code in ("siret", "siren", "code_epci")
            }
            expected.append(row | codes)
    backfill_df = jobs.table_backfill_from_log(spark, data.dir)
    assert_same_rows(backfill_df.drop("uuid"), expected)
    assert backfill_df.select("uuid").distinct().count() == len(expected)


def test_reconciliation_finds_no_missing_amounts_after_backfill(spark, odd):
    backfill_df = jobs.table_backfill_from_log(spark, odd.dir).select(
        *FUNDINGS_SCHEMA.names
    )
    fundings_df = read_table(spark, odd.dir, "fundings").unionByName(backfill_df)
    assert (
        reconcile_log_with_table(
            read_table(spark, odd.dir, "topic_messages"), fundings_df
        )
        .filter("n_unstored_amounts > 0")
        .isEmpty()
    )
