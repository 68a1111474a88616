import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from grantline.operators.upsert import merge_writes
from grantline.plans import upkeep as jobs
from grantline.schema import (
    CODE_WIDTHS,
    DATE_FIELDS,
    FIELDS,
    FUNDINGS_SCHEMA,
    STRING_FIELDS,
    WRITES_SCHEMA,
)
from grantline.sources.tables import read_table
from tests.support import by_hand
from tests.support.tables import assert_same_rows, collect_rows


def test_upsert_ignores_nulls_and_quarantines_keyless_writes(spark, data, folder):
    fundings = data["fundings"]
    writes = data["funding_writes"]
    existing_keys = {row["uuid"] for row in fundings}
    written_keys = {write["uuid"] for write in writes}
    expected = [
        row
        | {
            "outcome": (
                "inserted"
                if row["uuid"] not in existing_keys
                else "written" if row["uuid"] in written_keys else "untouched"
            )
        }
        for row in by_hand.apply_writes(fundings, writes)
    ]
    assert_same_rows(jobs.upsert_ignore_nulls(spark, data.dir, folder.path), expected)
    quarantined_df = (folder / "keyless_writes").current_version().read(WRITES_SCHEMA)
    assert_same_rows(
        quarantined_df, [write for write in writes if write["uuid"] is None]
    )


def test_merge_writes_is_idempotent(spark, odd):
    merged_df = jobs.upsert_ignore_nulls(spark, odd.dir).select(*FUNDINGS_SCHEMA.names)
    rerun_df = merge_writes(merged_df, read_table(spark, odd.dir, "funding_writes"))
    assert_same_rows(rerun_df.drop("outcome"), collect_rows(merged_df))


def test_audit_lists_changed_fields_per_write(spark, data):
    def is_changed(new, old):
        return new is not None and new != old and repr(new) != repr(old)

    table = {row["uuid"]: row for row in data["fundings"]}
    expected = []
    for write in by_hand.deduplicate_and_sort_writes(data["funding_writes"]):
        is_new = write["uuid"] not in table
        row = table.setdefault(write["uuid"], dict.fromkeys(FIELDS))
        changed_fields = sorted(
            field for field in FIELDS if is_changed(write[field], row[field])
        )
        row.update({field: write[field] for field in changed_fields})
        effect = "insert" if is_new else "update" if changed_fields else "no_change"
        expected.append(
            {
                "write_id": write["write_id"],
                "uuid": write["uuid"],
                "changed_fields": ",".join(changed_fields),
                "effect": effect,
            }
        )
    assert_same_rows(jobs.write_change_audit(spark, data.dir), expected)


def test_incremental_totals_match_full_recompute_after_each_batch(spark, data):
    fundings = data["fundings"]
    writes = data["funding_writes"]
    expected = []
    for batch_id in {write["batch_id"] for write in writes}:
        table = by_hand.apply_writes(
            fundings, [write for write in writes if write["batch_id"] <= batch_id]
        )
        for (region,), rows in by_hand.group_rows(
            by_hand.nullify_nan_markers(table), "libelle_region"
        ).items():
            total = sum(
                Decimal(str(row["total_autorise"] or 0)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                for row in rows
            )
            expected.append(
                {
                    "batch_id": batch_id,
                    "libelle_region": region,
                    "n_rows": len(rows),
                    "authorised": float(total),
                }
            )
    assert_same_rows(jobs.region_totals_maintenance(spark, data.dir), expected)


def test_repair_restores_codes_and_parses_dates(spark, data):
    def parse_date(text):
        dmy_match = re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4})", text or "")
        return by_hand.valid_day(
            "-".join(reversed(dmy_match.groups()))
            if dmy_match
            else (text or "").partition("T")[0]
        )

    expected = by_hand.nullify_nan_markers(data["fundings"])
    for row in expected:
        row.update(
            {
                code: by_hand.restored(row[code], width)
                for code, width in CODE_WIDTHS.items()
            }
        )
        row.update({field: parse_date(row[field]) for field in DATE_FIELDS})
    assert_same_rows(jobs.table_repair(spark, data.dir), expected)


def test_profile_computes_statistics_for_every_field(spark, data):
    fundings, expected = data["fundings"], []
    for field in FIELDS:
        non_null_values = [row[field] for row in fundings if row[field] is not None]
        value_counts = Counter(
            value for value in non_null_values if not by_hand.is_nan_marker(value)
        )
        strings, numbers = (
            (value_counts, []) if field in STRING_FIELDS else ([], value_counts)
        )
        expected.append(
            {
                "field": field,
                "n_null": len(fundings) - len(non_null_values),
                "n_marker": len(non_null_values) - value_counts.total(),
                "n_values": value_counts.total(),
                "n_distinct": len(value_counts),
                "top_count": max(value_counts.values(), default=0),
                "min_number": min(numbers, default=None),
                "max_number": max(numbers, default=None),
                "max_length": max(map(len, strings), default=None),
            }
        )
    assert_same_rows(jobs.table_profile(spark, data.dir), expected)
