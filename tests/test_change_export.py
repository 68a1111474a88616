from collections import Counter

from grantline.plans import exports
from grantline.schema import FIELDS
from grantline.sources.change_export import ChangeExport
from grantline.sources.tables import read_table
from tests.support import by_hand
from tests.support.tables import assert_same_rows


def normalize_exported_rows(rows: list[dict]) -> dict[str, dict]:
    return {
        row["uuid"]: row
        | {
            field: None
            for field in FIELDS
            if row[field] == "" or row[field] != row[field]
        }
        for row in rows
    }


def expected_changes(tables) -> list[dict]:
    fundings = tables["fundings"]
    writes = tables["funding_writes"]
    changes, before = [], normalize_exported_rows(fundings)
    for batch_id in sorted({write["batch_id"] for write in writes}):
        after = normalize_exported_rows(
            by_hand.apply_writes(
                fundings, [write for write in writes if write["batch_id"] <= batch_id]
            )
        )
        changes += [
            {
                "batch_id": batch_id,
                "change": "updated" if uuid in before else "inserted",
                **row,
            }
            for uuid, row in after.items()
            if row != before.get(uuid)
        ]
        before = after
    return changes


def test_exports_changed_rows_per_batch(spark, data):
    assert_same_rows(
        exports.export_changes_by_batch(spark, data.dir), expected_changes(data)
    )


def test_incremental_update_preserves_existing_exports_and_returns_row_counts(
    spark, odd, folder, tmp_path
):
    fundings_df, writes_df = (
        read_table(spark, odd.dir, name) for name in ("fundings", "funding_writes")
    )
    export, (first_batch_id, *later_batch_ids) = ChangeExport(folder), sorted(
        {write["batch_id"] for write in odd["funding_writes"]}
    )
    export.update(fundings_df, writes_df.filter(f"batch_id = {first_batch_id}"))
    initial_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.csv")}

    counts_df = export.update(fundings_df, writes_df)

    expected_counts = Counter(change["batch_id"] for change in expected_changes(odd))
    assert dict(counts_df.collect()) == {
        batch_id: expected_counts[batch_id] for batch_id in later_batch_ids
    }
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes
    assert export.update(fundings_df, writes_df).isEmpty()
    assert_same_rows(export.changes(), expected_changes(odd))
    assert_same_rows(
        export.full(), list(normalize_exported_rows(odd["fundings"]).values())
    )
