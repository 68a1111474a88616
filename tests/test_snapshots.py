from collections import Counter

from grantline.operators.history import merge_latest_snapshot
from grantline.operators.snapshot_diffs import compute_poll_metrics
from grantline.plans import snapshots as jobs
from grantline.schema import FIELDS, PARTICIPATION_KEY, FUNDINGS_SCHEMA
from grantline.sources.tables import read_table
from tests.support import by_hand, made_up
from tests.support.by_hand import content
from tests.support.tables import Tables, assert_same_rows, select_columns, collect_rows


def read_poll_tables(spark, data):
    return read_table(spark, data.dir, "polls"), read_table(
        spark, data.dir, "snapshot_lines"
    )


def get_all_snapshot_records(data):
    return [
        record
        for records in by_hand.get_snapshot_records(data).values()
        for record in records
    ]


def get_latest_by_participation(records):
    """Return the latest record for each (project, actor) key, skipping keys that contain a null."""
    return {
        key: group[-1]
        for key, group in by_hand.group_rows(records, *PARTICIPATION_KEY).items()
        if None not in key
    }


def test_each_snapshot_is_parsed_with_its_own_header(spark, data):
    assert_same_rows(
        jobs.csv_snapshot_read(spark, data.dir), get_all_snapshot_records(data)
    )


def test_skipped_and_padded_lines_are_reported(spark, data):
    headers_by_poll = by_hand.get_valid_poll_headers(data["polls"])
    expected = []
    for line in data["snapshot_lines"]:
        cells = by_hand.line_cells(line["line_text"] or "")
        header = headers_by_poll.get(line["poll_id"])
        counts = {"n_cells": None, "n_headings": None}
        if header is None:
            verdict = "no_good_poll"
        elif by_hand.is_blank(line["line_text"]):
            verdict = "blank"
        elif cells is None:
            verdict = "broken"
        elif len(cells) != len(header):
            verdict = "short" if len(cells) < len(header) else "over_long"
            counts = {"n_cells": len(cells), "n_headings": len(header)}
        else:
            continue
        expected.append(
            {**line, **counts, "verdict": verdict, "kept": verdict == "short"}
        )
    assert_same_rows(jobs.csv_bad_lines(spark, data.dir), expected)


def test_headers_are_normalised_to_column_names(spark, data):
    source_headers = [
        ("poll", *entry)
        for entry in by_hand.get_valid_poll_headers(data["polls"]).items()
    ]
    for file in data["flat_files"]:
        source_headers += [
            ("file", file["file_id"], cells)
            for cells in by_hand.file_lines(file["file_text"])[:1]
            if cells
        ]
    expected = []
    for source, source_id, headers in source_headers:
        names = list(map(by_hand.normalised, headers))
        for position, (header, name) in enumerate(zip(headers, names), 1):
            flags = {"is_field": name in FIELDS, "collides": names.count(name) > 1}
            expected.append(
                dict(
                    source=source,
                    source_id=source_id,
                    position=position,
                    heading=header,
                    name=name,
                    **flags,
                )
            )
    assert_same_rows(jobs.heading_normalise(spark, data.dir), expected)


def test_column_types_are_inferred_from_cell_types(spark, data):
    def classify_cell(cell):
        if cell is None:
            return "missing"
        return (
            "text"
            if by_hand.number(cell) is None
            else "integer" if cell.strip(" +-").isdigit() else "fraction"
        )

    lines = by_hand.group_rows(data["snapshot_lines"], "poll_id")
    expected = []
    for poll_id, headers in by_hand.get_valid_poll_headers(data["polls"]).items():
        parsed_lines = [
            by_hand.line_cells(line["line_text"])
            for line in lines[poll_id,]
            if not by_hand.is_blank(line["line_text"])
        ]
        valid_rows = [
            by_hand.map_cells_to_headers(range(len(headers)), cells)
            for cells in parsed_lines
            if cells and len(cells) <= len(headers)
        ]
        for index, header in enumerate(headers):
            type_counts = Counter(classify_cell(cells[index]) for cells in valid_rows)
            inferred = (
                "text"
                if type_counts["text"]
                else "integer" if type_counts["integer"] == len(valid_rows) else "float"
            )
            column = {
                "poll_id": poll_id,
                "position": index + 1,
                "name": by_hand.normalised(header),
            }
            counts = {
                f"n_{name}": type_counts[name]
                for name in ("missing", "integer", "fraction", "text")
            }
            expected.append(
                {
                    **column,
                    **counts,
                    "inferred": (
                        "empty"
                        if type_counts["missing"] == len(valid_rows)
                        else inferred
                    ),
                }
            )
    assert_same_rows(jobs.csv_type_inference(spark, data.dir), expected)


def test_schema_drift_compares_each_poll_with_previous_valid_poll(spark, data):
    records = by_hand.get_snapshot_records(data)
    latest = {}
    expected = []
    for poll_id, headers in by_hand.get_valid_poll_headers(data["polls"]).items():
        positions = {
            by_hand.normalised(header): index for index, header in enumerate(headers, 1)
        }
        for field in FIELDS:
            position = positions.get(field)
            previous = latest.get(field)
            drift = (
                "first"
                if previous is None
                else "same" if position == previous["position"] else "moved"
            )
            if drift == "moved" and None in (position, previous["position"]):
                drift = "appeared" if position else "vanished"
            n_records = len(records[poll_id])
            n_filled = sum(record[field] is not None for record in records[poll_id])
            latest[field] = dict(
                poll_id=poll_id,
                field=field,
                position=position,
                drift=drift,
                n_records=n_records,
                n_filled=n_filled,
            )
            latest[field]["fill_rate"] = n_filled / n_records if n_records else None
            expected.append(
                latest[field]
                | {"previous_fill_rate": previous and previous["fill_rate"]}
            )
    assert_same_rows(jobs.snapshot_schema_drift(spark, data.dir), expected)


def test_diff_preserves_duplicates_of_new_records(spark, data):
    *_, previous, current = [], [], *by_hand.get_snapshot_records(data).values()
    previous_contents = set(map(content, previous))
    assert_same_rows(
        jobs.snapshot_diff(spark, data.dir),
        [record for record in current if content(record) not in previous_contents],
    )


def expected_accounts(data):
    records = by_hand.get_snapshot_records(data)
    n_sent = Counter(
        record["poll_id"] for record in by_hand.get_published_records(data)
    )
    n_lines = Counter(line["poll_id"] for line in data["snapshot_lines"])
    saved_poll_id = None
    metrics = []
    for poll_id in sorted(poll["poll_id"] for poll in data["polls"]):
        saved_poll_id = poll_id if n_sent[poll_id] else saved_poll_id
        metrics.append(
            {
                "poll_id": poll_id,
                "outcome": (
                    "failed"
                    if poll_id not in records
                    else "sent" if n_sent[poll_id] else "nothing_new"
                ),
                "n_lines": n_lines[poll_id],
                "n_records": len(records.get(poll_id, [])),
                "n_sent": n_sent[poll_id],
                "saved_poll_id": saved_poll_id,
                "n_saved": len(set(map(content, records.get(saved_poll_id, [])))),
            }
        )
    return metrics


def test_publish_metrics_cover_every_poll(spark, data):
    assert_same_rows(jobs.publish_metrics(spark, data.dir), expected_accounts(data))


def test_poll_metrics_do_not_depend_on_step_size(spark, odd):
    assert_same_rows(
        compute_poll_metrics(*read_poll_tables(spark, odd), polls_per_step=3),
        expected_accounts(odd),
    )


def test_fingerprints_are_content_based_and_record_keys_are_unique(spark, data):
    rows_by_line = {
        (row["poll_id"], row["line_no"]): row
        for row in collect_rows(jobs.stable_record_keys(spark, data.dir))
    }
    records = get_all_snapshot_records(data)
    first_seen = {}
    copy_counts = Counter()
    assert (
        len(rows_by_line)
        == len(records)
        == len({row["record_key"] for row in rows_by_line.values()})
    )
    for record in records:
        row = rows_by_line[record["poll_id"], record["line_no"]]
        first = first_seen.setdefault(content(record), row)
        copy_counts[record["poll_id"], content(record)] += 1
        assert (row["fingerprint"], row["first_poll_id"]) == (
            first["fingerprint"],
            first["poll_id"],
        )
        assert row["copy_no"] == copy_counts[record["poll_id"], content(record)]
    assert len({row["fingerprint"] for row in rows_by_line.values()}) == len(first_seen)


def test_record_keys_do_not_depend_on_line_order(spark, odd, tmp_path):
    reversed_lines = [
        line | {"line_no": -line["line_no"]} for line in odd["snapshot_lines"]
    ]
    reordered = Tables.write(
        tmp_path, polls=odd["polls"], snapshot_lines=reversed_lines
    )
    expected = collect_rows(jobs.stable_record_keys(spark, odd.dir).drop("line_no"))
    assert_same_rows(
        jobs.stable_record_keys(spark, reordered.dir).drop("line_no"), expected
    )


def test_changes_between_snapshots(spark, data):
    previous, expected = {}, []
    for poll_id, records in by_hand.get_snapshot_records(data).items():
        current = get_latest_by_participation(records) if records else previous
        for key in previous | current:
            old, new = previous.get(key), current.get(key)
            fields = (
                ",".join(sorted(field for field in FIELDS if old[field] != new[field]))
                if old and new
                else None
            )
            if fields != "":
                change = {
                    "change": "changed" if fields else "added" if new else "removed",
                    "changed_fields": fields,
                }
                totals = {
                    "old_total": old and old["total_autorise"],
                    "new_total": new and new["total_autorise"],
                }
                expected.append(
                    {
                        "poll_id": poll_id,
                        **dict(zip(PARTICIPATION_KEY, key)),
                        **change,
                        **totals,
                    }
                )
        previous = current
    assert_same_rows(jobs.snapshot_changes(spark, data.dir), expected)


def test_scd2_history_has_one_row_per_validity_interval(spark, data):
    fetch_times = {poll["poll_id"]: poll["fetched_at"] for poll in data["polls"]}
    current = {}
    version_counts = Counter()
    versions = []
    for poll_id, records in by_hand.get_snapshot_records(data).items():
        if not records:
            continue
        snapshot = get_latest_by_participation(records)
        for key in [
            key
            for key in current
            if key not in snapshot or content(snapshot[key]) != content(current[key])
        ]:
            current.pop(key).update(to_poll_id=poll_id, valid_to=fetch_times[poll_id])
        for key in snapshot.keys() - current.keys():
            version_counts[key] += 1
            validity = {
                "from_poll_id": poll_id,
                "valid_from": fetch_times[poll_id],
                "to_poll_id": None,
                "valid_to": None,
            }
            current[key] = {
                **select_columns(snapshot[key], *FIELDS),
                "version_no": version_counts[key],
                **validity,
            }
            versions.append(current[key])
    assert_same_rows(jobs.snapshot_history(spark, data.dir), versions)


def test_merge_updates_by_business_key(spark, data):
    source = get_latest_by_participation(
        [[], *by_hand.get_snapshot_records(data).values()][-1]
    )
    unmatched, expected = dict(source), []
    for row in by_hand.nullify_nan_markers(data["fundings"]):
        new = source.get((row["code_projet"], row["acteur"]))
        unmatched.pop((row["code_projet"], row["acteur"]), None)
        outcome = (
            "kept"
            if new is None
            else "unchanged" if content(new) == content(row) else "updated"
        )
        expected.append(
            {
                "old_uuid": row["uuid"],
                "outcome": outcome,
                **select_columns(new or row, *FIELDS),
            }
        )
    expected += [
        {"old_uuid": None, "outcome": "inserted", **select_columns(new, *FIELDS)}
        for new in unmatched.values()
    ]
    assert_same_rows(jobs.snapshot_merge_into_table(spark, data.dir), expected)


def test_merge_is_idempotent(spark, odd, folder):
    jobs.snapshot_merge_into_table(spark, odd.dir, folder.path)
    rerun_rows = collect_rows(
        merge_latest_snapshot(
            *read_poll_tables(spark, odd),
            folder.current_version().read(FUNDINGS_SCHEMA),
        )
    )
    assert {row["outcome"] for row in rerun_rows} == {"kept", "unchanged"}
    assert (
        len({row["uuid"] for row in rerun_rows})
        == len(rerun_rows)
        > len(odd["fundings"])
    )


def test_restored_record_is_resent_only_if_saved_snapshot_advanced(spark, tmp_path):
    poll_codes = ["122", "1", "1233", "14", "12"]
    tables = Tables.write(
        tmp_path,
        polls=[made_up.make_poll(poll_id, "code_projet") for poll_id in range(5)],
        snapshot_lines=[
            line
            for poll_id, codes in enumerate(poll_codes)
            for line in made_up.make_snapshot_lines(poll_id, list(codes))
        ],
    )
    metrics = jobs.publish_metrics(spark, tables.dir).orderBy("poll_id").collect()
    assert [(poll.n_sent, poll.saved_poll_id) for poll in metrics] == [
        (3, 0),
        (0, 0),
        (2, 2),
        (1, 3),
        (1, 4),
    ]
