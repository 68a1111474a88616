"""Pure-Python reference implementation of the parsing rules. Parses character by character and shares no logic with the library."""

import datetime
import json
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

from pandas.io.parsers.readers import STR_NA_VALUES

from grantline.schema import DOUBLE, FIELD_TYPES, FIELDS, INT, STRING

NAN_MARKER = '"NaN"'


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@cache
def normalised(text: str) -> str:
    text = unicodedata.normalize("NFD", text)
    for chars, replacement in (("œŒ", "oe"), ("æÆ", "ae"), ("ßẞ", "ss"), ("\xa0", " ")):
        text = re.sub(f"[{chars}]", replacement, text)
    cleaned = "".join(
        char
        for char in text
        if char.isascii() and (char.isalnum() or char in "_ \t\n\v\f\r")
    )
    return "_".join(re.split("[ \t-\r]+", cleaned)).lower()


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def cast_field(field: str, text: str | None):
    if FIELD_TYPES[field] == STRING:
        return text
    value = number(text)
    if FIELD_TYPES[field] == DOUBLE or value is None:
        return value
    return int(value) if value.is_integer() and -(2**31) <= value < 2**31 else None


def restored(code: str | None, width: int) -> str | None:
    value = number(code)
    fits_width = value is not None and value.is_integer() and 0 <= value < 10**width
    return str(int(value)).zfill(width) if fits_width else code


def valid_day(text: str | None) -> datetime.date | None:
    if text is None or not re.fullmatch("(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def is_nan_marker(value) -> bool:
    return value == NAN_MARKER or (
        isinstance(value, float) and not math.isfinite(value)
    )


def nullify_nan_markers(rows: list[dict]) -> list[dict]:
    return [
        {name: None if is_nan_marker(value) else value for name, value in row.items()}
        for row in rows
    ]


def content(record: dict) -> tuple:
    return tuple(record[field] for field in FIELDS)


def _parse_csv_line(
    text: str, pos: int, separator: str, line_terminators: tuple[str, ...]
) -> tuple[list[str] | None, int]:
    """Parse the line starting at ``pos`` and return its cells (None if malformed) and end position."""
    cells = []
    while True:
        chars = []
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None, pos
                chars.append(text[pos])
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while pos < len(text) and not text.startswith(
                (separator, *line_terminators), pos
            ):
                chars.append(text[pos])
                pos += 1
        cells.append("".join(chars))
        if pos == len(text) or text.startswith(line_terminators, pos):
            return cells, pos
        if text[pos] != separator:
            return None, pos
        pos += 1


def is_blank(line: str | None) -> bool:
    return not (line or "").strip(" ")


@cache
def line_cells(line: str, separator: str = ",") -> list[str] | None:
    return _parse_csv_line(line, 0, separator, ())[0]


def file_lines(text: str | None) -> list[list[str] | None]:
    """Return the cells of each non-blank line of a flat file. A malformed line yields None and stops parsing."""
    text = (text or "").removeprefix("\N{BYTE ORDER MARK}")
    pos = 0
    lines = []
    while pos < len(text) and None not in lines[-1:]:
        cells, end = _parse_csv_line(text, pos, ";", ("\n", "\r\n"))
        if not is_blank(text[pos:end]):
            lines.append(cells)
        pos = end + (2 if text.startswith("\r\n", end) else 1)
    return lines


def map_cells_to_headers(headers: list[str], cells: list[str]) -> dict[str, str | None]:
    padded = cells + [""] * (len(headers) - len(cells))
    return {
        header: None if cell in STR_NA_VALUES else cell
        for header, cell in zip(headers, padded)
    }


def parse_csv_record(headers: list[str], cells: list[str]) -> dict:
    raw_values = map_cells_to_headers(list(map(normalised, headers)), cells)
    return {field: cast_field(field, raw_values.get(field)) for field in FIELDS}


def get_valid_poll_headers(polls: list[dict]) -> dict[int, list[str]]:
    """Return the column headers of each valid poll, ordered by poll ID."""
    headers_by_poll = {}
    for poll in sorted(polls, key=lambda poll: poll["poll_id"]):
        header = (poll["header_line"] or "").removeprefix("\N{BYTE ORDER MARK}")
        succeeded = poll["http_status"] is not None and poll["http_status"] < 400
        if succeeded and not is_blank(header) and line_cells(header):
            headers_by_poll[poll["poll_id"]] = line_cells(header)
    return headers_by_poll


def get_snapshot_records(tables) -> dict[int, list[dict]]:
    """Return the records of each valid poll, ordered by poll ID and line number."""
    headers_by_poll = get_valid_poll_headers(tables["polls"])
    records = {poll_id: [] for poll_id in headers_by_poll}
    for line in sorted(tables["snapshot_lines"], key=lambda line: line["line_no"]):
        poll_id, text = line["poll_id"], line["line_text"]
        cells = None if is_blank(text) else line_cells(text)
        if (
            poll_id in headers_by_poll
            and cells
            and len(cells) <= len(headers_by_poll[poll_id])
        ):
            records[poll_id].append(
                {
                    "poll_id": poll_id,
                    "line_no": line["line_no"],
                    **parse_csv_record(headers_by_poll[poll_id], cells),
                }
            )
    return records


def get_published_records(tables) -> list[dict]:
    """Return the records that the polling producer publishes."""
    saved_snapshot, published = set(), []
    for records in get_snapshot_records(tables).values():
        current_snapshot = set(map(content, records))
        if not current_snapshot <= saved_snapshot:
            published += [
                record for record in records if content(record) not in saved_snapshot
            ]
            saved_snapshot = current_snapshot
    return published


def get_published_lines(tables) -> list[tuple[int, int, dict]]:
    """Return (file_id, record_no, cells by header) for each line published in batch mode."""
    published = []
    for file in tables["flat_files"]:
        lines = file_lines(file["file_text"])
        if lines and all(
            cells is not None and len(cells) <= len(lines[0]) for cells in lines
        ):
            published += [
                (file["file_id"], record_no, map_cells_to_headers(lines[0], cells))
                for record_no, cells in enumerate(lines[1:], 1)
            ]
    return published


class RawJsonLiteral(NamedTuple):
    """The source text of an unquoted JSON number or constant."""

    text: str


def parse_json_object(value: bytes | None) -> dict | None:
    try:
        parsed = json.loads(
            (value or b"").decode(),
            parse_int=RawJsonLiteral,
            parse_float=RawJsonLiteral,
            parse_constant=RawJsonLiteral,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _to_json_text(value) -> str:
    if isinstance(value, RawJsonLiteral):
        if not re.search("[.eE]", value.text):
            return value.text
        mantissa, _, exponent = f"{float(value.text):.15e}".partition("e")
        return (
            f"{float(mantissa)}E{int(exponent)}"
            if int(exponent) >= 7
            else str(float(value.text))
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(key)}:{_to_json_text(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def parse_json_field(field: str, value, strict: bool = False):
    if value is None or value in (NAN_MARKER, RawJsonLiteral("NaN")):
        return None
    if FIELD_TYPES[field] == STRING:
        return value if isinstance(value, str) else _to_json_text(value)
    if isinstance(value, RawJsonLiteral):
        is_invalid_int = (
            strict
            and FIELD_TYPES[field] == INT
            and not value.text.lstrip("-").isdigit()
        )
        return None if is_invalid_int else cast_field(field, value.text)
    return cast_field(field, value) if isinstance(value, str) and not strict else None


def decoded(messages: list[dict], strict: bool = False) -> list[dict]:
    """Return each message with its ``source_type``, ``size``, parsed JSON payload (``sent``) and record fields."""
    rows = []
    for message in messages:
        payload = parse_json_object(message["msg_value"])
        source_types = [
            header["value"]
            for header in message["headers"] or ()
            if header and header["key"] == "source_type"
        ]
        source_type = (
            source_types[-1].decode()
            if source_types and source_types[-1] is not None
            else None
        )
        record = {
            field: parse_json_field(field, (payload or {}).get(field), strict)
            for field in FIELDS
        }
        size = len(message["msg_value"] or b"")
        rows.append(
            {
                **message,
                "source_type": source_type,
                "size": size,
                "sent": payload,
                **record,
            }
        )
    return rows


def get_parseable_messages(messages: list[dict]) -> list[dict]:
    return [message for message in decoded(messages) if message["sent"] is not None]


def deduplicate_and_sort_writes(writes: list[dict]) -> list[dict]:
    writes_by_id = {
        write["write_id"]: write for write in writes if write["uuid"] is not None
    }
    return sorted(
        writes_by_id.values(),
        key=lambda write: (write["written_at"], write["write_id"]),
    )


def apply_writes(existing_rows: list[dict], writes: list[dict]) -> list[dict]:
    table = {row["uuid"]: dict(row) for row in existing_rows}
    for write in deduplicate_and_sort_writes(writes):
        row = table.setdefault(
            write["uuid"], {"uuid": write["uuid"], **dict.fromkeys(FIELDS)}
        )
        row.update(
            {field: write[field] for field in FIELDS if write[field] is not None}
        )
    return list(table.values())


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, visited = [], set()
    for start in neighbours:
        if start not in visited:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in neighbours[node]
                } - component
            visited |= component
            components.append(component)
    return components
