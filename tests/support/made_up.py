"""Generators for small edge-case tables. All names, numbers and corrupted strings are synthetic."""

import datetime
import json
import math
import random
import uuid

from grantline.schema import (
    AMOUNT_FIELDS,
    COMMUNE_CODE,
    COMMUNE_NAME,
    DATE_FIELDS,
    DURATION,
    FIELDS,
    LATITUDE,
    LONGITUDE,
)

# One minute before the Europe/Paris DST transition (02:00 -> 03:00).
BASE_TIMESTAMP = datetime.datetime(2025, 3, 30, 1, 59)
BOM = "\N{BYTE ORDER MARK}"

SAMPLE_TEXTS = [
    "plain",
    " padded ",
    "a,b;c",
    'say "hi"',
    '"',
    "back\\slash\\",
    "cr\rlf\ncrlf\r\n",
    "NA",
    "#tag",
    "tab\t",
    "e\N{COMBINING ACUTE ACCENT}",
    "é",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "+INF",
    "",
]
SAMPLE_DATES = [
    "2019-01-31",
    "2019-02-01",
    "2020-02-29",
    "2020-12-31",
    "2021-06-15",
    "2021-06-15",
    "2024-03-01",
    "2024-07-10",
    "2021-02-29",
    "1899-12-31",
    "2100-01-01",
    "15/06/2021",
    "31/04/2021",
    "2021-06-15T10:00\n",
    "2021-6-5",
    "2021-06-15\n",
    "",
]
SAMPLE_COORDINATES = [
    (2.0, 48.0),
    (2.0, 48.0),
    (2.1, 48.1),
    (2.3, 48.0),
    (2.34, 48.0),
    (-0.01, -0.01),
    (-0.0, 0.1),
    (0.0, 0.1),
    (0.0, 0.0),
    (179.95, 10.0),
    (-179.95, 10.0),
    (10.0, 89.95),
    (-170.0, 89.95),
    (180.0, 90.0),
    (200.0, 10.0),
    (2.0, None),
    (math.nan, 1.0),
]
FIELD_VALUE_CHOICES = {
    "code_projet": [f"P{number}" for number in range(45)]
    + ["P0"] * 12
    + ["", "111111111"],
    "acteur": [
        "Œuvre Ærø",
        "OEUVRE  aer",
        "Straße S.A.",
        "strasse sa",
        "Strase SA",
        " Abc ",
        "abd",
        "ab",
        "ba",
        "b",
        "..",
        "",
    ],
    "siren": [str(number) * 9 for number in range(10)]
    + [f"1234567{number}" for number in range(40, 80)]
    + ["111111111"] * 20
    + ["1.2345678E7", "12345678", "-0", "1 2", "123456789\n", ""],
    "siret": [f"111111111000{number}" for number in range(10, 70)]
    + ["1.1111111100011E13", "1e14", "unknown", " 12 "],
    COMMUNE_CODE: ["01001", "1001", "2A004", "75056", "98301", "1.5"],
    COMMUNE_NAME: [f"Bourg {number}" for number in range(30)],
    "code_epci": ["200000001", "200000002", "2.00000001E8", "200000003", "200000004"],
    "code_departement": ["01", "1", "2A", "981"],
    "libelle_departement": ["Haut", "Bas", "bas"],
    "libelle_region": [
        "Nord",
        "NORD",
        "Val d'Été",
        "a/b=c%20",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
        "",
    ],
    "code_region": [2, 11, 84, -1],
    "code_naf": ["72.19Z", "7219z", "7", "A1", "01.1", "\N{ARABIC-INDIC DIGIT ONE}2"],
    DURATION: [1, 6, 24, 24, 600, 601, 0, -1],
    "description_courte": SAMPLE_TEXTS,
    "libelle_projet": SAMPLE_TEXTS,
    **dict.fromkeys(DATE_FIELDS, SAMPLE_DATES + SAMPLE_DATES[:8] * 2),
    **dict.fromkeys(
        AMOUNT_FIELDS,
        [
            0.0,
            -0.0,
            0.1,
            0.2,
            0.125,
            -0.375,
            0.004,
            100.0,
            100.0,
            250.75,
            -100.0,
            1e9,
            math.inf,
        ],
    ),
}
LONG_TEXT = 'a "long" one, ;\r\n' * 4_000


def _generate_record(rng: random.Random) -> dict:
    record = {
        field: rng.choice(FIELD_VALUE_CHOICES.get(field, ["one", "two", "Two"]))
        for field in FIELDS
    }
    record[LONGITUDE], record[LATITUDE] = rng.choice(SAMPLE_COORDINATES)
    return {
        field: None if rng.random() < 0.08 else value for field, value in record.items()
    }


def _inject_markers(record: dict, rng: random.Random) -> dict:
    markers = {str: '"NaN"', float: math.nan}
    return {
        field: markers.get(type(value)) if rng.random() < 0.04 else value
        for field, value in record.items()
    }


def _generate_uuid(rng: random.Random) -> str:
    return str(uuid.UUID(int=rng.getrandbits(128), version=4))


def generate_fundings(rng: random.Random) -> list[dict]:
    records = [_inject_markers(_generate_record(rng), rng) for _ in range(240)]
    records += records[:12] + [
        dict.fromkeys(FIELDS),
        {"acteur": '"NaN"', "total_indus": math.nan},
    ]
    records.append(records[0] | {"description_courte": LONG_TEXT})
    records += [
        {"siren": "900000001", "code_projet": "alone", "code_epci": "1"},
        {"siren": "900000002", "code_epci": "2"},
    ]
    return [{"uuid": _generate_uuid(rng), **record} for record in records]


def funding_writes(rng: random.Random, fundings: list[dict]) -> list[dict]:
    target_uuids = [row["uuid"] for row in fundings[:20]] + [
        _generate_uuid(rng) for _ in range(8)
    ]
    target_uuids += [target_uuids[0]] * 15 + [
        None,
        None,
        "",
        "no-uuid",
        target_uuids[1].upper(),
        target_uuids[2] + "\n",
    ]
    writes = []
    for write_id in rng.sample(range(1_000), 150):
        record = _inject_markers(_generate_record(rng), rng)
        written_fields = rng.sample(FIELDS, rng.choice([0, 2, 30]))
        written_fields += rng.sample(
            ["libelle_region", "total_autorise"], rng.randrange(3)
        )
        metadata = {
            "batch_id": rng.choice([0, 1, 4, 9]),
            "written_at": BASE_TIMESTAMP
            + datetime.timedelta(minutes=rng.randrange(12)),
        }
        writes.append(
            {
                "write_id": write_id,
                **metadata,
                "uuid": rng.choice(target_uuids),
                **{field: record[field] for field in written_fields},
            }
        )
    return (
        writes
        + writes[:10]
        + [{"write_id": 1_000, "batch_id": 6, "written_at": BASE_TIMESTAMP}]
    )


def csv_line(cells, separator: str = ",", quote_all: bool = False) -> str:
    texts = ["" if cell is None else str(cell) for cell in cells]
    special_chars = {separator, '"', "\r", "\n"}
    return separator.join(
        (
            '"' + text.replace('"', '""') + '"'
            if quote_all or special_chars & set(text)
            else text
        )
        for text in texts
    )


def make_poll(poll_id: int, header: str | None, status: int | None = 200) -> dict:
    fetched_at = BASE_TIMESTAMP + datetime.timedelta(minutes=poll_id)
    return {
        "poll_id": poll_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "header_line": header,
    }


def make_snapshot_lines(poll_id: int, texts: list[str | None]) -> list[dict]:
    return [
        {"poll_id": poll_id, "line_no": 3 * index + 1, "line_text": text}
        for index, text in enumerate(texts)
    ]


EDGE_CASE_HEADER = 'Code projet,"Acteur",TOTAL AUTORISE*,Total\xa0autorisé,Durée du projet (mois),,Siren ,code_region'
EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "\t",
    "P1",
    "P1,A",
    "P1,A",
    "P1,A,1,2,3,4,5,6,",
    'P1,A,1,2,3,4,5,6,""',
    '"P1"x,A',
    'P1,"A',
    'P1,"A""',
    'P2,a"b""c,1,-0,84.0,x,y,07',
    'P2,"a""b""""c",7, 0.0 ,+84,x,z,7e0',
    'P3,"NA",1,"1,5",84.5,,,2147483648',
    '"",""',
    'P4,"""NaN""",1,1e400,1d,,,-2147483648',
    'P5,"l1\nl2, x",1,.5,5.,,,0x10',
    "P6,A,1,Infinity,NaN,,,\t1",
    " ,A",
    ",P6",
    "P7,x\ry,1,1_0," + "9" * 30,
    csv_line(["P8", LONG_TEXT]),
]


def generate_polls_and_lines(rng: random.Random) -> tuple[list[dict], list[dict]]:
    records = [_generate_record(rng) for _ in range(30)]
    updated_records = [
        record | {"total_autorise": 7.0, "volet": None} for record in records[:4]
    ]

    def make_snapshot(
        rows: list[dict], fields=FIELDS, quote_all: bool = False
    ) -> tuple[str, list[str]]:
        texts = [
            csv_line([record.get(field, "x") for field in fields], quote_all=quote_all)
            for record in rows
        ]
        return csv_line(fields, quote_all=quote_all), rng.sample(texts, len(texts))

    responses = {
        -1: (500, *make_snapshot(records)),
        0: (200, *make_snapshot(records[:20] + records[:2])),
        1: (
            304,
            *make_snapshot(records[:20], (*reversed(FIELDS), "extra"), quote_all=True),
        ),
        2: (200, *make_snapshot(records[:15])),
        3: (200, *make_snapshot(records[:22] + records[21:22])),
        5: (200, *make_snapshot([])),
        6: (None, *make_snapshot(records)),
        7: (200, *make_snapshot(updated_records + records[4:18])),
        8: (200, '"broken,header', ["P1,A"]),
        9: (200, BOM + "  ", ["P1"]),
        10: (200, BOM + EDGE_CASE_HEADER, EDGE_CASE_LINES),
        11: (200, *make_snapshot(records[:25])),
        12: (399, *make_snapshot(updated_records + records + records[28:])),
        13: (400, *make_snapshot(updated_records)),
        14: (200, None, []),
    }
    polls = [
        make_poll(poll_id, header, status)
        for poll_id, (status, header, _) in responses.items()
    ]
    lines = [
        line
        for poll_id, (_, _, texts) in responses.items()
        for line in make_snapshot_lines(poll_id, texts)
    ]
    return rng.sample(polls, len(polls)), lines + make_snapshot_lines(
        99, ["P1,A", None]
    )


def flat_files(rng: random.Random) -> list[dict]:
    def generate_valid_csv(line_terminator: str) -> str:
        return line_terminator.join(
            csv_line(cells, ";")
            for cells in [FIELDS, *(_generate_record(rng).values() for _ in range(12))]
        )

    duplicate_csv = "code_projet;total_autorise\nP1;5\nP1;5\n"
    texts = [
        generate_valid_csv("\n"),
        generate_valid_csv("\r\n") + "\r\n",
        duplicate_csv,
        duplicate_csv,
        None,
        "",
        " \n\r\n",
        BOM,
        "code_projet;acteur",
        BOM + "\n  \r\nCode projet;Total autorisé;;\n\nP1;1,5\n \nP2;2.5;x;y\n",
        "acteur;acteur;ACTEUR\na;b;c\na\na;NA;\n",
        "code_projet;acteur\nP1;A\nP2;B;\nP3;C\n",
        'code_projet;acteur\nP1;A\nP2;"cut',
        'code_projet\n"P1"x\nP2\n',
        '"code_projet\nP1\n',
        'code_projet;"act\neur"\nP1;a"b\nP2;x\ry\n"";""\n"P3";z\r',
        'code_projet\n"P1"\r',
        "description_courte\n" + csv_line([LONG_TEXT], ";"),
        'code_projet\n""\n" "\nP1\r\r\n',
        'code_projet;"acteur',
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "same.csv",
            "received_at": BASE_TIMESTAMP,
            "file_text": text,
        }
        for file_id, text in enumerate(texts)
    ]


EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"null",
    b"42",
    b'"text"',
    b"[]",
    b'[{"acteur":"A"}]',
    b"{}",
    b" {}\n",
    b'{"acteur":"A"',
    b'{"acteur":"A"} x',
    b'{"acteur":"A"}{}',
    b'{"acteur":"A"},{}',
    b'{"acteur":"A"},{}]',
    b'{"acteur":"A"}]',
    b"{'acteur':'A'}",
    b'{"acteur":"\xff"}',
    b'{"acteur":"a\nb"}',
    b'{"acteur":"A",}',
    b'{"other":"\\x"}',
    b'{"other":"a\tb"}',
    b"\xef\xbb\xbf{}",
    b'{"total_autorise":+INF}',
    b'{"total_autorise":01}',
    b'{"acteur":"-INF +Infinity","total_autorise":-Infinity,"x":1e+2}',
    b'{"Acteur":"A","Code projet":"P1"}',
    b'{"\\u0061cteur":"A","uuid":"mine","":1}',
    b'{"suivi":{"acteur":"inner"}}',
    b'{"acteur":"first","acteur":"last","code_region":1,"code_region":"x","total_indus":"x","total_indus":2}',
    b'{"acteur":"gone","acteur":null,"code_region":1,"code_region":null}',
    b'{"acteur":NaN,"volet":"NaN","action":"\\"NaN\\"","code_region":NaN,"total_indus":"NaN"}',
    b'{"acteur":true,"volet":[1,"a"],"action":{"k":null},'
    b'"code_region":true,"total_indus":[1],"total_autorise":{"a":{"k":1}}}',
    b'{"code_region":84.0,"duree_du_projet_mois":"84","total_autorise":" 2.5 ","total_indus":1e400}',
    b'{"code_region":2147483648,"duree_du_projet_mois":1E1,'
    b'"total_autorise":123456789012345678901234567890,"total_indus":""}',
    b'{"siret":1234567890123.0,"siren":12345678,"code_epci":"1.2E3"}',
    b'{"siret":-1,"siren":1234567890,"code_epci":1.5}',
    b'{"acteur":"x"}],"z":[1',
    b'{"acteur":"x"}],"_end":""} junk',
    b'{"acteur":"x"},{"_end":""}]}',
    b'{"acteur":"x","total_autorise":{"a":1,"a":2}}',
    b'{"volet":[1,"a"],"action":":{","total_indus" : [{"a":1,"a":2}],"code_region":7,"total_autorise":2.5,"_end":1}',
    b'{"acteur":"x","total_autorise":1%s,"other":1%s}' % (b"0" * 1_100, b"0" * 1_100),
    b'{"acteur":Infinity,"volet": -Infinity,"action":"\\"Infinity\\"","programme":"a:Infinity","total_indus":Infinity}',
]


def make_message(
    offset: int,
    value: bytes | dict | None,
    seconds: float = 0,
    partition: int = 0,
    headers=None,
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "fundings",
        "msg_time": BASE_TIMESTAMP + datetime.timedelta(seconds=seconds),
        "msg_time_type": 0,
        "msg_value": (
            json.dumps(value, ensure_ascii=False).encode()
            if isinstance(value, dict)
            else value
        ),
        "headers": headers,
    }


def topic_messages(rng: random.Random, fundings: list[dict]) -> list[dict]:
    def make_headers(*source_types):
        return [{"key": "source_type", "value": value} for value in source_types] + [
            {"key": "other", "value": b"x"}
        ]

    records = [{field: row.get(field) for field in FIELDS} for row in fundings[:30]]
    for _ in range(120):
        participation_key = {
            "code_projet": rng.choice(["P0", "P0", "P1", "new", "newer"]),
            "acteur": rng.choice(["ab", "ab", "b", None]),
        }
        records.append(_inject_markers(_generate_record(rng) | participation_key, rng))
    payloads = records + records[:10] + EDGE_CASE_PAYLOADS + EDGE_CASE_PAYLOADS[:5]
    header_choices = [make_headers(b"batch")] * 4 + [
        make_headers(b"batch", b"realtime_from_api"),
        make_headers(b"batch", None),
        make_headers(b""),
        [],
        None,
    ]
    messages, elapsed_seconds = [], 0.0
    for offset, payload in enumerate(rng.sample(payloads, len(payloads))):
        elapsed_seconds += rng.choice([0, 0, 0.000001, 1, 5, 10])
        lateness = rng.choice([0] * 8 + [25, 172_800])
        messages.append(
            make_message(
                offset,
                payload,
                elapsed_seconds - lateness,
                rng.choice([0, 0, 0, 0, 1, 2]),
                rng.choice(header_choices),
            )
        )
    return messages


def generate_all_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    fundings = generate_fundings(rng)
    polls, lines = generate_polls_and_lines(rng)
    return {
        "fundings": fundings,
        "funding_writes": funding_writes(rng, fundings),
        "polls": polls,
        "snapshot_lines": lines,
        "flat_files": flat_files(rng),
        "topic_messages": topic_messages(rng, fundings),
    }
