"""Synthetic test data, including deliberately corrupted text."""

import json
import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

from aftermath import schemas
from aftermath.queries.folder import TABLES
from aftermath.schemas import (
    DIMENSIONS,
    HOURS,
    INCIDENT_FIELDS,
    LOSS,
    REQUEST_FIELDS,
    USERS,
    YEAR,
)
from tests.support import write_table

DEFAULT_REQUEST = {
    "country": "Norland",
    YEAR: 2024,
    "attack_type": "Ransomware",
    "target_industry": "Schools",
    LOSS: 50.0,
    USERS: 100_000,
    "attack_source": "Insider",
    "vulnerability_type": "Old Patch",
    "defense_mechanism": "Backups",
}

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "\u3000\x1f",
        "NA",
        "None",
        "null",
        "a",
        "Z",
        "\u00c9",
        "E\u0301",
        "\uffee",
    ),
    *(
        "\U00020bb7",
        " Ransomware\u00a0",
        "ransomware",
        "Ransomware\u200b",
        "\ufeffRansomware",
    ),
    *(
        'a,"b"',
        '"',
        '""',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "only\rcr",
        "#1",
        "x:y",
    ),
    "note " * 1500,
]

_EDGE_CASE_NUMBERS = {
    YEAR: [None, 1970, 2014, 2015, 2030, 2031, -(2**31), 2**31 - 1],
    LOSS: [None, nan, -1.0, 0.0, 2.675, 1e9],
    USERS: [None, -1, 0, 1, 3_000_000_000, 2**53],
    HOURS: [None, nan, -1.0, 0.0, 168.0],
}

_NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "inf",
        "1e999",
        "N/A",
        "12,000",
        "$1M",
        "1d",
        "0x10",
        "\u0663",
        "-1",
    ),
    *(
        "2020.0",
        "2020.5",
        "+2.02E3",
        " 2021 ",
        "\t2022\u2003",
        ".5",
        "7.",
        "0",
        "99999999999",
    ),
    *("9223372036854775807", "9223372036854775808"),
]

_JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "5",
        "-1",
        "2024.0",
        "2024.5",
        "2.024e3",
        "1e999",
        "1e305",
        "NaN",
    ),
    *(
        "Infinity",
        "-Infinity",
        '"2024"',
        '" 2024.0 "',
        '"2.024e3"',
        '"NaN"',
        '""',
        '" "',
        '"true"',
    ),
    *(
        "[2024]",
        '{"year": 1, "year": 2}',
        "3000000000",
        "9223372036854775808",
        '"\\u00e9\\n\\""',
    ),
]

_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    '{"year": 20',
    "{'year': 2020}",
]


def make_timestamp(minutes: float) -> datetime:
    """Return a timestamp `minutes` after a fixed base time, one hour before midnight UTC."""
    return datetime(2026, 1, 1, 23, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def make_incident(incident_id: int, **overrides: object) -> dict:
    return {
        "incident_id": incident_id,
        **DEFAULT_REQUEST,
        HOURS: 40.0,
        "updated_at": make_timestamp(0),
        **overrides,
    }


def make_report(
    report_id: int, incident_id: int | None, minutes: float, **overrides: object
) -> dict:
    string_fields = {name: str(make_incident(0)[name]) for name in INCIDENT_FIELDS}
    ids = {"report_id": report_id, "incident_id": incident_id}
    return {**ids, "reported_at": make_timestamp(minutes), **string_fields, **overrides}


def request(
    request_id: int, minutes: float = 0, caller_id: int | None = 1, **overrides
) -> dict:
    body = json.dumps({**DEFAULT_REQUEST, **overrides})
    return {
        "request_id": request_id,
        "caller_id": caller_id,
        "sent_at": make_timestamp(minutes),
        "body": body,
    }


def score(
    score_id: int, incident_id: int | None, minutes: float, raw_hours, release_id=1
) -> dict:
    ids = {"score_id": score_id, "incident_id": incident_id, "release_id": release_id}
    return {**ids, "scored_at": make_timestamp(minutes), "raw_hours": raw_hours}


def make_csv_lines(*files: list[str]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in {**TABLES, "incidents": schemas.INCIDENTS}.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, ties, duplicates and extreme values, plus a skewed key."""
    rng = random.Random(seed)
    incidents = [
        _make_edge_case_incident(rng, incident_id) for incident_id in range(400)
    ]
    incidents += [
        make_incident(400, **{LOSS: inf}),
        make_incident(401, year=2016, **{HOURS: inf}),
    ]
    tables = {
        "incidents": incidents,
        "clustered_incidents": _make_clustered_incidents(rng, incidents),
        "cluster_profiles": _make_stored_profiles(),
        "incident_csv_lines": _make_csv_export(rng, schemas.INCIDENT_RECORDS.names),
        "clustered_csv_lines": _make_csv_export(rng, schemas.CLUSTERED_INCIDENTS.names),
        "profile_csv_lines": _make_csv_export(rng, schemas.CLUSTER_PROFILES.names),
        "incident_reports": _add_duplicates(rng, _make_reports(rng)),
        "request_bodies": _add_duplicates(
            rng, [_make_request(rng, request_id) for request_id in range(400)]
        ),
        "form_entries": [
            {**_make_edge_case_incident(rng, 0), "entry_id": n} for n in range(200)
        ]
        + [{**DEFAULT_REQUEST, LOSS: inf, "entry_id": 200}, {"entry_id": 201}],
        "raw_scores": _add_duplicates(
            rng, [_make_score(rng, score_id) for score_id in range(900)]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_incident(rng: random.Random, incident_id: int) -> dict:
    row = {
        name: rng.choice([DEFAULT_REQUEST[name], DEFAULT_REQUEST[name], "B", "C"])
        for name in DIMENSIONS
    }
    row[YEAR] = rng.choice([2019, 2020, 2022, 2023])
    row[LOSS] = round(rng.lognormvariate(1, 2), 1)
    row[USERS] = int(rng.lognormvariate(6, 3))
    row[HOURS] = float(rng.randrange(10, 60))
    for name in INCIDENT_FIELDS:
        if rng.random() < 0.15:
            row[name] = rng.choice(_EDGE_CASE_NUMBERS.get(name, EDGE_CASE_STRINGS))
    return make_incident(
        incident_id,
        **row,
        updated_at=rng.choice(
            [None, make_timestamp(0), make_timestamp(60), make_timestamp(120)]
        ),
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and repeat the first row to fill about a third of the table."""
    return rows + rng.sample(rows, 20) + [rows[0]] * (len(rows) // 2)


def _make_clustered_incidents(rng: random.Random, incidents: list[dict]) -> list[dict]:
    rows = rng.choices(incidents, k=350)
    rows += [_make_edge_case_incident(rng, rng.randrange(350, 450)) for _ in range(60)]
    profile_names = [None, "Quiet", "quiet", "Loud", "Loud "]
    return [make_incident(999, risk_profile_id=9)] + [
        {
            **row,
            "risk_profile_id": rng.choice([None, 0, 0, 0, 1, 2, 2**40]),
            "risk_profile_name": rng.choice(profile_names),
        }
        for row in rows
    ]


def _make_stored_profiles() -> list[dict]:
    rows = [
        (0, "Quiet", 10, 0.5, 20.0, "B"),
        (1, "Loud", None, 40.0, 90_000.0, None),
        (3, None, 0, 40.0, 90_000.0, "C"),
        (4, "Wide", 3, 1.0, 5e6, "C"),
        (5, "Far", 1, 1e200, 1e300, "C"),
        (6, "Blank", 0, None, None, None),
        (7, "Broken", 1, nan, -1.0, "B"),
        (9, "Single", 1, 50.005, 100_000.0, "Ransomware"),
    ]
    return [dict(zip(schemas.CLUSTER_PROFILES.names, row)) for row in rows]


def _make_csv_export(rng: random.Random, columns: list[str]) -> list[dict]:
    texts = [
        text
        for text in EDGE_CASE_STRINGS + _NUMERIC_STRINGS
        if text and text.isprintable()
    ]

    def format_field(text: str) -> str:
        skip_quoting = (
            "," not in text and not text.startswith('"') and rng.random() < 0.7
        )
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    def make_file_lines(header: list[str]) -> list[str]:
        field_counts = rng.choices(
            [len(header) - 2, len(header), len(header) + 1], [1, 8, 1], k=40
        )
        data_rows = [
            rng.choices([*texts, *["2020", "3", ""] * 8], k=count)
            for count in field_counts
        ]
        malformed_lines = ["", '1,"cut off', '"a""', 'in"side,"closed"early', " "]
        return [
            ",".join(map(format_field, row)) for row in [header, *data_rows]
        ] + malformed_lines

    shuffled_columns = rng.sample(columns, len(columns))
    headers = [
        columns,
        shuffled_columns,
        ["", *columns[1:], "note", columns[2]],
        columns[:3],
    ]
    headerless_line = {"file_id": 99, "line_no": 2, "line_text": "1,2"}
    return [
        *make_csv_lines(
            *map(make_file_lines, headers), [",".join(columns)], ['"cut off', "1"]
        ),
        headerless_line,
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    def make_overrides() -> dict:
        base_overrides = {
            LOSS: str(rng.randrange(100)),
            "attack_type": rng.choice(["B", " C"]),
        }
        return base_overrides | {
            name: rng.choice(
                EDGE_CASE_STRINGS if name in DIMENSIONS else _NUMERIC_STRINGS
            )
            for name in INCIDENT_FIELDS
            if rng.random() < 0.12
        }

    def sample_incident_id() -> int | None:
        return rng.choices([None, 5, rng.randrange(300, 500)], [1, 6, 12])[0]

    minutes = [0, 60, 120, 1500.000001]
    rows = [
        make_report(n, sample_incident_id(), rng.choice(minutes), **make_overrides())
        for n in range(500)
    ]
    return [*rows, make_report(500, 400, 5000, year="2017")]


def _make_request(rng: random.Random, request_id: int) -> dict:
    values = _make_edge_case_incident(rng, 0)
    json_fields = [
        (
            name,
            (
                rng.choice(_JSON_VALUES)
                if rng.random() < 0.06
                else json.dumps(values[name])
            ),
        )
        for name in REQUEST_FIELDS
        if rng.random() < 0.99
    ]
    extra_key = rng.choice([YEAR, LOSS, LOSS, "Year", "ticket", "country"])
    json_fields.append((extra_key, rng.choice(_JSON_VALUES)))
    rng.shuffle(json_fields)
    body = (
        "{"
        + rng.choice([",", ",\n "]).join(f'"{k}": {value}' for k, value in json_fields)
        + "}"
    )
    if rng.random() < 0.1:
        body = rng.choice([*_MALFORMED_BODIES, f"[{body}]", f"{body} x", body + body])
    caller_id = rng.choice([None, 1, 1, 2])
    envelope = request(request_id, rng.choice([0, 59.9999, 60, 1500]), caller_id)
    return {**envelope, "body": body}


def _make_score(rng: random.Random, score_id: int) -> dict:
    edge_case_hours = [
        None,
        nan,
        inf,
        -inf,
        -3.2,
        0.0,
        2.675,
        3.0,
        3.004,
        12.0,
        36.125,
        168.0,
        1234.5,
    ]
    raw_hours = (
        rng.choice(edge_case_hours) if rng.random() < 0.4 else rng.uniform(0, 200)
    )
    incident_id = rng.choices([None, 5, rng.randrange(300, 420)], [1, 6, 12])[0]
    return score(
        score_id, incident_id, rng.choice([0, 60, 1500]), raw_hours, rng.randrange(5)
    )
