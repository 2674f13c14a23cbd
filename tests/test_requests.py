"""Tests for request decoding and encoding, using synthetic bodies, many deliberately malformed."""

import json
import math
import random
import re
from decimal import Decimal

import pytest

from aftermath import schemas
from aftermath.jobs.requests import encode_entries, validate_entries, validate_requests
from aftermath.operators.requests import decode_requests, fill_defaults
from aftermath.schemas import DIMENSIONS, LOSS, REQUEST_FIELDS, USERS, YEAR
from tests.made_up import DEFAULT_REQUEST
from tests.support import (
    assert_same_rows,
    make_dataframe,
    index_by_key,
    records,
    table_rows,
)


def decode_in_python(body: str | None) -> dict:
    try:
        payload = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=Decimal
        )
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        errors = [{"field": "body", "rule": "malformed"}]
        return {"is_object": False, **dict.fromkeys(REQUEST_FIELDS), "errors": errors}
    fields = {name: coerce_field(name, payload.get(name)) for name in REQUEST_FIELDS}
    violations = {
        name: rule(name, fields[name]) if name in payload else "missing"
        for name in fields
    }
    errors = [
        {"field": name, "rule": violation}
        for name, violation in violations.items()
        if violation
    ]
    return {"is_object": True, **fields, "errors": errors}


def coerce_field(name: str, value: object) -> object:
    if name in DIMENSIONS:
        return value if isinstance(value, str) else None
    exponent_pattern = "([eE][+-]?[0-9]+)?" if name == LOSS else ""
    number_pattern = rf" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+){exponent_pattern} *"
    if (
        isinstance(value, bool)
        or isinstance(value, str)
        and re.fullmatch(number_pattern, value)
    ):
        value = Decimal(value)
    if not isinstance(value, Decimal):
        return None
    if name == LOSS:
        return float(value)
    limit = 2**31 if name == YEAR else 2**63
    is_valid_integer = (
        value.is_finite() and -limit <= value < limit and value == int(value)
    )
    return int(value) if is_valid_integer else None


def rule(name: str, value: object) -> str | None:
    if value is None:
        return "type"
    if name in DIMENSIONS:
        return "empty" if value == "" else None
    return None if (2015 <= value <= 2030 if name == YEAR else value >= 0) else "range"


def assert_decoding_matches_reference(spark, bodies: list[str | None]) -> None:
    rows = [{"number": index, "body": body} for index, body in enumerate(bodies)]
    decoded_df = decode_requests(make_dataframe(spark, rows, "number int, body string"))
    assert_same_rows(
        records(decoded_df), [row | decode_in_python(row["body"]) for row in rows]
    )


def test_decoding_matches_reference_on_sample_requests(spark, medium_dir):
    assert_decoding_matches_reference(
        spark, [row["body"] for row in table_rows(medium_dir, "request_bodies")]
    )


def test_decoding_matches_reference_on_adversarial_bodies(spark):
    values = [
        *(
            "+INF",
            "-INF",
            "+Infinity",
            "-NaN",
            "nan",
            "01",
            "1.",
            ".5",
            "+1",
            "1e",
            "--1",
            "-0",
        ),
        *(
            "tru",
            "nulll",
            "'x'",
            '"a\tb"',
            '"\\x"',
            '"\\u12"',
            '"null:"',
            '":5"',
            '"{"',
            '"\\\\"',
        ),
        *(
            "[1,]",
            "[1 x]",
            '{"a": 1,}',
            '{"a": {"b": 1, "b": 2}}',
            "{1: 2}",
            "{null: 2}",
            "1 2",
        ),
        *(
            "9007199254740993.0",
            "2024." + "0" * 30 + "1",
            "1" * 2000,
            '"\\ud842\\udfb7"',
        ),
        *(
            "/* note */ 1",
            "\x0b1",
            "\u00a01",
            "[" * 200 + "]" * 200,
            '"' + '\\"' * 50_000 + '"',
        ),
    ]
    values += [
        "1e999",
        "NaN",
        "Infinity",
        "null",
        "true",
        "5",
        "2024.0",
        '"7"',
        '"1 2"',
        '"A"',
    ]
    valid_body = json.dumps(DEFAULT_REQUEST)
    bodies = [
        f'{prefix}"{key}": {value}}}'
        for prefix in ("{", valid_body[:-1] + ", ")
        for key in (YEAR, USERS, LOSS, "country", "x")
        for value in values
    ]
    suffixes = [
        "]",
        "]}",
        ', {"last": ""}]}',
        ", {}",
        '], "items": [{}',
        ",",
        " ",
        "\n",
        "\x00",
        '"',
    ]
    bodies += [
        body + suffix for body in ('{"year": 2020}', valid_body) for suffix in suffixes
    ]
    bodies += [
        '{"\\u0079ear": 2020}',
        '{"year": 1, "year": null}',
        "\ufeff{}",
        '{"corrupt": "x"}',
    ]
    bodies += [
        '{"last": ""}',
        '{"x": {"year": 2020}}',
        '{"country": "' + '\\"' * 50_000,
    ]
    assert_decoding_matches_reference(spark, bodies)


def test_decoding_matches_reference_on_fuzzed_bodies(spark):
    rng = random.Random(3)
    valid_body = json.dumps(
        {**DEFAULT_REQUEST, "country": 'A"\\b', "tags": [1, {"k": None}, True]}
    )
    nested_body = (
        '{"year": [1, {"a": "b"}], "country": {"c": [2, "d"]}, "attack_type": "e"}'
    )

    def generate_fuzzed_body() -> str:
        body = rng.choice([valid_body, nested_body])
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(body))
            inserted = rng.choice([*'{}[]",:\\ \t0.e-x', ""])
            body = body[:offset] + inserted + body[offset + rng.randrange(2) :]
        return body

    assert_decoding_matches_reference(
        spark, [generate_fuzzed_body() for _ in range(20_000)]
    )


def test_each_rejected_request_is_written_once_with_its_body(
    spark, awkward_dir, tmp_path
):
    bodies = {
        row["request_id"]: row["body"]
        for row in table_rows(awkward_dir, "request_bodies")
    }
    requests_path = f"{awkward_dir}/request_bodies.parquet"
    out = validate_requests(spark, requests=requests_path, output=str(tmp_path))
    rejected = index_by_key(out.read("rejected_requests"), "request_id")
    assert {key: row["body"] for key, row in rejected.items()} == {
        key: body for key, body in bodies.items() if decode_in_python(body)["errors"]
    }


def test_each_entry_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    entries_path = f"{awkward_dir}/form_entries.parquet"
    out = validate_entries(spark, entries=entries_path, output=str(tmp_path))
    valid = index_by_key(out.read("valid_entries"), "entry_id")
    invalid = index_by_key(out.read("invalid_entries"), "entry_id")
    assert sorted([*valid, *invalid]) == list(range(202))
    assert valid[200][LOSS] == math.inf
    assert invalid[201]["errors"] == [
        {"field": name, "rule": "missing"} for name in REQUEST_FIELDS
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_entry_encoding_round_trips(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    out = encode_entries(
        spark, entries=f"{data_dir}/form_entries.parquet", output=str(tmp_path)
    )
    complete_entries = [
        entry
        for entry in table_rows(data_dir, "form_entries")
        if None not in entry.values() and math.isfinite(entry[LOSS])
    ]
    bodies = {
        key: row["body"]
        for key, row in index_by_key(out.read("bodies"), "entry_id").items()
    }
    assert {key: list(json.loads(body).items()) for key, body in bodies.items()} == {
        entry["entry_id"]: [(name, entry[name]) for name in REQUEST_FIELDS]
        for entry in complete_entries
    }
    decoded_df = decode_requests(out.read("bodies")).select("entry_id", *REQUEST_FIELDS)
    assert_same_rows(records(decoded_df), complete_entries)
    lines = [row["body"] for row in records(out.read("request_lines"))]
    assert sorted(lines) == sorted(bodies.values())


def test_long_keys_and_deep_nesting_are_accepted_unless_invalid(spark):
    nested_value = "[" * 1500 + '{"a": ":["}' + "]" * 1500
    long_key = "k\\n" * 30_000
    expected = {
        f'"{long_key}": 1': [],
        f'"extra": {nested_value}, "{long_key}": {{"{long_key}": 1}}': [],
        f'"country": {nested_value}': ["type"],
        f'"country": {nested_value}, "country": "x"': [],
        f'"extra": {nested_value[:-1]}': ["malformed"],
        f'"{long_key}\\q": 1': ["malformed"],
        f'"extra": ["{long_key}": 1]': ["malformed"],
    }
    bodies = [
        {"end": suffix, "body": f"{json.dumps(DEFAULT_REQUEST)[:-1]}, {suffix}}}"}
        for suffix in expected
    ]
    decoded = index_by_key(
        decode_requests(make_dataframe(spark, bodies, "end string, body string")), "end"
    )
    violations = [
        [error["rule"] for error in decoded[suffix]["errors"]] for suffix in expected
    ]
    assert violations == list(expected.values())


def test_dimension_without_known_categories_stays_null(spark):
    entries_df = make_dataframe(spark, [{"entry_id": 1}], schemas.FORM_ENTRIES)
    incidents_df = make_dataframe(
        spark, [{"country": "b"}, {"country": "Z"}], schemas.INCIDENT_RECORDS
    )
    filled_row = fill_defaults(entries_df, incidents_df).first()
    assert (filled_row.country, filled_row.attack_type, filled_row.year) == (
        "Z",
        None,
        2024,
    )
    assert filled_row.filled_count == 4
