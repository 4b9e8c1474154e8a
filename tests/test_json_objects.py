"""Tests for JSON parsing against Python's ``json`` module. Payloads are synthetic and deliberately corrupted."""

import json
import random
import time

from filmloom.sources.json_objects import read_json_objects
from filmloom.sources.tables import literal_table
from tests.support import assert_same_rows

KEYS = {"first": "A", "second": "B"}
PAYLOADS = [
    '{"A": 1e2, "B": -0.50}',
    '{"A": "true", "B": true}',
    '{"A": "[1]", "B": [1, {"A": 2}]}',
    '{"A": 1, " A\\t": 2, "a": 3, "B": "x", "B": null}',
    '{"\\u0041": "quote \\" slash \\\\ \\u00e9 \\ud83c\\udfac $1 12:", "B": 123456789012345678901234567890}',
    ' \n{"A": "", "B": "=", "end": ""} \r\n',
    '{"A": "' + "long \\n" * 50_000 + '"}',
    "{}",
    "{1: 2}",
    '{"A": 01}',
    '{"A": NaN}',
    '{"A": "abc\\1}',
    '{"A": "line\nbreak"}',
    '{"A": 1} {"A": 2}',
    '{"A": 1},{"end": ""}',
    '{"A": 1}],"more":[{}',
    '{"A": 1},{"end":""}]}',
    '{"A": 1 /* note */}',
    "\N{BYTE ORDER MARK}{}",
    "\xa0",
    "[]",
    '""',
    None,
]


def reference_parse_json(payload: str | None) -> dict:
    def reject_constant(constant):
        raise ValueError(constant)

    if not (payload or "").strip():
        return {"status": "empty", **dict.fromkeys(KEYS)}
    try:
        members = json.loads(
            payload,
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
            object_pairs_hook=tuple,
        )
    except ValueError:
        members = None
    if not isinstance(members, tuple):
        return {"status": "invalid_json", **dict.fromkeys(KEYS)}
    string_values = {
        key.strip(): value if isinstance(value, str) else None for key, value in members
    }
    return {
        "status": "ok",
        **{name: string_values.get(key) for name, key in KEYS.items()},
    }


def generate_corrupted_payload(rng: random.Random) -> str:
    payload = rng.choice(PAYLOADS[:6])
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(payload))
        inserted = rng.choice([*'"\\,:{}]1-.e ', ""])
        payload = payload[:position] + inserted + payload[position + rng.randrange(2) :]
    return payload


def test_parsing_matches_json_module(spark):
    rng = random.Random(11)
    payloads = [*PAYLOADS, *(generate_corrupted_payload(rng) for _ in range(3000))]
    expected = [
        {"copy": payload, **reference_parse_json(payload)} for payload in payloads
    ]
    # An unpaired surrogate cannot be encoded as UTF-8; Spark replaces it with a question mark.
    for row in expected:
        row.update(
            {
                name: text.encode(errors="replace").decode()
                for name, text in row.items()
                if text
            }
        )
    df = literal_table(
        spark, zip(payloads, payloads), "copy string, payload string"
    ).repartition(2)
    assert_same_rows(read_json_objects(df, "payload", KEYS), expected)


def test_pathological_payloads_are_rejected_within_time_limit(spark):
    size = 500_000
    payloads = [
        '{"A":' + "1" * size + ":",
        "[" * size,
        '{"A":"' + '\\"' * size,
        '{"A":1' + " " * size + ":",
    ]
    start_time = time.monotonic()
    rows = read_json_objects(
        literal_table(spark, zip(payloads), "payload string"), "payload", KEYS
    ).collect()
    assert [row.status for row in rows] == ["invalid_json"] * len(payloads)
    assert time.monotonic() - start_time < 120
