"""Tests for JSON error detection against Python's ``json`` module. Payloads are synthetic and deliberately corrupted."""

import json
import random

import pytest

from filmloom.sources.json_faults import find_json_error

VALID_JSON = (
    ' {"a": [1, -0.5e+3, true, null, {}, []], "é\\u00e9\\n": {"b": "x", "c": false}}'
)


@pytest.mark.parametrize(
    ("payload", "fault"),
    [
        ("12", ("not_an_object", None)),
        (' ["a"] ', ("not_an_object", None)),
        ("[1] x", ("bad_syntax", 4)),
        ("{} {}", ("trailing_text", 3)),
        ("{'a': 1}", ("bad_syntax", 1)),
        ('{"😀": 1,}', ("bad_syntax", 8)),
        ('{"a": 01}', ("bad_syntax", 7)),
        ('{"a": NaN}', ("bad_syntax", 6)),
        ('{"a": "b\n', ("bad_syntax", 6)),
        ("{tru", ("bad_syntax", 1)),
        ('{"a": [}', ("bad_syntax", 7)),
    ],
)
def test_reports_error_reason_and_offset(payload, fault):
    assert find_json_error(payload) == fault


def test_every_proper_prefix_of_an_object_is_reported_as_truncated():
    assert [find_json_error(VALID_JSON[:end]) for end in range(len(VALID_JSON))] == [
        ("cut_off", end) for end in range(len(VALID_JSON))
    ]


def test_syntax_validation_matches_json_module():
    rng = random.Random(1)
    for _ in range(20_000):
        start = rng.randrange(len(VALID_JSON))
        corrupted = (
            VALID_JSON[:start]
            + rng.choice([*'{}[]",:\\.e-0 ', ""])
            + VALID_JSON[start + rng.randrange(3) :]
        )
        try:
            is_json = isinstance(json.loads(f"[{corrupted}]"), list)
        except ValueError:
            is_json = False
        assert (find_json_error(f"[{corrupted}]")[0] == "not_an_object") == is_json
