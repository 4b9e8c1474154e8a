"""Tests for parsing and cleaning raw text fields. The malformed values are synthetic."""

import random
import sys
import unicodedata
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from filmloom.catalogue.cleaning import cleaned
from filmloom.functions.bands import RATING_BANDS, decade, verdict
from filmloom.functions.text import WHITE_SPACE, fingerprint, word_count, words
from filmloom.sources.tables import literal_table

CASES = {
    "rating": {
        " 12 ": 12.0,
        "+5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e5": 1e5,
        "\xa07.5\n": 7.5,
        **dict.fromkeys(
            [
                "1d",
                "7.5f",
                "7,5",
                "nan",
                "inf",
                "1e999",
                "0x1p3",
                "1_0",
                "٣",
                ".",
                "\x017",
                "",
                None,
            ]
        ),
    },
    "no_of_votes": {
        "48,210": 48210,
        "12.0": 12,
        "1e5": 100000,
        "1250e-1": 125,
        "-0.0": 0,
        "0e999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "0" * 50 + "7": 7,
        "7." + "0" * 2_000_000: 7,
        "-999999999999999999.0": 1 - 10**18,
        "0.0012e4": 12,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e19",
                "1.5",
                "0.9",
                "9.99",
                "1e-400",
                "1e-999999999",
            ]
        ),
        "1." + "0" * 40 + "1": None,
    },
    "released_year": {
        "1994": 1994,
        "2e3": 2000,
        "2147483648": None,
        "1,994": None,
        "1998.5": None,
        "PG": None,
    },
    "runtime": {
        "142 min": 142.0,
        "2h 10min": 2.0,
        "1,020 min": 1.0,
        "n/a": None,
        "9" * 400: None,
        None: None,
    },
    "gross": {"28,341,469": 28341469.0, "2.5E7": 2.5e7, "$900": None, "30 772": None},
    "genre": {
        "Crime, Drama": "Crime,Drama",
        " War,  Crime ": " War, Crime ",
        None: None,
    },
    "overview": {"\n one\ntwo\r\n": "one two", "": ""},
    "certificate": {None: "Unknown", " ": "", "\tPG ": "PG"},
    "director": {
        WHITE_SPACE + "a b" + WHITE_SPACE: "a b",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
    },
}


def evaluate(spark, expr, input_col, data_type, values):
    df = literal_table(spark, zip(values), f"{input_col} {data_type}").repartition(1)
    return dict(df.select(input_col, expr.alias("result")).collect())


@pytest.mark.parametrize("field", CASES)
def test_cleans_raw_field_values(spark, field):
    assert (
        evaluate(spark, cleaned(field), field, "string", CASES[field]) == CASES[field]
    )


def test_integer_parsing_matches_exact_arithmetic(spark):
    rng, expected = random.Random(2), {}
    for _ in range(3000):
        integer_part, fractional_part = (
            "".join(rng.choices("0000199", k=rng.randint(1, size))) for size in (20, 3)
        )
        text = (
            f"{rng.choice('+-')}{integer_part}.{fractional_part}e{rng.randint(-4, 4)}"
        )
        value = Fraction(text)
        expected[text] = (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )
    assert (
        evaluate(spark, cleaned("no_of_votes"), "no_of_votes", "string", expected)
        == expected
    )


def test_whitespace_constant_matches_unicode_whitespace():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_tokenizes_and_counts_words(spark):
    expected_words = {"É déjà-vu ¿x_1": ["é", "déjà", "vu", "x_1"], "🎬": []}
    assert (
        evaluate(spark, words("text"), "text", "string", expected_words)
        == expected_words
    )
    expected_counts = {"": 0, "  a  b ": 2, "a\xa0b-c": 2}
    assert (
        evaluate(spark, word_count("text"), "text", "string", expected_counts)
        == expected_counts
    )


def test_rating_band_upper_bounds_are_inclusive(spark):
    bands = {
        -1.0: None,
        0.0: None,
        6.5: "low",
        7.5: "medium",
        8.5: "high",
        10.0: "excellent",
        10.1: None,
        None: None,
    }
    assert (
        evaluate(spark, RATING_BANDS.label("rating"), "rating", "double", bands)
        == bands
    )


def test_verdict_lower_bounds_are_inclusive(spark):
    verdicts = {
        8.0: "excellent",
        7.999: "very_good",
        7.0: "very_good",
        6.0: "good",
        5.999: "low",
        None: None,
    }
    assert (
        evaluate(spark, verdict(F.col("rating")), "rating", "double", verdicts)
        == verdicts
    )


def test_decades_round_down(spark):
    decades = {1999: 1990, 2000: 2000, -5: -10, None: None}
    assert evaluate(spark, decade(F.col("year")), "year", "int", decades) == decades


def test_fingerprint_distinguishes_column_boundaries_and_nulls(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("ab", "c"),
    ]
    assert (
        literal_table(spark, rows, "x string, y string")
        .select(fingerprint("x", "y"))
        .distinct()
        .count()
        == 6
    )
