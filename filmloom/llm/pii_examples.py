"""Generate synthetic labelled sentences to train the PII detector when no annotated corpus is available.

Real PII should not be collected for training, so positive examples are generated from format strings, and hard
negatives from the formats of similar non-PII values. In a format, ``#`` is any digit, ``%`` a digit from 2 to 9,
``~`` a hexadecimal digit, ``?`` a lowercase letter and ``^`` an uppercase letter.
"""

from __future__ import annotations

import json
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.llm.columns import with_computed_columns
from filmloom.llm.pii_candidates import extract_digits, iban_remainder, luhn_remainder
from filmloom.llm.spans import make_span

_WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
}
_NEUTRAL_PREFIXES = ("", "and ", "it is ", "use ", "here: ", "with the ")
_NEUTRAL_SUFFIXES = ("", ".", ", and so on", " today", " or else")


class _ExampleTemplate(NamedTuple):
    """A sentence template with a prefix, value and suffix. A ``kind`` of ``None`` marks a negative example."""

    kind: str | None
    formats: tuple[str, ...]
    leads: tuple[str, ...] = _NEUTRAL_PREFIXES
    tails: tuple[str, ...] = _NEUTRAL_SUFFIXES
    checksum: bool = False


_PHONE_FORMATS = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "0# ## ## ## ##",
    "(0##) #### ####",
    "1-%##-%##-####",
)
_BARE_NUMBER_FORMATS = (
    "%##-####",
    "%#########",
    "0### ######",
    "0###/#######",
    "%## ### ###",
    "%########",
    "%## %## ####",
)
_CARD_FORMATS = (
    "4###############",
    "5### #### #### ####",
    "4###-####-####-####",
    "5###.####.####.####",
    "4############",
)
_IBAN_FORMATS = (
    "DE00 #### #### #### #### ##",
    "FR00" + "#" * 23,
    "GB00 ^^^^ #### #### #### ##",
    "NL00^^^^##########",
)
_BRACKETED_EMAIL_FORMATS = (
    "????? [at] ?????? [dot] com",
    "???.?????(at)?????.de",
    "?????? @ ????.org",
    "???{at}???.??",
)
_DATE_FORMATS = (
    "19##-0%-1#",
    "1#/0%/19##",
    "2#.0%.200#",
    "0%/2#/19##",
    "%/1#/##",
    "201#-0%-2#",
)
_ID_PREFIXES = ("SSN ", "social security number ", "Passport: ")
_NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "serial: ",
    "ticket ",
    "tracking code ",
    "build ",
    "SKU ",
    "total ",
)
_EXAMPLE_TEMPLATES = (
    _ExampleTemplate("spelled_email", _BRACKETED_EMAIL_FORMATS),
    _ExampleTemplate(
        "spelled_email",
        (
            "?????? at ????? dot com",
            "????.???## at ???? dot co dot uk",
            "???? AT ?????? DOT org",
        ),
    ),
    _ExampleTemplate(
        "spelled_email",
        ("????? at ??????.com", "????.?? at ????.net"),
        ("Email: ", "write to ", "contact "),
    ),
    _ExampleTemplate(
        None,
        (
            "more at ??????.com",
            "online at www.?????.org",
            "?? at ????.??????",
            "??? at ??? dot ???????",
        ),
    ),
    _ExampleTemplate("local_phone", _PHONE_FORMATS),
    _ExampleTemplate(
        "local_phone",
        _PHONE_FORMATS + _BARE_NUMBER_FORMATS,
        ("Tel. ", "phone: ", "call me on ", "Fax ", "mobile number is "),
    ),
    _ExampleTemplate(
        None,
        _BARE_NUMBER_FORMATS
        + ("19##-20##", "%# %# %# %#", "#.#######", "%.#.#.####", "1##.%#.1##.%#"),
    ),
    _ExampleTemplate(
        None,
        _PHONE_FORMATS[1:3] + _BARE_NUMBER_FORMATS + _CARD_FORMATS + ("%##-##-####",),
        _NON_PII_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        ("% ### ###", "%#.###.###", "%######", "%## ### ###"),
        tails=(" people", " USD", " bytes", " views"),
    ),
    _ExampleTemplate(
        None,
        ("978-#-###-#####-#", "978##########", "#.##.#.####"),
        ("ISBN ", "version ", "see ", ""),
    ),
    _ExampleTemplate("card_number", _CARD_FORMATS, checksum=True),
    _ExampleTemplate(
        "card_number",
        _CARD_FORMATS,
        ("card ", "Visa: ", "my card number is ", "Mastercard no. "),
    ),
    _ExampleTemplate(
        None,
        _CARD_FORMATS + ("%###############", "1############", "%#################"),
    ),
    _ExampleTemplate("national_id", ("%##-##-####",)),
    _ExampleTemplate(
        "national_id", ("%##-##-####", "%## ## ####", "%########"), _ID_PREFIXES
    ),
    _ExampleTemplate(
        "iban", _IBAN_FORMATS, (*_NEUTRAL_PREFIXES, "IBAN ", "account: "), checksum=True
    ),
    _ExampleTemplate(
        None,
        _IBAN_FORMATS + ("^^##^^^^####", "^^## #### ####"),
        _NEUTRAL_PREFIXES + _NON_PII_PREFIXES,
    ),
    _ExampleTemplate(
        "ipv6",
        (
            "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
            "2~~~:~~~::~~~~:~~",
            "fe80::~~~:~~~~:~~~~:~~~~",
        ),
    ),
    _ExampleTemplate(None, ("1#:2#:3#", "%:1#:0#", "#:#:#", "0#:4#:1#:2#")),
    _ExampleTemplate(
        "birth_date",
        _DATE_FORMATS,
        ("born ", "was born on ", "Date of birth: ", "DOB ", "geboren am "),
    ),
    _ExampleTemplate(
        None, _DATE_FORMATS, (*_NEUTRAL_PREFIXES, "released on ", "updated ")
    ),
)


def generate_labelled_examples(
    spark: SparkSession, num_examples: int = 8_000
) -> DataFrame:
    """``count`` rows of ``text`` and the ``spans`` of personal data in it; always the same rows."""
    template_schema = "kind string, formats array<string>, leads array<string>, tails array<string>, checksum boolean"
    templates = F.from_json(
        F.lit(json.dumps([template._asdict() for template in _EXAMPLE_TEMPLATES])),
        f"array<struct<{template_schema}>>",
    )
    template_rows = with_computed_columns(
        spark.range(num_examples, numPartitions=4),
        form=templates[(F.col("id") % len(_EXAMPLE_TEMPLATES)).cast("int")],
    )
    examples = with_computed_columns(
        template_rows.select("id", "form.*"),
        value=_fill_wildcards(_choose_by_hash(F.col("formats"), F.lit(-1))),
        lead=_choose_by_hash(F.col("leads"), F.lit(-2)),
        tail=_choose_by_hash(F.col("tails"), F.lit(-3)),
    )
    value = F.when(
        F.col("checksum"), _with_checksum(F.col("kind"), F.col("value"))
    ).otherwise(F.col("value"))
    value_span = make_span(
        F.col("kind"), F.length("lead"), F.length("lead") + F.length("value")
    )
    spans = F.filter(F.array(value_span), lambda span: span["kind"].isNotNull())
    return examples.select(
        F.concat("lead", value, "tail").alias("text"), spans.alias("spans")
    )


def _choose_by_hash(choices: Column, salt: Column) -> Column:
    return choices[F.pmod(F.hash("id", salt), F.size(choices))]


def _fill_wildcards(value_format: Column) -> Column:
    def fill_character(symbol: Column, index: Column) -> Column:
        replacements = [
            F.when(
                symbol == wildcard, _choose_by_hash(F.split(F.lit(alphabet), ""), index)
            )
            for wildcard, alphabet in _WILDCARDS.items()
        ]
        return F.coalesce(*replacements, symbol)

    return F.array_join(F.transform(F.split(value_format, ""), fill_character), "")


def _with_checksum(kind: Column, value: Column) -> Column:
    iban_check_digits = F.lpad((98 - iban_remainder(value)).cast("string"), 2, "0")
    payload = F.left(value, F.length(value) - 1)
    luhn_check_digit = F.pmod(
        -luhn_remainder(F.concat(extract_digits(payload), F.lit("0"))), F.lit(10)
    ).cast("string")
    return F.when(kind == "iban", F.overlay(value, iban_check_digits, 3)).otherwise(
        F.concat(payload, luhn_check_digit)
    )
