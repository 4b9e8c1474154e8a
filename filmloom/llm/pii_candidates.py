"""Where personal data may stand in a text, and the features by which a classifier can tell."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm.columns import bind_once, cut, to_fixed_width, with_computed_columns
from filmloom.llm.spans import SpanPattern

_CHARS_BEFORE, _CHARS_AFTER = 40, 12


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from ``value``."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid payment card number."""
    reversed_digits = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0),
        lambda digit: F.ascii(digit) - 48,
    )
    weighted = F.transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    return F.aggregate(
        weighted, F.lit(0), lambda acc, term: (acc + term + (term > 9).cast("int")) % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    rotated = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[0-9A-Z]"),
        0,
    )
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


# Formats that are PII regardless of context. The lookbehinds and possessive quantifiers do not change the matches:
# they keep matching linear in time and avoid stack overflows on very long runs of letters or digits.
BASE_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanPattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    SpanPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(10, 15),
    ),
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds candidates matching ``regex`` at word boundaries. ``cues`` matches keywords that often precede them."""

    kind: str
    regex: str
    cues: str

    def spans(self, text: Column) -> Column:
        """Return the candidate spans in ``text``."""
        return SpanPattern(
            self.kind, rf"(?<![\p{{L}}0-9])(?:{self.regex})(?![\p{{L}}0-9])"
        ).spans(text)


_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        rf"(?i)[a-z0-9._+-]{{1,64}}+{_AT_PATTERN}(?:[a-z0-9-]{{1,63}}+{_DOT_PATTERN}){{1,4}}[a-z]{{2,12}}",
        "e-?mail|mail|contact|write to|reach|correo|courriel",
    ),
    CandidateGenerator(
        "local_phone",
        r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}",
        "tel|t.l.phone|phone|call|mobile|cell|fax|telefon|handy|tel.fono",
    ),
    CandidateGenerator(
        "card_number",
        r"[0-9](?:[ .-]?[0-9]){12,18}",
        "card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
        "ssn|social security|tax id|passport|national id",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        "iban|account|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "ipv6",
        r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
        "ip|ipv6|address|host|client",
    ),
    CandidateGenerator(
        "birth_date",
        r"[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}",
        "born|birth|birthday|dob|geboren|naissance",
    ),
)
# Keywords that precede non-PII numbers, units that follow them, and common top-level domains.
_NON_PII_CUES = "order|invoice|version|build|isbn|doi|serial|sku|ticket|tracking|total|price|released|updated|see"
_UNIT_PATTERN = r"^ ?(?:[%$€£]|(?:usd|eur|km|kg|ms|bytes|people|units|views)\b)"
_COMMON_TLD_PATTERN = r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$"


def with_candidates(texts: DataFrame) -> DataFrame:
    """Add the ``candidates`` found in ``text``, which may overlap, and a ``features`` vector for each."""
    text = F.col("text")
    texts_with_candidates = with_computed_columns(
        texts,
        candidates=F.concat(
            *[generator.spans(text) for generator in CANDIDATE_GENERATORS]
        ),
    )
    fixed_width_text = F.when(F.size("candidates") > 0, to_fixed_width(text))
    feature_vectors = bind_once(
        fixed_width_text,
        lambda bound_text: F.transform(
            "candidates", lambda span: _build_feature_vector(span, bound_text)
        ),
    )
    return with_computed_columns(texts_with_candidates, features=feature_vectors)


def _build_feature_vector(span: Column, fixed_width_text: Column) -> Column:
    def assemble_features(left_context: Column) -> Column:
        right_context = F.lower(
            cut(fixed_width_text, span["end"], span["end"] + _CHARS_AFTER)
        )
        kind_one_hot = [
            span["kind"] == generator.kind for generator in CANDIDATE_GENERATORS
        ]
        features = [
            *kind_one_hot,
            *_extract_format_features(span["value"]),
            *_extract_context_features(span["kind"], left_context, right_context),
        ]
        return F.array(*[feature.cast("double") for feature in features])

    return bind_once(
        F.lower(cut(fixed_width_text, span["start"] - _CHARS_BEFORE, span["start"])),
        assemble_features,
    )


def _extract_format_features(value: Column) -> list[Column]:
    return [
        F.length(value),
        *[
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[A-Za-z]", " ", "-", r"\.", ":", r"[\[({]")
        ],
        F.length(F.regexp_extract(value, "[0-9A-Za-z]+", 0)),
        F.length(F.regexp_extract(value, "[0-9A-Za-z]+$", 0)),
        F.ascii(extract_digits(value)),
        value.rlike("::|[0-9A-Fa-f]{3}:"),
        value.rlike(_COMMON_TLD_PATTERN),
        luhn_remainder(extract_digits(value)) == 0,
        iban_remainder(value) == 1,
    ]


def _extract_context_features(
    kind: Column, left_context: Column, right_context: Column
) -> list[Column]:
    def get_cue_distance(cues: str) -> Column:
        """Return the number of characters since the last cue, or ``_CHARS_BEFORE`` if there is none."""
        cue_end = F.length(
            F.regexp_extract(left_context, rf"(?sU)^.*\b(?:{cues})\b", 0)
        )
        return F.when(cue_end > 0, F.length(left_context) - cue_end).otherwise(
            _CHARS_BEFORE
        )

    kind_cue_distance = F.coalesce(
        *[
            F.when(kind == generator.kind, get_cue_distance(generator.cues))
            for generator in CANDIDATE_GENERATORS
        ]
    )
    has_adjacent_number = left_context.rlike("[0-9][ ./-]$") | right_context.rlike(
        "^[ ./-][0-9]"
    )
    return [
        kind_cue_distance,
        get_cue_distance(_NON_PII_CUES),
        right_context.rlike(_UNIT_PATTERN),
        has_adjacent_number,
    ]
