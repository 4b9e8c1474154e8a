"""Finding credentials in texts by fixed patterns and by entropy, with SQL functions alone."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm.columns import bind_once, text_or_empty, with_computed_columns
from filmloom.llm.spans import (
    SpanPattern,
    concat_and_sort_spans,
    drop_covered_spans,
    redacted,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = (
    SpanPattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    SpanPattern("access", "AKIA[A-Z0-9]{14,}"),
    SpanPattern("hex", "[0-9a-f]{16,}"),
)

# Strings that look random but are no secrets: plain numbers, names and paths made of words, UUIDs, integrity
# hashes, placeholders, and runs of the alphabet.
ALLOW_LIST = (
    r"^[0-9/_+-]+=*$",
    r"^(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[/_+-]|v?[0-9]{1,4}+(?![A-Za-z0-9]))++=*$",
    r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    r"^sha(?:256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefghij|0123456789",
)

# Entropy terms are kept as whole multiples of this, so that a long slide gathers no rounding error.
_ENTROPY_UNIT = 2**-32


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if some ``window`` characters of it reach ``min_bits`` of entropy each."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    def peak_entropy(self, value: Column) -> Column:
        """The highest Shannon entropy of any window, in bits per character; null for a shorter value.

        A window's entropy is log2(w) - sum(c log2 c) / w over its character counts c. Each step of the slide takes
        one character in and lets one go, so it changes two counts and two terms of the sum.
        """
        terms = F.lit(
            [
                round(count * math.log2(max(count, 1)) / _ENTROPY_UNIT)
                for count in range(self.window + 1)
            ]
        )

        def counted(state: Column, symbol: Column, change: int) -> Column:
            old = state["counts"][symbol]
            counts = F.transform(
                state["counts"],
                lambda count, at: F.when(at == symbol, old + change).otherwise(count),
            )
            return state.withField("counts", counts).withField(
                "sum", state["sum"] + terms[old + change] - terms[old]
            )

        def slide(symbols: Column) -> Column:
            def step(state: Column, at: Column) -> Column:
                left = F.when(
                    at >= self.window, counted(state, symbols[at - self.window], -1)
                ).otherwise(state)
                entered = bind_once(left, lambda rest: counted(rest, symbols[at], 1))
                is_full = at >= self.window - 1
                return bind_once(
                    entered,
                    lambda now: now.withField(
                        "low", F.when(is_full, F.least(now["low"], now["sum"]))
                    ),
                )

            empty = F.expr(
                f"struct(array_repeat(0, {len(self.alphabet) + 1}) counts, 0L sum, bigint(NULL) low)"
            )
            return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), empty, step)[
                "low"
            ]

        symbols = F.transform(
            F.split(value, ""),
            lambda character: F.instr(F.lit(self.alphabet), character),
        )
        return (
            math.log2(self.window)
            - bind_once(symbols, slide) * _ENTROPY_UNIT / self.window
        )

    def pattern(self, allow_list: Sequence[str]) -> SpanPattern:
        """Candidates are whole runs of the alphabet with any padding."""

        def is_secret(value: Column) -> Column:
            suspect = F.lit(True)
            for allowed in allow_list:
                suspect &= ~value.rlike(allowed)
            return suspect & (self.peak_entropy(value) >= self.min_bits)

        return SpanPattern(
            f"entropy_{self.name}",
            f"[{re.escape(self.alphabet)}]{{{self.window},}}={{0,2}}",
            is_secret,
        )


# Each limit lies about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 24, 3.1),
    CharacterClass("base32", string.ascii_uppercase + "234567", 24, 3.7),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)


def scan_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """For every row its ``doc_id``, ``base_spans``, all ``spans`` and the ``redacted`` text.

    Base spans are the matches of ``BASE_PATTERNS`` and always stay. A run of high entropy is added unless it matches
    a regular expression of ``allow_list`` or lies within another span. A null text is empty. Texts of any length
    are scanned whole. Rows are independent and never shuffled, so null and repeated ids pass through. Other columns
    are ignored.
    """
    text = F.col("text")
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    based = with_computed_columns(
        texts,
        base_spans=concat_and_sort_spans(
            *[pattern.spans(text) for pattern in BASE_PATTERNS]
        ),
    )
    random_runs = F.concat(
        *[characters.pattern(allow_list).spans(text) for characters in classes]
    )
    found = with_computed_columns(
        based,
        spans=concat_and_sort_spans(
            F.col("base_spans"), drop_covered_spans(random_runs, F.col("base_spans"))
        ),
    )
    return found.select(
        "doc_id",
        "base_spans",
        "spans",
        redacted(text, F.col("spans")).alias("redacted"),
    )
