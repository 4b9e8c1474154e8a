"""Validation rules for scoring requests submitted through the form."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.schema import UNKNOWN

# Valid form values: inclusive numeric ranges and allowed certificates.
FORM_RANGES = {
    "released_year": (1900, 2025),
    "runtime": (1, 500),
    "meta_score": (0, 100),
    "no_of_votes": (1, math.inf),
}
FORM_CERTIFICATES = ("G", "PG", "PG-13", "R", "NC-17", "A", "U", "UA", UNKNOWN)


def form_validation_errors() -> dict[str, Column]:
    """Return an error code column per validated field: 'missing', 'too_low', 'too_high', 'not_listed' or null."""
    errors = {}
    for name, (low, high) in FORM_RANGES.items():
        value = F.col(name)
        missing = F.when(value.isNull() | F.isnan(value), "missing")
        errors[name] = missing.when(value < low, "too_low").when(
            value > high, "too_high"
        )
    certificate = F.col("certificate")
    missing = F.when(certificate.isNull(), "missing")
    return errors | {
        "certificate": missing.when(~certificate.isin(*FORM_CERTIFICATES), "not_listed")
    }


def broken_rules() -> Column:
    """Return an entry's rule violations as an array of (``field_name``, ``problem``) structs, empty if valid."""
    checks = [
        F.struct(F.lit(name).alias("field_name"), error.alias("problem"))
        for name, error in form_validation_errors().items()
    ]
    return F.filter(F.array(*checks), lambda check: check["problem"].isNotNull())


def violations(entries: DataFrame) -> DataFrame:
    """Return one row per distinct entry and violated rule. Only the violation rows are shuffled."""
    return entries.select("entry_id", F.inline(broken_rules())).distinct()
