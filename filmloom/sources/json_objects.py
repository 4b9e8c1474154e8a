"""Strict parsing of flat JSON objects with ``from_json``.

On its own, ``from_json`` ignores trailing text, reformats numbers and does not distinguish ``true`` from
``"true"``. Every string and number is therefore first rewritten as a string with a marker prefix. An unmarked
sentinel object is then appended, which parses as the second element only if the payload was one complete value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.text import is_blank, trimmed
from filmloom.operators.reshape import add_pushdown_barrier

OK = "ok"
EMPTY = "empty"
INVALID_JSON = "invalid_json"

_VALUE_MARKER = "="
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
# A number before a colon stays unquoted, so it remains invalid. Never starting mid-number keeps matching linear.
_NUMBER_VALUE_PATTERN = r"(?<![0-9])(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?![ \t\r\n]*+:)"
_SCHEMA = "objects array<map<string,string>>, unreadable string"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_json_objects(
    df: DataFrame, payload_col: str, column_to_key: Mapping[str, str]
) -> DataFrame:
    """Replace ``payload_col`` with a ``status`` column and one string column per entry in ``column_to_key``.

    JSON keys are trimmed and matched exactly; for duplicate keys, the last value is used. Strings are decoded and
    numbers keep their original text. Other values become null, as do all values when the status is not 'ok'.
    """
    passthrough_cols = [name for name in df.columns if name != payload_col]
    text = F.col(payload_col)
    objects = F.col("_parsed.objects")
    marked = F.regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_VALUE_PATTERN}", f'"{_VALUE_MARKER}$1$2"'
    )
    wrapped = F.concat(F.lit('{"objects":['), marked, F.lit(',{"end":""}]}'))
    is_single_object = (
        F.col("_parsed.unreadable").isNull()
        & F.get(objects, 0).isNotNull()
        & F.map_contains_key(F.get(objects, 1), "end")
    )
    status = (
        F.when(text.isNull() | is_blank(text), EMPTY)
        .when(is_single_object, OK)
        .otherwise(INVALID_JSON)
    )
    parsed = add_pushdown_barrier(
        df.withColumn("_parsed", F.from_json(wrapped, _SCHEMA, _OPTIONS)).select(
            *passthrough_cols,
            status.alias("status"),
            F.when(is_single_object, F.get(objects, 0)).alias("_object"),
        )
    )
    with_entries = parsed.withColumns(
        {
            "_keys": F.reverse(
                F.transform(
                    F.map_keys("_object"), lambda key: trimmed(_strip_marker(key))
                )
            ),
            "_values": F.reverse(F.transform(F.map_values("_object"), _strip_marker)),
        }
    )
    positions = {
        name: F.array_position("_keys", key).cast("int") - 1
        for name, key in column_to_key.items()
    }
    values = [F.get("_values", index).alias(name) for name, index in positions.items()]
    return with_entries.select(*passthrough_cols, "status", *values)


def _strip_marker(text: Column) -> Column:
    return F.when(
        text.startswith(_VALUE_MARKER), F.substr(text, F.lit(len(_VALUE_MARKER) + 1))
    )
