"""Finding, listing and blanking out spans of a text with SQL functions alone.

A span is a struct with at least ``kind``, ``start`` and ``end``: code points from 0, the end exclusive. All work
stays within the row and takes time close to linear in the text, however many spans there are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmloom.llm.columns import bind_once, cut, to_fixed_width, prefix_scan


@dataclass(frozen=True)
class SpanPattern:
    """A kind of span: the leftmost non-overlapping matches of ``regex`` whose text passes ``check``.

    A match that fails the check is dropped, and nothing inside it is tried again.
    """

    kind: str
    regex: str
    check: Callable[[Column], Column] = lambda _: F.lit(True)

    def spans(self, text: Column) -> Column:
        """The spans in ``text``, in order, each with its ``value``."""

        def located(values: Column) -> Column:
            gaps = F.slice(F.split(text, self.regex), 1, F.size(values))
            ends = prefix_scan(
                F.zip_with(
                    gaps, values, lambda gap, value: F.length(gap) + F.length(value)
                ),
                add,
            )
            return F.zip_with(
                values,
                F.when(F.size(values) > 0, ends).otherwise(F.array()),
                self._span,
            )

        found = bind_once(F.regexp_extract_all(text, F.lit(self.regex), 0), located)
        return F.filter(found, lambda span: self.check(span["value"]))

    def _span(self, value: Column, end: Column) -> Column:
        return make_span(F.lit(self.kind), end - F.length(value), end, value=value)


def make_span(kind: Column, start: Column, end: Column, **more: Column) -> Column:
    """A span, with ``more`` fields if any are given."""
    fields = {"kind": kind, "start": start, "end": end, **more}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def concat_and_sort_spans(*lists: Column) -> Column:
    """The spans of all ``lists`` by start, then in the order given, without any further fields."""
    bare = [
        F.transform(
            spans, lambda span: make_span(span["kind"], span["start"], span["end"])
        )
        for spans in lists
    ]
    keyed = F.transform(
        F.concat(*bare),
        lambda span, at: F.struct(span["start"], at.alias("at"), span.alias("span")),
    )
    return F.sort_array(keyed)["span"]


def drop_covered_spans(spans: Column, given: Column) -> Column:
    """Those of ``spans`` that lie neither inside a ``given`` span nor inside another of ``spans``.

    Of several with the same extent, the first stays.
    """

    def entry(span: Column, rank: Column) -> Column:
        bare = make_span(span["kind"], span["start"], span["end"])
        return F.struct(
            span["start"],
            (-span["end"]).alias("longest"),
            rank.alias("rank"),
            bare.alias("span"),
        )

    def outermost(entries: Column) -> Column:
        def reaching(ends: Column) -> Column:
            return F.filter(
                entries,
                lambda one, at: (one["rank"] >= 0)
                & (one["span"]["end"] > _before(ends, at)),
            )

        return bind_once(prefix_scan(entries["span"]["end"], F.greatest), reaching)[
            "span"
        ]

    everything = F.concat(
        F.transform(given, lambda span: entry(span, F.lit(-1))),
        F.transform(spans, entry),
    )
    return bind_once(F.sort_array(everything), outermost)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping ``spans``, which must be in order, replaced by its first ``[KIND]``."""

    def rewritten(characters: Column, ends: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            marked = F.concat(
                cut(characters, _before(ends, at), span["start"]), _placeholder(span)
            )
            return F.when(span["start"] >= _before(ends, at), marked)

        rest = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    changed = bind_once(
        to_fixed_width(text),
        lambda wide: bind_once(
            prefix_scan(spans["end"], F.greatest), lambda e: rewritten(wide, e)
        ),
    )
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def format_spans(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def count_spans(spans: Column | str, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _before(ends: Column, at: Column) -> Column:
    return F.coalesce(F.get(ends, at - 1), F.lit(0))


def _placeholder(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
