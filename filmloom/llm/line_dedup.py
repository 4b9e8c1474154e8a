"""Removing lines that repeat elsewhere in the corpus, exactly or nearly, with SQL functions alone."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm import graph
from filmloom.llm.columns import (
    BYTES_PER_CHARACTER,
    WHITE_SPACE,
    longs_to_binary,
    bind_once,
    fingerprint,
    hash_pair,
    to_fixed_width,
    with_computed_columns,
)
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.sources.workspace import Stage, pin, scratch_tables

# Two hashes of a document's id and text.
_DOCUMENT_KEY_COLUMNS = ["document", "document_check"]
# Shingles per row on the way into the signature: updating an aggregate costs far more than hashing one of them.
_STRIDE = 16
_HASH_BITS = 31
_PARITY_WORDS = 16


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are linked if their sets of ``shingle_chars`` consecutive characters overlap by ``percent`` (Jaccard).

    A shorter line is its own only shingle. Lines are compared if they agree in all ``rows`` minima of one of
    ``bands`` bands. More rows mean fewer needless comparisons in a larger corpus, more bands fewer missed links.
    """

    percent: int = 80
    shingle_chars: int = 10
    bands: int = 8
    rows: int = 4

    def recall(self, similarity: float) -> float:
        """The chance that two lines this similar are compared: by default 98.5% at 0.8 and 99.98% at 0.9."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def remove_repeated_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep one line of each component of linked lines: the first in the document with the smallest ``doc_id``.

    Returns every row, with ``text`` rewritten and with the number of lines ``n_removed``, which replaces a column of
    that name. Lines end at line feeds. Those without a word are never removed, so null and empty texts stay as they
    are. A null id ranks last, and different texts under one id rank by a hash. Rows that agree in id and text are
    one document, and each gets its result. Lines of any length are compared whole.
    """
    rows = documents.select(F.struct("*").alias("row"), *_build_document_key_columns())
    found = join_lookup(
        rows, _find_duplicate_lines(documents, similarity), _DOCUMENT_KEY_COLUMNS
    )

    def without_removed(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.transform(kept, lambda line_no: lines[line_no])

    shortened = F.concat_ws("\n", bind_once(F.split("row.text", "\n"), without_removed))
    row = F.col("row").withField(
        "text", F.when(F.isnull("removed"), F.col("row.text")).otherwise(shortened)
    )
    row = row.withField("n_removed", F.zeroifnull(F.array_size("removed")).cast("long"))
    return with_computed_columns(found, result=row).select("result.*")


def _build_document_key_columns() -> list[Column]:
    return [
        number.alias(name)
        for name, number in zip(
            _DOCUMENT_KEY_COLUMNS, hash_pair("doc_id", "text"), strict=True
        )
    ]


def _find_duplicate_lines(documents: DataFrame, similarity: LineSimilarity) -> Lookup:
    """For each document that loses lines, the numbers of those ``removed``."""
    with scratch_tables(documents.sparkSession) as stage:
        signed = stage(_compute_line_signatures(documents, similarity))
        occurrences = graph.with_component(
            signed.drop("bands"),
            _find_line_components(documents, signed, similarity, stage),
        )
        # Counting by a plain number is cheap, and leaves few lines to be ordered.
        occurrences = occurrences.withColumn("tally", F.xxhash64("component"))
        recurring = Lookup.of(
            occurrences.groupBy("tally").count().filter("count > 1").drop("count")
        )
        repeats = stage(
            join_lookup(occurrences, recurring, ["tally"], "left_semi").drop(
                "tally", "node"
            )
        )

        first = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", *_DOCUMENT_KEY_COLUMNS, "line_no")
        ).alias("first")
        firsts = repeats.groupBy("component").agg(first)
        keepers = Lookup.of(
            firsts.selectExpr(
                "component", "first.document AS keeper", "first.line_no AS kept_no"
            )
        )
        removed = join_lookup(repeats, keepers, ["component"], "inner").filter(
            "document != keeper OR line_no != kept_no"
        )
        return Lookup.of(
            removed.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
                F.collect_set("line_no").alias("removed")
            )
        )


def _find_line_components(
    documents: DataFrame, signed: DataFrame, similarity: LineSimilarity, stage: Stage
) -> Lookup:
    """The components of the distinct lines. Only the text of lines that share a bucket is ever moved."""
    banded = signed.withColumn("mark", F.hash("node")).select(
        "node", "mark", F.explode("bands").alias("bucket")
    )
    mixed = (F.min("mark") != F.max("mark")).alias("mixed")
    shared = Lookup.of(
        banded.groupBy("bucket").agg(mixed).filter("mixed").select("bucket")
    )
    postings = stage(
        join_lookup(banded, shared, ["bucket"], "left_semi")
        .groupBy("bucket", "node")
        .count()
    )
    wanted = Lookup.of(postings.select("node").distinct())
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).withColumn(
        "node", fingerprint("line")
    )
    texts = Lookup.large(
        stage(join_lookup(lines, wanted, ["node"], "left_semi").distinct())
    )

    # The most frequent line of a bucket is most likely the one from which the others were made.
    pivot = F.max(F.struct("count", "node"))["node"].alias("other")
    pivots = Lookup.of(
        postings.groupBy("bucket").agg(pivot, F.count("*").alias("members"))
    )
    stars = join_lookup(postings, pivots, ["bucket"], "inner").filter("node != other")
    components = graph.union_find(
        _verify_candidate_pairs(
            stars.select("node", "other").distinct(), texts, similarity
        )
    )

    uncompared = graph.with_component(
        stars.filter("members > 2").select("bucket", "node"), components
    )
    unsettled = pin(graph.filter_multi_component_buckets(pin(uncompared)))
    concerned = join_lookup(
        texts.rows,
        Lookup.of(unsettled.select("node").distinct()),
        ["node"],
        "left_semi",
    )
    described = stage(
        join_lookup(
            unsettled,
            Lookup.of(_compute_parity_bitmaps(concerned, similarity)),
            ["node"],
            "inner",
        )
    )
    remaining = graph.open_pairs(described, _passes_parity_filter(similarity))
    return graph.update_components(
        components, _verify_candidate_pairs(remaining, texts, similarity)
    )


def _compute_line_signatures(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Each line's place, its text as ``node``, and its ``bands`` from a one-permutation MinHash signature.

    A shingle is hashed once and competes for the minimum of the bin that its top bits name. An empty bin borrows
    from the first filled one in an order of its own (Shrivastava, 2017), so that every bin agrees as often as the
    lines are similar.
    """
    bins = range(1 << (similarity.bands * similarity.rows - 1).bit_length())
    bin_width = 2**_HASH_BITS // len(bins)
    keyed = documents.select("doc_id", *_build_document_key_columns(), "text")
    lines = keyed.select(
        "doc_id",
        *_DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = lines.filter(F.ltrim("line", F.lit(WHITE_SPACE)) != "")
    # Grouping is much faster on plain numbers, so the line's fingerprint is put together only afterwards.
    lines = lines.withColumns(
        dict(zip(("high", "low"), hash_pair("line"), strict=True))
    )
    key = lines.drop("line").columns
    wide = lines.select(*key, to_fixed_width("line").alias("characters"))
    wide = wide.withColumn("last", _last_shingle_start(F.col("characters"), similarity))
    strides = wide.withColumn(
        "at",
        F.explode(F.sequence(F.lit(1), "last", F.lit(_STRIDE * BYTES_PER_CHARACTER))),
    )
    starts = [
        F.least(F.col("at") + step * BYTES_PER_CHARACTER, "last")
        for step in range(_STRIDE)
    ]
    values = [
        F.shiftrightunsigned(
            _hash_shingle_at(F.col("characters"), at, similarity), 64 - _HASH_BITS
        )
        for at in starts
    ]
    hashed = strides.select(
        *key, *[value.alias(f"h{step}") for step, value in enumerate(values)]
    )

    def minimum(bin_no: int) -> Column:
        """Only the bin's own hashes fall below its width once its number is cancelled from their top bits."""
        offers = ", ".join(
            f"h{step} ^ {bin_no * bin_width}L" for step in range(_STRIDE)
        )
        return F.expr(
            f"nullif(min(least({bin_width}L, {offers})), {bin_width}L) ^ {bin_no * bin_width}L AS m{bin_no}"
        )

    def filled(bin_no: int) -> str:
        donors = [bin_no, *random.Random(bin_no).sample(bins, len(bins))]
        return f"coalesce({', '.join(f'm{donor}' for donor in donors)})"

    members = [
        bins[band :: similarity.bands][: similarity.rows]
        for band in range(similarity.bands)
    ]
    keys = ", ".join(f"xxhash64({', '.join(map(filled, band))})" for band in members)
    bands = F.expr(f"transform(array({keys}), (key, band) -> key ^ band) AS bands")
    minima = hashed.groupBy(*key).agg(*map(minimum, bins))
    return minima.select(
        "doc_id",
        *_DOCUMENT_KEY_COLUMNS,
        "line_no",
        longs_to_binary("high", "low").alias("node"),
        bands,
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: Lookup, similarity: LineSimilarity
) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    both = graph.join_node_values(pin(pairs), texts, "line")
    both = with_computed_columns(
        both,
        a=_hash_shingles("line", similarity),
        b=_hash_shingles("other_line", similarity),
    )
    linked = 100.0 * F.size(F.array_intersect("a", "b")) >= float(
        similarity.percent
    ) * F.size(F.array_union("a", "b"))
    return both.filter(linked).select("node", "other")


def _compute_parity_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Each line's number of shingles, and a bitmap in which every shingle flips one bit."""
    sets = texts.select(
        "node", F.array_distinct(_hash_shingles("line", similarity)).alias("shingles")
    )
    shingles = sets.select("node", F.explode_outer("shingles").alias("shingle"))
    flips = shingles.selectExpr(
        "node",
        f"pmod(shiftright(shingle, 6), {_PARITY_WORDS}) AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    words = [
        F.expr(f"bit_xor(if(word = {word}, bit, 0L)) AS p{word}")
        for word in range(_PARITY_WORDS)
    ]
    return flips.groupBy("node").agg(F.count("*").alias("size"), *words)


def _passes_parity_filter(similarity: LineSimilarity) -> Column:
    """A test that no linked pair fails: each bit in which two bitmaps differ proves a shingle that one line lacks."""
    differing = F.expr(
        " + ".join(
            f"bit_count(p{word} ^ other_p{word})" for word in range(_PARITY_WORDS)
        )
    )
    size = F.col("size")
    other_size = F.col("other_size")
    most_common = F.least(
        size, other_size, F.shiftright(size + other_size - differing, 1)
    )
    return graph.meets_jaccard_threshold(
        most_common, size, other_size, similarity.percent
    )


def _hash_shingles(line: str, similarity: LineSimilarity) -> Column:
    def hashed(characters: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            _last_shingle_start(characters, similarity),
            F.lit(BYTES_PER_CHARACTER),
        )
        return F.transform(
            starts, lambda start: _hash_shingle_at(characters, start, similarity)
        )

    return bind_once(to_fixed_width(line), hashed)


def _hash_shingle_at(
    characters: Column, start: Column, similarity: LineSimilarity
) -> Column:
    return F.xxhash64(
        F.substring(characters, start, similarity.shingle_chars * BYTES_PER_CHARACTER)
    )


def _last_shingle_start(characters: Column, similarity: LineSimilarity) -> Column:
    return F.greatest(
        F.lit(1),
        F.length(characters) - similarity.shingle_chars * BYTES_PER_CHARACTER + 1,
    )
