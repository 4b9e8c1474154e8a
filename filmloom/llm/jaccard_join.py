"""Exact Jaccard similarity self-join on document word shingles, using grouped prefix filtering.

Shingles are sorted by ascending document frequency. Two sets that meet the similarity threshold must overlap in their
first few shingles (their prefixes). Texts are grouped by set size and prefix, and group pairs are pruned with size and
positional filters before their members are compared (Bouros, Ge and Mamoulis, 2012).

Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width yields one shingle.
Texts that are null or have no words yield no shingles and never match. Shingles are identified by 64-bit hashes.
Identical texts share a single ``node`` throughout, so the number of exact duplicates does not affect the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm import graph
from filmloom.llm.batches import EncodedWords, slice_batches, lengths_to_offsets
from filmloom.llm.columns import document_key, fingerprint, text_or_empty
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.sources.workspace import Stage, pin, scratch_tables

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class DocumentSimilarity:
    """Document match criteria: at least ``percent`` Jaccard similarity on shingles of ``shingle_words`` words."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "A similarity needs a percentage from 1 to 100 and at least one word per shingle."
            )


def similar_components(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Duplicate rows are preserved, and different texts with the same id are separate documents. Documents with a null
    id are matched like any other, but ``component_id`` is null only if every id in the component is null. Other
    columns are ignored. Pairs already connected by verified matches are not compared, so a large cluster of
    near-duplicates takes roughly linear time.
    """
    assignments = _assign_components(documents, similarity)
    return assignments.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component, preserving all columns.

    Ties between different texts with the same id are broken by hash. Rows with the same id and text are deduplicated.
    """
    document_counts = (
        _assign_components(documents, similarity)
        .groupBy("document", "is_first")
        .count()
    )
    duplicate_keys = Lookup.of(
        document_counts.filter("NOT is_first OR count > 1").drop("count")
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    deduplicated = join_lookup(keyed_rows, duplicate_keys, ["document"], "left_anti")
    repeated_canonical_keys = Lookup.of_stored(duplicate_keys.rows.filter("is_first"))
    if repeated_canonical_keys.size:
        deduplicated = deduplicated.unionByName(
            join_lookup(
                keyed_rows, repeated_canonical_keys, ["document"], "left_semi"
            ).dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def similar_pairs(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return all matching pairs of distinct texts as (doc_id, other_id, jaccard), with ``doc_id <= other_id``.

    Identical texts are represented by their smallest id. Unlike :func:`similar_components`, the output grows
    quadratically with the size of a near-duplicate cluster.
    """
    texts = _build_text_nodes(documents)
    with scratch_tables(documents.sparkSession) as stage:
        index = _PrefixIndex(texts, similarity, stage)
        members = index.members.withColumn("component", F.col("node"))
        edges = pin(index.verified(index.open_pairs(members)))
    id_lookup = Lookup.of(texts.groupBy("node").agg(F.min("doc_id").alias("id")))
    return graph.join_node_values(edges, id_lookup, "id").select(
        F.least("id", "other_id").alias("doc_id"),
        F.when(
            F.col("id").isNotNull() & F.col("other_id").isNotNull(),
            F.greatest("id", "other_id"),
        ).alias("other_id"),
        "jaccard",
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the distinct hashed ``shingles`` and their count (``size``) for each (node, text) row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = _hash_shingles(
                EncodedWords.of(pc.ascii_lower(batch["text"])), shingle_words
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes).astype(np.int32),
                np.concatenate(shingle_sets).view(np.int64),
            )
            yield pa.record_batch(
                {"node": batch["node"], "size": sizes, "shingles": shingle_lists}
            )

    return texts.select("node", "text").mapInArrow(
        hash_batches, "node binary, size bigint, shingles array<bigint>"
    )


def _hash_shingles(words: EncodedWords, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. Texts are zero-padded so that short ones need no special case."""
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(words.bounds)
    padding = np.arange(len(word_counts)) * width
    padded = np.zeros(len(words.codes) + (len(word_counts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + np.repeat(padding, word_counts)] = word_hashes[
        words.codes
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles ^= padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    starts = words.bounds[:-1] + padding
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        np.unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _build_text_nodes(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        "doc_id", document_key().alias("document"), text_or_empty("text").alias("text")
    )
    return texts.withColumn("node", fingerprint("text"))


def _assign_components(
    documents: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Compute ``n_shingles`` and ``component_id`` per row; ``is_first`` flags each component's canonical document."""
    texts = _build_text_nodes(documents)
    with scratch_tables(documents.sparkSession) as stage:
        index = _PrefixIndex(texts, similarity, stage)
        components = graph.union_find(index.verified(index.pivot_pairs()))
        remaining_pairs = index.open_pairs(
            graph.with_component(index.members, components)
        )
        components = graph.update_components(
            components, index.verified(remaining_pairs).drop("jaccard")
        )

        nodes_with_size = join_lookup(
            _with_owner_key(stage(texts.drop("text"))),
            index.sizes(),
            _OWNER_KEY_COLUMNS,
        )
        component = F.when(F.col("size") > 0, F.col("component")).otherwise(
            F.col("document")
        )
        assignments = stage(
            graph.with_component(nodes_with_size, components).select(
                "doc_id",
                "document",
                F.coalesce("size", F.lit(0)).alias("n_shingles"),
                component.alias("component"),
            )
        )
        first_document = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", "document")
        ).alias("first")
        duplicate_clusters = (
            assignments.groupBy("component")
            .agg(first_document, F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        canonical_lookup = Lookup.of(
            duplicate_clusters.selectExpr(
                "component", "first.doc_id AS first_id", "first.document AS first"
            )
        )
        return pin(
            join_lookup(assignments, canonical_lookup, ["component"]).selectExpr(
                "doc_id",
                "document",
                "n_shingles",
                "coalesce(first_id, doc_id) AS component_id",
                "coalesce(first, document) = document AS is_first",
            )
        )


# Numeric key for a node, which lets Spark use hash aggregation instead of sort aggregation.
_OWNER_KEY_COLUMNS = ["owner", "owner_check"]


def _with_owner_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"owner": F.xxhash64("node"), "owner_check": F.hash("node")})


class _PrefixIndex:
    """Index of the prefix groups and shingle sets of all texts that could have a match."""

    def __init__(self, texts: DataFrame, similarity: DocumentSimilarity, stage: Stage):
        self._percent = similarity.percent
        self._loners = stage(
            self._proven_loners(build_shingle_sets(texts, similarity.shingle_words))
        )
        singleton_keys = Lookup.large(self._loners.select(*_OWNER_KEY_COLUMNS))
        candidate_texts = join_lookup(
            _with_owner_key(texts.select("node", "text")),
            singleton_keys,
            _OWNER_KEY_COLUMNS,
            "left_anti",
        )
        self._sets = stage(
            build_shingle_sets(
                candidate_texts.select("node", "text").distinct(),
                similarity.shingle_words,
            )
        )

        prefixes = stage(self._prefixes(stage))
        self.members = prefixes.select("node", "group")
        groups = prefixes.groupBy("group", "size", "private", "prefix", "support")
        self._groups = stage(
            groups.agg(F.min("node").alias("leader"), F.count("*").alias("members"))
        )

    def sizes(self) -> Lookup:
        """Return a lookup from owner key to shingle set ``size`` for every distinct text."""
        return Lookup.large(
            self._loners.unionByName(
                _with_owner_key(self._sets).select(*_OWNER_KEY_COLUMNS, "size")
            )
        )

    def pivot_pairs(self) -> DataFrame:
        """Pair each member with the pivot of each of its prefix shingles, if their groups pass the filters.

        The pivot is the text with the highest support. Edits introduce rare shingles, so it is likely the original.
        """
        postings = self._postings(self._groups)
        pivot = F.max(
            F.struct("support", -F.col("private"), "size", "room", "leader")
        ).alias("pivot")
        pivots = (
            postings.groupBy("bucket")
            .agg(pivot, F.sum("members").alias("members"))
            .filter("members > 1")
        )
        pivots = pivots.selectExpr(
            "bucket",
            "pivot.leader other",
            "pivot.size other_size",
            "pivot.room other_room",
        )
        candidates = join_lookup(
            postings, Lookup.large(pivots), ["bucket"], "inner"
        ).filter(self._enough_room())
        pairs = join_lookup(
            self.members,
            Lookup.of(candidates.select("group", "other").distinct()),
            ["group"],
            "inner",
        )
        return pairs.filter("node != other").select("node", "other")

    def open_pairs(self, members: DataFrame) -> DataFrame:
        """Return all pairs of ``members`` (node, group, component) that pass the filters and are not yet connected."""
        members = pin(members)
        subgroups = pin(members.select("group", "component").distinct())
        # A group that spans several components is labelled with its own key, so it can pair with any other group.
        group_component = (
            F.when(F.count("*") == 1, F.min("component"))
            .otherwise(F.col("group"))
            .alias("component")
        )
        groups = self._groups.join(
            subgroups.groupBy("group").agg(group_component), "group"
        ).withColumnRenamed("group", "node")
        postings = self._postings(pin(groups)).select(
            "bucket", "node", "component", "size", "room"
        )
        group_pairs = graph.open_pairs(
            pin(graph.filter_multi_component_buckets(postings)), self._enough_room()
        )
        self_pairs = self._close_groups().selectExpr("group AS node", "group AS other")
        group_pairs = pin(group_pairs.unionByName(self_pairs))

        components_by_group = Lookup.of_stored(
            subgroups.withColumnRenamed("group", "node")
        )
        subgroup_pairs = graph.join_node_values(
            group_pairs, components_by_group, "component"
        )
        subgroup_pairs = subgroup_pairs.filter(
            "component < other_component OR (component > other_component AND node != other)"
        )
        subgroup_pairs = subgroup_pairs.selectExpr(
            "concat(node, component) AS node", "concat(other, other_component) AS other"
        )
        members_by_subgroup = Lookup.of_stored(
            members.selectExpr("node AS member", "concat(group, component) AS node")
        )
        return graph.join_node_values(
            pin(subgroup_pairs), members_by_subgroup, "member"
        ).selectExpr("member node", "other_member other")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose full shingle sets meet the threshold, with their ``jaccard`` similarity."""
        pairs = pin(pairs)
        candidate_nodes = Lookup.of(
            pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()
        )
        shingle_lookup = Lookup.large(
            join_lookup(
                self._sets.select("node", "shingles"),
                candidate_nodes,
                ["node"],
                "left_semi",
                hot={},
            )
        )
        overlaps = graph.join_node_values(pairs, shingle_lookup, "shingles").select(
            "node",
            "other",
            F.size("shingles").alias("size"),
            F.size("other_shingles").alias("other_size"),
            F.explode(
                F.array(F.size(F.array_intersect("shingles", "other_shingles")))
            ).alias("common"),
        )
        matches = overlaps.filter(
            graph.meets_jaccard_threshold(
                F.col("common"), F.col("size"), F.col("other_size"), self._percent
            )
        )
        return matches.selectExpr(
            "node", "other", "common / (size + other_size - common) AS jaccard"
        )

    def _proven_loners(self, shingle_sets: DataFrame) -> DataFrame:
        """Find texts that cannot match because their entire prefix consists of shingles found in no other text.

        This holds for most texts in a corpus, and sampling a fixed hash range of shingles is enough to prove it. All
        remaining texts proceed to the join, so the range affects performance but never the result.
        """
        in_range = F.pmod("shingle", F.lit(100)) < 1.75 * (100 - self._percent) + 1
        sampled_shingles = (
            _with_owner_key(shingle_sets)
            .select(*_OWNER_KEY_COLUMNS, "size", F.explode("shingles").alias("shingle"))
            .filter(in_range)
        )
        min_exprs = [F.min(name).alias(name) for name in (*_OWNER_KEY_COLUMNS, "size")]
        owners = sampled_shingles.groupBy("shingle").agg(
            *min_exprs, F.max("owner").alias("last_owner")
        )
        private_counts = (
            owners.filter("owner = last_owner")
            .groupBy(*_OWNER_KEY_COLUMNS, "size")
            .count()
        )
        return private_counts.filter(F.col("count") >= self._prefix_length()).drop(
            "count"
        )

    def _prefixes(self, stage: Stage) -> DataFrame:
        """Compute each text's ``prefix``, ``group`` and ``support`` (the document frequency of its rarest shingle).

        Shingles unique to a text sort first. They are counted in ``private`` and omitted from ``prefix``.
        """
        shingles = self._sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = Lookup.large(
            stage(shingles.groupBy("shingle").count().filter("count > 1"))
        )
        sorted_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "shingle"))
        ).alias("shared")
        sorted_sets = (
            join_lookup(shingles, shared_shingles, ["shingle"], "inner")
            .groupBy("node", "size")
            .agg(sorted_by_frequency)
        )
        sorted_sets = sorted_sets.withColumn(
            "private", F.col("size") - F.size("shared")
        )
        prefix_length = (self._prefix_length() - F.col("private")).cast("int")
        prefix = F.slice("shared.shingle", 1, prefix_length)
        support = F.expr("if(private > 0, 1, shared[0].count)")
        prefixes = (
            sorted_sets.filter(prefix_length > 0)
            .withColumns({"prefix": prefix, "support": support})
            .drop("shared")
        )
        return prefixes.withColumn(
            "group",
            fingerprint(F.concat_ws(":", "size", F.col("prefix").cast("string"))),
        )

    def _prefix_length(self) -> Column:
        return F.expr(f"size * {100 - self._percent} div 100 + 1")

    def _close_groups(self) -> DataFrame:
        """Return the groups whose members could match each other."""
        size = F.col("size")
        return self._groups.filter(
            graph.meets_jaccard_threshold(
                size - F.col("private"), size, size, self._percent
            )
        )

    @staticmethod
    def _postings(groups: DataFrame) -> DataFrame:
        """Explode groups into one row per prefix shingle. ``room`` counts the shingles from that position onward."""
        postings = groups.select(
            "*", F.posexplode("prefix").alias("position", "bucket")
        )
        return postings.withColumn(
            "room", F.col("size") - F.col("private") - F.col("position")
        ).drop("prefix")

    def _enough_room(self) -> Column:
        """Build the size and positional filter. A matching pair always passes it at its first shared shingle."""
        return graph.meets_jaccard_threshold(
            F.least("room", "other_room"),
            F.col("size"),
            F.col("other_size"),
            self._percent,
        )
