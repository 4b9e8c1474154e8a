"""Connected components of a similarity graph, and generation of candidate pairs that could merge them.

Near-duplicate detection needs only the components, not every edge. It first compares each bucket member with
a single pivot, which connects a group of duplicates in linear time, then compares only pairs that are still in
different components. A pair is skipped only if a path of verified edges already connects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.sources.workspace import pin


def rename_lookup_columns(lookup: Lookup, **names: str) -> Lookup:
    """Select and rename lookup columns, given as ``new_name="old_name"``, reusing the measured size."""
    return Lookup(
        lookup.rows.select(*[F.col(old).alias(new) for new, old in names.items()]),
        lookup.size,
    )


def union_find(input_edges: DataFrame) -> Lookup:
    """Compute connected components from (node, other) edges, returning (node, component) for each non-root node.

    The root of a component is its smallest node, which also serves as the component id.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints. The edge count never grows, path lengths halve,
    and all joins use ``join_lookup``, so components can be of any size. Converges when every edge points to a root.
    """
    edges = pin(_orient_edges(input_edges, F.col("node"), F.col("other")).distinct())
    while True:
        parents = Lookup.of(
            edges.groupBy("node").agg(F.min("other").alias("component"))
        )
        with_parent = join_lookup(
            edges,
            rename_lookup_columns(parents, node="node", parent="component"),
            ["node"],
            "inner",
        )
        joined_df = join_lookup(
            with_parent,
            rename_lookup_columns(parents, other="node", above="component"),
            ["other"],
        )
        edge_parents = pin(joined_df.withColumn("above", F.coalesce("above", "other")))
        if not edge_parents.filter(F.col("parent") != F.col("above")).count():
            return parents
        new_src = F.when(F.col("other") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = pin(_orient_edges(edge_parents, new_src, F.col("above")).distinct())


def update_components(components: Lookup, new_edges: DataFrame) -> Lookup:
    """Recompute the connected components after adding (node, other) edges."""
    return union_find(
        new_edges.unionByName(components.rows.withColumnRenamed("component", "other"))
    )


def with_component(df: DataFrame, components: Lookup) -> DataFrame:
    """Add the ``component`` of each row's ``node``; an isolated node is its own component."""
    return join_lookup(df, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def filter_multi_component_buckets(postings: DataFrame) -> DataFrame:
    """Filter postings (bucket, component, ...) to the buckets that span multiple components.

    Adds ``is_outsider`` to flag postings that are not in their bucket's largest component.
    """
    sizes = postings.groupBy("bucket", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    buckets = sizes.groupBy("bucket").agg(
        largest_component.alias("largest"), F.count("*").alias("components")
    )
    multi_component_buckets = Lookup.of(
        buckets.filter(F.col("components") > 1).drop("components")
    )
    joined_df = join_lookup(postings, multi_component_buckets, ["bucket"], "inner")
    return joined_df.withColumn(
        "is_outsider", F.col("component") != F.col("largest")
    ).drop("largest")


def open_pairs(postings: DataFrame, predicate: Column) -> DataFrame:
    """Return distinct (node, other) candidate pairs that share a bucket but not a component and satisfy ``predicate``.

    ``postings`` comes from :func:`filter_multi_component_buckets`. ``predicate`` is part of the join condition and can
    reference both sides, with right-side columns prefixed by ``other_``. The right side holds only ``is_outsider``
    rows, which avoids generating pairs within a bucket's largest component.
    """
    other_columns = [
        F.col(name).alias(f"other_{name}")
        for name in postings.columns
        if name != "bucket"
    ]
    outsiders = Lookup.of_stored(
        postings.filter("is_outsider").select("bucket", *other_columns)
    )
    is_canonical_pair = ~F.col("is_outsider") | (
        F.col("component") < F.col("other_component")
    )
    pairs = join_lookup(postings, outsiders, ["bucket"], "inner").filter(
        is_canonical_pair & predicate
    )
    return _orient_edges(pairs, F.col("node"), F.col("other_node")).distinct()


def join_node_values(pairs: DataFrame, values: Lookup, name: str) -> DataFrame:
    """Join a lookup keyed by node to both endpoints of materialised pairs, adding ``name`` and ``other_<name>``."""
    df = join_lookup(
        pairs,
        rename_lookup_columns(values, node="node", **{name: name}),
        ["node"],
        "inner",
    )
    return join_lookup(
        df,
        rename_lookup_columns(values, other="node", **{f"other_{name}": name}),
        ["other"],
        "inner",
    )


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether two sets sharing ``overlap`` elements have a Jaccard similarity of at least ``min_percent``."""
    return (100 + min_percent) * overlap.cast("long") >= min_percent * (
        size.cast("long") + other_size
    )


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from the larger node to the smaller and drop self-loops."""
    return df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
