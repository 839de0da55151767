"""Cluster verified near-duplicates from candidate buckets without an all-pairs comparison.

1. Verify every text in a bucket against one centre text. This resolves most of a cluster of any
   size with one comparison per member.
2. A bucket that still spans several clusters is unresolved: it may contain an edge between two of
   them. While unresolved buckets have far more pairs than members, split them using a bound that
   preserves every edge.
3. Verify the remaining cross-cluster pairs whose weights could reach the similarity threshold.

The resulting clusters are the same as if every pair in every bucket had been verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hirelake.llm.weighted_minhash import intersection_weight, surplus_shingles
from hirelake.operators.components import connected_components
from hirelake.operators.joins import Lookup, is_small
from hirelake.sources.scratch import materialize

# The cross join within a bucket is split into tiles of about this many texts per side.
_TEXTS_PER_TILE = 256
# Below this many unverified pairs per member, splitting buckets costs more than it saves.
_SPLIT_THRESHOLD = 4


def find_similarity_components(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the ``component`` of each node with an edge of similarity at least ``threshold``.

    ``nodes`` is a materialized table with ``node``, ``buckets``, ``vector``, ``total`` (the node's
    weight) and ``shared`` (an upper bound on the weight it shares with any other node).
    """
    entries = nodes.select(
        explode("buckets").alias("bucket"), "node", "total", "shared"
    )
    buckets = entries.groupBy("bucket").agg(_centre_node(), count("*").alias("size"))
    buckets = materialize(buckets.filter("size > 1"), "buckets")
    entries = materialize(skew_join(entries, buckets, "bucket"), "entries")
    non_centres = entries.filter(col("node") != col("centre"))
    edges = _verify_pairs(non_centres.select("centre", "node"), nodes, threshold)
    components = connected_components(edges)

    # Each centre has already been compared with every node in its bucket.
    remaining = non_centres.filter("size > 2").drop("centre", "size")
    unresolved, num_members, num_pairs = _find_unresolved_buckets(remaining, components)
    while num_pairs > _SPLIT_THRESHOLD * num_members:
        refined = _find_unresolved_buckets(
            _split_buckets(unresolved, nodes, components, threshold), components
        )
        if refined[-1] > num_pairs / 2:
            break
        unresolved, num_members, num_pairs = refined
    if not num_pairs:
        return components
    new_edges = _verify_pairs(
        _cross_cluster_pairs(unresolved, threshold), nodes, threshold
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges))
    )


def skew_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join to a table that grows with the corpus, splitting hot keys to handle skew."""
    return Lookup(rows, table, key, broadcast=False).join(rows, table)


def _centre_node() -> Column:
    """Select the node with the least unshared weight, breaking ties by lowest total weight."""
    return max_by("node", (col("shared") + 1) / col("total")).alias("centre")


def _with_cluster(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("class", coalesce("component", "node")).drop("component")


def _find_unresolved_buckets(
    entries: DataFrame, components: DataFrame
) -> tuple[DataFrame, int, float]:
    """Return entries of multi-cluster buckets, their count and an estimated unverified pair count.

    Adds each entry's ``class`` and its bucket's ``size``, ``largest`` cluster and ``outsiders``.
    """
    clustered = _with_cluster(entries, components)
    cluster_counts = clustered.groupBy("bucket", "class").count()
    buckets = cluster_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        max_by("class", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    buckets = materialize(buckets.filter("outsiders > 0"), "buckets")
    num_members, num_pairs = buckets.selectExpr(
        "sum(size)", "sum(double(size) * outsiders)"
    ).first()
    unresolved = Lookup(entries, buckets, "bucket", broadcast=False).join(
        clustered, buckets
    )
    return unresolved, num_members or 0, num_pairs or 0


def _split_buckets(
    unresolved: DataFrame, nodes: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Split unresolved buckets to reduce the candidate pairs while preserving every edge.

    Each text is compared with the centre of its bucket's largest cluster. If two texts both have
    more of some shingle than the centre, they share a bucket for that shingle. Otherwise their
    overlap is bounded by each one's overlap with the centre, pruning most texts in other clusters.
    """
    centres = (
        _with_cluster(nodes, components)
        .groupBy(col("class").alias("largest"))
        .agg(_centre_node())
    )
    # Materialize so that a retried task cannot break a tie between centres differently.
    centres = materialize(centres, "centres")
    neighbours = materialize(unresolved.select("largest", "node").distinct(), "near")
    pairs = (
        skew_join(neighbours, centres, "largest")
        .select("node", "centre")
        .toDF("a", "b")
    )
    overlaps = _with_vectors(materialize(pairs, "pairs"), nodes).select(
        col("b").alias("centre"),
        col("a").alias("node"),
        col("total_a").alias("total"),
        col("shared_a").alias("shared"),
        intersection_weight("vector_a", "vector_b").alias("common"),
        surplus_shingles("vector_a", "vector_b").alias("surplus"),
    )
    overlaps = materialize(overlaps, "compared")

    by_surplus = overlaps.withColumn("shingle", explode("surplus")).select(
        xxhash64("centre", "shingle").alias("bucket"), "node", "total", "shared"
    )
    min_totals = overlaps.groupBy("centre").agg(F.min("total").alias("lightest"))
    upper_bound = _jaccard(col("common"), col("total"), greatest("lightest", "common"))
    candidates = skew_join(overlaps, min_totals, "centre").filter(
        upper_bound >= threshold
    )
    by_centre = candidates.select(xxhash64("centre"), "node", "total", "common")
    return materialize(by_surplus.union(by_centre), "entries")


def _cross_cluster_pairs(unresolved: DataFrame, threshold: float) -> DataFrame:
    """Return each bucket's cross-cluster pairs whose similarity upper bound meets the threshold."""
    is_outsider = (col("class") != col("largest")).alias("is_outsider")
    texts = unresolved.select(
        "bucket",
        ceil(col("outsiders") / _TEXTS_PER_TILE).alias("rows"),
        ceil(col("size") / _TEXTS_PER_TILE).alias("columns"),
        struct("node", "total", "shared", "class", is_outsider).alias("text"),
    )

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, alias: str
    ) -> DataFrame:
        return df.select(
            "bucket",
            pmod(xxhash64("text.node"), hash_axis).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            col("text").alias(alias),
        )

    outsiders = assign_tiles(texts.filter("text.is_outsider"), "rows", "columns", "one")
    pairs = outsiders.join(
        assign_tiles(texts, "columns", "rows", "other"), ["bucket", "rows", "columns"]
    )
    left, right = col("one"), col("other")
    upper_bound = _jaccard(
        least(left["shared"], right["shared"]), left["total"], right["total"]
    )
    is_canonical = ~right["is_outsider"] | (left["class"] < right["class"])
    return pairs.filter(is_canonical & (upper_bound >= threshold)).select(
        "one.node", "other.node"
    )


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the node pairs whose weighted Jaccard similarity is at least ``threshold``."""
    ordered = (
        pairs.toDF("a", "b").select(least("a", "b"), greatest("a", "b")).toDF("a", "b")
    )
    pairs = materialize(ordered.distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    intersection = intersection_weight("vector_a", "vector_b")
    is_similar = _jaccard(intersection, col("total_a"), col("total_b")) >= threshold
    return materialize(
        _with_vectors(pairs, nodes).filter(is_similar).select("a", "b"), "links"
    )


def _with_vectors(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the weights and vectors of nodes ``a`` and ``b`` onto a materialized table of pairs."""
    enriched = pairs
    for side in pairs.columns:
        side_cols = [
            col(name).alias(f"{name}_{side}") for name in ("total", "shared", "vector")
        ]
        vectors = nodes.select(col("node").alias(side), *side_cols)
        join_keys = pairs.select(side)
        if is_small(join_keys):
            vectors = vectors.join(broadcast(join_keys), side, "left_semi")
        enriched = Lookup(pairs, vectors, side, broadcast=False).join(enriched, vectors)
    return enriched


def _jaccard(intersection: Column, total_a: Column, total_b: Column) -> Column:
    return intersection / (total_a + total_b - intersection)
