"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts, so that copies add no further cost and do not bias the weights.
2. Weight the shingles, and prune texts that overlap too little with all other texts combined.
3. Compute MinHash samples and LSH bands for the remaining texts. Only shared shingles are sampled,
   which can only increase the probability that two similar texts land in the same bucket.
4. Verify candidates by their exact weighted Jaccard similarity and merge them into clusters.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)

from hirelake.llm.documents import text_digest, text_or_empty, nest_row
from hirelake.llm.linking import find_similarity_components, skew_join
from hirelake.llm.tfidf import shared_shingle_vectors
from hirelake.llm.weighted_minhash import band_keys
from hirelake.operators.groups import first_per_key
from hirelake.operators.joins import Lookup, is_small, lookup
from hirelake.sources.scratch import materialize


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate clusters for a table of documents.

    ``members`` has one row per distinct text in a non-singleton cluster: its ``digest``, its
    ``class_id`` and the number of rows tied to be the cluster's representative (``contenders``).
    """

    _documents: DataFrame
    _rows: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        *,
        threshold: float = 0.8,
        shingle_words: int = 5,
        bands: int = 25,
        band_rows: int = 5,
    ) -> "NearDuplicates":
        """Cluster texts whose weighted Jaccard similarity is at least ``threshold``.

        Clusters are connected components. With the default bands, two texts with similarity 0.8
        share a bucket with probability 0.99995. Text is split on whitespace and lowercased; a text
        with fewer than ``shingle_words`` words is one shingle. Null and empty texts are duplicates
        of each other, and any other text without words only matches its exact duplicates.
        """
        size = octet_length(text_or_empty()).alias("size")
        rows = materialize(
            documents.select("doc_id", text_digest().alias("digest"), size), "rows"
        )
        id_counts = rows.groupBy("digest", "size", "doc_id").count()
        texts = id_counts.groupBy("digest", "size").agg(
            F.sum("count").alias("copies"),
            F.min("doc_id").alias("first_id"),
            coalesce(min_by("count", "doc_id"), F.sum("count")).alias("contenders"),
        )
        texts = materialize(texts, "texts")
        num_texts, size = texts.agg(count("*"), F.sum("size")).first()
        deduped = _distinct_texts(
            documents, texts.filter("copies > 1").select("digest")
        )
        key_fn = partial(band_keys, bands=bands, band_rows=band_rows)
        nodes = shared_shingle_vectors(
            deduped, num_texts, size or 0, shingle_words, threshold, key_fn
        )
        nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), "vectors"
        )

        components = nodes.select("node", "digest").join(
            find_similarity_components(nodes, threshold), "node"
        )
        return cls(
            documents, rows, materialize(_cluster_members(texts, components), "members")
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each input row.

        ``class_id`` is the smallest id in the cluster, and is null only if all its ids are null. A
        row is a duplicate if its ``doc_id`` differs from ``class_id``.
        """
        rows = lookup(self._rows, self.members, "digest", "left")
        is_member = col("contenders").isNotNull()
        class_id = when(is_member, col("class_id")).otherwise(col("doc_id"))
        is_duplicate = ~class_id.eqNullSafe(col("doc_id"))
        return rows.select(
            "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
        )

    def keep_one(self) -> DataFrame:
        """Deduplicate to exactly one unchanged input row per cluster, keeping the smallest id."""
        rows = nest_row(self._documents, digest=text_digest(), doc_id=col("doc_id"))
        has_min_id = col("doc_id").eqNullSafe(col("class_id"))
        joined = Lookup(self._rows, self.members, "digest").join(
            rows, self.members, "left"
        )
        untied = joined.filter(
            col("contenders").isNull() | (col("contenders") == 1) & has_min_id
        )
        ties = self.members.filter(col("contenders") > 1)
        if ties.isEmpty():
            return untied.select("row.*")
        tied = Lookup(self._rows, ties, "digest").join(rows, ties).filter(has_min_id)
        hashed = tied.withColumn("lot", xxhash64(to_json("row")))
        resolved_ties = first_per_key(hashed, ["digest"], ["lot"])
        return untied.select("row").union(resolved_ties.select("row")).select("row.*")


def _distinct_texts(documents: DataFrame, dup_digests: DataFrame) -> DataFrame:
    """Deduplicate texts, shuffling only the duplicates if their digests fit in a broadcast."""
    texts = documents.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    )
    if not is_small(dup_digests):
        return texts.distinct()
    singletons = texts.join(broadcast(dup_digests), "digest", "left_anti")
    return singletons.union(
        texts.join(broadcast(dup_digests), "digest", "left_semi").distinct()
    )


def _cluster_members(texts: DataFrame, components: DataFrame) -> DataFrame:
    texts = texts.join(components, "digest", "left").filter(
        "copies > 1 or component is not null"
    )
    texts = materialize(texts, "texts")
    sort_key = struct(col("first_id").isNull().alias("unnamed"), "first_id", "digest")
    near_dups = texts.filter(col("component").isNotNull())
    representatives = near_dups.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    exact_dups = texts.filter(col("component").isNull()).withColumn("leader", sort_key)
    members = skew_join(near_dups, representatives, "component").unionByName(exact_dups)
    contenders = when(
        col("leader.digest") == col("digest"), col("contenders")
    ).otherwise(0)
    return members.select(
        "digest",
        col("leader.first_id").alias("class_id"),
        contenders.alias("contenders"),
    )
