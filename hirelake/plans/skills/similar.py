"""Approximate nearest-neighbour search for vacancies by Jaccard similarity of their skills.

Skill lists are deduplicated, then sorted by MinHash signature under several hash functions, which
places similar lists of any length close together. In each sort order, exact similarities are
computed between the full lists within a block of neighbours.

The number of sort orders needed depends on the data. Exact nearest neighbours are computed for a
small hash-based sample, and the number of orders doubles until the results come close to those.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from hirelake.operators.groups import top_per_key
from hirelake.operators.joins import lookup
from hirelake.shipping import ship_package
from hirelake.sources.scratch import materialize

LISTS_PER_BLOCK = 128
_FIRST_ORDERS = 16
_NUM_SORT_HASHES = 8
_AUDIT_SAMPLE_SIZE = 64
_SKILL_CHUNK_SIZE = 4096


def find_most_similar(
    skills_df: DataFrame, limit: int = 5, quality: float = 0.96
) -> DataFrame:
    """Return up to ``limit`` neighbours with positive ``similarity`` per vacancy with skills.

    The search stops once the audit sample's total similarity reaches ``quality`` times its optimum.
    """
    ship_package()
    hashed = skills_df.withColumn("skill", xxhash64("skill"))
    # XOR the skill hashes to fingerprint each skill set without collecting it into an array.
    fingerprint = bit_xor("skill").alias("list")
    vacancies = materialize(hashed.groupBy("vac_outid").agg(fingerprint), "vacancies")
    # At most limit + 1 vacancies per list are needed as neighbours, including the self-match.
    representatives = materialize(
        top_per_key(vacancies, ["list"], ["vac_outid"], limit + 1), "copies"
    )
    skill_lists = lookup(
        hashed, representatives.filter(col("n") == 1), "vac_outid"
    ).groupBy("list")
    skill_lists = materialize(
        skill_lists.agg(collect_list("skill").alias("skills")), "lists"
    )

    candidates = representatives.select(col("list").alias("other"), "vac_outid")
    near_matches = lookup(
        _find_similar_lists(skill_lists, limit, quality), candidates, "other"
    ).drop("other")
    exact_matches = representatives.select(
        "list", "vac_outid", lit(1.0).alias("similarity")
    )
    neighbour_struct = struct(
        "n", col("vac_outid").alias("similar_outid"), "similarity"
    )
    order_by = [desc("similarity"), "vac_outid"]
    neighbours = (
        top_per_key(
            exact_matches.unionByName(near_matches), ["list"], order_by, limit + 1
        )
        .groupBy("list")
        .agg(sort_array(collect_list(neighbour_struct)).alias("partners"))
    )
    non_self_matches = F.filter(
        "partners", lambda x: x.similar_outid != col("vac_outid")
    )
    return (
        lookup(vacancies, materialize(neighbours, "partners"), "list")
        .select("vac_outid", posexplode(F.slice(non_self_matches, 1, limit)))
        .select(
            "vac_outid",
            (col("pos") + 1).alias("n"),
            "col.similar_outid",
            "col.similarity",
        )
    )


def _find_similar_lists(
    skill_lists: DataFrame, limit: int, quality: float
) -> DataFrame:
    """Return the closest ``other`` lists found for each ``list``, with exact ``similarity``."""
    audit_sample = materialize(
        skill_lists.orderBy(xxhash64("list")).limit(_AUDIT_SAMPLE_SIZE), "audited"
    )

    def sum_sample_similarity(pairs: DataFrame) -> float:
        return (
            pairs.join(audit_sample, "list", "left_semi")
            .agg(F.sum("similarity"))
            .first()[0]
            or 0.0
        )

    target_sum = quality * sum_sample_similarity(
        _select_top_pairs(_find_all_candidate_pairs(audit_sample, skill_lists), limit)
    )
    num_orders = _FIRST_ORDERS
    top_pairs = materialize(
        _select_top_pairs(
            _find_block_neighbours(skill_lists, 0, num_orders, limit), limit
        ),
        "found",
    )
    # Lists that still have too few neighbours contain only rare skills, so exact search is cheap.
    complete = top_pairs.groupBy("list").count().filter(col("count") == limit)
    incomplete = materialize(skill_lists.join(complete, "list", "left_anti"), "lonely")
    top_pairs = materialize(
        _select_top_pairs(
            top_pairs.union(_find_all_candidate_pairs(incomplete, skill_lists)), limit
        ),
        "found",
    )

    while sum_sample_similarity(top_pairs) < target_sum - 1e-9:
        new_pairs = _find_block_neighbours(
            skill_lists, num_orders, 2 * num_orders, limit
        )
        top_pairs = materialize(
            _select_top_pairs(top_pairs.union(new_pairs), limit), "found"
        )
        num_orders = 2 * num_orders
    return top_pairs


def _select_top_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    return top_per_key(
        pairs.distinct(), ["list"], [desc("similarity"), "other"], limit
    ).drop("n")


def _find_all_candidate_pairs(
    query_lists: DataFrame, skill_lists: DataFrame
) -> DataFrame:
    """Score each of ``query_lists`` against every other list that shares a skill with it."""

    def explode_skills(df: DataFrame, *column_names: str) -> DataFrame:
        return df.select("list", size("skills"), explode("skills")).toDF(
            *column_names, "skill"
        )

    joined = lookup(
        explode_skills(skill_lists, "other", "other_size"),
        explode_skills(query_lists, "list", "size"),
        "skill",
    )
    union_size = F.max(col("size") + col("other_size")) - count("*")
    pairs = joined.filter(col("list") != col("other")).groupBy("list", "other")
    return pairs.agg((count("*") / union_size).alias("similarity"))


def _find_block_neighbours(
    skill_lists: DataFrame, start: int, stop: int, limit: int
) -> DataFrame:
    """Find each list's nearest neighbours in its block, for sort orders in ``[start, stop)``."""

    def hash_with_order(value: Column) -> Column:
        return xxhash64(col("order"), value)

    min_hashes = F.slice(
        sort_array(transform("skills", hash_with_order)), 1, _NUM_SORT_HASHES
    )
    keyed = skill_lists.withColumn(
        "order", explode(sequence(lit(start), lit(stop - 1)))
    )
    keyed = keyed.withColumn(
        "key", array_append(min_hashes, hash_with_order(col("list")))
    )
    sorted_lists = keyed.repartitionByRange("order", "key").sortWithinPartitions(
        "order", "key"
    )
    return sorted_lists.select("list", "skills").mapInArrow(
        partial(_compare_blocks, limit=limit),
        "list bigint, other bigint, similarity double",
    )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), LISTS_PER_BLOCK):
            block = batch.slice(start, LISTS_PER_BLOCK)
            list_ids, first_indices = np.unique(block["list"], return_index=True)
            similarity = _compute_jaccard_matrix(block["skills"].take(first_indices))
            np.fill_diagonal(similarity, 0)
            top_indices = np.argsort(-similarity, kind="stable")[:, :limit]
            rows, ranks = np.nonzero(
                np.take_along_axis(similarity, top_indices, axis=1)
            )
            cols = top_indices[rows, ranks]
            yield pa.record_batch(
                {
                    "list": list_ids[rows],
                    "other": list_ids[cols],
                    "similarity": similarity[rows, cols],
                }
            )


def _compute_jaccard_matrix(skill_lists: pa.ListArray) -> np.ndarray:
    """Compute pairwise Jaccard similarities for the skill lists in a block."""
    list_indices = skill_lists.value_parent_indices().to_numpy()
    skills, skill_indices = np.unique(skill_lists.flatten(), return_inverse=True)
    intersections = np.zeros((len(skill_lists), len(skill_lists)))
    for start in range(0, len(skills), _SKILL_CHUNK_SIZE):
        membership = np.zeros(
            (len(skill_lists), min(len(skills) - start, _SKILL_CHUNK_SIZE)), np.float32
        )
        chunk_mask = (start <= skill_indices) & (
            skill_indices < start + _SKILL_CHUNK_SIZE
        )
        membership[list_indices[chunk_mask], skill_indices[chunk_mask] - start] = 1
        intersections += membership @ membership.T
    return intersections / (
        np.add.outer(intersections.diagonal(), intersections.diagonal()) - intersections
    )
