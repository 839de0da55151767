"""Exact top-k inner product search using histogram-based selection.

Queries and candidates are hash-partitioned into blocks, and a task scores a tile: one query block
against one candidate block. Each pass scores every tile and builds a per-query histogram over an
interval containing the kth highest score. The merged histogram narrows the interval to one bin,
and passes repeat until a single value remains. A final pass keeps the scores at or above that
threshold. Scores are never stored, shuffled or sorted in bulk. If the measured size of the queries
is small enough, they are broadcast to avoid shuffling the candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelake.llm.arrays import flatten_lists, segment_ids, segment_positions
from hirelake.operators.groups import top_per_key
from hirelake.shipping import ship_package
from hirelake.sources.scratch import materialize

_BIN_BITS = 8
_SCORES_PER_BATCH = 2**17
_MAX_SCORE = 2**61


def quantize(vector: Column | str, scale: float) -> Column:
    """Return floor(scale * x) for each component, or null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    query_block_rows: int = 16_384,
    candidate_block_rows: int = 16_384,
    block_bytes: int = 16 * 2**20,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank, vec_id and score.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id. Rows with a
    null id, vector or component are dropped, and shorter vectors are treated as zero-padded. Rows
    are not deduplicated: every candidate row is ranked, and every query row gets its own results.
    ``skip_own_id`` excludes candidates with the same id as the query. Scores are exact. Raises
    ``ValueError`` if the vector norms are large enough that a score could exceed 2**61.

    Blocks are capped at roughly ``block_bytes``, regardless of vector dimension. Each vector is
    replicated once per block of the other side, so equal block sizes minimize shuffle volume for a
    given memory budget.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package()
    candidates = materialize(_prepare_vectors(candidates), "candidates")
    candidate_count, candidate_bytes, max_norm = _measure(candidates, F.max("norm"))
    # The Cauchy-Schwarz inequality bounds the absolute value of each query's scores.
    score_bound = ceil(
        least(col("norm") * (max_norm or 0.0) * (1 + 1e-9), lit(_MAX_SCORE))
    )
    searches = _prepare_vectors(queries).select(
        monotonically_increasing_id().alias("search"),
        "vec_id",
        "vector",
        (-score_bound).alias("low"),
        lit(k).cast("bigint").alias("wanted"),
    )
    searches = materialize(searches, "searches")
    search_count, search_bytes, max_score_bound = _measure(searches, F.max(-col("low")))
    if max_score_bound == _MAX_SCORE:
        raise ValueError(
            "the vectors are too long for their scores to fit into 64 bits"
        )

    tiles = _Tiles(
        candidates,
        math.ceil(max(1, search_count / query_block_rows, search_bytes / block_bytes)),
        math.ceil(
            max(
                1, candidate_count / candidate_block_rows, candidate_bytes / block_bytes
            )
        ),
        skip_own_id,
        broadcast=search_bytes <= broadcast_bytes,
    )
    open_bits = (2 * (max_score_bound or 0)).bit_length()
    while open_bits:
        searches = materialize(_narrow(searches, tiles, open_bits), "searches")
        open_bits = max(open_bits - _BIN_BITS, 0)

    schema = "search bigint, query_id bigint, vec_id bigint, score bigint"
    top_candidates_df = tiles.score(searches, _select_top_candidates, schema)
    ranked_df = top_per_key(
        top_candidates_df, ["search"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Tiles:
    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    skip_own_id: bool
    broadcast: bool

    def score(
        self, searches: DataFrame, digest: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Score every query-candidate pair.

        ``digest`` reduces each batch of (searches, candidate ids, scores) to output rows.
        """
        skip_own_id = self.skip_own_id

        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            batches = _iter_score_batches(
                query_block, candidate_block.sort_by("vec_id"), skip_own_id
            )
            return pa.concat_tables(
                pa.table(digest(*batch)) for batch in batches
            ).combine_chunks()

        if self.broadcast:
            broadcast_searches = searches.sparkSession.sparkContext.broadcast(
                searches.toArrow()
            )

            def score_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from score_tile(
                        broadcast_searches.value, pa.table(batch)
                    ).to_batches()

            return self.candidates.mapInArrow(score_batches, schema)

        def assign_block(n_blocks: int) -> Column:
            # Both sides are materialized to files, so assignment is deterministic on task retry.
            return pmod(xxhash64(monotonically_increasing_id()), lit(n_blocks)).cast(
                "int"
            )

        def explode_blocks(n_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(n_blocks - 1)))

        left_df = searches.withColumn("tile_row", assign_block(self.query_blocks))
        left_df = left_df.withColumn(
            "tile_column", explode_blocks(self.candidate_blocks)
        )
        right_df = self.candidates.withColumn(
            "tile_column", assign_block(self.candidate_blocks)
        )
        right_df = right_df.withColumn("tile_row", explode_blocks(self.query_blocks))
        keys = ["tile_row", "tile_column"]
        return (
            left_df.groupBy(*keys)
            .cogroup(right_df.groupBy(*keys))
            .applyInArrow(score_tile, schema)
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.select(
        col("vec_id").cast("bigint"),
        col("vector").cast("array<bigint>"),
        sqrt(squared_norm).alias("norm"),
    ).dropna()


def _measure(rows: DataFrame, extra_agg: Column) -> tuple[int, int, float | None]:
    """Return the row count, estimated size in bytes (8 per value) and result of ``extra_agg``."""
    total_bytes = F.sum(8 * (size("vector") + len(rows.columns)))
    return tuple(rows.agg(count("*"), coalesce(total_bytes, lit(0)), extra_agg).first())


def _narrow(searches: DataFrame, tiles: _Tiles, open_bits: int) -> DataFrame:
    """Narrow [low, low + 2**open_bits) to the bin containing its ``wanted``-th highest score."""
    shift = max(open_bits - _BIN_BITS, 0)
    n_bins = 2 ** (open_bits - shift)

    def build_histograms(searches: dict, ids: np.ndarray, scores: np.ndarray) -> dict:
        scores -= searches["low"][:, None]
        scores >>= shift
        # Each search has an underflow and an overflow bin for scores outside its interval.
        np.clip(scores, -1, n_bins, out=scores)
        scores += (np.arange(len(scores)) * (n_bins + 2) + 1)[:, None]
        flat_counts = np.bincount(scores.ravel(), minlength=len(scores) * (n_bins + 2))
        counts = flat_counts.reshape(-1, n_bins + 2)[:, 1:-1]
        # A bin cannot contain the kth score if this tile alone has enough scores above it.
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, column = np.nonzero(
            (counts > 0) & (count_above < searches["wanted"][:, None])
        )
        return {
            "search": searches["search"][row],
            "bin": column,
            "count": counts[row, column],
        }

    partial_counts_df = tiles.score(
        searches, build_histograms, "search bigint, bin bigint, count bigint"
    )
    histograms_df = partial_counts_df.groupBy("search", "bin").agg(
        F.sum("count").alias("count")
    )
    desc_bin_window = Window.partitionBy("search").orderBy(desc("bin"))
    count_above = (F.sum("count").over(desc_bin_window) - col("count")).alias("above")
    cumulative_df = histograms_df.select(
        "search", struct("bin", count_above).alias("step")
    )
    search_bins_df = cumulative_df.groupBy("search").agg(
        collect_list("step").alias("steps")
    )
    kth_bin = array_min(F.filter("steps", lambda entry: entry["above"] < col("wanted")))
    return searches.join(search_bins_df, "search", "left").select(
        "search",
        "vec_id",
        "vector",
        (col("low") + shiftleft(coalesce(kth_bin["bin"], lit(0)), shift)).alias("low"),
        (col("wanted") - coalesce(kth_bin["above"], lit(0))).alias("wanted"),
    )


def _select_top_candidates(searches: dict, ids: np.ndarray, scores: np.ndarray) -> dict:
    """Select the candidates above each search's kth score, plus up to ``wanted`` ties in id order."""
    row, column = np.nonzero(scores >= searches["low"][:, None])
    ties = np.flatnonzero(scores[row, column] == searches["low"][row])
    excess_ties = ties[
        segment_positions(np.bincount(row[ties])) >= searches["wanted"][row[ties]]
    ]
    row = np.delete(row, excess_ties)
    column = np.delete(column, excess_ties)
    return {
        "search": searches["search"][row],
        "query_id": searches["vec_id"][row],
        "vec_id": ids[column],
        "score": scores[row, column],
    }


def _iter_score_batches(
    searches: pa.Table, candidates: pa.Table, skip_own_id: bool
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield a tile's scores in small batches of searches. Always yields at least one batch."""
    left = _to_matrix(searches["vector"])
    right = _to_matrix(candidates["vector"])
    dim = min(left.shape[1], right.shape[1])
    score_bound = (
        dim * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    )
    # Floating point is much faster, and exact as long as every sum fits in the mantissa.
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else np.int64
    )
    left = left[:, :dim].astype(dtype)
    right = right[:, :dim].T.astype(dtype, order="C")
    search_columns = {
        name: searches[name].to_numpy()
        for name in ("search", "vec_id", "low", "wanted")
    }
    ids = candidates["vec_id"].to_numpy()
    batch_size = max(1, _SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, max(len(left), 1), batch_size):
        batch = {
            name: values[start : start + batch_size]
            for name, values in search_columns.items()
        }
        scores = (left[start : start + batch_size] @ right).astype(np.int64)
        if skip_own_id:
            row, column = np.nonzero(batch["vec_id"][:, None] == ids)
            scores[row, column] = batch["low"][row] - 1
        yield batch, ids, scores


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[segment_ids(lengths), segment_positions(lengths)] = values
    return matrix
