import math
import random

import pytest

from hirelake.llm import top_k
from hirelake.llm.top_k import quantize, top_k_by_inner_product
from hirelake.sources.tables import literal_table
from tests.compare import explain_plan, rows_of, evaluate_expression
from tests.llm.corpus import with_clashing_columns


def create_vectors_df(spark, rows):
    df = literal_table(spark, rows, "vec_id bigint, vector array<bigint>")
    return with_clashing_columns(df).coalesce(2)


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    results = []
    for query_id, query in drop_nulls(queries):
        scores = [
            (-sum(map(math.prod, zip(query, v))), n) for n, v in drop_nulls(candidates)
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_matches, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("largest", "k", "broadcast_bytes"),
    [(3, 7, 0), (3, 7, 2**20), (3_000, 500, 0), (3_000, 500, 2**20), (2**27, 4, 0)],
)
def test_results_match_brute_force_with_ties_and_edge_cases(
    spark, largest, k, broadcast_bytes
):
    rng = random.Random(largest)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(6)]) for n in range(200)]
    rows += [(n, rows[0][1]) for n in range(200, 300)]
    rows += [
        rows[10],
        (300, [0] * 6),
        (310, []),
        (320, [1]),
        (330, None),
        (340, [1, None]),
    ]
    rows += [(None, [largest] * 6), (-10, [-1] * 9)]
    rng.shuffle(rows)
    queries = [row for row in rows if (row[0] or 0) % 10 == 0]
    result = top_k_by_inner_product(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        k,
        query_block_rows=15,
        candidate_block_rows=70,
        broadcast_bytes=broadcast_bytes,
    )
    assert rows_of(result) == brute_force_top_k(queries, rows, k)
    assert not any(node in explain_plan(result) for node in ("Cartesian", "Broadcast"))


def test_wide_vectors_are_partitioned_into_blocks_by_byte_size(spark, monkeypatch):
    block_counts = set()
    original_narrow = top_k._narrow

    def spy_narrow(searches, tiles, open_bits):
        block_counts.add((tiles.query_blocks, tiles.candidate_blocks))
        return original_narrow(searches, tiles, open_bits)

    monkeypatch.setattr(top_k, "_narrow", spy_narrow)
    rng = random.Random(0)
    rows = [(n, [rng.randint(-1, 1) for _ in range(500)]) for n in range(60)]
    queries = create_vectors_df(spark, rows[:20])
    candidates = create_vectors_df(spark, rows)
    result = top_k_by_inner_product(
        queries, candidates, 3, block_bytes=50_000, broadcast_bytes=0
    )
    assert rows_of(result) == brute_force_top_k(rows[:20], rows, 3)
    assert block_counts == {(2, 5)}


def test_single_vector_matches_itself_only_when_self_matches_are_enabled(spark):
    df = create_vectors_df(spark, [(1, [2, -3])])
    assert rows_of(top_k_by_inner_product(df, df, 5)) == []
    assert rows_of(top_k_by_inner_product(df, df, 5, skip_own_id=False)) == [
        (1, 1, 1, 13)
    ]


def test_rejects_scores_that_overflow_64_bits(spark):
    df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k_by_inner_product(df, df, 1)


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.01, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized = evaluate_expression(
        spark, "v array<float>", [(v,) for v in vectors], quantize("v", 64)
    )
    assert quantized == [[32, -1, 0], [], None, None, None, None]
