import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.mixing import Mix, cyclic_weights, word_count
from hirelake.sources.tables import literal_table
from tests.compare import explain_plan, rows_of, evaluate_expression
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns

WEIGHTS_SCHEMA = "source string, weight double"


def test_word_count_splits_only_on_ascii_whitespace(spark):
    expected_counts = {
        None: 0,
        "": 0,
        " \t\r\n": 0,
        "a\x0bb\x0cc": 3,
        "a\xa0b\x1fc": 1,
        " a  b ": 2,
    }
    counts = evaluate_expression(
        spark, "text string", [(text,) for text in expected_counts], word_count()
    )
    assert counts == list(expected_counts.values())


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    documents = make_documents(
        spark, [(0, "", name) for name in ("b", None, "é", "Z", "b", "a")]
    )
    expected = [("Z", 1), ("a", 2), ("b", 3), ("é", 1), (None, 2)]
    assert rows_of(cyclic_weights(documents, (1, 2, 3))) == expected


def test_redistributes_excess_budget_until_no_target_exceeds_its_cap(spark, tmp_path):
    # Of the 1,200-word budget, c is capped at 30. That raises b's allocation to 780, above its cap
    # of 660. The remainder goes to a.
    sizes = {"a": [10] * 97, "b": [10] * 22, "c": [10]}
    rows = [
        (n, "w " * size, name) for name in sizes for n, size in enumerate(sizes[name])
    ]
    make_documents(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    mixed = queries.source_mix(spark, str(tmp_path))
    totals = mixed.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    expected = [("a", 970, 510, 510, 1), ("b", 220, 660, 660, 3), ("c", 10, 30, 30, 3)]
    assert rows_of(totals) == expected
    assert "Sort" not in explain_plan(mixed)


def test_threshold_samples_match_hash_order_and_are_nested_across_budgets(at_scale):
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "cold", None]
    rows = [(n, "w " * rng.randint(1, 40), rng.choice(sources)) for n in range(6000)]
    documents = make_documents(at_scale, rows).coalesce(2)
    weights = literal_table(
        at_scale, [("hot", 1.0), ("cold", 2.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    mix = Mix.of(documents, weights, budgets=(0.3, 1.0))
    small_sample, large_sample = (
        mix.ledger(budget).orderBy("lot").toPandas() for budget in mix.budgets
    )
    actual_copies = Counter(row.doc_id for row in mix.apply(documents, 1.0).collect())
    assert actual_copies == Counter(dict(zip(large_sample.doc_id, large_sample.copies)))
    assert (small_sample.copies <= large_sample.copies).all()
    for sample in (small_sample, large_sample):
        for _, group in sample.groupby("source", dropna=False):
            cumulative_size = np.concatenate([[0], np.tile(group["size"], 3)]).cumsum()
            is_selected = (
                np.arange(3 * len(group))
                < np.abs(cumulative_size - group.target.iloc[0]).argmin()
            )
            assert (
                group.copies.tolist() == is_selected.reshape(3, -1).sum(axis=0).tolist()
            )


def test_upsamples_edge_case_rows_unchanged_and_excludes_unweighted_sources(spark):
    rows = [
        *[(*row, None) for row in edge_case_rows()],
        (7, "w " * 200_000, "unlisted"),
        (8, "", "void"),
    ]
    documents = with_clashing_columns(make_documents(spark, rows)).coalesce(2)
    weights = literal_table(
        spark, [(None, 1.0), ("void", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mixed = Mix.of(documents, weights).apply(documents)
    assert mixed.columns == documents.columns
    assert Counter(rows_of(mixed)) == Counter(
        rows_of(documents.filter("source is null")) * 3
    )
