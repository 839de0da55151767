"""Test the generic operators against brute-force results and for partition balance under skew."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lag,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from hirelake.operators import components
from hirelake.operators.components import connected_components
from hirelake.operators.groups import top_per_key
from hirelake.operators.joins import BROADCAST_SETTING, is_small, join_on, lookup
from hirelake.operators.matching import with_matches
from hirelake.operators.ordering import OrderedGroups, number_rows
from hirelake.operators.percentiles import cumulative_distribution, percentile
from hirelake.operators.skew import HotKeys
from hirelake.operators.typos import one_edit_pairs
from hirelake.sources.tables import literal_table
from tests.compare import explain_plan, rows_of


def create_skewed_df(session, num_rows=3000):
    """Create a DataFrame with 60% of rows on key 7, 20% on null and the rest spread evenly."""
    bucket = col("id") % 10
    key = when(bucket < 6, 7).when(bucket < 8, col("id") % 97)
    value = when(col("id") % 13 > 0, pmod(F.hash("id"), lit(500)))
    return session.range(0, num_rows, 1, 16).select(
        "id", key.alias("key"), value.alias("value")
    )


def get_max_partition_fraction(df):
    partition_ids = (
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(at_scale, how, null_safe):
    df = create_skewed_df(at_scale, 300)
    lookup_df = literal_table(
        at_scale, [(7, "a"), (7, "b"), (6, "c"), (None, "d")], "key long, tag string"
    )
    expected = join_on(df, lookup_df, ["key"], how, null_safe=null_safe)
    assert rows_of(lookup(df, lookup_df, "key", how, null_safe=null_safe)) == rows_of(
        expected
    )


def test_lookup_matches_hot_keys_against_wider_key_type(at_scale):
    df = create_skewed_df(at_scale, 300).withColumn("key", col("key").cast("int"))
    lookup_df = at_scale.range(100).toDF("key")
    assert rows_of(lookup(df, lookup_df, "key")) == rows_of(df.join(lookup_df, "key"))


def test_is_small_caches_stored_table_size_and_skips_large_tables(
    spark, at_scale, tmp_path
):
    spark.range(100).write.parquet(path := str(tmp_path / "table"))
    with patch("hirelake.operators.joins._measure", return_value=800) as mock_measure:
        assert not is_small(at_scale.read.parquet(path))
        assert all(is_small(spark.read.parquet(path).toDF("key")) for _ in range(3))
    assert mock_measure.call_count == 1


def test_lookup_materializes_expensive_lookup_table(spark):
    counts = create_skewed_df(spark).groupBy("key").count()
    assert "Aggregate" not in explain_plan(
        lookup(create_skewed_df(spark), counts, "key")
    )


def test_lookup_splits_hot_key_across_partitions(at_scale):
    lookup_df = at_scale.range(100).toDF("key")
    assert (
        get_max_partition_fraction(
            create_skewed_df(at_scale).join(lookup_df, "key", "left")
        )
        >= 0.6
    )
    assert (
        get_max_partition_fraction(
            lookup(create_skewed_df(at_scale), lookup_df, "key", "left")
        )
        < 0.5
    )


def test_lookup_broadcasts_only_tables_measured_below_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "1000")
    narrow = session.range(10).toDF("key")
    wide = narrow.withColumn("text", repeat(lit("x"), 200))
    assert is_small(narrow) and not is_small(wide)
    assert "BroadcastHashJoin" in explain_plan(
        lookup(create_skewed_df(session), narrow, "key")
    )
    assert "Broadcast" not in explain_plan(
        lookup(create_skewed_df(session), wide, "key")
    )


def test_sampling_detects_hot_keys_only_in_large_tables(spark):
    large_df = create_skewed_df(spark, 300_000)
    hot_keys = HotKeys(large_df, ["key"])
    assert rows_of(large_df.filter(hot_keys.is_hot()).select("key").distinct()) == [
        (7,),
        (None,),
    ]
    assert not HotKeys(create_skewed_df(spark), ["key"])


@given(
    st.lists(st.sampled_from([None, 0.0, 0.0, -1.5, 2.0]), max_size=60),
    st.integers(-5, 2**40),
)
def test_row_numbers_are_consecutive_in_sort_order(at_scale, values, start):
    df = literal_table(at_scale, list(enumerate(values)), "id int, value double")
    numbered = number_rows(df, [desc_nulls_last("value"), "id"], start=start)
    ordered = sorted(
        enumerate(values), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    assert rows_of(numbered) == [(n, *row) for n, row in enumerate(ordered, start)]


def test_ordered_groups_match_window_functions(either_session):
    df = create_skewed_df(either_session)
    order = [desc("value"), "id"]
    actual = (
        OrderedGroups.of(df, ["key"], order)
        .with_previous("before", col("id"))
        .with_sums(running={"so_far": col("id")}, totals={"size": lit(1)})
        .rows
    )
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        lag("id").over(window.orderBy(*order)),
        F.sum("id").over(window.orderBy(*order)),
        count("*").over(window),
    )
    assert rows_of(actual) == rows_of(expected)


def test_ordered_groups_split_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = OrderedGroups.of(create_skewed_df(session, 200_000), ["key"], ["id"])
    assert (
        get_max_partition_fraction(groups.with_sums(running={"n": lit(1)}).rows) < 0.25
    )


def test_percentiles_match_numpy(either_session):
    df = create_skewed_df(either_session)
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]
    groups = cumulative_distribution(df, ["key"], col("value")).groupBy("key")
    percentiles = groups.agg(*map(percentile, quantiles))
    input_rows = df.collect()
    for key, *actual in percentiles.collect():
        values = [
            row.value for row in input_rows if row.key == key and row.value is not None
        ]
        assert actual == pytest.approx(np.quantile(values, quantiles))


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_key_matches_row_number_window(spark, limit):
    df = create_skewed_df(spark)
    order = [desc("value"), "id"]
    expected = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    actual = top_per_key(df, ["key"], order, limit)
    assert rows_of(actual) == rows_of(expected.filter(f"n <= {limit}"))


def test_connected_components_of_chain_star_and_cycle(either_session):
    chain = random.Random(0).sample(range(-60, 60), 120)
    star = list(range(1000, 1200))
    cycle = [2000, 2001, 2002]
    edges = [
        *zip(chain, chain[1:]),
        *[(1199, node) for node in star],
        *combinations(cycle, 2),
        (9, 9),
    ]
    labelled = connected_components(
        literal_table(either_session, edges, "x bigint, y bigint")
    )
    groups = (
        labelled.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in groups) == [sorted(chain), star, cycle]
    assert all(component in nodes for component, nodes in groups)


def test_small_graph_is_not_processed_in_single_partition(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = session.range(400, numPartitions=4).selectExpr("id AS x", "id + 1 AS y")
    map_in_arrow = type(chain).mapInArrow
    partition_sizes = []

    def spy_map_in_arrow(edges, *args):
        partition_sizes.extend(
            n for _, n in edges.groupBy(spark_partition_id()).count().collect()
        )
        return map_in_arrow(edges, *args)

    monkeypatch.setattr(type(chain), "mapInArrow", spy_map_in_arrow)
    assert rows_of(connected_components(chain).groupBy("component").count())[0][1:] == (
        401,
    )
    assert max(partition_sizes) < 200


def test_star_graphs_across_many_partitions_contract_within_two_iterations(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    star_edges = session.range(10, 1010, numPartitions=32).selectExpr(
        "id AS x", "id % 10 AS y"
    )
    choose_leaders = components._choose_leaders
    calls = []

    def spy_choose_leaders(edges, seed):
        calls.append(seed)
        return choose_leaders(edges, seed)

    monkeypatch.setattr(components, "_choose_leaders", spy_choose_leaders)
    groups = (
        connected_components(star_edges).groupBy("component", col("node") % 10).count()
    )
    assert [size for *_, size in groups.collect()] == [101] * 10
    assert len(calls) <= 2


def test_one_edit_pairs_match_brute_force_levenshtein(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("aя🚀", k=rng.randrange(6))) for _ in range(300)}
    all_pairs = literal_table(
        spark, list(combinations(sorted(texts), 2)), "a string, b string"
    )
    actual = one_edit_pairs(
        literal_table(spark, [(text,) for text in texts], "text string")
    )
    assert rows_of(actual.select("a.text", "b.text")) == rows_of(
        all_pairs.filter("levenshtein(a, b) = 1")
    )


@pytest.mark.parametrize("pass_bytes", [40, 10_000])
@pytest.mark.parametrize(
    ("wildcards", "expected"),
    [
        (False, [[1, 2, 3], [3, 4], [], [3]]),
        (True, [[1, 2, 3, 4, 5], [3, 4, 5], [], [3]]),
    ],
)
def test_term_matching_in_single_and_multiple_passes(
    spark, wildcards, expected, pass_bytes
):
    terms = [
        (1, "кассир"),
        (1, "сир"),
        (2, "сир"),
        (3, ""),
        (4, "к%р"),
        (5, "_"),
        (6, "рx"),
    ]
    texts = [(0, "кассир", "x"), (1, None, "к%р"), (2, None, None), (3, "", None)]
    matched = with_matches(
        literal_table(spark, texts, "id int, a string, b string"),
        [col("a"), col("b")],
        literal_table(spark, terms, "label bigint, term string"),
        keep=["id"],
        wildcards=wildcards,
        pass_bytes=pass_bytes,
    )
    assert [sorted(labels) for _, labels in rows_of(matched)] == expected
