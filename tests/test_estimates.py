"""Test approximate queries against exact results, and code paths used only for very large groups."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.plans.history import queries as history
from hirelake.plans.history.trends import daily_summaries, trailing_estimates
from hirelake.plans.pay import queries as pay
from hirelake.plans.pay.clipping import compute_clipped_averages
from hirelake.plans.rates.income import priced_vacancies
from hirelake.plans.skills.demand import extract_skills
from hirelake.plans.skills.related import related_skills
from hirelake.plans.skills.similar import find_most_similar
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import DataFolder, literal_table
from hirelake.sqltext import load_sql
from tests.compare import assert_same_table, rows_of, run_sql


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_sorted_incomes_by_area(data_dir):
    by_area = defaultdict(list)
    for row in run_sql(load_sql("priced_vacancies"), data_dir).to_pylist():
        if row["income"] > 0:
            by_area[row["area_name"]].append(row["income"])
    return {area: np.sort(incomes) for area, incomes in by_area.items()}


def test_approx_quantiles_are_observed_incomes_within_rank_tolerance(spark, data_dir):
    incomes = get_sorted_incomes_by_area(data_dir)
    rows = pay.approx_income_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(incomes)
    for area, percentile, count, income in rows:
        ranks = np.flatnonzero(incomes[area] == income) + 1
        assert count == len(incomes[area])
        assert np.abs(ranks - percentile * count / 100).min() <= 0.005 * count + 1


def test_approx_income_standing_is_accurate_and_monotonic(spark, data_dir):
    all_incomes = np.sort(
        np.concatenate(list(get_sorted_incomes_by_area(data_dir).values()))
    )
    result = pay.approx_income_standing(spark, data_dir).toArrow()
    result = result.sort_by([("income", "ascending"), ("standing", "descending")])
    approx_cdf = result["standing"].to_numpy()
    assert np.array_equal(result["income"].to_numpy(), all_incomes)
    exact_cdf = np.searchsorted(all_incomes, all_incomes, "right") / len(all_incomes)
    assert np.abs(approx_cdf - exact_cdf).max() <= 0.005
    assert (np.diff(approx_cdf) >= 0).all() and approx_cdf[-1] == 1


def test_stored_summaries_support_any_window_length(spark, data_dir, warehouse):
    feed = run_sql(
        "SELECT fetched_at::DATE AS day, * FROM vacancy_feed", data_dir
    ).to_pylist()
    weekly_df = history.approx_distinct_vacancies(spark, data_dir, warehouse.folder)
    monthly_df = trailing_estimates(warehouse.read("daily_summaries"), days=30)
    for days, rows in ((7, weekly_df.collect()), (30, monthly_df.collect())):
        assert sorted(row.fetch_day for row in rows) == sorted(
            {row["day"] for row in feed}
        )
        for end, row_count, *estimates in rows:
            window_rows = [
                row for row in feed if end - timedelta(days) < row["day"] <= end
            ]
            assert row_count == len(window_rows)
            for estimate, column in zip(estimates, ("vac_outid", "employer_id")):
                exact_count = len({row[column] for row in window_rows} - {None})
                assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_estimates_ignore_order_and_duplicates(spark):
    feed_df = spark.range(60_000).selectExpr(
        "id AS vac_outid",
        "nullif(id % 9000, 5) AS employer_id",
        "timestamp_seconds(id * 20) AS fetched_at",
    )
    baseline, with_duplicates = [
        rows_of(trailing_estimates(daily_summaries(df)).drop("row_count"))
        for df in (
            feed_df.coalesce(1),
            feed_df.union(feed_df).orderBy(F.hash("vac_outid")),
        )
    ]
    assert baseline == with_duplicates
    assert baseline[6][1:] == pytest.approx((7 * 4320, 8999), rel=0.05)


def check_and_score_similarity(skills_df):
    """Validate matches by brute force and return the ratio of total to optimal similarity."""
    skill_masks = defaultdict(int)
    bit_positions = {}
    neighbours = defaultdict(list)
    for vacancy, skill in skills_df.collect():
        skill_masks[vacancy] |= 1 << bit_positions.setdefault(skill, len(bit_positions))
    for row in find_most_similar(skills_df).orderBy("n").collect():
        neighbours[row.vac_outid].append(row)
    total = optimal = 0.0
    for vacancy, mask in skill_masks.items():
        candidates = {
            vac: m for vac, m in skill_masks.items() if vac != vacancy and mask & m
        }
        jaccard = {
            vac: (mask & m).bit_count() / (mask | m).bit_count()
            for vac, m in candidates.items()
        }
        similarities = [jaccard[row.similar_outid] for row in neighbours[vacancy]]
        assert [row.similarity for row in neighbours[vacancy]] == sorted(
            similarities, reverse=True
        )
        assert [row.n for row in neighbours[vacancy]] == list(
            range(1, min(5, len(jaccard)) + 1)
        )
        assert len({row.similar_outid for row in neighbours[vacancy]}) == len(
            similarities
        )
        total = total + sum(similarities)
        optimal = optimal + sum(sorted(jaccard.values())[-5:])
    return total / optimal


def test_similarity_search_is_nearly_exact_on_typical_skill_lists(spark, data_dir):
    skills_df = extract_skills(DataFolder(spark, data_dir).table("vacancy_details"))
    assert check_and_score_similarity(skills_df) > 0.99


def test_similarity_search_is_accurate_when_all_skill_lists_are_long(at_scale):
    rng = random.Random(0)
    rows = {
        (vacancy, f"skill {15 * (vacancy % 10) + int(rng.expovariate(0.05))}")
        for vacancy in range(600)
        for _ in range(rng.randrange(10, 30))
    }
    rows |= {(-1, f"skill {index}") for index in range(3000)}
    skills_df = literal_table(at_scale, sorted(rows), "vac_outid bigint, skill string")
    assert check_and_score_similarity(skills_df) > 0.9


@pytest.mark.parametrize(
    ("vacancies", "shortest", "longest"), [(1500, 40, 60), (800, 100, 300)]
)
def test_similarity_search_is_accurate_on_long_random_lists(
    spark, vacancies, shortest, longest
):
    rng = random.Random(0)
    samples = [
        rng.sample(range(1000), rng.randint(shortest, longest))
        for _ in range(vacancies)
    ]
    rows = [
        (vacancy, str(skill))
        for vacancy, skills in enumerate(samples)
        for skill in skills
    ]
    skills_df = materialize(
        literal_table(spark, rows, "vac_outid bigint, skill string")
    )
    assert check_and_score_similarity(skills_df) > 0.9


def test_similarity_search_continues_when_initial_orderings_are_insufficient(
    spark, monkeypatch
):
    monkeypatch.setattr("hirelake.plans.skills.similar._FIRST_ORDERS", 1)
    rng = random.Random(0)
    rows = [(n, str(skill)) for n in range(900) for skill in rng.sample(range(500), 20)]
    skills_df = materialize(
        literal_table(spark, rows, "vac_outid bigint, skill string")
    )
    assert check_and_score_similarity(skills_df) > 0.93


@pytest.mark.parametrize("short_list", [0, 4])
def test_related_skills_match_sql_on_long_list_code_path(spark, data_dir, short_list):
    skills_df = extract_skills(DataFolder(spark, data_dir).table("vacancy_details"))
    actual_df = related_skills(skills_df, short_list=short_list)
    assert_same_table(
        actual_df.toArrow(), run_sql(load_sql("related_skills"), data_dir)
    )


def test_clipped_averages_match_sql_when_areas_exceed_task_limit(spark, data_dir):
    actual_df = compute_clipped_averages(
        priced_vacancies(DataFolder(spark, data_dir)), task_values=30
    )
    assert_same_table(
        actual_df.toArrow(), run_sql(load_sql("clipped_average_income"), data_dir)
    )
