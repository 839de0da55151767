"""Test the five reports against manually calculated results for eight vacancies."""

import re

import pytest
from pyspark.sql.functions import collate

from hirelake.plans.rates.income import average_income, with_income
from hirelake.plans.reports import queries, rankings
from hirelake.sources.tables import literal_table
from tests.compare import explain_plan, rows_of, shuffled_columns, written_plans

RATES = [("RUR", 1.0), ("USD", 0.0125), ("KZT", 5.0)]
EMPLOYERS = [(1, "Alfa"), (2, "Beta"), (3, "Alfa"), (4, "Gamma"), (5, None)]
VACANCIES = [
    (1, "Python разработчик", 1, 100_000, 200_000, "RUR", True, "Опыт SQL"),
    (2, "Аналитик", 1, 80_000, None, "RUR", False, "Excel, VBA"),
    (3, "Data Engineer", 2, None, 3000, "USD", False, "<b>Python</b>, Spark"),
    (4, "Курьер", 2, None, None, None, None, None),
    (5, "ПРОГРАММИСТ 1С", 3, 500_000, None, "KZT", None, None),
    (6, "Кассир", 2, 50_000, 0, "RUR", False, "Скидка 50%"),
    (7, "C++ developer", 5, None, 200_000, "RUR", True, "d'hôtel"),
    (8, "Team lead", 3, 150_000, 200_000, "RUR", True, "NoSQL"),
]


@pytest.fixture(scope="module")
def employers(spark):
    return literal_table(spark, EMPLOYERS, "employer_id bigint, empl_name string")


@pytest.fixture(scope="module")
def priced(spark):
    vacancies = literal_table(
        spark,
        VACANCIES,
        "vac_id bigint, vac_name string, employer_id bigint, sal_from double, sal_to double, "
        "sal_currency string, sal_gross boolean, vac_requirements string",
    ).selectExpr(
        "*", "vac_id AS vac_outid", "string(vac_id) AS vac_url", "'Town' AS area_name"
    )
    return with_income(
        vacancies, literal_table(spark, RATES, "cur_code string, cur_rate double")
    )


def get_vacancy_ids(report):
    rows = rows_of(report.select("n", "vac_url"))
    assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
    return [int(url) for _, url in rows]


def test_company_ranking_groups_by_name_and_excludes_employers_without_vacancies(
    priced, employers
):
    report = rankings.rank_companies(
        rankings.count_vacancies_by_employer(priced), employers
    )
    assert rows_of(report) == [(1, "Alfa", 4), (2, "Beta", 3), (3, None, 1)]


def test_income_ranking_breaks_ties_by_name_with_nulls_last(priced, employers):
    assert get_vacancy_ids(rankings.rank_by_income(priced, employers)) == [
        3,
        1,
        8,
        7,
        5,
        2,
        4,
        6,
    ]


def test_names_sort_by_code_point_unless_collation_is_set(spark):
    names = literal_table(
        spark,
        list(enumerate(["Яр", "ель", "Ёрш"])),
        "employer_id int, empl_name string",
    )
    counts = names.selectExpr("employer_id", "1 AS vacancy_count")
    collated = names.withColumn("empl_name", collate("empl_name", "ru"))
    for employers, expected in (
        (names, ["Ёрш", "Яр", "ель"]),
        (collated, ["ель", "Ёрш", "Яр"]),
    ):
        assert [
            row[1] for row in rows_of(rankings.rank_companies(counts, employers))
        ] == expected


def test_average_income_ignores_missing_salaries(priced):
    assert average_income(priced).first()[0] == pytest.approx(929_000 / 6)


def test_rank_above_average(priced, employers):
    assert get_vacancy_ids(rankings.rank_above_average(priced, employers)) == [
        3,
        1,
        8,
        7,
    ]


def test_average_threshold_includes_vacancies_of_unknown_employers(priced, employers):
    subset = priced.filter("vac_id IN (2, 3, 5)")
    assert (
        get_vacancy_ids(
            rankings.rank_above_average(subset, employers.filter("empl_name = 'Alfa'"))
        )
        == []
    )


@pytest.mark.parametrize(
    ("keywords", "expected"),
    [
        ("программист+разработчик+Python", [3, 1, 5]),
        ("SQL+VBA", [1, 8, 2]),
        ("SQL + VBA", [2]),
        ("C++", [3, 1, 8, 7, 5, 2, 4, 6]),
        (["C++", "50%"], [7, 6]),
        ("p_thon", [3, 1]),
        ("D'HÔTEL+') OR 1=1 --+\\", [7]),
        ("cobol", []),
    ],
)
def test_rank_keyword_matches(priced, employers, keywords, expected):
    assert (
        get_vacancy_ids(rankings.rank_keyword_matches(priced, employers, keywords))
        == expected
    )


def test_multi_key_sort_matches_ranking_order(at_scale, awkward_dir):
    ranked_rows = queries.ranked_vacancies(at_scale, awkward_dir).orderBy("n").collect()
    sorted_rows = queries.multi_key_sort(at_scale, awkward_dir).collect()
    assert [row[:5] for row in sorted_rows] == [row[1:] for row in ranked_rows]


def test_multi_key_sort_shuffles_once_without_materializing(spark, sample_dir):
    with written_plans() as plans:
        plan = explain_plan(queries.multi_key_sort(spark, sample_dir))
    assert not plans and len(shuffled_columns(plan)) == 1


def test_keyword_search_does_not_shuffle_before_ranking(spark, larger_dir):
    with written_plans() as plans:
        queries.keyword_vacancies(spark, larger_dir)
    assert [len(shuffled_columns(plan)) for plan in plans] == [0, 1]


def test_average_income_prunes_unused_columns(spark, sample_dir):
    plan = explain_plan(queries.average_income(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<sal_from:double,sal_to:double,sal_currency:string,sal_gross:boolean>",
        "struct<cur_code:string,cur_rate:double>",
    }
    assert "hashpartitioning" not in plan
