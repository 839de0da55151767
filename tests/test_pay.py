"""Test boundary cases of the pay statistics on handwritten rows."""

from hirelake.plans.pay.competition import count_competing_offers
from hirelake.plans.pay.distributions import build_histogram
from hirelake.sources.tables import literal_table
from tests.compare import rows_of


def test_competing_offers_use_inclusive_bounds_and_exclude_same_employer(
    either_session,
):
    offers = [
        (1, 1, 10.0, 20.0),
        (2, 2, 30.0, 20.0),
        (3, 2, None, 21.0),
        (4, 1, 15.0, 0.0),
    ]
    vacancies = literal_table(
        either_session,
        offers,
        "vac_id bigint, employer_id bigint, sal_from double, sal_to double",
    ).selectExpr("*", "'Ломск' AS area_name", "'RUR' AS sal_currency")
    assert rows_of(count_competing_offers(vacancies)) == [
        (1, 1, 1),
        (2, 1, 0),
        (3, 0, 0),
        (4, 0, 2),
    ]


def test_histogram_bins_include_lower_bound_and_last_bin_is_unbounded(spark):
    incomes = literal_table(
        spark, [(0.0,), (9.99,), (10.0,), (30.0,), (1e300,)], "income double"
    )
    histogram = build_histogram(incomes, width=10, top=30)
    assert rows_of(histogram) == [
        (0, 1, 0.25),
        (10, 1, 0.5),
        (20, 0, 0.5),
        (30, 2, 1.0),
    ]
