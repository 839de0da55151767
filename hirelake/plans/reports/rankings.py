"""Ranked reports built from vacancies that have an ``income`` column.

Column ``n`` holds the rank, starting at 1 with no gaps or ties. Row order is not guaranteed,
which avoids a second global sort; order by ``n`` for display. Names sort by code point, or by
the collation of ``empl_name`` if it has one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    count,
    count_if,
    desc,
    lit,
)

from hirelake.functions.text import matches_keywords, mentions_any
from hirelake.operators.joins import lookup
from hirelake.operators.ordering import number_rows
from hirelake.plans.rates.income import average_income, is_above_average, with_income
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Snapshot

REPORTS = (
    "company_counts",
    "all_vacancies",
    "average_income",
    "above_average",
    "keyword_matches",
)
# Default search terms for the keyword report: programmer, developer or Python.
DEFAULT_KEYWORDS = "программист+разработчик+Python"

LISTING_COLUMNS = ("empl_name", "vac_name", "income", "vac_url", "sal_currency")
SELECTION_COLUMNS = (
    "income",
    "vac_name",
    "empl_name",
    "area_name",
    "vac_url",
    "sal_currency",
)
_ORDER_COLUMNS = ("income", "empl_name", "vac_outid", "vac_id")


def build_report(
    snapshot: Snapshot, name: str, keywords: str = DEFAULT_KEYWORDS
) -> DataFrame:
    """Build one of the ``REPORTS`` from a warehouse snapshot."""
    vacancies = snapshot.read("vacancies")
    employers = snapshot.read("employers")
    if "income" not in vacancies.columns:
        vacancies = with_income(vacancies, snapshot.read("exchange_rate"))
    match name:
        case "company_counts":
            return rank_companies(count_vacancies_by_employer(vacancies), employers)
        case "all_vacancies":
            return rank_by_income(vacancies, employers)
        case "average_income":
            return average_income(vacancies)
        case "above_average":
            return rank_above_average(vacancies, employers)
        case "keyword_matches":
            return rank_keyword_matches(vacancies, employers, keywords)
    raise ValueError(f"{name!r} is not one of {REPORTS}")


def income_ranking_order() -> list[Column]:
    """Return the sort keys for vacancy reports: a total order, so ranks are deterministic."""
    return [
        desc("income"),
        asc_nulls_last("empl_name"),
        asc("vac_outid"),
        asc("vac_id"),
    ]


def with_employer_name(df: DataFrame, employers: DataFrame) -> DataFrame:
    """Add ``empl_name``, dropping rows with a null or unmatched ``employer_id``."""
    return lookup(df, employers.select("employer_id", "empl_name"), "employer_id")


def count_vacancies_by_employer(vacancies: DataFrame) -> DataFrame:
    """Return ``vacancy_count`` per ``employer_id``."""
    return vacancies.groupBy("employer_id").agg(count("*").alias("vacancy_count"))


def sum_vacancies_by_employer_name(
    employer_counts: DataFrame, employers: DataFrame
) -> DataFrame:
    """Sum vacancy counts by exact employer name, treating null names as one group.

    Counts are pre-aggregated, so the join has one row per employer and no key skew.
    """
    joined = employer_counts.join(employers, "employer_id")
    return joined.groupBy("empl_name").agg(
        F.sum("vacancy_count").alias("vacancy_count")
    )


def rank_companies(employer_counts: DataFrame, employers: DataFrame) -> DataFrame:
    """Rank employer names by descending vacancy count."""
    sort_keys = [desc("vacancy_count"), asc_nulls_last("empl_name")]
    return number_rows(
        sum_vacancies_by_employer_name(employer_counts, employers), sort_keys
    )


def rank_by_income(
    vacancies: DataFrame, employers: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Rank vacancies with a known employer by descending income and select the given columns."""
    joined = with_employer_name(vacancies, employers).select(
        *dict.fromkeys([*_ORDER_COLUMNS, *columns])
    )
    return number_rows(joined, income_ranking_order()).select("n", *columns)


def rank_above_average(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Rank above-average vacancies. The average includes those without a known employer."""
    return rank_by_income(
        vacancies.filter(is_above_average(vacancies)), employers, SELECTION_COLUMNS
    )


def rank_keyword_matches(
    vacancies: DataFrame,
    employers: DataFrame,
    keywords: str | Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Rank vacancies whose title or requirements contain any of the keywords."""
    required_columns = {"employer_id", *_ORDER_COLUMNS, *SELECTION_COLUMNS}
    matches = vacancies.filter(has_keywords(keywords)).select(
        *[c for c in vacancies.columns if c in required_columns]
    )
    # Ranking scans its input more than once, so materialize to avoid repeating the text search.
    return rank_by_income(materialize(matches, "matches"), employers, SELECTION_COLUMNS)


def has_keywords(keywords: str | Sequence[str]) -> Column:
    """Return whether title or requirements match a search string or any literal term in a list."""
    match_func = matches_keywords if isinstance(keywords, str) else mentions_any
    return match_func(["vac_name", "vac_requirements"], keywords)


def count_report_rows(
    vacancies: DataFrame, employers: DataFrame, keywords: str = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return the ``row_count`` of each ranked ``report`` without computing the rankings."""
    count_exprs = {
        "all_vacancies": count("*"),
        "above_average": count_if("above"),
        "keyword_matches": count_if(has_keywords(keywords)),
    }
    counts_by_name = (
        vacancies.withColumn("above", is_above_average(vacancies))
        .groupBy("employer_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .join(employers, "employer_id")
        .groupBy("empl_name")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )
    totals = counts_by_name.agg(
        count("*").alias("company_counts"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs],
    )
    return totals.unpivot([], None, "report", "row_count")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each table, including empty tables."""
    counts = [
        df.agg(lit(name).alias("name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
