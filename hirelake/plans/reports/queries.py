"""Run the standard reports and their intermediate steps against a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from hirelake.functions.pay import positive_income_or_null, mean_income
from hirelake.operators.ordering import number_rows
from hirelake.plans.rates import income
from hirelake.plans.reports import rankings
from hirelake.sources.tables import DataFolder


def company_vacancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employer names by descending vacancy count.

    Employers with identical names are grouped together, and those with no vacancies are excluded.
    """
    data = DataFolder(spark, data_dir)
    employer_counts = rankings.count_vacancies_by_employer(data.table("vacancies"))
    return rankings.rank_companies(employer_counts, data.table("employers"))


def ranked_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vacancies with a known employer by descending income.

    Vacancies without a salary are included with an income of 0.
    """
    data = DataFolder(spark, data_dir)
    return rankings.rank_by_income(
        income.priced_vacancies(data), data.table("employers")
    )


def average_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average net income in roubles as a single row.

    Only positive incomes are included, so vacancies without a salary do not lower the average.
    """
    return income.average_income(income.priced_vacancies(DataFolder(spark, data_dir)))


def above_average_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vacancies with income strictly above the average, highest first."""
    data = DataFolder(spark, data_dir)
    return rankings.rank_above_average(
        income.priced_vacancies(data), data.table("employers")
    )


def keyword_vacancies(
    spark: SparkSession, data_dir: str, keywords: str = rankings.DEFAULT_KEYWORDS
) -> DataFrame:
    """Search titles and requirements for any ``+``-separated keyword; rank by descending income.

    Keywords match as case-insensitive substrings, with ``%`` and ``_`` as wildcards.
    """
    data = DataFolder(spark, data_dir)
    vacancies = income.priced_vacancies(data)
    return rankings.rank_keyword_matches(vacancies, data.table("employers"), keywords)


def result_totals(
    spark: SparkSession, data_dir: str, keywords: str = rankings.DEFAULT_KEYWORDS
) -> DataFrame:
    """Return each ranked report's row count, for summaries or alerts that only need totals."""
    data = DataFolder(spark, data_dir)
    vacancies = income.priced_vacancies(data, for_text_work=True)
    return rankings.count_report_rows(vacancies, data.table("employers"), keywords)


def employer_vacancy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vacancies to their employer names, dropping those without a known employer."""
    data = DataFolder(spark, data_dir)
    joined = rankings.with_employer_name(
        data.table("vacancies"), data.table("employers")
    )
    return joined.select("vac_id", "vac_name", "employer_id", "empl_name")


def count_by_employer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per employer name, without ranking."""
    data = DataFolder(spark, data_dir)
    employer_counts = rankings.count_vacancies_by_employer(data.table("vacancies"))
    return rankings.sum_vacancies_by_employer_name(
        employer_counts, data.table("employers")
    )


def rank_groups(
    spark: SparkSession, data_dir: str, group_col: str = "area_name"
) -> DataFrame:
    """Rank the values of ``group_col`` (area name by default) by descending vacancy count."""
    vacancies = DataFolder(spark, data_dir).table("vacancies")
    counts = vacancies.groupBy(group_col).agg(count("*").alias("vacancy_count"))
    return number_rows(counts, [desc("vacancy_count"), asc_nulls_last(group_col)])


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average income with the total and positive-income vacancy counts."""
    return income.priced_vacancies(DataFolder(spark, data_dir)).agg(
        count("*").alias("vacancy_count"),
        count(positive_income_or_null(col("income"))).alias("paid_count"),
        mean_income(col("income")).alias("avg_income"),
    )


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all vacancies by descending income, including those without a known employer."""
    incomes = income.priced_vacancies(DataFolder(spark, data_dir)).select(
        "vac_id", "income"
    )
    return number_rows(incomes, [desc("income"), "vac_id"])


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort vacancies with a known employer in income ranking order, for display or export."""
    data = DataFolder(spark, data_dir)
    joined = rankings.with_employer_name(
        income.priced_vacancies(data), data.table("employers")
    )
    sorted_vacancies = joined.orderBy(*rankings.income_ranking_order())
    return sorted_vacancies.select(*rankings.LISTING_COLUMNS, "vac_outid", "vac_id")
