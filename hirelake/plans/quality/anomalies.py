"""Detection of outliers and duplicates in stored vacancies that distort reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    row_number,
    sha2,
    size,
    unhex,
    when,
)

from hirelake.functions.text import normalize_name
from hirelake.operators.joins import lookup
from hirelake.operators.percentiles import cumulative_distribution, percentile
from hirelake.operators.skew import HotKeys
from hirelake.plans.rates.income import filter_with_salary
from hirelake.sources.scratch import materialize

_POSTING_KEYS = ("employer_id", "title", "digest")


def find_salary_outliers(
    vacancies: DataFrame, factor: float = 5.0, min_group_size: int = 5
) -> DataFrame:
    """Find incomes over ``factor`` times above or below their title's median, such as hourly rates.

    Titles with fewer than ``min_group_size`` vacancies with a salary are skipped.
    """
    income = col("income")
    median = col("median_income")
    incomes = filter_with_salary(vacancies).select(
        "vac_id", normalize_name("vac_name").alias("title"), income
    )
    medians = (
        cumulative_distribution(incomes, ["title"], income)
        .filter(col("known") >= min_group_size)
        .groupBy("title")
        .agg(percentile(0.5).alias("median_income"))
    )
    side = when(F.round(income / median, 6) > factor, "high").when(
        F.round(median / income, 6) > factor, "low"
    )
    flagged = lookup(incomes, materialize(medians, "medians"), "title").withColumn(
        "side", side
    )
    return flagged.filter(col("side").isNotNull()).select(
        *incomes.columns, median, "side"
    )


def find_duplicate_postings(vacancies: DataFrame) -> DataFrame:
    """Find groups of vacancies with the same employer, title and requirements.

    A SHA-256 digest of the full requirements text is shuffled instead of the text itself.
    """
    with_employer = vacancies.filter(col("employer_id").isNotNull())
    # Duplicates match on these source columns, so no group spans both the hot and non-hot branches.
    is_hot = HotKeys(with_employer, ["employer_id", "vac_requirements"]).is_hot()
    return (
        _aggregate_small_groups(_fingerprint_postings(with_employer.filter(~is_hot)))
        .unionByName(
            _aggregate_skewed_groups(
                _fingerprint_postings(with_employer.filter(is_hot))
            )
        )
        .filter(col("copies") > 1)
        .select("first_vac_id", "employer_id", "title", "copies", "area_count")
    )


def _fingerprint_postings(vacancies: DataFrame) -> DataFrame:
    return vacancies.select(
        "vac_id",
        "area_name",
        "employer_id",
        normalize_name("vac_name").alias("title"),
        unhex(sha2("vac_requirements", 256)).alias("digest"),
    )


def _aggregate_small_groups(postings: DataFrame) -> DataFrame:
    """Return one row per posting key, using a single shuffle that sends each group to one task."""
    ordered_window = Window.partitionBy(*_POSTING_KEYS).orderBy(
        asc_nulls_last("vac_id")
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = postings.select(
        "*",
        count("*").over(full_window).alias("copies"),
        size(collect_set("area_name").over(full_window))
        .cast("bigint")
        .alias("area_count"),
        row_number().over(ordered_window).alias("place"),
    )
    return with_counts.filter(col("place") == 1).select(
        *_POSTING_KEYS, col("vac_id").alias("first_vac_id"), "copies", "area_count"
    )


def _aggregate_skewed_groups(postings: DataFrame) -> DataFrame:
    """Aggregate groups too large for one task. Counting distinct areas takes two shuffles."""
    return postings.groupBy(*_POSTING_KEYS).agg(
        F.min("vac_id").alias("first_vac_id"),
        count("*").alias("copies"),
        count_distinct("area_name").alias("area_count"),
    )
