"""Search queries that run against a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.functions.markup import plain_text
from hirelake.functions.text import contains_any_term, contains_all_terms
from hirelake.plans.rates.income import priced_vacancies
from hirelake.plans.reports.rankings import DEFAULT_KEYWORDS, has_keywords
from hirelake.plans.search import fulltext, saved
from hirelake.sources.tables import DataFolder


def keyword_filter(
    spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return unranked vacancies matching any keyword, including those without a known employer."""
    vacancies = DataFolder(spark, data_dir).table("vacancies")
    return vacancies.filter(has_keywords(keywords)).select(
        "vac_id", "vac_name", "vac_requirements"
    )


def term_group_filter(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("SQL*Python", "Стаж")
) -> DataFrame:
    """Run a case-sensitive search of the requirements, where ``a*b`` requires both subterms.

    ``match_all`` is true if all terms match or there is no text; ``match_any`` if any term matches.
    """
    text = col("vac_requirements")
    match_flags = (
        DataFolder(spark, data_dir)
        .table("vacancies")
        .select(
            "vac_id",
            contains_all_terms(text, terms).alias("match_all"),
            contains_any_term(text, terms).alias("match_any"),
        )
    )
    return match_flags.filter(col("match_all") | col("match_any"))


def term_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved keyword search's terms with the number of vacancies matching each term."""
    data = DataFolder(spark, data_dir)
    return saved.count_hits_per_term(
        data.table("saved_searches"), data.spread("vacancies")
    )


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full descriptions to plain text without HTML markup, scripts or entities."""
    details = DataFolder(spark, data_dir).spread("vacancy_details")
    return details.select(
        "detail_id", plain_text("description_html").alias("plain_text")
    )


def description_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the latest full descriptions for developer keywords and rank by descending income.

    ``in_excerpt`` is false for vacancies that the standard keyword report misses.
    """
    data = DataFolder(spark, data_dir)
    return fulltext.rank_description_matches(
        priced_vacancies(data), data.spread("vacancy_details")
    )


def keyword_relevance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BM25 relevance scores for vacancies matching the developer keywords."""
    return fulltext.compute_bm25_scores(DataFolder(spark, data_dir).spread("vacancies"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words found in at least 1% of requirements, for use as search suggestions."""
    return fulltext.find_frequent_words(DataFolder(spark, data_dir).spread("vacancies"))


def saved_keyword_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved keyword search's top ten matches by income and its total match count."""
    data = DataFolder(spark, data_dir)
    vacancies = priced_vacancies(data, for_text_work=True)
    return saved.get_best_paid_matches(
        data.table("saved_searches"), vacancies, data.table("employers")
    )


def saved_employer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employer count, vacancy count and average income for each saved employer list."""
    data = DataFolder(spark, data_dir)
    return saved.preview_employer_lists(
        data.table("saved_searches"), priced_vacancies(data), data.table("employers")
    )


def saved_term_group_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count descriptions matching all terms and any term of each saved term-group search."""
    data = DataFolder(spark, data_dir)
    return saved.count_term_group_matches(
        data.table("saved_searches"), data.spread("vacancy_details")
    )
