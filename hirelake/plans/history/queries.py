"""Vacancy history reports over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.feed import each_sighting_once, is_archived, latest_observations
from hirelake.plans.history import lifecycle, trends
from hirelake.sources.tables import DataFolder
from hirelake.sources.warehouse import Warehouse

_LISTING_COLUMNS = (
    "vac_outid",
    "feed_id",
    "fetched_at",
    "employer_id",
    "vac_name",
    "vac_url",
)


def active_vacancy_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated observations in which the vacancy was not archived."""
    feed = DataFolder(spark, data_dir).table("vacancy_feed")
    return each_sighting_once(feed.filter(~is_archived()).select(*_LISTING_COLUMNS))


def active_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation of each vacancy, excluding those now archived."""
    feed = DataFolder(spark, data_dir).table("vacancy_feed")
    latest = latest_observations(feed, "employer_id", "vac_name", "vac_url", "archived")
    return latest.filter(~is_archived()).select(*_LISTING_COLUMNS)


def salary_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return each vacancy's salary history, with one effective-dated row per version."""
    feed = DataFolder(spark, data_dir).table("vacancy_feed")
    with Warehouse(spark, folder).transaction() as txn:
        return txn.replace("salary_history", lifecycle.salary_versions(feed))


def daily_open_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open vacancies per area at the end of each crawl day.

    A vacancy's last observed state is carried forward indefinitely.
    """
    return lifecycle.open_vacancies_per_day(
        DataFolder(spark, data_dir).table("vacancy_feed")
    )


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median days until a vacancy is archived, per employer."""
    return lifecycle.closing_times(DataFolder(spark, data_dir).table("vacancy_feed"))


def weekly_keyword_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each week's new vacancies that mention each tracked keyword."""
    return trends.keyword_demand(DataFolder(spark, data_dir).table("vacancy_feed"))


def approx_distinct_vacancies(
    spark: SparkSession, data_dir: str, folder: str | None = None, days: int = 7
) -> DataFrame:
    """Estimate distinct vacancies and employers for each day over a trailing window of ``days``.

    Daily sketches are stored in ``folder``, so other window sizes need no rescan of the feed.
    """
    feed = DataFolder(spark, data_dir).table("vacancy_feed")
    with Warehouse(spark, folder).transaction() as txn:
        summaries = txn.replace("daily_summaries", trends.daily_summaries(feed))
    return trends.trailing_estimates(summaries, days)
