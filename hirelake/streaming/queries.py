"""Entry points that run each streaming job over all available input in a data directory.

State and results are stored in ``warehouse_dir``, which defaults to a new scratch directory.
Rerunning with the same directory resumes the job and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.tables import DataFolder
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import responses, sightings


def stream_vacancy_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load validated vacancies and their incomes while the crawl is running."""
    data = DataFolder(spark, data_dir)
    job = responses.vacancy_ingest(
        data.stream("vacancy_pages"), data.table("exchange_rate")
    )
    vacancies = job.catch_up(Warehouse(spark, warehouse_dir))
    lineage_cols = ("response_id", "item_pos", "employer_outid")
    return vacancies.select(
        *lineage_cols, "vac_outid", "vac_name", "vac_url", "sal_currency", "income"
    )


def stream_income_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute each income at the latest exchange rate and record when that rate was fetched."""
    data = DataFolder(spark, data_dir)
    job = responses.income_refresh(
        data.stream("rate_pages"), data.table("vacancies"), data.table("exchange_rate")
    )
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_request_progress(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track the pages received for each request to determine when its listing is complete."""
    job = responses.request_progress(
        DataFolder(spark, data_dir).stream("vacancy_pages")
    )
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_page_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count failed responses in 1-hour windows sliding by 15 minutes, to detect blocking early."""
    job = responses.page_health(DataFolder(spark, data_dir).stream("vacancy_pages"))
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_vacancy_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert one row per vacancy with its latest observation and first-seen time."""
    data = DataFolder(spark, data_dir)
    job = sightings.vacancy_upsert(
        data.stream("vacancy_feed"), data.table("exchange_rate")
    )
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_company_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a stored ranking of employer names by their current number of open vacancies."""
    data = DataFolder(spark, data_dir)
    job = sightings.company_counts(data.stream("vacancy_feed"), data.table("employers"))
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit an alert the first time an open vacancy matches each saved keyword search."""
    data = DataFolder(spark, data_dir)
    job = sightings.keyword_alerts(
        data.stream("vacancy_feed"), data.table("saved_searches")
    )
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_daily_income(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily observation counts and mean income per area.

    Rows that arrive more than a day late are counted separately.
    """
    data = DataFolder(spark, data_dir)
    job = sightings.daily_income(
        data.stream("vacancy_feed"), data.table("exchange_rate")
    )
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_listing_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each vacancy's observations with a maximum gap of one week.

    This distinguishes long-running listings from relistings.
    """
    job = sightings.listing_spells(DataFolder(spark, data_dir).stream("vacancy_feed"))
    return job.catch_up(Warehouse(spark, warehouse_dir))


def stream_detail_join(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join observations to vacancy details fetched up to two hours later and report the lag."""
    data = DataFolder(spark, data_dir)
    job = sightings.detail_join(
        data.stream("vacancy_feed"), data.stream("vacancy_details")
    )
    return job.catch_up(Warehouse(spark, warehouse_dir))
