"""Data quality queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hirelake.operators.constraints import flag_duplicate_keys
from hirelake.plans.feed import each_sighting_once
from hirelake.plans.loading import rules
from hirelake.plans.loading.fields import VACANCY_FIELDS
from hirelake.plans.quality import anomalies, crawl_audit, staged
from hirelake.plans.rates.income import priced_vacancies
from hirelake.schemas import VACANCIES
from hirelake.sources.responses import CURRENCIES, ITEMS, is_usable, classify_responses
from hirelake.sources.scratch import materialize, new_scratch_path
from hirelake.sources.tables import DataFolder

# Maps each job board resource to its response table and the JSON array that holds its records.
RESOURCES = {
    "employers": ("employer_pages", ITEMS),
    "vacancies": ("vacancy_pages", ITEMS),
    "dictionaries": ("rate_pages", CURRENCIES),
}
_REQUEST_KEYS = ("resource", "request_id")


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request log: all responses across all resources, without their bodies."""
    data = DataFolder(spark, data_dir)
    tables = {resource: data.table(table) for resource, (table, _) in RESOURCES.items()}
    request_log = crawl_audit.union_resources(tables)
    return request_log.select(
        "resource", "response_id", "request_id", "page", "fetched_at"
    )


def page_triage(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Classify each response as usable or give the reason it is not.

    Unusable responses are quarantined in ``folder`` with their bodies for manual review.
    """
    classified = _classify_resources(DataFolder(spark, data_dir), *RESOURCES)
    unusable_body = when(~is_usable(), col("body")).alias("body")
    statuses = materialize(
        classified.select(
            "resource", "response_id", "status", "record_count", unusable_body
        )
    )
    unusable = statuses.filter(~is_usable()).drop("record_count")
    unusable.write.parquet(folder or new_scratch_path(spark, "quarantine"))
    return statuses.drop("body")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl completeness per request: pages loaded versus the count on its first page."""
    return crawl_audit.compute_request_totals(
        _materialize_page_ledger(DataFolder(spark, data_dir)), _REQUEST_KEYS
    ).select(
        *_REQUEST_KEYS,
        "responses",
        "pages_loaded",
        "record_count",
        "pages_announced",
        "pages_missing"
    )


def recrawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges to refetch because they never arrived or failed on every attempt."""
    return crawl_audit.find_missing_pages(
        _materialize_page_ledger(DataFolder(spark, data_dir)), _REQUEST_KEYS
    )


def request_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per minute, whether the crawl stayed within the job board's enforced rate limit."""
    return crawl_audit.compute_request_rate(union_pages(spark, data_dir))


def record_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type mismatches in the job board's records, an early sign of schema drift."""
    return staged.cast_failures(
        DataFolder(spark, data_dir).spread("vacancy_pages"), VACANCY_FIELDS
    )


def constraint_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Dry-run an insert and return every warehouse constraint that each feed row would violate.

    Invalid rows are quarantined in ``folder`` with all their columns and violation reasons.
    """
    data = DataFolder(spark, data_dir)
    warehouse_tables = map(data.table, ("vacancies", "employers", "exchange_rate"))
    invalid_rows = staged.find_invalid_feed_rows(
        data.table("vacancy_feed"), *warehouse_tables
    )
    folder = folder or new_scratch_path(spark, "quarantine")
    invalid_rows.write.parquet(folder)
    return staged.explode_violations(
        spark.read.schema(invalid_rows.schema).parquet(folder), has_copies=False
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with a null in a required column."""
    feed = DataFolder(spark, data_dir).table("vacancy_feed")
    return staged.explode_violations(
        staged.filter_rule_violations(feed, rules.null_rules())
    )


def max_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with a string that exceeds its column's maximum length."""
    feed = DataFolder(spark, data_dir).table("vacancy_feed")
    return staged.explode_violations(
        staged.filter_rule_violations(feed, rules.length_rules())
    )


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows whose URL already exists in the warehouse or in an earlier feed row."""
    data = DataFolder(spark, data_dir)
    existing_urls = data.table("vacancies").select("vac_url")
    flagged = flag_duplicate_keys(
        data.table("vacancy_feed"), col("vac_url"), ["feed_id"], existing_urls
    )
    return staged.explode_violations(
        staged.filter_rule_violations(flagged, rules.url_rules())
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that reference an unknown employer or currency."""
    tables = map(
        DataFolder(spark, data_dir).table,
        ("vacancy_feed", "exchange_rate", "employers"),
    )
    return staged.explode_violations(
        staged.filter_rule_violations(*rules.with_foreign_key_rules(*tables))
    )


def vacancy_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's columns, counting nulls, blanks and distinct values."""
    feed = DataFolder(spark, data_dir).table("vacancy_feed")
    columns = [name for name in VACANCIES.names if name != "vac_id"]
    return staged.profile_columns(feed, columns, drop_copies=each_sighting_once)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: incomes over five times above or below the title's median."""
    return anomalies.find_salary_outliers(priced_vacancies(DataFolder(spark, data_dir)))


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate postings (same title and text) that inflate an employer's count."""
    return anomalies.find_duplicate_postings(
        DataFolder(spark, data_dir).table("vacancies")
    )


def _materialize_page_ledger(data: DataFolder) -> DataFrame:
    classified = _classify_resources(data, "employers", "vacancies")
    return materialize(
        crawl_audit.build_page_ledger(classified, _REQUEST_KEYS), "ledger"
    )


def _classify_resources(data: DataFolder, *resources: str) -> DataFrame:
    selected = {resource: RESOURCES[resource] for resource in resources}
    return crawl_audit.union_resources(
        {
            name: classify_responses(data.spread(table), section)
            for name, (table, section) in selected.items()
        }
    )
