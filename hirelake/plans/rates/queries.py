"""Exchange rate and income jobs that run against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.rates import downloads, income, over_time, refresh
from hirelake.sources.tables import DataFolder


def exchange_rate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest downloaded rate for each currency."""
    pages = DataFolder(spark, data_dir).table("rate_pages")
    return downloads.get_latest_rates(pages).select("cur_code", "cur_rate")


def exchange_rate_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the stored rates and report whether each was kept, updated or added.

    A currency the job board no longer lists keeps its rate, since vacancies may still use it.
    """
    data = DataFolder(spark, data_dir)
    snapshot = refresh.refresh_rates(
        data.as_warehouse(warehouse_dir), data.table("rate_pages")
    )
    return snapshot.read("rate_changes")


def income_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute every vacancy's income at the latest rates so reports compare current values.

    The result is read back from the rewritten table, with the new average on every row.
    """
    data = DataFolder(spark, data_dir)
    snapshot = refresh.refresh_incomes(
        data.as_warehouse(warehouse_dir), data.table("rate_pages")
    )
    vacancies = snapshot.read("vacancies")
    avg_income = income.average_income(vacancies).scalar()
    return vacancies.select(
        "vac_id", "sal_currency", "income", avg_income.alias("avg_income")
    )


def column_rewrite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the ``income`` column at the stored rates and return the rewritten table."""
    return refresh.recompute_incomes(
        DataFolder(spark, data_dir).as_warehouse(warehouse_dir)
    ).read("vacancies")


def currency_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each vacancy's stored exchange rate. Null means conversion defaults to 1."""
    data = DataFolder(spark, data_dir)
    vacancies_with_rate = income.with_rate(
        data.table("vacancies"), data.table("exchange_rate")
    )
    return vacancies_with_rate.select("vac_id", "sal_currency", "cur_rate")


def net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's net income in roubles."""
    return income.priced_vacancies(DataFolder(spark, data_dir)).select(
        "vac_id", "income"
    )


def positive_income_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancies with a positive income."""
    vacancies_with_salary = income.filter_with_salary(
        income.priced_vacancies(DataFolder(spark, data_dir))
    )
    return vacancies_with_salary.select("vac_id", "vac_name", "income")


def above_average_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancies with above-average income, including those without a known employer."""
    vacancies = income.priced_vacancies(DataFolder(spark, data_dir))
    return vacancies.filter(income.is_above_average(vacancies)).select(
        "vac_id", "employer_id", "income"
    )


def rate_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh: compare means and count vacancies crossing the average, per currency."""
    data = DataFolder(spark, data_dir)
    return over_time.compute_refresh_impact(
        data.table("vacancies"), data.table("exchange_rate"), data.table("rate_pages")
    )


def income_at_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's income as of its fetch time, unaffected by later downloads."""
    data = DataFolder(spark, data_dir)
    feed_with_rate = over_time.with_rate_as_of(
        data.table("vacancy_feed"),
        data.table("exchange_rate"),
        data.table("rate_pages"),
    )
    incomes = feed_with_rate.select(
        "feed_id",
        "cur_rate",
        "rate_fetched_at",
        income.income_at_rate().alias("income"),
    )
    return incomes.dropDuplicates(["feed_id"])


def average_income_by_rate_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average current vacancies' incomes at each past day's rates to isolate currency effects."""
    data = DataFolder(spark, data_dir)
    return over_time.average_income_by_day(
        data.table("vacancies"), data.table("exchange_rate"), data.table("rate_pages")
    )
