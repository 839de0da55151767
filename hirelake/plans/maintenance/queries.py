"""Maintenance jobs for the warehouse in ``folder`` (by default a scratch copy of a data folder)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.loading.ingest import BOARD_HOST, matches_board_host
from hirelake.plans.maintenance import deletes, preview, upserts
from hirelake.plans.rates.income import priced_vacancies
from hirelake.schemas import PRICED_VACANCIES
from hirelake.sources.tables import DataFolder
from hirelake.sources.warehouse import Warehouse


def table_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = "vacancies",
    columns: Sequence[str] = ("vac_id", "vac_name", "employer_id", "vac_url"),
) -> DataFrame:
    """Read only the given columns of a stored table."""
    return DataFolder(spark, data_dir).table(table).select(*columns)


def vacancy_append(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append valid feed rows with new URLs to vacancies, and return them with their new keys."""
    data = DataFolder(spark, data_dir)
    return upserts.append_vacancies(
        data.as_warehouse(folder), data.table("vacancy_feed")
    ).select(
        "vac_id",
        "feed_id",
        "vac_outid",
        "vac_name",
        "employer_id",
        "vac_url",
        "sal_currency",
    )


def vacancy_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the latest feed record for each URL into vacancies, without a full reload.

    Returns the merged table with each row's merge ``action``.
    """
    data = DataFolder(spark, data_dir)
    merged = upserts.merge_vacancies(
        data.as_warehouse(folder), data.table("vacancy_feed")
    )
    return upserts.with_merge_action(
        merged.read("vacancies"), merged.read("vacancy_changes"), "vac_id"
    )


def employer_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert employers, updating names and URLs while preserving existing keys.

    Returns the merged table with each row's merge ``action``.
    """
    data = DataFolder(spark, data_dir)
    merged = upserts.merge_employers(
        data.as_warehouse(folder), data.spread("employer_pages")
    )
    changes = merged.read("employer_changes")
    return upserts.with_merge_action(merged.read("employers"), changes, "employer_id")


def employer_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Delete employers not on the job board, with their vacancies, and return the deleted keys."""
    warehouse = DataFolder(spark, data_dir).as_warehouse(folder)
    return deletes.delete_employers(warehouse, ~matches_board_host(host))


def truncate_cascade(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Truncate employers and vacancies, and return the row counts before and after."""
    warehouse = DataFolder(spark, data_dir).as_warehouse(folder)
    before = warehouse.snapshot()
    return deletes.compare_table_sizes(before, deletes.truncate_employers(warehouse))


def warehouse_reset(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the stored tables into a warehouse, reset it, and return row counts before and after."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, folder)
    with warehouse.transaction() as txn:
        txn.write(
            replace={
                "employers": data.table("employers"),
                "vacancies": priced_vacancies(data).select(*PRICED_VACANCIES.names),
                "exchange_rate": data.table("exchange_rate"),
            }
        )
    return deletes.compare_table_sizes(
        txn, deletes.reset(warehouse, data.table("rate_pages"))
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a reload by diffing the latest crawl against the stored vacancies.

    The comparison covers only crawled employers, and only the title and salary columns.
    """
    data = DataFolder(spark, data_dir)
    return preview.diff_against_crawl(
        data.table("vacancies"), data.table("employers"), data.spread("vacancy_pages")
    )
