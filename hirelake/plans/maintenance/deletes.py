"""Warehouse deletes. Employers and their vacancies are always deleted in the same transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hirelake.functions.logic import is_true
from hirelake.operators.joins import Lookup
from hirelake.plans.rates.downloads import get_latest_rates, store_rates
from hirelake.schemas import WAREHOUSE_TABLES
from hirelake.sources.tables import literal_table
from hirelake.sources.warehouse import Snapshot, Transaction, Warehouse


def delete_employers(warehouse: Warehouse, condition: Column) -> DataFrame:
    """Delete matching employers, cascade to their vacancies, and return the deleted keys."""
    with warehouse.transaction() as txn:
        employers = txn.read("employers")
        vacancies = txn.read("vacancies")
        deleted_ids = employers.filter(condition).select("employer_id")
        by_employer = Lookup(vacancies, deleted_ids, "employer_id")
        retained = by_employer.join(vacancies, deleted_ids, "left_anti").select(
            *vacancies.columns
        )
        txn.write(
            replace={
                "employers": employers.filter(~is_true(condition)),
                "vacancies": retained,
            }
        )

    def select_keys(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.select(
            lit(table).alias("table_name"), col(key).alias("row_id"), "employer_id"
        )

    orphaned = by_employer.join(vacancies, deleted_ids, "left_semi")
    return select_keys(deleted_ids, "employers", "employer_id").union(
        select_keys(orphaned, "vacancies", "vac_id")
    )


def truncate_employers(warehouse: Warehouse) -> Snapshot:
    """Truncate employers and the vacancies table that references it. Keep the exchange rates."""
    with warehouse.transaction() as txn:
        _truncate_employers_and_vacancies(txn)
    return txn


def reset(warehouse: Warehouse, downloads: DataFrame) -> Snapshot:
    """Create or recreate the warehouse with empty tables and the downloaded exchange rates."""
    with warehouse.transaction() as txn:
        txn.drop(*txn.tables)
        _truncate_employers_and_vacancies(txn)
        store_rates(txn, get_latest_rates(downloads), downloads)
    return txn


def compare_table_sizes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each table's row counts in both snapshots and its column count in ``after``."""
    sizes = []
    for name in WAREHOUSE_TABLES:
        table = after.read(name)
        rows_before = before.read(name).count() if name in before else 0
        sizes.append((name, rows_before, table.count(), len(table.columns)))
    schema = (
        "table_name string, rows_before bigint, rows_after bigint, column_count int"
    )
    return literal_table(after.spark, sizes, schema)


def _truncate_employers_and_vacancies(txn: Transaction) -> None:
    txn.drop("appended_rows")
    names = ("employers", "vacancies")
    txn.write(
        replace={n: literal_table(txn.spark, [], WAREHOUSE_TABLES[n]) for n in names}
    )
