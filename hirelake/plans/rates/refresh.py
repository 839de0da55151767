"""Jobs that refresh a warehouse's exchange rates and the incomes derived from them."""

from pyspark.sql import DataFrame

from hirelake.operators.constraints import flag_orphans
from hirelake.plans.rates.downloads import merge_rates, store_rates
from hirelake.plans.rates.income import with_income
from hirelake.schemas import PRICED_VACANCIES
from hirelake.sources.warehouse import Snapshot, Warehouse


def refresh_rates(warehouse: Warehouse, downloads: DataFrame) -> Snapshot:
    """Upsert downloads into ``exchange_rate`` and record each rate's origin in ``rate_changes``.

    Stored incomes are unchanged; use ``refresh_incomes`` to update both rates and incomes.
    """
    with warehouse.transaction() as txn:
        merged_rates = txn.replace(
            "rate_changes", merge_rates(txn.read("exchange_rate"), downloads)
        )
        store_rates(txn, merged_rates, downloads)
    return txn


def refresh_incomes(warehouse: Warehouse, downloads: DataFrame) -> Snapshot:
    """Upsert downloaded rates, recompute all vacancy incomes and commit both tables atomically.

    Vacancies whose currency has no rate row default to a rate of 1 and are listed in
    ``unrated_vacancies``.
    """
    with warehouse.transaction() as txn:
        rates = store_rates(
            txn, merge_rates(txn.read("exchange_rate"), downloads), downloads
        )
        updated_vacancies = with_income(txn.read("vacancies"), rates).select(
            *PRICED_VACANCIES.names
        )
        currencies = txn.replace("vacancies", updated_vacancies).select(
            "vac_id", "sal_currency"
        )
        flagged = flag_orphans(
            currencies, "sal_currency", rates.select("cur_code"), "unrated"
        )
        txn.replace("unrated_vacancies", flagged.filter("unrated").drop("unrated"))
    return txn


def recompute_incomes(warehouse: Warehouse) -> Snapshot:
    """Recompute and overwrite every vacancy's income using the warehouse's stored rates."""
    with warehouse.transaction() as txn:
        updated_vacancies = with_income(
            txn.read("vacancies"), txn.read("exchange_rate")
        )
        txn.replace("vacancies", updated_vacancies.select(*PRICED_VACANCIES.names))
    return txn
