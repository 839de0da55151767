"""Test that warehouse maintenance jobs are idempotent and keep tables consistent."""

import pytest
from pyspark.sql.functions import lit

from hirelake.plans.loading.ingest import matches_board_host
from hirelake.plans.maintenance import deletes, upserts
from hirelake.plans.rates import refresh
from hirelake.plans.rates.income import with_income
from hirelake.schemas import WAREHOUSE_TABLES
from tests.compare import rows_of

JOBS = {
    "append": lambda target, data: upserts.append_vacancies(
        target, data.table("vacancy_feed")
    ),
    "merge": lambda target, data: upserts.merge_vacancies(
        target, data.table("vacancy_feed")
    ),
    "employers": lambda target, data: upserts.merge_employers(
        target, data.table("employer_pages")
    ),
    "delete": lambda target, data: deletes.delete_employers(
        target, ~matches_board_host()
    ),
    "reset": lambda target, data: deletes.reset(target, data.table("rate_pages")),
    "refresh": lambda target, data: refresh.refresh_incomes(
        target, data.table("rate_pages")
    ),
}


def snapshot_warehouse(warehouse):
    return {name: rows_of(warehouse.read(name)) for name in WAREHOUSE_TABLES}


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent_and_does_not_modify_input(awkward, job):
    warehouse = awkward.as_warehouse()
    before = snapshot_warehouse(warehouse)
    JOBS[job](warehouse, awkward)
    after = snapshot_warehouse(warehouse)
    JOBS[job](warehouse, awkward)
    assert before != after == snapshot_warehouse(warehouse)
    assert snapshot_warehouse(awkward.as_warehouse()) == before


def test_merge_computes_income_for_new_rows_and_reports_change_counts(awkward):
    warehouse = awkward.as_warehouse()
    count_before = refresh.recompute_incomes(warehouse).read("vacancies").count()
    merged = upserts.merge_vacancies(warehouse, awkward.table("vacancy_feed"))
    vacancies_df = merged.read("vacancies")
    changes = merged.notes["vacancy_changes"]
    assert rows_of(vacancies_df) == rows_of(
        with_income(vacancies_df, merged.read("exchange_rate"))
    )
    assert min(changes.values()) > 0
    assert (
        vacancies_df.count() == count_before + changes["inserted"] - changes["deleted"]
    )
    assert not merged.read("quarantined_feed").isEmpty()


def test_default_currency_applies_only_when_column_is_missing(spark, awkward):
    batch_df = spark.sql("SELECT 1L AS feed_id, 5L AS vac_outid, 'Курьер' AS vac_name")
    null_df = batch_df.withColumn("sal_currency", lit(None).cast("string"))
    appended = [
        upserts.append_vacancies(awkward.as_warehouse(), df)
        for df in (batch_df, null_df)
    ]
    assert [df.first().sal_currency for df in appended] == ["RUR", None]


def test_refresh_reports_vacancies_without_exchange_rate(awkward):
    refreshed = refresh.refresh_incomes(
        awkward.as_warehouse(), awkward.table("rate_pages")
    )
    missing_rate_df = refreshed.read("unrated_vacancies")
    assert rows_of(missing_rate_df.select("sal_currency").distinct()) == [("usd",)]


def test_reset_gives_same_state_for_missing_and_populated_warehouses(
    awkward, warehouse
):
    populated = awkward.as_warehouse()
    for target in (warehouse, populated):
        deletes.reset(target, awkward.table("rate_pages"))
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(populated)
    assert {
        name: warehouse.read(name).schema for name in WAREHOUSE_TABLES
    } == WAREHOUSE_TABLES
