"""Resumable, incremental staging of raw vacancy records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_json

from hirelake.operators.joins import lookup
from hirelake.plans.loading.fields import VACANCY_FIELDS
from hirelake.sources.responses import (
    FETCH_TIME_ORDER,
    PAGE_KEY,
    cast_fields,
    deduplicate_pages,
    explode_records,
    is_usable,
    classify_responses,
)
from hirelake.sources.warehouse import Snapshot, Transaction

_ID_FIELD = [field for field in VACANCY_FIELDS if field.column == "vac_outid"]


def stage_pending_pages(
    txn: Transaction, responses: DataFrame, fetched_before: datetime | None = None
) -> None:
    """Append the full, unvalidated records of every page that has not been staged yet.

    The records and the list of staged pages are committed atomically, so an interrupted run causes
    no data loss or duplicates. Use ``fetched_before`` to split a large backlog into several runs.
    """
    run_id = txn.notes["staging_runs"] = txn.notes.get("staging_runs", 0) + 1
    if fetched_before:
        responses = responses.filter(col("fetched_at") < fetched_before)
    if "staged_pages" in txn:
        staged_pages = txn.read("staged_pages").select(*PAGE_KEY)
        responses = lookup(responses, staged_pages, PAGE_KEY, "left_anti")
    records = explode_records(
        classify_responses(responses).filter(is_usable()), keep_empty=True
    )
    records = cast_fields(records, _ID_FIELD).withColumn("record", to_json("record"))
    new_rows = deduplicate_pages(records, FETCH_TIME_ORDER).select(
        *PAGE_KEY,
        "item_pos",
        "employer_outid",
        "vac_outid",
        lit(run_id).alias("load_run"),
        "record"
    )
    appended = txn.append("staged_rows", new_rows)
    new_pages = appended.filter(coalesce("item_pos", lit(0)) == 0)
    txn.append("staged_pages", new_pages.select(*PAGE_KEY, "load_run"))


def read_staged_records(warehouse: Snapshot) -> DataFrame:
    """Read the staged records, excluding the placeholder rows for empty pages."""
    return warehouse.read("staged_rows").filter(col("item_pos").isNotNull())
