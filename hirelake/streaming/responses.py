"""Streaming jobs that process API responses as they arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    regexp_extract,
    struct,
    unix_seconds,
    when,
    window,
)

from hirelake.operators.groups import first_per_key, last_per_key
from hirelake.operators.joins import lookup
from hirelake.plans.loading import rules
from hirelake.plans.loading.fields import VACANCY_FIELDS
from hirelake.plans.quality.crawl_audit import build_page_ledger, compute_request_totals
from hirelake.plans.rates.downloads import ENTRY_ORDER, get_valid_entries
from hirelake.plans.rates.income import income_at_rate, with_income, with_rate
from hirelake.sources.responses import (
    FETCH_TIME_ORDER,
    CHALLENGE,
    MALFORMED,
    MISSING_SECTION,
    PAGE_KEY,
    ParsedPages,
    classify_responses,
)
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Snapshot, Transaction
from hirelake.streaming.job import StreamJob, repartition_across_cores
from hirelake.streaming.state import KeyedTable, append_batch


def vacancy_ingest(responses: DataFrame, rates: DataFrame) -> StreamJob:
    """Load valid vacancy records, deduplicating by URL and keeping the earliest landed record.

    That record is kept even if the stream reads it last. Invalid input is quarantined.
    """
    position_cols = ("response_id", "item_pos")
    columns = [
        *position_cols,
        "employer_outid",
        *[field.column for field in VACANCY_FIELDS],
    ]

    def deduplicate_by_url(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn(
            "own", when(col("vac_url").isNull(), struct(*position_cols))
        )
        return first_per_key(keyed_df, ["vac_url", "own"], position_cols).drop("own")

    # The last number in a URL is usually the vacancy ID, so new vacancies are clustered together.
    url_id = regexp_extract("vac_url", r"(\d{1,18})\D*$", 1).try_cast("bigint")
    cluster_key = when(col("vac_url").isNotNull(), coalesce(url_id, F.hash("vac_url")))
    table = KeyedTable(
        "streamed_vacancies",
        deduplicate_by_url,
        cluster_key.otherwise(col("vac_outid")),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parsed = ParsedPages.of(
            repartition_across_cores(batch_df), VACANCY_FIELDS, first_by=None
        )
        validated_df = rules.validate_vacancies(parsed.records, rates)
        accepted_df = validated_df.filter(rules.is_valid()).select(*columns)
        table.upsert(txn, with_income(accepted_df, rates))
        rejected_df = parsed.quarantine(
            validated_df.filter(~rules.is_valid()), VACANCY_FIELDS
        )
        append_batch(txn, "quarantined_streamed_vacancies", rejected_df)

    return StreamJob("vacancy_ingest", responses, process_batch, table.read)


def income_refresh(
    downloads: DataFrame, vacancies: DataFrame, stored_rates: DataFrame
) -> StreamJob:
    """Recompute vacancy incomes when a newer exchange rate arrives, and commit both atomically.

    Each rate retains its download ordering columns, so a late-arriving older download
    changes nothing and does not trigger a rewrite of the vacancies.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        previous_rates = txn.read("live_rates") if "live_rates" in txn else None
        base_rates = stored_rates if previous_rates is None else previous_rates
        entries = get_valid_entries(batch_df).unionByName(
            base_rates, allowMissingColumns=True
        )
        rates = txn.replace(
            "live_rates", last_per_key(entries, ["cur_code"], ENTRY_ORDER)
        )
        if previous_rates is None or not rates.subtract(previous_rates).isEmpty():
            rate_lookup = rates.withColumnRenamed("fetched_at", "rate_fetched_at")
            incomes = with_rate(vacancies, rate_lookup).withColumn(
                "income", income_at_rate()
            )
            txn.replace(
                "live_incomes", incomes.select("vac_id", "income", "rate_fetched_at")
            )

    return StreamJob(
        "income_refresh",
        downloads,
        process_batch,
        lambda snapshot: snapshot.read("live_incomes"),
    )


def request_progress(responses: DataFrame) -> StreamJob:
    """Track the loaded page count and completion time of each paginated request."""
    request_id = col("request_id")
    pages = _running_totals_table("request_pages", PAGE_KEY, request_id)
    progress = _running_totals_table("request_progress", ["request_id"], request_id)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "batch")
        request_ids = batch_df.select(request_id).distinct()
        request_pages = lookup(
            pages.upsert(txn, batch_df), request_ids, "request_id", "left_semi"
        )
        progress.upsert(txn, compute_request_totals(request_pages))

    def read_result(snapshot: Snapshot) -> DataFrame:
        pages_announced = col("pages_announced")
        return progress.read(snapshot).select(
            "request_id",
            when(pages_announced < 1, 1)
            .otherwise(pages_announced)
            .alias("pages_expected"),
            col("pages_loaded").alias("pages_done"),
            "completed_at",
        )

    page_ledger = build_page_ledger(
        classify_responses(responses), order=FETCH_TIME_ORDER
    )
    return StreamJob("request_progress", page_ledger, process_batch, read_result)


def page_health(
    responses: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Count blocked and invalid responses in sliding windows over ``fetched_at``."""
    failure_statuses = (MALFORMED, CHALLENGE, MISSING_SECTION)
    status = col("status")
    window_counts = (
        classify_responses(responses)
        .groupBy(window("fetched_at", window_duration, slide_duration))
        .agg(
            count("*").alias("responses"),
            *[
                count_if(status == failure).alias(failure)
                for failure in failure_statuses
            ],
            (count_if(status.isin(*failure_statuses)) / count("*")).alias(
                "failure_share"
            ),
        )
        .withColumn("window_start", col("window.start"))
        .select("window_start", "responses", *failure_statuses, "failure_share")
    )
    table = _running_totals_table(
        "page_health", ["window_start"], unix_seconds("window_start")
    )
    return StreamJob("page_health", window_counts, table.upsert, table.read)


def _running_totals_table(
    name: str, keys: Sequence[str], cluster_key: Column
) -> KeyedTable:
    """Create a table of stateful aggregates that keeps the row with the most responses per key."""
    return KeyedTable(
        name, partial(last_per_key, keys=keys, order=["responses"]), cluster_key
    )
