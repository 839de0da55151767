"""Crawl audits: loaded pages, missing pages and request rates."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hirelake.functions.dates import MINUTE, SECOND, floor_div
from hirelake.operators.joins import lookup
from hirelake.operators.ordering import OrderedGroups
from hirelake.sources.http import REQUESTS_PER_SECOND
from hirelake.sources.responses import ARRIVAL_ORDER, is_usable


def union_resources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, keeping duplicates and adding each table's mapping key as ``resource``."""
    labelled = [
        df.select(lit(name).alias("resource"), "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def build_page_ledger(
    classified: DataFrame,
    request_keys: Sequence[str] = ("request_id",),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return each page's ``responses`` count and first usable response (``counted``, or null)."""
    metadata = struct(
        *dict.fromkeys([*order, "fetched_at", "record_count", "pages_announced"])
    )
    return classified.groupBy(*request_keys, "page").agg(
        F.count("*").alias("responses"),
        F.min(when(is_usable(), metadata)).alias("counted"),
    )


def compute_request_totals(
    ledger: DataFrame, request_keys: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Count loaded and missing pages per request from a materialized ``build_page_ledger`` result.

    Page 0 gives the expected page count. ``completed_at`` is the latest fetch time of the expected
    pages, set only when none is missing. Missing pages are counted rather than enumerated, so an
    unrealistically large page count adds no cost.
    """
    page = col("page")
    expected_pages = col("pages_announced")
    first_pages = ledger.filter(page == 0).select(
        *request_keys, "counted.pages_announced"
    )
    is_loaded_in_range = col("counted").isNotNull() & (
        (page == 0) | ((page > 0) & (page < expected_pages))
    )
    totals = (
        lookup(ledger, first_pages, request_keys, "left")
        .groupBy(*request_keys, expected_pages)
        .agg(
            F.sum("responses").alias("responses"),
            F.count("counted").alias("pages_loaded"),
            coalesce(F.sum("counted.record_count"), lit(0)).alias("record_count"),
            count_if(is_loaded_in_range).alias("_due"),
            F.max(when(is_loaded_in_range, col("counted.fetched_at"))).alias(
                "completed_at"
            ),
        )
    )
    pages_missing = when(expected_pages > 0, expected_pages - col("_due")).when(
        expected_pages <= 0, 0
    )
    completed_at = when(pages_missing == 0, col("completed_at"))
    return totals.withColumns(
        {"pages_missing": pages_missing, "completed_at": completed_at}
    ).drop("_due")


def find_missing_pages(
    ledger: DataFrame, request_keys: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Find gaps (``first_page`` to ``last_page``) in a materialized ``build_page_ledger`` result.

    If page 0 is missing or has no page count, only gaps before the last loaded page are detected.
    """
    page = col("page")
    usable_response = col("counted")
    is_loaded = usable_response.isNotNull() & (page >= 0)
    # Add a sentinel page after each request's last page so that a trailing gap is detected.
    expected_pages = when(page == 0, usable_response.pages_announced)
    sentinel_page = greatest(
        expected_pages, when(is_loaded, page.cast("bigint") + 1), lit(1)
    )
    sentinels = ledger.groupBy(*request_keys).agg(F.max(sentinel_page).alias("page"))
    pages = ledger.filter(is_loaded).select(*request_keys, page).union(sentinels)
    ordered = OrderedGroups.of(pages, request_keys, ["page"], sized_like=ledger)
    gaps = ordered.with_previous("before", page).rows.select(
        *request_keys,
        coalesce(col("before") + 1, lit(0)).alias("first_page"),
        (page - 1).alias("last_page"),
    )
    return gaps.filter(col("first_page") <= col("last_page"))


def compute_request_rate(
    requests: DataFrame, limit: int = REQUESTS_PER_SECOND
) -> DataFrame:
    """Return the request count, peak load and number of requests over ``limit`` per UTC minute.

    A request's load is the number of requests in the one-second sliding window ending with it.
    Requests are counted per microsecond, and each count is added to the load at its timestamp and
    subtracted one second later. The running sum is partitioned by clock second, so each window
    partition has at most two rows per microsecond, regardless of request volume.
    """
    instant, count = col("instant"), col("count")
    request_counts = requests.groupBy(
        unix_micros("fetched_at").alias("instant")
    ).count()
    events = request_counts.select(
        inline(
            array(
                struct(instant, count.alias("made"), (count * 0).alias("expired")),
                struct(
                    (instant + SECOND).alias("instant"),
                    (count * 0).alias("made"),
                    count.alias("expired"),
                ),
            )
        )
    )
    window = Window.partitionBy(floor_div(instant, SECOND))
    initial_load = F.sum("expired").over(window)
    load = initial_load + F.sum(col("made") - col("expired")).over(
        window.orderBy(instant)
    )
    return (
        events.withColumn("load", load)
        .filter(col("made") > 0)
        .groupBy(
            timestamp_micros(floor_div(instant, MINUTE) * MINUTE).alias("minute_start")
        )
        .agg(
            F.sum("made").alias("request_count"),
            F.max("load").alias("peak_load"),
            F.sum(when(col("load") > limit, col("made")).otherwise(0)).alias(
                "over_limit"
            ),
        )
    )
