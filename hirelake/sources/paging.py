"""Fetch paginated requests: all first pages, then the rest based on the reported page counts.

The caller supplies the *source*, a function from a DataFrame of pages to fetch to a DataFrame
of the responses received. A source retries a page after a malformed body or a challenge, and
returns every attempt, with ``response_id`` increasing across a page's attempts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hirelake.operators.joins import lookup
from hirelake.sources.responses import (
    ITEMS,
    MISSING_SECTION,
    OK,
    PAGE_KEY,
    classify_responses,
)
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Warehouse

ResponseSource = Callable[[DataFrame], DataFrame]

EXHAUSTED = "exhausted"
# Page numbers are generated in chunks of this size, so that no row holds a huge array.
_PAGES_PER_RUN = 10_000


@dataclass(frozen=True)
class Fetcher:
    """Writes a source's responses to landing tables, each with a ``<table>_outcomes`` table.

    Responses are persisted before they are read, so re-evaluating a plan cannot repeat a request,
    and a rerun fetches only pages without an outcome. ``pages_per_version`` commits a long fetch in
    batches of about that size, which limits the work lost on interruption.
    """

    landing: Warehouse
    source: ResponseSource
    pages_per_version: int | None = None

    def fetch(self, table: str, requests: DataFrame, section: str = ITEMS) -> DataFrame:
        """Fetch every page of the ``requests``, and return each page's outcome.

        ``requests`` has one row per ``request_id``, with any other columns the source needs.
        """
        first_pages = requests.withColumn("page", lit(0))
        outcomes = self._fetch_pending(table, first_pages, section)
        outcomes = self._fetch_pending(
            table, _get_remaining_pages(requests, outcomes), section
        )
        return outcomes.drop("pages_announced")

    def reopen_exhausted(self, table: str) -> None:
        """Delete exhausted outcomes so that the next ``fetch`` retries those pages."""
        outcomes_table = _outcomes_table_name(table)
        with self.landing.transaction() as txn:
            if outcomes_table in txn:
                txn.replace(
                    outcomes_table,
                    txn.read(outcomes_table).filter(col("status") != EXHAUSTED),
                )

    def summary(self) -> DataFrame:
        """Return page and attempt counts by landing table and status."""
        snapshot = self.landing.snapshot()
        outcomes = [
            snapshot.read(_outcomes_table_name(table)).withColumn("table", lit(table))
            for table in snapshot.tables
            if _outcomes_table_name(table) in snapshot
        ]
        return (
            reduce(DataFrame.unionByName, outcomes)
            .groupBy("table", "status")
            .agg(count("*").alias("pages"), F.sum("attempts").alias("attempts"))
        )

    def _fetch_pending(self, table: str, pages: DataFrame, section: str) -> DataFrame:
        """Fetch the pages that have no outcome yet, and return all outcomes so far."""
        outcomes_table = _outcomes_table_name(table)
        snapshot = self.landing.snapshot()
        if outcomes_table in snapshot:
            pages = pages.join(
                snapshot.read(outcomes_table), list(PAGE_KEY), "left_anti"
            )
        num_batches = 1
        if self.pages_per_version:
            pages = materialize(pages, "pending")
            num_batches = max(math.ceil(pages.count() / self.pages_per_version), 1)
        batch_col = pmod(xxhash64(*PAGE_KEY), lit(num_batches))
        for batch_id in range(num_batches):
            self._land(
                table,
                pages.filter(batch_col == batch_id) if num_batches > 1 else pages,
                section,
            )
        return self.landing.read(outcomes_table)

    def _land(self, table: str, pages: DataFrame, section: str) -> None:
        response_struct = struct(
            "status", "response_id", "record_count", "pages_announced"
        )
        with self.landing.transaction() as txn:
            responses = classify_responses(
                txn.append(table, self.source(pages)), section
            )
            page_results = responses.groupBy(*PAGE_KEY).agg(
                count("*").alias("attempts"),
                min_by(
                    response_struct, when(_is_terminal_status(), col("response_id"))
                ).alias("answer"),
            )
            outcomes = pages.join(page_results, list(PAGE_KEY), "left").select(
                *PAGE_KEY,
                coalesce("answer.status", lit(EXHAUSTED)).alias("status"),
                coalesce("attempts", lit(0)).alias("attempts"),
                "answer.response_id",
                "answer.record_count",
                "answer.pages_announced",
            )
            txn.append(_outcomes_table_name(table), outcomes)


def replay(recorded: DataFrame, section: str = ITEMS) -> ResponseSource:
    """Build a source that replays recorded responses, one per attempt by ``response_id``."""
    first_terminal_id = F.min(when(_is_terminal_status(), col("response_id")))
    cutoffs = classify_responses(recorded, section).groupBy(*PAGE_KEY)
    cutoffs = materialize(
        cutoffs.agg(coalesce(first_terminal_id, F.max("response_id")).alias("_last")),
        "replay",
    )

    def replay_responses(pages: DataFrame) -> DataFrame:
        responses = lookup(
            recorded, cutoffs.join(pages, list(PAGE_KEY), "left_semi"), PAGE_KEY
        )
        return responses.filter(col("response_id") <= col("_last")).select(
            *recorded.columns
        )

    return replay_responses


def _outcomes_table_name(table: str) -> str:
    return f"{table}_outcomes"


def _is_terminal_status() -> Column:
    return col("status").isin(OK, MISSING_SECTION)


def _get_remaining_pages(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    last_page = col("pages_announced") - 1
    chunks = (
        outcomes.filter((col("page") == 0) & (col("pages_announced") > 1))
        .select("request_id", "pages_announced")
        .withColumn("start", explode(sequence(lit(1), last_page, lit(_PAGES_PER_RUN))))
    )
    page_numbers = sequence(
        "start", least(col("start") + _PAGES_PER_RUN - 1, last_page)
    )
    return (
        requests.join(chunks, "request_id")
        .repartition("request_id", "start")
        .select(
            *requests.columns, explode(page_numbers.cast("array<int>")).alias("page")
        )
    )
