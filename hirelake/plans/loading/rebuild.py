"""Full warehouse rebuild from landed responses."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hirelake.functions.logic import is_true
from hirelake.functions.text import TERM_SEPARATOR
from hirelake.operators.ordering import number_rows
from hirelake.plans.loading.ingest import (
    BOARD_HOST,
    Listings,
    Selection,
    prefilter_responses,
)
from hirelake.plans.loading.rules import is_valid
from hirelake.plans.rates.downloads import get_latest_rates, store_rates
from hirelake.plans.rates.income import average_income, is_above_average
from hirelake.plans.reports import rankings
from hirelake.session import run_concurrently
from hirelake.sources.warehouse import Snapshot, Transaction, Warehouse

# Default employer name substrings for the bootstrap and reload jobs.
DEFAULT_EMPLOYERS = ("маркет", "софт", "логистик", "строй", "фарм", "энерго")
DEFAULT_RELOAD_EMPLOYERS = "Маркет+софт+логистик"

log = logging.getLogger(__name__)


class Responses(NamedTuple):
    """The three landing tables written by a crawl."""

    employer_pages: DataFrame
    vacancy_pages: DataFrame
    rate_pages: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "Responses":
        """Read each table by name, using e.g. ``DataFolder.spread`` or ``Warehouse.read``."""
        return cls(*map(read_table, cls._fields))


class BootstrapResult(NamedTuple):
    """The vacancy overview and the row count of each report.

    ``overview`` holds each vacancy's income rank and its above-average and keyword match flags.
    """

    overview: DataFrame
    report_rows: dict[str, int]


def reload(
    warehouse: Warehouse,
    responses: Responses,
    names: str = DEFAULT_RELOAD_EMPLOYERS,
    host: str = BOARD_HOST,
    *,
    strict: bool = False,
) -> Snapshot:
    """Rebuild the warehouse for the employers that match the ``+``-separated names.

    Surrogate keys restart at 1. Readers see the previous snapshot until the rebuild commits.
    """
    with warehouse.transaction() as txn:
        _rebuild_tables(txn, responses, names.split(TERM_SEPARATOR), host, strict)
    return txn


def bootstrap_warehouse(
    warehouse: Warehouse,
    responses: Responses,
    names: Sequence[str] = DEFAULT_EMPLOYERS,
    keywords: str = rankings.DEFAULT_KEYWORDS,
    host: str = BOARD_HOST,
    *,
    strict: bool = False,
) -> BootstrapResult:
    """Rebuild the warehouse and write the five ``report_*`` tables in the same transaction."""
    with warehouse.transaction() as txn:
        _rebuild_tables(txn, responses, names, host, strict)
        overview, reports = _build_reports(txn, keywords)
        txn.write(replace=reports)
    counts = dict(
        rankings.count_table_rows({name: txn.read(name) for name in reports}).collect()
    )
    log.info("rows per report: %s", counts)
    return BootstrapResult(overview, counts)


def _rebuild_tables(
    txn: Transaction,
    responses: Responses,
    names: Sequence[str],
    host: str,
    strict: bool,
) -> None:
    txn.drop(*txn.tables)

    def load_employers_and_parse_listings() -> Listings:
        selection = Selection.of(responses.employer_pages, names)
        employers = selection.checked.filter(is_valid())
        return run_concurrently(
            txn.spark,
            lambda: Listings.of(
                prefilter_responses(employers, responses.vacancy_pages, host)
            ),
            lambda: selection.load(txn, strict=strict),
        )[0]

    listings, _ = run_concurrently(
        txn.spark,
        load_employers_and_parse_listings,
        lambda: store_rates(
            txn, get_latest_rates(responses.rate_pages), responses.rate_pages
        ),
    )
    listings.load(txn, host, strict=strict)


def _build_reports(
    snapshot: Snapshot, keywords: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build the overview and the five reports with a single join and sort of the vacancies.

    Above-average vacancies sort first in the full ranking, so they need no renumbering.
    """
    vacancies = snapshot.read("vacancies")
    employers = snapshot.read("employers")
    flags = {
        "above_average": is_true(is_above_average(vacancies)),
        "keyword_hit": rankings.has_keywords(keywords),
    }
    columns = rankings.SELECTION_COLUMNS
    ranked, companies = run_concurrently(
        snapshot.spark,
        lambda: rankings.rank_by_income(
            vacancies.withColumns(flags),
            employers,
            ["vac_id", "vac_outid", *columns, *flags],
        ),
        lambda: rankings.rank_companies(
            rankings.count_vacancies_by_employer(vacancies), employers
        ),
    )
    matches = (
        ranked.filter("keyword_hit")
        .withColumnRenamed("n", "place")
        .select("place", *columns)
    )
    overview = ranked.select(
        "n", "vac_id", "vac_outid", "empl_name", "vac_name", "income", *flags
    )
    return overview, {
        "report_company_counts": companies,
        "report_all_vacancies": ranked.select("n", *rankings.LISTING_COLUMNS),
        "report_average_income": average_income(vacancies),
        "report_above_average": ranked.filter("above_average").select("n", *columns),
        "report_keyword_matches": number_rows(matches, ["place"]).drop("place"),
    }
