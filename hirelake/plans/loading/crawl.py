"""Crawl the job board for exchange rates, employers matching given names, and their vacancies."""

from collections.abc import Sequence
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, xxhash64

from hirelake.plans.loading.fields import EMPLOYER_FIELDS
from hirelake.plans.loading.ingest import (
    BOARD_HOST,
    validate_employers,
    matches_board_host,
)
from hirelake.plans.loading.rebuild import Responses
from hirelake.plans.loading.rules import is_valid
from hirelake.sources.paging import Fetcher
from hirelake.sources.responses import CURRENCIES, ITEMS, ParsedPages
from hirelake.sources.tables import literal_table

# Fixed query parameters for the job board's two paginated endpoints.
EMPLOYER_PARAMETERS = "only_with_vacancies=true&per_page=100&page={page}"
VACANCY_PARAMETERS = "is_archive=false&order_field=payment&per_page=100&page={page}"


def crawl(
    fetcher: Fetcher,
    api_url: str,
    names: Sequence[str],
    host: str = BOARD_HOST,
    max_per_employer: int | None = None,
) -> Responses:
    """Fetch and land all responses needed to reload the given employers.

    A rerun on the same landing warehouse refetches the rates and resumes the other requests; use a
    new one to fetch fresh listings. ``max_per_employer`` asks the API to truncate long listings.
    """
    api_url = api_url.rstrip("/")
    crawl_rates(fetcher, api_url)

    search_url = f"{api_url}/employers?{EMPLOYER_PARAMETERS}&{urlencode({'text': ' or '.join(names)})}"
    employers = ParsedPages.of(
        _fetch_one(fetcher, "employer_pages", search_url), EMPLOYER_FIELDS
    ).records

    limit_param = "" if max_per_employer is None else f"&count={max_per_employer}"
    url_prefix = lit(
        f"{api_url}/vacancies?{VACANCY_PARAMETERS}{limit_param}&employer_id="
    )
    outid = col("employer_outid")
    vacancy_requests = (
        validate_employers(employers)
        .filter(is_valid() & matches_board_host(host))
        .select(outid)
        .distinct()
        .withColumns(
            {"request_id": outid, "url": concat(url_prefix, outid.cast("string"))}
        )
    )
    fetcher.fetch("vacancy_pages", vacancy_requests)
    return Responses.read(fetcher.landing.snapshot().read)


def crawl_rates(fetcher: Fetcher, api_url: str) -> DataFrame:
    """Fetch and land the current currency dictionary, and return all of its downloads to date.

    The request ID includes the landing warehouse version, so it is never skipped as completed.
    """
    url = f"{api_url.rstrip('/')}/dictionaries"
    version = fetcher.landing.snapshot().version
    return _fetch_one(fetcher, "rate_pages", url, CURRENCIES, version)


def _fetch_one(
    fetcher: Fetcher, table: str, url: str, section: str = ITEMS, *salts: int
) -> DataFrame:
    request = literal_table(fetcher.landing.spark, [(url,)], "url string")
    request_id = xxhash64("url", *map(lit, salts))
    fetcher.fetch(table, request.withColumn("request_id", request_id), section)
    return fetcher.landing.read(table)
