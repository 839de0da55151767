"""Crawler tests using a fake job board API: a function that maps a URL to a response body."""

import json
from collections import Counter
from io import BytesIO
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import unix_micros

from hirelake.plans.loading.crawl import crawl
from hirelake.plans.loading.rebuild import reload
from hirelake.sources.http import http_source, make_url_reader
from hirelake.sources.paging import Fetcher, replay
from hirelake.sources.tables import literal_table
from hirelake.sources.warehouse import Warehouse
from tests.compare import rows_of


def board(log_path):
    """Return a fake job board downloader that logs each requested URL.

    Employer 1 has three pages: the second returns a CAPTCHA once and the third always fails.
    """

    def download(url):
        with log_path.open("a") as log_file:
            log_file.write(url + "\n")
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(parsed_url.query))
        if parsed_url.path == "/dictionaries":
            return json.dumps({"currency": [{"code": "RUR", "rate": 1}]})
        page = int(query["page"])
        if parsed_url.path == "/employers":
            employer_url = ["https://jobs.example/1", "https://elsewhere.test"][page]
            employer = {
                "id": page + 1,
                "name": query["text"],
                "alternate_url": employer_url,
            }
            return json.dumps({"items": [employer], "pages": 2})
        if page == 2:
            return None
        if page == 1 and log_path.read_text().count(url) == 1:
            return '{"капч": true}'
        return json.dumps(
            {"items": [{"id": page, "name": query["employer_id"]}], "pages": 3}
        )

    return download


def test_crawl_retries_persists_resumes_and_loads(spark, tmp_path, warehouse):
    log_path = tmp_path / "requests.txt"
    landing = Warehouse(spark, str(tmp_path / "landing"))
    source = http_source(
        board(log_path), connections=2, max_attempts=3, backoff_seconds=0.01
    )
    fetcher = Fetcher(landing, source, pages_per_version=1)
    crawl_result = crawl(fetcher, "https://api.jobs.example/", ["софт", "a&b"])

    outcomes = landing.read("vacancy_pages_outcomes").select(
        "request_id", "page", "status", "attempts"
    )
    assert rows_of(outcomes) == [
        (1, 0, "ok", 1),
        (1, 1, "ok", 2),
        (1, 2, "exhausted", 3),
    ]
    requests = log_path.read_text()
    assert sorted(Counter(requests.split()).values()) == [1, 1, 1, 1, 2, 3]

    crawl(fetcher, "https://api.jobs.example/", ["софт", "a&b"])
    loaded = reload(warehouse, crawl_result, "софт")
    assert log_path.read_text() == requests + "https://api.jobs.example/dictionaries\n"
    assert "count=" not in requests
    assert (
        rows_of(loaded.read("employers").select("empl_name")) == [("софт or a&b",)] * 2
    )
    assert rows_of(loaded.read("vacancies").select("vac_outid", "vac_name")) == [
        (0, "1"),
        (1, "1"),
    ]

    fetcher.reopen_exhausted("vacancy_pages")
    crawl(fetcher, "https://api.jobs.example/", ["софт", "a&b"], max_per_employer=50)
    new_requests = log_path.read_text().removeprefix(requests).split()
    assert ["&page=2&count=50" in url for url in new_requests] == [False] * 2 + [
        True
    ] * 3


def test_connections_share_the_rate_limit(spark):
    requests_df = spark.range(24).selectExpr(
        "id AS request_id", "0 AS page", "'made-up' AS url"
    )
    responses_df = http_source(lambda url: "{}", requests_per_second=20, connections=2)(
        requests_df
    )
    rows = responses_df.select(unix_micros("fetched_at"), "response_id").collect()
    assert len({response_id for _, response_id in rows}) == 24
    assert np.ptp([timestamp for timestamp, _ in rows]) >= 1_000_000


def test_url_reader_returns_none_for_unreachable_url(tmp_path):
    (tmp_path / "page").write_text("тело", encoding="utf-8")
    assert make_url_reader()((tmp_path / "page").as_uri()) == "тело"
    assert make_url_reader()((tmp_path / "missing").as_uri()) is None


@pytest.mark.parametrize(
    ("status", "expected"), [(404, "{}"), (429, None), (503, None)]
)
def test_url_reader_returns_error_body_only_if_not_retryable(
    monkeypatch, status, expected
):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, status, "made up", {}, BytesIO(b"{}"))

    monkeypatch.setattr("hirelake.sources.http.urlopen", raise_http_error)
    assert make_url_reader()("https://api.jobs.example/vacancies") == expected


def test_pagination_requests_all_pages_for_large_page_count(spark, warehouse):
    responses_df = literal_table(
        spark,
        [(1, 5, 0, '{"items":[],"pages":25001}')],
        "response_id bigint, request_id bigint, page int, body string",
    )
    outcomes = Fetcher(warehouse, replay(responses_df)).fetch(
        "pages", responses_df.select("request_id")
    )
    assert sorted(outcomes.toArrow()["page"].to_pylist()) == list(range(25_001))
