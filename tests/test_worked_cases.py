"""Edge case tests for each job, with manually calculated expected results.

All input rows, including the malformed responses, are synthetic.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest

from hirelake.catalog import all_queries
from tests.awkward import write_tables
from tests.compare import assert_same_table

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
THURSDAY = date(2024, 3, 7)
HOURS_PER_WEEK = 168
CAPTCHA_RESPONSE = '{"капч": 1, "items": []}'


def at(hours, microseconds=0):
    """Return the timestamp at the given offset from midnight UTC on MONDAY."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=microseconds
    )


def make_feed_row(feed_id, vac_outid, timestamp, **values):
    keys = {"feed_id": feed_id, "vac_outid": vac_outid}
    return (
        keys
        | {"fetched_at": timestamp, "landed_at": timestamp, "sal_gross": False}
        | values
    )


def vacancy(vac_id, net_pay=None, **values):
    base_row = {
        "vac_id": vac_id,
        "vac_outid": vac_id,
        "vac_name": "job",
        "employer_id": 1,
    }
    return base_row | {"sal_to": net_pay, "sal_gross": False} | values


def employer(employer_id, name):
    return {
        "employer_id": employer_id,
        "employer_outid": 10 * employer_id,
        "empl_name": name,
    }


def rates(**rates_by_code):
    return [
        {"cur_code": code, "cur_rate": rate} for code, rate in rates_by_code.items()
    ]


def download(response_id, fetched_at, **rates_by_code):
    entries = [{"code": code, "rate": rate} for code, rate in rates_by_code.items()]
    body = json.dumps({"currency": entries}) if entries else "<html>"
    return {"response_id": response_id, "fetched_at": fetched_at, "body": body}


def response(
    response_id, request_id, page, fetched_at, items=(), pages=None, body=None
):
    body = body or json.dumps({"items": items, "pages": pages})
    keys = {"response_id": response_id, "request_id": request_id, "page": page}
    return keys | {
        "employer_outid": 10 * request_id,
        "fetched_at": fetched_at,
        "body": body,
    }


def detail(detail_id, vac_outid, ts=None, **values):
    return {
        "detail_id": detail_id,
        "vac_outid": vac_outid,
        "fetched_at": ts or at(0),
    } | values


def searches(kind, *texts):
    return [
        {"search_id": n, "kind": kind, "query_text": text}
        for n, text in enumerate(texts, 1)
    ]


def demand(week_offset, new_vacancies, mentions, previous_mentions):
    return [
        (
            MONDAY + timedelta(weeks=week_offset),
            keyword,
            new_vacancies,
            mentions.get(keyword, 0),
            mentions.get(keyword, 0) / new_vacancies,
            None if previous_mentions is None else previous_mentions.get(keyword, 0),
        )
        for keyword in ("программист", "разработчик", "python", "sql", "vba")
    ]


CASES = {
    # feed_id breaks timestamp ties, leaving a zero-length version. Reverted pay is a new version.
    "salary_history": (
        {
            "vacancy_feed": [
                make_feed_row(3, 7, at(1), sal_to=10.0),
                make_feed_row(2, 7, at(1), sal_to=20.0),
                make_feed_row(1, 7, at(0), sal_to=10.0),
                *[make_feed_row(4, 7, at(2), sal_to=10.0, archived=True)] * 2,
                make_feed_row(5, None, at(0)),
            ]
        },
        [
            (7, 1, None, 10, None, False, at(0), at(1), 1),
            (7, 2, None, 20, None, False, at(1), at(1), 1),
            (7, 3, None, 10, None, False, at(1), None, 2),
        ],
    ),
    # Midnight belongs to the next day. A row with a null vac_outid still adds a reporting date.
    "daily_open_vacancies": (
        {
            "vacancy_feed": [
                make_feed_row(1, 7, at(24, -1), area_name="A"),
                make_feed_row(2, 7, at(24), area_name="A", archived=True),
                make_feed_row(3, 8, at(5), area_name="A"),
                make_feed_row(4, 8, at(5)),
                make_feed_row(5, None, at(72)),
            ]
        },
        [(MONDAY, "A", 1), (MONDAY, None, 1), (TUESDAY, None, 1), (THURSDAY, None, 1)],
    ),
    # Each vacancy uses its first closure and first employer. The durations are 0, 1, 2 and 9 days.
    "time_to_close": (
        {
            "vacancy_feed": [
                *[
                    make_feed_row(n, n, at(0), employer_id=1, archived=n == 1)
                    for n in range(1, 6)
                ],
                make_feed_row(6, 2, at(24), employer_id=2, archived=True),
                make_feed_row(7, 2, at(96), employer_id=2, archived=True),
                make_feed_row(8, 3, at(48), archived=True),
                make_feed_row(9, 4, at(216), archived=True),
                make_feed_row(10, 6, at(0)),
                make_feed_row(11, 7, at(0), employer_id=3),
            ]
        },
        [(1, 5, 4, 3.0, 1.5), (3, 1, 0, None, None)],
    ),
    # Only a vacancy's first row is counted. Previous-week mentions are null after an empty week.
    "weekly_keyword_demand": (
        {
            "vacancy_feed": [
                make_feed_row(1, 1, at(0), vac_name="MySQL", vac_requirements="SQL"),
                make_feed_row(2, 2, at(HOURS_PER_WEEK, -1)),
                make_feed_row(3, 2, at(HOURS_PER_WEEK), vac_name="python"),
                make_feed_row(
                    4, 3, at(HOURS_PER_WEEK), vac_requirements="VBA", archived=True
                ),
                make_feed_row(5, 4, at(3 * HOURS_PER_WEEK)),
            ]
        },
        [
            *demand(0, 2, {"sql": 1}, None),
            *demand(1, 1, {"vba": 1}, {"sql": 1}),
            *demand(3, 1, {}, None),
        ],
    ),
    # A reopened vacancy is active, and its nulls are not forward-filled from older rows.
    "active_vacancies": (
        {
            "vacancy_feed": [
                make_feed_row(9, 7, at(0), vac_name="old", archived=True),
                make_feed_row(2, 7, at(1)),
                make_feed_row(3, 8, at(1), archived=False),
                make_feed_row(4, 8, at(1), archived=True),
            ]
        },
        [(7, 2, at(1), None, None, None)],
    ),
    # The as-of rate lookup is inclusive, and a downloaded null rate overrides the stored rate.
    "income_at_fetch_time": (
        {
            "vacancy_feed": [
                make_feed_row(n, 7, fetched_at, sal_to=8.0, sal_currency="USD")
                for n, fetched_at in enumerate([at(1, -1), at(1), at(2), at(3)])
            ],
            "rate_pages": [
                download(1, at(1), USD=0.25),
                download(2, at(2), USD=0),
                download(3, at(3), USD=None),
            ],
            "exchange_rate": rates(USD=0.5),
        },
        [
            (0, 0.5, None, 16),
            (1, 0.25, at(1), 32),
            (2, 0.25, at(1), 32),
            (3, None, at(3), 8),
        ],
    ),
    # The USD vacancy's income rises from 50 to 200 roubles, and the mean from 75 to 150.
    "rate_refresh_impact": (
        {
            "vacancies": [
                vacancy(1, 100.0),
                vacancy(2),
                vacancy(3, 25.0, sal_currency="USD"),
            ],
            "exchange_rate": rates(USD=0.5),
            "rate_pages": [download(1, at(5), USD=0.125), download(2, at(1), USD=1)],
        },
        [(None, 2, 100, 100, 0, 1), ("USD", 1, 50, 200, 1, 0)],
    ),
    # A malformed download still adds a reporting date. The above-mean comparison is strict.
    "average_income_by_rate_day": (
        {
            "vacancies": [
                vacancy(1, 100.0),
                vacancy(2),
                vacancy(3, 50.0, sal_currency="USD"),
            ],
            "exchange_rate": rates(USD=0.5),
            "rate_pages": [
                download(1, at(24, -1)),
                download(2, at(24), USD=0.25),
                download(3, at(72), USD=None),
            ],
        },
        [(MONDAY, 100, 0), (TUESDAY, 150, 1), (THURSDAY, 75, 1)],
    ),
    # A record that fails a cast is treated as missing. A CAPTCHA-blocked employer is not compared.
    "reload_diff": (
        {
            "employers": [employer(1, "a"), employer(2, "b")],
            "vacancies": [
                vacancy(1),
                vacancy(2, 5.0),
                vacancy(3),
                vacancy(9, employer_id=2),
            ],
            "vacancy_pages": [
                response(
                    1,
                    1,
                    0,
                    at(0),
                    [{"id": 1, "name": "job", "salary": {"gross": False}}],
                ),
                response(2, 1, 0, at(1), [{"id": 8}]),
                response(
                    3, 1, 1, at(0), [{"id": 2, "name": "job"}, {"id": 3, "name": []}]
                ),
                response(5, 1, 2, at(0), [{"id": 4}]),
                response(4, 2, 0, at(0), body=CAPTCHA_RESPONSE),
            ],
        },
        [
            (10, 2, "changed", "sal_to,sal_gross"),
            (10, 3, "removed", None),
            (10, 4, "added", None),
        ],
    ),
    # Out-of-range pages load without reducing the missing count. String page counts are ignored.
    "ingest_counts": (
        {
            "employer_pages": [response(1, 1, 0, at(0), [None], pages="2")],
            "vacancy_pages": [
                response(1, 1, 0, at(0), [{}, None], pages=3),
                response(2, 1, 0, at(0), [{}], pages=9),
                response(3, 1, 5, at(0), [{}]),
                response(4, 2, 0, at(0), body="{"),
            ],
        },
        [
            ("employers", 1, 1, 1, 1, None, None),
            ("vacancies", 1, 3, 2, 3, 3, 2),
            ("vacancies", 2, 1, 0, 0, None, None),
        ],
    ),
    "recrawl_plan": (
        {
            "vacancy_pages": [
                response(1, 1, 0, at(0), pages=6),
                response(2, 1, 2, at(0)),
                response(3, 1, 3, at(0), body=CAPTCHA_RESPONSE),
                response(4, 2, 0, at(0), body="{"),
            ]
        },
        [("vacancies", 1, 1, 1), ("vacancies", 1, 3, 5), ("vacancies", 2, 0, 0)],
    ),
    # Documents have 3 and 1 tokens. "python3" is a distinct token, so only one matches (TF = 2).
    "keyword_relevance_scores": (
        {
            "vacancies": [
                vacancy(1, vac_name="Python", vac_requirements="python-dev"),
                vacancy(2, vac_name="python3"),
            ]
        },
        [(1, 1, math.log(2) * 4.4 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2)))],
    ),
    # This search treats % as a literal, and an empty term matches every non-null name.
    "saved_employer_searches": (
        {
            "saved_searches": searches("employers", "ALP+pha", "%", "x+", None),
            "employers": [employer(1, "Alpha"), employer(2, "100%"), employer(3, None)],
            "vacancies": [
                vacancy(1, 10.0),
                vacancy(2),
                vacancy(3, 99.0, employer_id=3),
            ],
        },
        [(1, 1, 2, 10), (2, 1, 0, None), (3, 2, 2, 10), (4, 0, 0, None)],
    ),
    # Twelve tied matches yield the first ten by ID. Wildcards match newlines; terms aren't trimmed.
    "saved_keyword_searches": (
        {
            "saved_searches": searches("keywords", "JOB", "a_b%z", " job"),
            "employers": [employer(1, "a")],
            "vacancies": [
                *map(vacancy, range(1, 13)),
                vacancy(20, 5.0, vac_name="x", vac_requirements="A\nB\n\nZ"),
                vacancy(21, 9.0, employer_id=None),
            ],
        },
        [*[(1, n, n, 0, 12) for n in range(1, 11)], (2, 1, 20, 5, 1)],
    ),
    # HTML tags are stripped without adding whitespace, and matching is case-sensitive.
    # A null description passes the all-terms check but fails the any-term check.
    "saved_term_group_searches": (
        {
            "saved_searches": searches("groups", "R&D*SQL+Go", "sql", "*"),
            "vacancy_details": [
                detail(1, 7, description_html="S<b>QL</b> R&amp;D Go"),
                detail(2, 7, description_html="Go <!-- SQL R&D -->"),
                detail(3, 7),
            ],
        },
        [(1, 2, 2), (2, 1, 0), (3, 3, 2)],
    ),
    # The shared normalized title has a geometric mean pay of 200, so A's index is 0.5 and B's is 2.
    "area_pay_index": (
        {
            "vacancies": [
                vacancy(1, 100.0, vac_name="Big  Job", area_name="A"),
                vacancy(2, 400.0, vac_name=" big job", area_name="B"),
                vacancy(3, 999.0, area_name="C"),
                vacancy(4, area_name="A"),
                vacancy(5, 1.0),
            ]
        },
        [("A", 1, 0.5), ("B", 1, 2), ("C", 1, 1)],
    ),
    # The 1e6 outlier masks 1e3, which is removed in the next sigma-clipping iteration.
    # With only ten values, none can be more than 3 standard deviations from the mean.
    "clipped_average_income": (
        {
            "vacancies": [
                *[
                    vacancy(n, pay, area_name="A")
                    for n, pay in enumerate([10.0] * 20 + [1e3, 1e6])
                ],
                *[
                    vacancy(n, pay)
                    for n, pay in enumerate([10.0] * 9 + [910.0, 0.0], 30)
                ],
            ]
        },
        [("A", 22, 20, 2, 10), (None, 10, 10, 0, 100)],
    ),
    # Skills are merged per vacancy. A frequent itemset needs a minimum support of three vacancies.
    "frequent_skill_sets": (
        {
            "vacancy_details": [
                detail(1, 1, key_skills=["a", "b", "c"]),
                detail(2, 2, key_skills=[" A", "B", "b", "c"]),
                detail(3, 3, key_skills=["a"]),
                detail(4, 3, key_skills=["b"]),
                detail(5, 4, key_skills=["z"]),
                detail(6, 5, key_skills=["", None]),
            ]
        },
        [(["a", "b"], 2, 3, 0.75)],
    ),
    # A gap of exactly 168 hours stays in the same session. Archived events do not extend a session.
    "stream_listing_spells": (
        {
            "vacancy_feed": [
                make_feed_row(1, 7, at(0)),
                *[make_feed_row(2, 7, at(HOURS_PER_WEEK))] * 2,
                make_feed_row(3, 7, at(HOURS_PER_WEEK + 9), archived=True),
                make_feed_row(4, 7, at(2 * HOURS_PER_WEEK, 1)),
            ]
        },
        [
            (7, at(0), at(HOURS_PER_WEEK), 2),
            (7, at(2 * HOURS_PER_WEEK, 1), at(2 * HOURS_PER_WEEK, 1), 1),
        ],
    ),
    # Both bounds of the two-hour join interval are inclusive.
    "stream_detail_join": (
        {
            "vacancy_feed": [
                make_feed_row(1, 7, at(1)),
                make_feed_row(1, 7, at(1)),
                make_feed_row(2, 8, at(1)),
            ],
            "vacancy_details": [
                detail(n, 7, fetched_at)
                for n, fetched_at in enumerate(
                    [at(1, -1), at(1), at(3, -1), at(3), at(3, 1)]
                )
            ],
        },
        [(1, 7, 1, 0), (1, 7, 2, 7199), (1, 7, 3, 7200), (2, 8, None, None)],
    ),
    # The latest download by event time is used regardless of arrival order, even with a null rate.
    "stream_income_refresh": (
        {
            "vacancies": [
                vacancy(1, 8.0, sal_currency="USD"),
                vacancy(2, 8.0, sal_currency="EUR"),
            ],
            "exchange_rate": rates(USD=0.5, EUR=0.25),
            "rate_pages": [
                download(1, at(9), USD=None),
                download(2, at(1), USD=2, EUR=-1),
            ],
        },
        [(1, 8, at(9)), (2, 32, None)],
    ),
    "stream_vacancy_upsert": (
        {
            "vacancy_feed": [
                make_feed_row(
                    2, 7, at(5), vac_name="new", sal_from=100.0, sal_gross=None
                ),
                make_feed_row(1, 7, at(5), vac_name="tie"),
                make_feed_row(
                    3, 7, at(1), vac_name="late", employer_id=1, archived=True
                ),
            ]
        },
        [(7, 2, "new", None, False, 87, at(1), at(5))],
    ),
    # Employers are grouped by name, and a vacancy that changes employer is counted once.
    # Archived vacancies and those without a matching employer are excluded.
    "stream_company_counts": (
        {
            "employers": [
                employer(0, None),
                employer(1, "b"),
                employer(2, "b"),
                employer(3, "z"),
            ],
            "vacancy_feed": [
                *[
                    make_feed_row(n, n, at(0), employer_id=e)
                    for n, e in enumerate([0, 1, 3, 3, 3, 9, None])
                ],
                make_feed_row(7, 2, at(1), employer_id=2),
                make_feed_row(8, 3, at(0), employer_id=3, archived=True),
            ],
        },
        [(1, "b", 2), (2, "z", 1), (3, None, 1)],
    ),
    # Archived events neither retract existing alerts nor trigger new ones.
    "stream_keyword_alerts": (
        {
            "saved_searches": searches("keywords", "sql+SQL", "go", None),
            "vacancy_feed": [
                *[make_feed_row(1, 7, at(0), vac_name="SQL")] * 2,
                make_feed_row(2, 7, at(1), vac_name="SQL, Go", archived=True),
                make_feed_row(3, None, at(0), vac_name="SQL"),
            ],
        },
        [(1, 7, 1)],
    ),
    # An event with an arrival delay of exactly 24 hours is not late.
    "stream_daily_income": (
        {
            "vacancy_feed": [
                *[make_feed_row(1, 7, at(0), landed_at=at(24), sal_to=10.0)] * 2,
                make_feed_row(2, 7, at(0), landed_at=at(24, 1), sal_to=99.0),
                make_feed_row(3, None, at(1)),
                make_feed_row(4, 7, at(24), landed_at=at(99), area_name="A"),
            ]
        },
        [(MONDAY, None, 2, 1, 10), (TUESDAY, "A", 0, 1, None)],
    ),
    # Each page uses its earliest response by fetch time. Out-of-range pages don't delay completion.
    "stream_request_progress": (
        {
            "vacancy_pages": [
                response(1, 1, 1, at(8)),
                response(2, 1, 1, at(3)),
                response(3, 1, 0, at(2), pages=2),
                response(4, 1, 2, at(9)),
                response(5, 2, 0, at(1), pages=0),
                response(6, 3, 1, at(1), pages=2),
            ]
        },
        [(1, 2, 3, at(3)), (2, 1, 1, at(1)), (3, None, 1, None)],
    ),
    # The window start is inclusive and the end is exclusive.
    "stream_page_health": (
        {
            "vacancy_pages": [
                response(1, 1, 0, at(1, -1)),
                response(2, 1, 0, at(1), body=CAPTCHA_RESPONSE),
            ]
        },
        [
            (at(0), 1, 0, 0, 0, 0),
            *[(at(start), 2, 0, 1, 0, 0.5) for start in (0.25, 0.5, 0.75)],
            (at(1), 1, 0, 1, 0, 1),
        ],
    ),
    # Invalid records are dropped before deduplicating by URL.
    # Records with a null URL are all kept, even from a duplicate page.
    "stream_vacancy_ingest": (
        {
            "vacancy_pages": [
                response(
                    2, 1, 0, at(0), [{"id": 3, "name": "c", "alternate_url": "u"}]
                ),
                response(
                    1,
                    1,
                    0,
                    at(1),
                    [
                        {"id": 1, "alternate_url": "u"},
                        {"id": 2, "name": "b", "alternate_url": "u"},
                    ],
                ),
                response(3, 1, 0, at(2), [{"id": 4, "name": "d"}] * 2),
            ]
        },
        [
            (1, 1, 10, 2, "b", "u", None, 0),
            *[(3, n, 10, 4, "d", None, None, 0) for n in (0, 1)],
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since each is too small to saturate the CPU cores."""

    def run_case(name, data_dir):
        return all_queries()[name](
            spark, write_tables(data_dir, CASES[name][0])
        ).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [item.callspec.params["name"] for item in module_items]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in CASES[name][1]
    ]
    assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))
