"""Generate a small dataset of edge cases that still conform to the input schemas.

All rows are synthetic, and the malformed response bodies and markup are intentional.
Values are sampled from short lists, so nulls, ties, boundary values and duplicate keys are common,
and one hot key in each table holds about a third of its rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hirelake.schemas import INPUT_TABLES

RATES = {"RUR": 1.0, "USD": 0.0125, "KZT": 5.0, "AZN": None, "ZERO": 0.0, "NEG": -2.0}
CURRENCIES = [*RATES, "RUR", "RUR", "RUR", None, "usd", "TJS"]
AMOUNTS = [
    None,
    None,
    0.0,
    -0.0,
    -1.0,
    150.0,
    10_000.0,
    50_000.0,
    50_000.0,
    64_000.5,
    500_000.0,
    3e9,
]
NAMES = [
    "Софт",
    "софт",
    " СОФТ  Плюс",
    "софт плюс",
    "софт плюх",
    "софт плюсс",
    "Маркет 🌿",
    "Маркет 🚀",
]
NAMES += ["Фарм Строй", "100% Энерго", "Ｎorth", "", "  ", None]
TITLES = [
    "Программист",
    " программист ",
    "Python  разработчик",
    "python разработчик",
    "Курьер",
    "C++",
    "",
]
TEXTS = [
    None,
    "",
    "SQL, Python. Стаж от 2 лет",
    "Стаж\n50% ставки",
    "<b>PYTHON</b> python3 python",
]
TEXTS += ["lan\\wan, d'hôtel", "повар в смену", "Excel, VBA"]
AREAS = ["Ломск", "Ломск", "ломск", "Тиша", "", None]
LONG_TEXTS = ["я" * 255, "я" * 256, "я" * 200 + " " * 100, "🚀" * 200, "я" * 201]
SKILLS = ["SQL", " sql ", "Python", "Git", "Linux", "1С", "Excel", "🚀", "Ｎ", "", None]
MARKUP = [
    None,
    "",
    "<p></p>",
    "<p>Python</p><p>SQL &amp; Git</p>",
    "<!DOCTYPE html><P title='a > b'>раз<b>работ</b>чик</P>",
    "<script>if (a < b) x('</p>python')</script><style>b > i {}</style>Стаж 1 < 2",
    "<!-- python --> &amp;lt;SQL&gt; &#x20BD;&nbsp;&#8212; R & D",
]
BROKEN_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"items":[{"id":"1"',
    '{"items":[],"pages":1} trailing',
    '{"items":[]},{"items":[]}',
    '[{"items":[]}]',
    '{"items":null,"pages":1}',
    '{"errors":[{"value":"капча"}],"echo":{"items":[],"капч":1}}',
    json.dumps(
        {"капч": None, "items": [{"id": "1"}], "currency": [{"code": "GEL", "rate": 2}]}
    ),
]
SEARCHES = {
    "keywords": [
        None,
        "",
        "C++",
        "PYTHON+sql",
        "sql+SQL",
        "ку_ьер",
        "стаж%50",
        "50%",
        "lan\\wan",
        "d'h",
        "(",
        "thon",
    ],
    "employers": [None, "", "СОФТ+маркет", "%", "с_фт", " плю", "нет+"],
    "groups": [
        None,
        "",
        "*",
        "Python*SQL+Git",
        "Python+Стаж",
        "python",
        "SQL*SQL+SQL",
        "Git+",
        "нет",
    ],
}
START = datetime(2024, 3, 27, 23, 59, 59, tzinfo=UTC)
OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=1),
    timedelta(hours=2),
]
OFFSETS += [
    timedelta(hours=2, microseconds=1),
    timedelta(days=1),
    timedelta(days=1, microseconds=1),
]
DAYS = [timedelta(days=days) for days in (0, 0, 0, -7, -14, -15, -40)]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to the folder as Parquet; those not in ``tables`` are empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RandomRowGenerator(seed)
    feed = [generator.sighting(feed_id) for feed_id in range(-5, 400)]
    searches = [(kind, text) for kind, texts in SEARCHES.items() for text in texts]
    return {
        "exchange_rate": [
            {"cur_code": code, "cur_rate": rate} for code, rate in RATES.items()
        ],
        "employers": [generator.employer(employer_id) for employer_id in range(-2, 40)],
        "vacancies": [
            generator.vacancy() | {"vac_id": 3 * index} for index in range(-5, 400)
        ],
        "vacancy_feed": feed + generator.choices(feed, k=40) + [feed[17]] * 150,
        "vacancy_details": [generator.detail(detail_id) for detail_id in range(150)],
        "employer_pages": [
            generator.page(index, generator.employer_record) for index in range(60)
        ],
        "vacancy_pages": [
            generator.page(index, generator.vacancy_record) for index in range(200)
        ],
        "rate_pages": [generator.download(index) for index in range(25)],
        "saved_searches": [
            {"search_id": index, "kind": kind, "query_text": text}
            for index, (kind, text) in enumerate(searches)
        ],
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, default, alternatives: list, share: float = 0.9):
        return default if self.random() < share else self.choice(alternatives)

    def key(self, cardinality: int) -> int:
        return self.mostly(1, list(range(cardinality)), share=1 / 3)

    def instant(self) -> datetime:
        return START + self.choice(DAYS) + self.choice(OFFSETS)

    def url(self) -> str | None:
        return self.mostly(
            f"https://jobs.example/vacancy/{self.key(600)}", [None], share=0.8
        )

    def employer(self, employer_id: int) -> dict:
        return {
            "employer_id": employer_id,
            "employer_outid": self.key(30),
            "empl_name": self.choice(NAMES),
            "empl_url": self.mostly(
                "https://jobs.example/e",
                [None, "HTTPS://JOBS.EXAMPLE", "jobs-example"],
                0.7,
            ),
        }

    def vacancy(self) -> dict:
        return {
            "vac_outid": self.key(80),
            "vac_name": self.choice(TITLES),
            "employer_id": self.mostly(self.key(45), [None]),
            "vac_url": self.url(),
            "sal_from": self.choice(AMOUNTS),
            "sal_to": self.mostly(
                self.choice(AMOUNTS[:-1]), [self.uniform(1, 9e4)], 0.7
            ),
            "sal_currency": self.choice(CURRENCIES),
            "sal_gross": self.choice([True, False, None]),
            "area_name": self.choice(AREAS),
            "address": self.choice([None, "Ломск, 1", " "]),
            "vac_requirements": self.choice(TEXTS),
        }

    def unchecked_vacancy(self) -> dict:
        corrupt_column = self.choice(
            ["vac_outid", "vac_name", "vac_url", "area_name", "address"]
        )
        value = (
            None if corrupt_column == "vac_outid" else self.choice([None, *LONG_TEXTS])
        )
        return self.vacancy() | self.mostly({}, [{corrupt_column: value}], 0.75)

    def sighting(self, feed_id: int) -> dict:
        fetched_at = self.instant()
        fixed_salary = {
            "sal_from": 1000.0,
            "sal_to": None,
            "sal_currency": "RUR",
            "sal_gross": None,
        }
        timestamps = {
            "fetched_at": fetched_at,
            "landed_at": fetched_at + self.choice(OFFSETS),
        }
        row = self.unchecked_vacancy() | self.choice([{}, fixed_salary]) | timestamps
        return row | {
            "feed_id": feed_id,
            "archived": self.choice([True, False, False, None]),
        }

    def detail(self, detail_id: int) -> dict:
        return {
            "detail_id": detail_id,
            "vac_outid": self.key(90),
            "fetched_at": self.instant(),
            "description_html": self.choice(MARKUP),
            "key_skills": self.mostly(
                self.choices(SKILLS, k=self.randrange(6)),
                [None, [f"s{detail_id}"]],
                0.8,
            ),
            "role_label": self.choice([None, "sales", "Sales", "it"]),
        }

    def employer_record(self) -> dict:
        employer = self.employer(0)
        return {
            "id": self.key(30),
            "name": employer["empl_name"],
            "alternate_url": employer["empl_url"],
        }

    def vacancy_record(self) -> dict:
        row = self.unchecked_vacancy()
        amounts = [
            None,
            0,
            50000,
            64000.5,
            "30000",
            "-1.5e3",
            "30 000",
            "NaN",
            "по итогам",
            True,
        ]
        salary = {
            "from": self.mostly(self.choice(amounts[:6]), amounts),
            "to": self.choice(amounts[:4]),
            "currency": self.mostly(row["sal_currency"], [7, ["RUR"]]),
            "gross": self.mostly(row["sal_gross"], ["true", 1]),
        }
        return {
            "id": row["vac_outid"],
            "name": row["vac_name"],
            "alternate_url": row["vac_url"],
            "salary": self.mostly(salary, [None, {}, "договорная", [salary]], 0.8),
            "area": self.mostly({"name": row["area_name"]}, [None, [{"name": "Тиша"}]]),
            "address": {
                "raw": row["address"],
                "metro": self.choice([None, {"station_name": "Южная"}]),
            },
            "employer": {"name": self.choice(NAMES)},
            "snippet": {"requirement": row["vac_requirements"]},
        }

    def spoil(self, record: dict):
        ids = [
            None,
            "",
            "007",
            "-7",
            -7,
            "7\n",
            "٧",
            1.5,
            True,
            str(2**63 - 1),
            str(2**63),
            2**63,
        ]
        names = [{"ru": "Курьер"}, [1], 12, 1.5, False]
        overrides = [
            {"id": self.choice(ids)},
            {"name": self.choice(names)},
            {"id": str(record["id"])},
        ]
        return self.mostly(
            record,
            [
                None,
                5,
                {"Name": "x"},
                *[record | override for override in overrides * 3],
            ],
            0.7,
        )

    def page(self, response_id: int, make_record) -> dict:
        payload = {
            "items": [self.spoil(make_record()) for _ in range(self.randrange(8))],
            "pages": self.mostly(self.randrange(5), [None, "3", 2.5, -1], 0.8),
        }
        body = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        request_id = self.key(40)
        return {
            "response_id": response_id,
            "request_id": request_id,
            "employer_outid": self.mostly(request_id % 32, [1, 2]),
            "page": self.mostly(self.randrange(3), [-1, 7]),
            "fetched_at": self.instant(),
            "body": self.mostly(body, BROKEN_BODIES, 0.7),
        }

    def download(self, response_id: int) -> dict:
        rates = [None, 0, -1, "2", "n/a", True, 3]
        entries = [
            {
                "code": self.choice([*CURRENCIES[:3], "TJS", "usd ", None, 5]),
                "rate": self.mostly(self.random(), rates, 0.6),
            }
            for _ in range(self.randrange(5))
        ]
        body = json.dumps(
            {"currency": entries + self.mostly([], [[None], [{"code": "KZT"}]], 0.7)}
        )
        return {
            "response_id": response_id,
            "fetched_at": self.instant(),
            "body": self.mostly(body, BROKEN_BODIES, 0.7),
        }
