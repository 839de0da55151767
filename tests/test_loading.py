"""Test the side effects of load jobs. The API responses defined here are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from hirelake import schemas
from hirelake.plans.loading import ingest, queries, rebuild, staging
from hirelake.plans.loading.fields import VACANCY_FIELDS
from hirelake.plans.loading.rules import RejectedRecordsError
from hirelake.plans.reports.rankings import REPORTS, build_report
from hirelake.sources import responses
from hirelake.sources.tables import DataFolder, literal_table
from tests.awkward import write_tables
from tests.compare import explain_plan, rows_of, shuffled_columns, written_plans

NOON = datetime(2024, 3, 25, 12, tzinfo=UTC)
EMPLOYERS = [
    {"id": "11", "name": "Альфа Софт", "alternate_url": "https://jobs.example/11"},
    {"id": "x", "name": "Бета Софт"},
    {"id": 13, "name": "Гамма Фуд", "alternate_url": "https://jobs.example/13"},
]
VACANCIES = [
    {"id": 1, "name": None, "alternate_url": "a"},
    {
        "id": 2,
        "name": "Python" + " " * 300,
        "alternate_url": "a",
        "salary": {"to": 100, "currency": "USD"},
    },
    {"id": 3, "name": "Курьер", "alternate_url": "a"},
    {"id": 4, "name": "я" * 256, "salary": {"currency": "XXX"}},
    {"id": 5, "name": "Повар", "salary": {"from": "много"}},
    {"id": 6, "name": "Кассир", "salary": {"from": 100, "gross": False}},
]


@pytest.fixture
def landed(spark):
    def make_body(items):
        return json.dumps({"items": items, "pages": 1})

    rates = json.dumps(
        {"currency": [{"code": "USD", "rate": 0.01}, {"code": "EUR", "rate": 0}]}
    )
    vacancy_pages = [
        (1, 1, 11, 0, NOON, '{"капч":1}'),
        (2, 1, 11, 0, NOON, make_body(VACANCIES)),
        (3, 1, 11, 0, NOON, make_body([{"id": 7, "name": "Повтор"}])),
        (4, 2, 13, 0, NOON, make_body([{"id": 8, "name": "Пекарь"}])),
    ]
    return rebuild.Responses(
        literal_table(
            spark, [(1, 1, 0, NOON, make_body(EMPLOYERS))], schemas.EMPLOYER_PAGES
        ),
        literal_table(spark, vacancy_pages, schemas.VACANCY_PAGES),
        literal_table(
            spark, [(1, NOON, rates), (2, NOON, "<html>")], schemas.RATE_PAGES
        ),
    )


def test_bootstrap_then_failed_reload_then_successful_reload(warehouse, landed):
    result = rebuild.bootstrap_warehouse(warehouse, landed, ["СОФТ"], keywords="cobol")
    initial = warehouse.snapshot()

    for name, schema in schemas.WAREHOUSE_TABLES.items():
        assert initial.read(name).schema == schema
    vacancies_df = initial.read("vacancies")
    assert rows_of(
        vacancies_df.select("vac_id", "vac_name", "sal_currency", "income")
    ) == [
        (1, "Python".ljust(255), "USD", 8700.0),
        (2, "Кассир", None, 100.0),
    ]
    quarantined = rows_of(initial.read("quarantined_vacancies"))
    assert [row[:3] for row in quarantined] == [
        (1, None, "challenge"),
        (2, 0, "null_vac_name"),
        (2, 2, "url_repeated"),
        (2, 3, "long_vac_name,unknown_currency"),
        (2, 4, "wrong_type_sal_from:string"),
    ]
    assert json.loads(quarantined[-1][3]) == VACANCIES[4]
    quarantined_rates_df = initial.read("quarantined_rates").select("reason")
    assert rows_of(quarantined_rates_df) == [("bad_rate",), ("malformed",)]
    assert rows_of(initial.read("employer_load_report")) == [(1, 1, 1)]
    assert rows_of(initial.read("vacancy_load_report")) == [(1, 1, 2, 4)]

    assert [result.report_rows[f"report_{name}"] for name in REPORTS] == [1, 2, 1, 1, 0]
    for name in REPORTS:
        assert rows_of(initial.read(f"report_{name}")) == rows_of(
            build_report(initial, name, "cobol")
        )

    with pytest.raises(RejectedRecordsError, match="wrong_type_employer_outid"):
        rebuild.reload(warehouse, landed, "фуд", strict=True)
    assert warehouse.snapshot().tables == initial.tables

    reloaded = rebuild.reload(warehouse, landed, "нет+фуд")
    assert rows_of(
        reloaded.read("employers").select("employer_id", "employer_outid")
    ) == [(1, 13)]
    assert rows_of(reloaded.read("vacancies").select("vac_id", "vac_outid")) == [(1, 8)]
    assert "report_all_vacancies" not in reloaded


def test_second_load_continues_surrogate_keys_and_rejects_existing_urls(
    warehouse, landed
):
    rebuild.reload(warehouse, landed, "софт")
    with warehouse.transaction() as txn:
        ingest.load_vacancies(txn, landed.vacancy_pages)
    keys_df = txn.read("vacancies").select("vac_id", "vac_outid")
    assert rows_of(keys_df) == [(1, 2), (2, 6), (3, 6)]
    txn.append("vacancies", txn.read("vacancies"))
    assert txn.read("vacancies").count() == 6


@pytest.fixture
def listed_dir(landed, tmp_path):
    """Write the raw vacancy pages to a dataset whose employers table has only employer 11."""
    tables = {
        "vacancy_pages": landed.vacancy_pages.toArrow().to_pylist(),
        "employers": [
            {"employer_id": 1, "employer_outid": 11, "empl_url": "jobs.example"}
        ],
        "exchange_rate": [{"cur_code": "USD", "cur_rate": 0.01}, {"cur_code": "RUR"}],
    }
    return write_tables(tmp_path, tables)


def test_dry_run_accounts_for_every_response_and_record(spark, listed_dir):
    assert rows_of(queries.load_rejections(spark, listed_dir)) == [
        ("record", "loaded", 2, 2),
        ("record", "long_vac_name", 1, 2),
        ("record", "no_owner", 1, 4),
        ("record", "null_vac_name", 1, 2),
        ("record", "superseded", 1, 3),
        ("record", "url_repeated", 1, 2),
        ("record", "wrong_type_sal_from", 1, 2),
        ("response", "challenge", 1, 1),
        ("response", "loaded", 1, 2),
        ("response", "no_owner", 1, 4),
        ("response", "superseded", 1, 3),
    ]


def test_unmapped_currency_defaults_to_roubles_and_other_rules_still_apply(
    spark, listed_dir
):
    loaded_df = queries.column_defaults(spark, listed_dir)
    assert rows_of(
        loaded_df.select("vac_id", "vac_outid", "sal_currency", "address", "income")
    ) == [
        (1, 2, "RUR", None, 87.0),
        (2, 6, "RUR", None, 100.0),
    ]


def test_records_are_shuffled_once_and_written_twice(either_session, larger_dir):
    with written_plans() as plans:
        queries.vacancy_ingest(either_session, larger_dir)
    shuffles = [columns for plan in plans for columns in shuffled_columns(plan)]
    assert not any("body#" in columns for columns in shuffles)
    for wide_column in ("vac_name", "address", "vac_requirements"):
        assert sum(wide_column in columns for columns in shuffles) == 1
        assert sum(wide_column in plan.splitlines()[0] for plan in plans) == 2


def to_vacancy_record(vacancy):
    record = {}
    for field in VACANCY_FIELDS:
        *parent_keys, key = field.path.split("|")
        parent = record.setdefault(parent_keys[0], {}) if parent_keys else record
        parent[key] = vacancy[field.column]
    return record


@pytest.mark.parametrize("page_size", [3, 100])
def test_vacancies_round_trip_through_json_pages(
    spark, sample_dir, warehouse, page_size
):
    data = DataFolder(spark, sample_dir)
    columns = [field.column for field in VACANCY_FIELDS]
    vacancies = data.table("vacancies").select(*columns).collect()
    bodies = [
        json.dumps(
            {
                "items": [
                    to_vacancy_record(row)
                    for row in vacancies[start : start + page_size]
                ]
            }
        )
        for start in range(0, len(vacancies), page_size)
    ]
    pages = [(-page, 1, 11, page, NOON, body) for page, body in enumerate(bodies)]
    with warehouse.transaction() as txn:
        data.attach_to(txn, "exchange_rate")
        txn.replace(
            "employers",
            literal_table(spark, [(1, 11, "", "jobs.example")], schemas.EMPLOYERS),
        )
        ingest.load_vacancies(
            txn, literal_table(spark, pages, schemas.VACANCY_PAGES), strict=True
        )
    assert (
        txn.read("vacancies").orderBy("vac_id").select(*columns).collect() == vacancies
    )


def test_failed_strict_load_writes_nothing(spark, awkward_dir, tmp_path):
    with pytest.raises(RejectedRecordsError):
        queries.vacancy_ingest(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_resumed_staging_load_matches_uninterrupted_load(spark, awkward, warehouse):
    pages_df = awkward.table("vacancy_pages")
    uninterrupted_run = warehouse.draft()
    staging.stage_pending_pages(uninterrupted_run, pages_df)

    queries.vacancy_load_restart(spark, awkward.folder, warehouse.folder)
    with warehouse.transaction() as third_run:
        staging.stage_pending_pages(third_run, pages_df)

    resumed_df = staging.read_staged_records(third_run)
    assert rows_of(resumed_df.drop("load_run")) == rows_of(
        staging.read_staged_records(uninterrupted_run).drop("load_run")
    )
    assert rows_of(resumed_df.select("load_run").distinct()) == [(1,), (2,)]
    assert third_run.parts("staged_rows")[:1] == warehouse.snapshot(1).parts(
        "staged_rows"
    )


def test_pages_are_partially_deduplicated_before_shuffle(awkward):
    deduplicated_df = responses.deduplicate_pages(
        responses.classify_responses(awkward.table("vacancy_pages"))
    )
    assert ", 1, Partial" in explain_plan(deduplicated_df)
