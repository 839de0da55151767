"""Test the output of the data quality checks, using handwritten rows for boundary cases."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from hirelake.operators.joins import BROADCAST_SETTING
from hirelake.plans.quality import anomalies, crawl_audit, queries
from hirelake.schemas import VACANCY_FEED
from hirelake.sources.tables import literal_table
from tests.awkward import write_tables
from tests.compare import explain_plan, rows_of, shuffled_columns, written_plans


@pytest.fixture(scope="module")
def large_feed_session(spark):
    """Return a session that broadcasts the edge-case employers and currencies but not the URLs."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_triage_quarantines_only_unusable_responses_with_their_body(
    spark, awkward, tmp_path
):
    quarantine_dir = str(tmp_path / "quarantine")
    triaged = queries.page_triage(spark, awkward.folder, quarantine_dir).filter(
        "resource = 'vacancies'"
    )
    quarantined = spark.read.parquet(quarantine_dir).filter("resource = 'vacancies'")
    unusable = triaged.filter("status <> 'ok'").join(
        awkward.table("vacancy_pages"), "response_id"
    )
    assert rows_of(quarantined) == rows_of(unusable.select(*quarantined.columns)) != []


def test_invalid_rows_are_quarantined_once_with_all_columns(spark, awkward, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    feed = awkward.table("vacancy_feed")
    violations = queries.constraint_check(spark, awkward.folder, quarantine_dir)
    invalid = feed.distinct().join(violations, "feed_id", "left_semi")
    assert (
        rows_of(spark.read.parquet(quarantine_dir).select(*feed.columns))
        == rows_of(invalid)
        != []
    )


def test_constraint_check_shuffles_large_feed_once(large_feed_session, awkward_dir):
    with written_plans() as plans:
        violations = queries.constraint_check(large_feed_session, awkward_dir)
    shuffles = [columns for plan in plans for columns in shuffled_columns(plan)]
    assert "SortMergeJoin" in plans[-1]
    assert sum("feed_id" in columns for columns in shuffles) == 1
    assert shuffled_columns(explain_plan(violations)) == []


@pytest.mark.parametrize("session", ["spark", "large_feed_session", "at_scale"])
def test_duplicate_rows_report_violations_once_regardless_of_url(
    request, session, tmp_path
):
    # Synthetic feed records, each delivered twice. Most URLs are "hot" or null.
    session = request.getfixturevalue(session)
    urls = ["new", "stored", "", "", "Hot", *["hot"] * 30, *[None] * 30]
    feed = [
        {"feed_id": n, "vac_outid": 7, "vac_name": "", "vac_url": url}
        for n, url in enumerate(urls)
    ]
    feed += [
        {"feed_id": 90, "employer_id": 1, "vac_name": ""},
        {"feed_id": None, "vac_outid": 7},
    ]
    tables = {
        "vacancy_feed": feed * 2,
        "vacancies": [{"vac_url": "stored"}, {"vac_url": None}] * 2,
    }
    quarantine_dir = str(tmp_path / "quarantine")
    violations = queries.constraint_check(
        session, write_tables(tmp_path, tables), quarantine_dir
    )
    assert rows_of(violations) == [
        (1, "url_stored"),
        *[(n, "url_repeated") for n in [3, *range(6, 35)]],
        (90, "null_vac_outid"),
        (90, "unknown_employer"),
        (None, "null_vac_name"),
    ]
    quarantined = session.read.parquet(quarantine_dir)
    assert quarantined.columns == [*VACANCY_FEED.names, "reason"]
    assert rows_of(quarantined.select("feed_id")) == [
        (n,) for n in [1, 3, *range(6, 35), 90, None]
    ]


def test_column_profile_deduplicates_without_shuffling_text_columns(spark, awkward):
    shuffles = shuffled_columns(
        explain_plan(queries.vacancy_column_profile(spark, awkward.folder))
    )
    (dedup_columns,) = [
        columns.split(", ") for columns in shuffles if "feed_id" in columns
    ]
    # Expect only feed_id and two lists of column names, each with an aggregation flag.
    assert len(dedup_columns) <= 5


def test_column_profile_counts_nulls_and_blanks_in_duplicate_rows_once(
    either_session, tmp_path
):
    # Synthetic feed records.
    feed = [
        {"feed_id": 1, "vac_name": "  ", "address": "", "sal_from": 0.0},
        {"feed_id": 2, "vac_name": "🚀 я ", "address": "\t", "sal_from": -0.0},
        {"feed_id": 3, "vac_name": "🚀 я "},
        {"feed_id": 4},
        {"feed_id": None, "vac_name": ""},
    ]
    data_dir = write_tables(tmp_path, {"vacancy_feed": feed * 2 + feed[:1]})
    profile = rows_of(queries.vacancy_column_profile(either_session, data_dir))
    stats_by_column = {row[0]: row[1:] for row in profile}
    assert len(profile) == 11
    assert stats_by_column["vac_name"] == (5, 1, 3, 2, 4)
    assert stats_by_column["address"] == (5, 3, 2, 1, 1)
    assert stats_by_column["sal_from"] == (5, 3, 1, None, None)
    assert stats_by_column["vac_url"] == (5, 5, 0, 0, None)


def test_request_rate_sliding_window_spans_minute_boundary(spark):
    burst_start = datetime(2024, 3, 25, 11, 59, 59, 500_000, tzinfo=UTC)
    offsets = [0, 0, 0, 999_999, 1_000_000]
    timestamps = [(burst_start + timedelta(microseconds=micros),) for micros in offsets]
    audit = crawl_audit.compute_request_rate(
        literal_table(spark, timestamps, "fetched_at timestamp"), limit=3
    )
    assert [row[1:] for row in rows_of(audit)] == [(3, 3, 0), (2, 4, 1)]


def test_exactly_five_times_median_is_not_an_outlier(spark):
    incomes = [19.0, 20.0, 100.0, 100.0, 100.0, 500.0, 501.0, 0.0]
    vacancies = literal_table(
        spark, list(enumerate(incomes)), "vac_id bigint, income double"
    )
    outliers = anomalies.find_salary_outliers(
        vacancies.withColumn("vac_name", lit("Курьер"))
    )
    assert rows_of(outliers.select("income", "side")) == [
        (19.0, "low"),
        (501.0, "high"),
    ]


def test_postings_are_shuffled_once_without_hot_keys(spark, awkward):
    assert (
        len(
            shuffled_columns(
                explain_plan(queries.repeated_postings(spark, awkward.folder))
            )
        )
        == 1
    )


def test_finds_duplicate_postings_for_hot_and_rare_keys(either_session):
    # Synthetic vacancies skewed towards employer 1. Vacancies 1 and 107 are duplicated.
    areas = ["Ломск", "ломск", "", None]
    vacancies = [
        (n, 1, " " * (n % 3) + "Курьер", None, areas[n % 4]) for n in [1, *range(1, 80)]
    ]
    vacancies += [
        (100, 1, "Повар", None, "Тиша"),
        (101, 1, "Курьер", "", "Тиша"),
        (103, 2, "Шеф  повар", None, "Тиша"),
        (102, 2, "шеф повар ", None, "Тиша"),
        (104, 2, "шеф повар", "", "Ломск"),
        (105, 2, None, "SQL", None),
        (106, 2, None, "SQL", None),
        (107, 3, "", "SQL", ""),
        (107, 3, "", "SQL", ""),
        (108, None, "Курьер", "SQL", "Тиша"),
        (109, None, "Курьер", "SQL", "Тиша"),
        (None, 4, "Курьер", "SQL", "Тиша"),
        (110, 4, "Курьер", "SQL", "Ломск"),
    ]
    schema = "vac_id long, employer_id long, vac_name string, vac_requirements string"
    vacancies_df = literal_table(
        either_session, vacancies, f"{schema}, area_name string"
    )
    assert rows_of(anomalies.find_duplicate_postings(vacancies_df)) == [
        (1, 1, "курьер", 80, 3),
        (102, 2, "шеф повар", 2, 1),
        (105, 2, None, 2, 0),
        (107, 3, "", 2, 1),
        (110, 4, "курьер", 2, 2),
    ]
