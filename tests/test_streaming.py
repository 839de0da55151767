"""Test that streams match batch results regardless of batching, input order or restarts."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from hirelake.catalog import all_queries
from hirelake.operators.groups import last_per_key
from hirelake.schemas import RATE_PAGES
from hirelake.sources.tables import DataFolder, literal_table
from hirelake.sources.warehouse import Warehouse
from hirelake.sqltext import load_sql
from hirelake.streaming import queries, responses, sightings
from hirelake.streaming.state import PART_ROWS_SETTING, KeyedTable, append_batch
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_table, rows_of, run_sql

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
STREAMED_TABLES = ("vacancy_feed", "vacancy_details", "vacancy_pages", "rate_pages")
NUM_BATCHES = 3


def land_batch(source_dir, target_dir, batch_id):
    """Write the next random third of each streamed table, plus the static tables in batch 0."""
    for name in generate_edge_case_tables():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in STREAMED_TABLES:
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            table = table.take(pa.array(shuffled_indices[batch_id::NUM_BATCHES]))
        elif batch_id:
            continue
        (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(table, target_dir / f"{name}.parquet" / f"{batch_id}.parquet")


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    """Run each stream once per input batch and return futures of its final result and warehouse."""

    def run_with_restarts(query, data_dir):
        for batch_id in range(NUM_BATCHES):
            land_batch(awkward_dir, data_dir, batch_id)
            result = query(spark, str(data_dir), str(data_dir / "warehouse"))
        return result.toArrow(), Warehouse(spark, str(data_dir / "warehouse"))

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_with_restarts, query, tmp_path_factory.mktemp(name))
            for name, query in STREAMING_QUERIES.items()
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_input_with_restarts_matches_batch_result(
    restarted, awkward_dir, name
):
    actual = restarted[name].result()[0]
    expected = run_sql(load_sql(name), awkward_dir)
    if name == "stream_keyword_alerts":
        # An alert references the first matching feed record, so feed_id depends on arrival order.
        actual = actual.drop_columns("feed_id")
        expected = expected.drop_columns("feed_id")
    assert_same_table(actual, expected)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_vacancy_upsert", "current_vacancies"),
        ("stream_vacancy_ingest", "streamed_vacancies"),
        ("stream_page_health", "page_health"),
        ("stream_request_progress", "request_progress"),
        ("stream_daily_income", "daily_income"),
    ],
)
def test_stored_table_matches_query_result(restarted, name, table):
    result, warehouse = restarted[name].result()
    stored = warehouse.read(table).toArrow()
    common_columns = [
        column for column in result.column_names if column in stored.column_names
    ]
    assert_same_table(stored.select(common_columns), result.select(common_columns))


@pytest.mark.parametrize("published", [False, True])
def test_crash_before_or_after_commit_does_not_double_count(
    spark, awkward_dir, tmp_path, published
):
    class FailingWarehouse(Warehouse):
        def publish(self, draft):
            if published or draft.version != 2:
                super().publish(draft)
            if draft.version == 2:
                raise OSError("made-up crash")

    for batch_id in range(NUM_BATCHES):
        land_batch(awkward_dir, tmp_path, batch_id)
    data = DataFolder(spark, str(tmp_path))
    warehouse_dir = str(tmp_path / "warehouse")
    job = sightings.daily_income(
        data.stream("vacancy_feed", 1), data.table("exchange_rate")
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(FailingWarehouse(spark, warehouse_dir))

    result = job.catch_up(Warehouse(spark, warehouse_dir))
    assert_same_table(
        result.toArrow(), run_sql(load_sql("stream_daily_income"), awkward_dir)
    )
    feed = data.table("vacancy_feed").distinct()
    late_df = feed.filter("landed_at > fetched_at + INTERVAL 24 HOURS")
    assert rows_of(Warehouse(spark, warehouse_dir).read("late_sightings")) == rows_of(
        late_df
    )


@pytest.mark.parametrize(
    "job_on",
    [
        lambda stream, data: sightings.listing_spells(stream("vacancy_feed")),
        lambda stream, data: sightings.daily_income(
            stream("vacancy_feed"), data.table("exchange_rate")
        ),
        lambda stream, data: sightings.detail_join(
            stream("vacancy_feed"), stream("vacancy_details")
        ),
        lambda stream, data: responses.page_health(stream("vacancy_pages")),
    ],
    ids=["listing_spells", "daily_income", "detail_join", "page_health"],
)
def test_input_watermark_evicts_old_state(awkward, warehouse, job_on):
    job = job_on(
        lambda name: awkward.stream(name).withWatermark("fetched_at", "3 days"), awkward
    )
    query = job.start(warehouse)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsRemoved > 0
    expected = run_sql(load_sql(f"stream_{job.name}"), awkward.folder)
    assert_same_table(job.result(warehouse.snapshot()).toArrow(), expected)


def test_late_arriving_stale_rates_do_not_rewrite_incomes(
    spark, awkward, tmp_path, warehouse
):
    def land_and_refresh(day, rate):
        rate_page = (
            day,
            datetime(2024, 3, day, tzinfo=UTC),
            json.dumps({"currency": [rate]}),
        )
        writer = literal_table(spark, [rate_page], RATE_PAGES).write.mode("append")
        writer.parquet(str(tmp_path / "rate_pages.parquet"))
        rate_stream = DataFolder(spark, str(tmp_path)).stream("rate_pages")
        static_tables = awkward.table("vacancies"), awkward.table("exchange_rate")
        responses.income_refresh(rate_stream, *static_tables).catch_up(warehouse)
        return warehouse.snapshot().parts("live_incomes")

    initial_parts = land_and_refresh(20, {"code": "USD", "rate": 0.02})
    assert land_and_refresh(10, {"code": "USD", "rate": 0.01}) == initial_parts
    assert land_and_refresh(30, {"code": "USD", "rate": 0.03}) != initial_parts


def test_stream_without_input_returns_empty_result(spark, tmp_path):
    (tmp_path / "vacancy_feed.parquet").mkdir()
    result = queries.stream_listing_spells(spark, str(tmp_path))
    assert result.columns == ["vac_outid", "spell_start", "spell_end", "sightings"]
    assert result.isEmpty()


def test_compaction_of_appended_batches_preserves_rows(spark, warehouse):
    draft = warehouse.draft()
    for batch_id in range(5):
        append_batch(draft, "log", spark.range(batch_id, batch_id + 1), fan_in=2)
    assert len(draft.parts("log")) == 2
    assert rows_of(draft.read("log")) == [(batch_id,) for batch_id in range(5)]


def test_upsert_rewrites_only_affected_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(PART_ROWS_SETTING, "101")
    table = KeyedTable(
        "latest", partial(last_per_key, keys=["id"], order=["batch"]), col("id")
    )
    warehouse = Warehouse(session, str(tmp_path / "ware house"))
    expected = {}

    def upsert_and_count_rewrites(batch_id, ids):
        parts_before = set(warehouse.snapshot().parts("latest"))
        updates = literal_table(
            session, [(n, batch_id) for n in ids], "id bigint, batch int"
        )
        with warehouse.transaction() as draft:
            table.upsert(draft, updates)
        expected.update(dict.fromkeys(ids, batch_id))
        assert rows_of(warehouse.read("latest")) == sorted(expected.items())
        return len(parts_before - set(draft.parts("latest")))

    assert (
        upsert_and_count_rewrites(0, range(1000)) == 0
        and len(warehouse.snapshot().parts("latest")) == 10
    )
    assert upsert_and_count_rewrites(1, [2**62, 2**62 + 1]) == 0
    assert upsert_and_count_rewrites(2, [0, 999]) == 2
    assert upsert_and_count_rewrites(3, [2**62 + 1]) == 1
    (unused_dir,) = warehouse.unused_folders(1)
    assert "/00000002-" in unused_dir
