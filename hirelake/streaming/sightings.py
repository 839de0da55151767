"""Streaming jobs that consume the crawl feed."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from hirelake.functions.dates import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    micros_between,
    period_index,
    utc_date,
)
from hirelake.functions.pay import positive_income_or_null
from hirelake.operators.joins import lookup
from hirelake.plans.feed import observations_with_id, is_archived
from hirelake.plans.rates.income import with_income
from hirelake.plans.reports.rankings import rank_companies
from hirelake.plans.search.saved import with_keyword_searches
from hirelake.schemas import SALARY_COLUMNS
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Snapshot, Transaction
from hirelake.streaming.holders import stream_vacancy_count_deltas
from hirelake.streaming.job import StreamJob
from hirelake.streaming.state import (
    KeyedTable,
    append_batch,
    deduplicate_stream,
    prededuplicate_by_key,
)


def vacancy_upsert(feed: DataFrame, rates: DataFrame) -> StreamJob:
    """Upsert each vacancy's latest state, with its first-seen and last-seen timestamps."""
    state_columns = ("feed_id", "vac_name", "employer_id", "archived", "income")

    def merge(df: DataFrame) -> DataFrame:
        merged = df.groupBy("vac_outid").agg(
            max_by(struct(*state_columns), struct("last_seen", "feed_id")).alias(
                "latest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        return merged.select("vac_outid", "latest.*", "first_seen", "last_seen")

    table = KeyedTable("current_vacancies", merge, col("vac_outid"))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        seen_columns = dict.fromkeys(("first_seen", "last_seen"), col("fetched_at"))
        income_df = with_income(batch, rates)
        table.upsert(
            txn, income_df.withColumns({**seen_columns, "archived": is_archived()})
        )

    observations = observations_with_id(
        feed, "vac_name", "employer_id", "archived", *SALARY_COLUMNS
    )
    return StreamJob("vacancy_upsert", observations, process_batch, table.read)


def company_counts(feed: DataFrame, employers: DataFrame) -> StreamJob:
    """Incrementally update the company ranking as vacancies open, close and change employer.

    The state store tracks each vacancy's employer, so a batch contains only count deltas per
    employer. Unchanged vacancies are neither reread nor recounted.
    """

    def process_batch(txn: Transaction, deltas: DataFrame) -> None:
        combined = (
            deltas.union(txn.read("open_counts")) if "open_counts" in txn else deltas
        )
        totals = combined.groupBy("employer_id").agg(
            F.sum("vacancy_count").alias("vacancy_count")
        )
        counts = txn.replace("open_counts", totals.filter(col("vacancy_count") > 0))
        txn.replace("live_company_counts", rank_companies(counts, employers))

    read_result = partial(Snapshot.read, name="live_company_counts")
    return StreamJob(
        "company_counts", stream_vacancy_count_deltas(feed), process_batch, read_result
    )


def keyword_alerts(feed: DataFrame, searches: DataFrame) -> StreamJob:
    """Append to ``keyword_alerts`` one row per saved search and open vacancy that matches it.

    Alerts are deduplicated in the state store, so the job never has to look them up in the table.
    """
    open_vacancies = observations_with_id(
        feed.filter(~is_archived()), "vac_name", "vac_requirements"
    )
    matched = with_keyword_searches(open_vacancies, searches, ["vac_outid", "feed_id"])
    hits = matched.select(explode("matches").alias("search_id"), "vac_outid", "feed_id")
    return StreamJob(
        "keyword_alerts",
        deduplicate_stream(hits, least_of=["feed_id"]),
        lambda txn, alerts: append_batch(txn, "keyword_alerts", alerts),
        partial(Snapshot.read, name="keyword_alerts"),
    )


def daily_income(
    feed: DataFrame, rates: DataFrame, late_after_hours: int = 24
) -> StreamJob:
    """Aggregate observation counts and average income per day and area.

    Late rows are routed to ``late_sightings`` instead. Lateness is based on the row's
    ``landed_at``, not on processing time.
    """
    keys = ["fetch_day", "area_name"]
    metrics = ["sightings", "late_rows", "paid", "income"]
    sums = [F.sum(metric).alias(metric) for metric in metrics]
    totals = KeyedTable(
        "daily_income", lambda df: df.groupBy(*keys).agg(*sums), unix_date("fetch_day")
    )
    is_late = micros_between("fetched_at", "landed_at") > late_after_hours * HOUR
    observations = feed.select(
        "feed_id",
        "fetched_at",
        "area_name",
        *SALARY_COLUMNS,
        when(is_late, struct(*feed.columns)).alias("late"),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch, "batch")
        on_time = col("late").isNull()
        income = when(on_time, positive_income_or_null(col("income")))
        agg_inputs = {
            "fetch_day": utc_date("fetched_at"),
            "sightings": on_time.cast("bigint"),
            "late_rows": (~on_time).cast("bigint"),
            "paid": income.isNotNull().cast("bigint"),
            "income": income,
        }
        totals.upsert(txn, with_income(batch, rates).withColumns(agg_inputs))
        append_batch(txn, "late_sightings", batch.filter(~on_time).select("late.*"))

    def read_result(snapshot: Snapshot) -> DataFrame:
        avg_income = try_divide("income", "paid").alias("avg_income")
        return totals.read(snapshot).select(*keys, "sightings", "late_rows", avg_income)

    # State holds only these two columns. The timestamp lets a watermark on the input evict it.
    dedup_keys = ["feed_id", "fetched_at"]
    deduplicated = prededuplicate_by_key(
        observations, dedup_keys, dedup_keys
    ).dropDuplicates(dedup_keys)
    return StreamJob("daily_income", deduplicated, process_batch, read_result)


def listing_spells(feed: DataFrame, max_gap_days: int = 7) -> StreamJob:
    """Sessionize each vacancy's open observations into spells with no gap above ``max_gap_days``.

    Observations within one period of that length always share a spell, so only one row per vacancy
    and period is stored. Spells are derived from those rows at read time, which lets a late
    observation merge two spells. A vacancy's window partition is bounded by the number of periods,
    regardless of how many observations it has.
    """
    max_gap = max_gap_days * DAY

    def aggregate_spans(df: DataFrame, by: str) -> DataFrame:
        return df.groupBy("vac_outid", by).agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("sightings").alias("sightings"),
        )

    periods = KeyedTable(
        "listing_periods", partial(aggregate_spans, by="period"), col("vac_outid")
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        seen_at = col("fetched_at")
        span_columns = {
            "period": period_index(seen_at, max_gap),
            "spell_start": seen_at,
            "spell_end": seen_at,
        }
        periods.upsert(txn, batch.withColumns({**span_columns, "sightings": lit(1)}))

    def read_result(snapshot: Snapshot) -> DataFrame:
        window = Window.partitionBy("vac_outid").orderBy("period")
        after_gap = (
            micros_between(lag("spell_end").over(window), "spell_start") > max_gap
        )
        flagged = periods.read(snapshot).withColumn("after_gap", after_gap)
        sessionized = flagged.withColumn("spell", count_if("after_gap").over(window))
        return aggregate_spans(sessionized, by="spell").drop("spell")

    open_vacancies = observations_with_id(feed.filter(~is_archived()))
    return StreamJob(
        "listing_spells", deduplicate_stream(open_vacancies), process_batch, read_result
    )


def detail_join(
    feed: DataFrame, details: DataFrame, within_hours: int = 2
) -> StreamJob:
    """Left join each observation to its vacancy's details fetched up to ``within_hours`` later.

    Spark's stream-stream outer join needs a watermark and would drop late rows. Instead, both sides
    are stored, and each batch is joined with the stored rows near its event-time range. An
    observation with no match yet is returned with nulls.
    """
    max_delay = within_hours * HOUR
    event_time = col("instant")
    events_table = "detail_arrivals"
    pairs_table = "detail_pairs"
    events = feed.select("vac_outid", "fetched_at", "feed_id").unionByName(
        details.select("vac_outid", "fetched_at", "detail_id"), allowMissingColumns=True
    )

    def interval_join(left: DataFrame, right: DataFrame) -> DataFrame:
        period = floor_div(event_time, max_delay)
        observations = left.dropna(subset="feed_id").select(
            "feed_id",
            "vac_outid",
            event_time,
            explode(array(period, period + 1)).alias("period"),
        )
        descriptions = right.dropna(subset="detail_id").select(
            "detail_id",
            "vac_outid",
            event_time.alias("described_at"),
            period.alias("period"),
        )
        delay = col("described_at") - event_time
        joined = lookup(observations, descriptions, ["vac_outid", "period"]).filter(
            delay.between(0, max_delay)
        )
        return joined.select(
            "feed_id",
            "vac_outid",
            "detail_id",
            floor_div(delay, SECOND).alias("wait_seconds"),
        )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        stored = txn.read(events_table) if events_table in txn else None
        timestamped = batch.withColumn("instant", unix_micros("fetched_at")).drop(
            "fetched_at"
        )
        appended = append_batch(txn, events_table, timestamped)
        matched = interval_join(appended, appended)
        if stored is not None and not appended.isEmpty():
            min_time, max_time = appended.agg(
                F.min(event_time), F.max(event_time)
            ).first()
            candidates = stored.filter(
                event_time.between(min_time - max_delay, max_time + max_delay)
            )
            matched = matched.union(interval_join(appended, candidates)).union(
                interval_join(candidates, appended)
            )
        append_batch(txn, pairs_table, matched)

    def read_result(snapshot: Snapshot) -> DataFrame:
        matched = snapshot.read(pairs_table)
        observations = (
            snapshot.read(events_table).select("feed_id", "vac_outid").dropna()
        )
        unmatched = observations.join(
            matched.select("feed_id").distinct(), "feed_id", "left_anti"
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)

    return StreamJob(
        "detail_join",
        deduplicate_stream(events.dropna(subset="vac_outid")),
        process_batch,
        read_result,
    )
