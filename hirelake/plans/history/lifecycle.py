"""Vacancy lifecycle analysis: salary history, daily open counts and time to close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lead,
    min_by,
    posexplode,
    struct,
    when,
)

from hirelake.functions.dates import DAY, date_range, micros_between, utc_date
from hirelake.operators.groups import last_per_key
from hirelake.operators.joins import lookup
from hirelake.operators.ordering import OrderedGroups
from hirelake.operators.percentiles import (
    cumulative_distribution,
    percentile,
    weighted_mean,
)
from hirelake.plans.feed import (
    OBSERVATION_ORDER,
    each_sighting_once,
    observations_with_id,
    is_archived,
)
from hirelake.schemas import SALARY_COLUMNS
from hirelake.sources.scratch import materialize


def salary_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per vacancy and period of unchanged salary."""
    observations = each_sighting_once(observations_with_id(feed, *SALARY_COLUMNS))
    salary = struct(*SALARY_COLUMNS)
    salary_changed = ~salary.eqNullSafe(col("previous"))
    versioned = (
        OrderedGroups.of(
            observations,
            ["vac_outid"],
            OBSERVATION_ORDER,
            sized_like=observations_with_id(feed),
        )
        .with_previous("previous", salary)
        .with_sums(running={"version": salary_changed.cast("int")})
        .rows
    )
    # Emit each version's first observation for the previous version too, to set its valid_to.
    version = col("version").cast("int")
    closes_previous = salary_changed & (version > 1)
    versions = when(closes_previous, array(version, version - 1)).otherwise(
        array(version)
    )
    in_version = col("role") == 0
    return (
        versioned.select(
            *observations.columns, posexplode(versions).alias("role", "version")
        )
        .groupBy("vac_outid", "version")
        .agg(
            *[
                F.max(when(in_version, col(column))).alias(column)
                for column in SALARY_COLUMNS
            ],
            F.min("fetched_at").alias("valid_from"),
            F.max(when(~in_version, col("fetched_at"))).alias("valid_to"),
            count_if(in_version).alias("sightings"),
        )
    )


def open_vacancies_per_day(feed: DataFrame) -> DataFrame:
    """Count open vacancies per area at the end of each crawl day.

    Uses a running sum of deltas per area to avoid exploding each vacancy into one row per open
    day. A vacancy contributes +1 on a day it is observed open and -1 on the next day it is
    observed. Both windows run over days, so partition size is bounded by the number of days.
    """
    day = utc_date("fetched_at").alias("day")
    crawl_days = materialize(feed.select(day.alias("snapshot_day")).distinct(), "days")
    observations = observations_with_id(feed, day, "area_name", "archived")
    states = last_per_key(observations, ["vac_outid", "day"], OBSERVATION_ORDER)
    next_seen = lead("day").over(Window.partitionBy("vac_outid").orderBy("day"))
    deltas = (
        states.select(
            "area_name", "archived", col("day").alias("start"), next_seen.alias("end")
        )
        .filter(~is_archived())
        .unpivot("area_name", ["start", "end"], "edge", "day")
        .dropna(subset="day")
        .groupBy("area_name", "day")
        .agg(F.sum(when(col("edge") == "start", 1).otherwise(-1)).alias("change"))
    )
    window = Window.partitionBy("area_name").orderBy("day")
    running_counts = deltas.withColumns(
        {
            "open_count": F.sum("change").over(window),
            "next_change": lead("day").over(window),
        }
    )
    end_day = coalesce(
        date_sub("next_change", 1), crawl_days.agg(F.max("snapshot_day")).scalar()
    )
    daily = (
        running_counts.filter(col("open_count") > 0)
        .withColumn("until", end_day)
        .withColumn("snapshot_day", explode(date_range(col("day"), col("until"))))
    )
    return lookup(daily, crawl_days, "snapshot_day").select(
        "snapshot_day", "area_name", "open_count"
    )


def closing_times(feed: DataFrame) -> DataFrame:
    """Summarise, per employer, the days from first observing a vacancy to its first archival."""
    vacancies = (
        observations_with_id(feed, "employer_id", "archived")
        .groupBy("vac_outid")
        .agg(
            min_by("employer_id", struct(*OBSERVATION_ORDER)).alias("employer_id"),
            F.min("fetched_at").alias("opened"),
            F.min(when(is_archived(), col("fetched_at"))).alias("closed"),
        )
        .dropna(subset="employer_id")
    )
    return (
        cumulative_distribution(
            vacancies, ["employer_id"], micros_between("opened", "closed") / DAY
        )
        .groupBy("employer_id")
        .agg(
            F.sum("weight").alias("vacancy_count"),
            F.max("known").alias("closed_count"),
            weighted_mean().alias("avg_days"),
            percentile(0.5).alias("median_days"),
        )
    )
