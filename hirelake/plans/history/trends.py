"""Job market trends: weekly keyword demand and rolling distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lower,
    map_from_arrays,
    unix_date,
)

from hirelake.functions.dates import date_range, utc_date, utc_week_start
from hirelake.functions.logic import constant_array
from hirelake.plans.feed import first_observations

TRACKED_KEYWORDS = ("программист", "разработчик", "python", "sql", "vba")

# HyperLogLog sketches with 2**15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15
_SKETCH_COLUMNS = {"vacancy": "vac_outid", "employer": "employer_id"}


def keyword_demand(
    feed: DataFrame, keywords: Sequence[str] = TRACKED_KEYWORDS
) -> DataFrame:
    """Count the vacancies that mention each keyword, by the week they were first observed."""
    keywords = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    lowercased = feed.withColumns(
        {c: lower(c) for c in ("vac_name", "vac_requirements")}
    )
    match_flags = array(
        *[
            col("vac_name").contains(k) | col("vac_requirements").contains(k)
            for k in keywords
        ]
    )
    weekly_counts = (
        first_observations(lowercased, match_flags.alias("hits"))
        .groupBy(utc_week_start("fetched_at").alias("week_start"))
        .agg(
            count("*").alias("new_vacancies"),
            array(*[count_if(col("hits")[i]) for i in range(len(keywords))]).alias(
                "counts"
            ),
        )
    )
    keyword_counts = map_from_arrays(constant_array(keywords, "string"), "counts")
    keyword_window = Window.partitionBy("keyword").orderBy(unix_date("week_start"))
    previous_week_window = keyword_window.rangeBetween(-7, -7)
    return weekly_counts.select(
        "*", explode(keyword_counts).alias("keyword", "mentions")
    ).select(
        "week_start",
        "keyword",
        "new_vacancies",
        "mentions",
        (col("mentions") / col("new_vacancies")).alias("share"),
        F.max("mentions").over(previous_week_window).alias("previous_mentions"),
    )


def daily_summaries(feed: DataFrame) -> DataFrame:
    """Compute daily row counts and mergeable HyperLogLog sketches of vacancy and employer IDs."""
    sketches = [
        hll_sketch_agg(c, _SKETCH_BITS).alias(f"{n}_sketch")
        for n, c in _SKETCH_COLUMNS.items()
    ]
    return feed.groupBy(utc_date("fetched_at").alias("fetch_day")).agg(
        count("*").alias("row_count"), *sketches
    )


def trailing_estimates(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Compute row counts and distinct-count estimates over each summary day's trailing window."""
    day = col("fetch_day")
    estimates = [
        _estimate_distinct(f"{name}_sketch").alias(f"{name}_estimate")
        for name in _SKETCH_COLUMNS
    ]
    return (
        summaries.withColumn(
            "span_end", explode(date_range(day, date_add(day, days - 1)))
        )
        .groupBy("span_end")
        .agg(
            F.max(day).alias("fetch_day"),
            F.sum("row_count").alias("row_count"),
            *estimates,
        )
        .filter(day == col("span_end"))
        .drop("span_end")
    )


def _estimate_distinct(sketch_column: str) -> Column:
    """Merge the sketches and estimate the distinct count.

    The self-union removes the dependence on insertion order, making the estimate deterministic.
    """
    merged = hll_union_agg(sketch_column)
    return hll_sketch_estimate(hll_union(merged, merged))
