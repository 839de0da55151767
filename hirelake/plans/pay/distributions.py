"""Income distribution statistics. All functions require vacancies with an ``income`` column."""

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from hirelake.functions.logic import constant_array
from hirelake.functions.pay import positive_income_or_null
from hirelake.functions.text import normalize_name
from hirelake.operators.percentiles import (
    cumulative_distribution,
    percentile,
    weighted_mean,
)
from hirelake.plans.rates.income import average_income, filter_with_salary
from hirelake.plans.reports.rankings import with_employer_name
from hirelake.sources.tables import literal_table

# At this accuracy, the quantile sketch's relative rank error is at most 1/2000.
_SKETCH_ACCURACY = 2000


def build_employer_profiles(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Return income statistics per employer name.

    Includes counts of all vacancies, those with a salary, and those above the overall average.
    """
    with_employer = with_employer_name(vacancies, employers)
    is_above_average = col("value") > average_income(vacancies).scalar()
    return (
        cumulative_distribution(
            with_employer, ["empl_name"], positive_income_or_null(col("income"))
        )
        .withColumn("above", when(is_above_average, col("weight")).otherwise(0))
        .groupBy("empl_name")
        .agg(
            F.sum("weight").alias("vacancy_count"),
            F.max("known").alias("paid_count"),
            F.min("value").alias("min_income"),
            weighted_mean().alias("avg_income"),
            percentile(0.5).alias("median_income"),
            F.max("value").alias("max_income"),
            F.sum("above").alias("above_count"),
        )
    )


def compute_title_percentiles(
    vacancies: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact income percentiles for each normalised title."""
    with_title = filter_with_salary(vacancies).withColumn(
        "title", normalize_name("vac_name")
    )
    return (
        cumulative_distribution(with_title, ["title"], col("income"))
        .groupBy("title")
        .agg(
            F.max("known").alias("paid_count"),
            *[percentile(percent / 100).alias(f"p{percent}") for percent in percents],
        )
    )


def compute_area_quantiles(
    vacancies: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate income quantiles per area with mergeable sketches, in one pass without sorting."""
    quantiles = percentile_approx(
        "income", [p / 100 for p in percents], _SKETCH_ACCURACY
    )
    quantile_map = map_from_arrays(constant_array(percents, "int"), "quantiles")
    return (
        filter_with_salary(vacancies)
        .groupBy("area_name")
        .agg(count("*").alias("paid_count"), quantiles.alias("quantiles"))
        .select("area_name", "paid_count", explode(quantile_map).alias("pct", "income"))
        .select("area_name", "pct", "paid_count", "income")
    )


def with_approx_percentile_rank(
    vacancies: DataFrame, num_quantiles: int = 500
) -> DataFrame:
    """Return the vacancies with a salary, adding their approximate percentile rank as ``standing``.

    The rank is the fraction of these vacancies with an equal or lower income. Rows are bucketed by
    evenly spaced quantiles from a sketch, so the table is not shuffled. The error is at most
    ``1 / num_quantiles`` plus the sketch error.
    """
    with_salary = filter_with_salary(vacancies)
    probabilities = constant_array(
        [(i + 1) / num_quantiles for i in range(num_quantiles)], "double"
    )
    quantiles_df = with_salary.agg(
        percentile_approx("income", probabilities, _SKETCH_ACCURACY)
    )
    quantiles = quantiles_df.first()[0] or []
    edges = sorted({-math.inf, 0.0, *quantiles, math.inf})
    ranks = constant_array(
        [bisect_right(quantiles, edge) / num_quantiles for edge in edges], "double"
    )
    bucketed = Bucketizer(
        splits=edges, inputCol="income", outputCol="standing"
    ).transform(with_salary)
    return bucketed.withColumn("standing", get(ranks, col("standing").cast("int")))


def build_histogram(
    vacancies: DataFrame, width: int = 10_000, top: int = 500_000
) -> DataFrame:
    """Build an income histogram, including empty bins. The bin at ``top`` has no upper bound."""
    income_bin = floor(least("income", lit(top)) / width) * width
    counts = filter_with_salary(vacancies).groupBy(income_bin.alias("band")).count()
    padded_counts = counts.union(
        literal_table(vacancies.sparkSession, [(0, 0)], counts.schema)
    )
    bin_start = explode(sequence(lit(0).cast("bigint"), lit(top), lit(width)))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    cumulative_count = count_where(col("band") <= col("band_from"))
    return (
        padded_counts.withColumn("band_from", bin_start)
        .groupBy("band_from")
        .agg(
            count_where(col("band") == col("band_from")).alias("vacancy_count"),
            try_divide(cumulative_count, F.sum("count")).alias("cumulative_share"),
        )
    )
