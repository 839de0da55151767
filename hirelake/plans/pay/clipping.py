"""Robust mean income by sigma clipping: drop outliers iteratively until none remain."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, percentile_approx, sqrt

from hirelake.operators.joins import Lookup
from hirelake.plans.rates.income import filter_with_salary
from hirelake.sources.scratch import materialize

# An outlier is further from the mean than this many sample standard deviations plus the tolerance.
CLIP_STDDEVS = 3.0
CLIP_TOLERANCE = 0.01

# Maximum number of distinct incomes (16 bytes each) that a single task processes for one area.
MAX_VALUES_PER_TASK = 2_000_000
_RESULT_SCHEMA = "area_name string, paid_count bigint, kept_count bigint, rounds int, avg_income double"


def compute_clipped_averages(
    vacancies: DataFrame, task_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Compute the sigma-clipped mean income per area.

    The result includes counts before and after clipping and the number of rounds that dropped rows.

    Incomes are first aggregated into value counts. An area with at most ``task_values`` distinct
    incomes is clipped in memory in a single task. Larger areas are never collected into one task:
    each round runs as a distributed aggregation.
    """
    value_counts = (
        filter_with_salary(vacancies)
        .groupBy("area_name", "income")
        .agg(F.count("*").alias("weight"))
    )
    value_counts = materialize(value_counts, "incomes")
    large_areas = (
        value_counts.groupBy("area_name")
        .count()
        .filter(col("count") > task_values)
        .drop("count")
    )
    if large_areas.isEmpty():
        return _clip_in_memory(value_counts)
    large_areas = materialize(large_areas, "large-areas")
    area_lookup = Lookup(value_counts, large_areas, "area_name")
    return _clip_in_memory(
        area_lookup.join(value_counts, large_areas, "left_anti", null_safe=True)
    ).unionByName(
        _clip_distributed(
            area_lookup.join(value_counts, large_areas, "left_semi", null_safe=True)
        )
    )


def _clip_in_memory(value_counts: DataFrame) -> DataFrame:
    def clip_area(area: pa.Table) -> pa.Table:
        incomes = area["income"].to_numpy()
        weights = area["weight"].to_numpy()
        paid_count, rounds = weights.sum(), 0
        while True:
            count = weights.sum()
            mean = np.clip(
                (incomes * weights).sum() / count, incomes.min(), incomes.max()
            )
            stddev = np.sqrt(
                ((incomes - mean) ** 2 * weights).sum() / max(count - 1, 1)
            )
            is_outlier = np.abs(incomes - mean) > CLIP_STDDEVS * stddev + CLIP_TOLERANCE
            if not is_outlier.any():
                break
            incomes = incomes[~is_outlier]
            weights = weights[~is_outlier]
            rounds = rounds + 1
        return pa.table(
            {
                "area_name": area["area_name"][:1].cast(pa.string()),
                "paid_count": [paid_count],
                "kept_count": [count],
                "rounds": pa.array([rounds], pa.int32()),
                "avg_income": [mean],
            }
        )

    return value_counts.groupBy("area_name").applyInArrow(clip_area, _RESULT_SCHEMA)


def _clip_distributed(value_counts: DataFrame) -> DataFrame:
    """Clip by narrowing each area's bounds every round, as retained incomes always form a range."""
    income, weight = col("income"), col("weight")
    active_areas = value_counts.groupBy("area_name").agg(
        F.sum(weight).alias("paid_count"),
        lit(0).alias("rounds"),
        F.min(income).alias("low"),
        F.max(income).alias("high"),
        percentile_approx(income, 0.5, 100).alias("centre"),
    )
    active_areas = materialize(active_areas, "bounds")
    area_lookup = Lookup(value_counts, active_areas, "area_name")

    # Centre incomes on the approximate median to avoid catastrophic cancellation in the variance.
    offset = income - col("centre")
    count = F.sum(weight)
    mean_offset = F.sum(weight * offset) / count
    sum_of_squares = F.sum(weight * offset * offset) - count * mean_offset * mean_offset
    variance = sum_of_squares / greatest(count - 1, lit(1))
    threshold = CLIP_STDDEVS * sqrt(greatest(variance, lit(0.0))) + CLIP_TOLERANCE
    mean = col("centre") + mean_offset
    low = greatest(F.min(income), mean - threshold)
    high = least(F.max(income), mean + threshold)

    converged = []
    while not active_areas.isEmpty():
        round_stats = (
            area_lookup.join(value_counts, active_areas, null_safe=True)
            .filter(income.between(col("low"), col("high")))
            .groupBy("area_name", "paid_count", "rounds", "centre")
            .agg(
                count.alias("kept_count"),
                mean.alias("avg_income"),
                low.alias("low"),
                high.alias("high"),
                (
                    greatest(mean - F.min(income), F.max(income) - mean) > threshold
                ).alias("drops"),
            )
        )
        round_stats = materialize(round_stats, "bounds")
        converged.append(
            round_stats.filter(~col("drops")).drop("centre", "low", "high", "drops")
        )
        active_areas = round_stats.filter("drops").withColumn(
            "rounds", col("rounds") + 1
        )
    return reduce(DataFrame.unionByName, converged)
