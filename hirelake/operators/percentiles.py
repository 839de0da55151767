"""Exact percentiles per group.

Spark's built-in ``percentile`` holds every distinct value of a group in one task's memory. This
module counts each value first, then accumulates a large group's counts across range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, try_divide, when

from hirelake.operators.ordering import OrderedGroups
from hirelake.sources.scratch import materialize


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``. Group by ``keys`` to apply ``percentile``.

    ``weight`` is the value's frequency, ``at_most`` is its cumulative frequency, and ``known``
    is the group's non-null count. Null also gets a row with its own weight.
    """
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("weight")
    )
    non_null_weight = when(col("value").isNotNull(), col("weight")).otherwise(0)
    groups = OrderedGroups.of(materialize(value_counts, "values"), keys, ["value"])
    return groups.with_sums(
        running={"at_most": non_null_weight}, totals={"known": non_null_weight}
    ).rows


def percentile(fraction: float) -> Column:
    """Aggregate a ``cumulative_distribution`` into a percentile, using linear interpolation."""
    position = (col("known") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.min(when(col("at_most") > index, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return least(interpolated, upper)


def weighted_mean() -> Column:
    """Aggregate a ``cumulative_distribution`` into the mean of its non-null values."""
    return try_divide(F.sum(col("value") * col("weight")), F.max("known"))
