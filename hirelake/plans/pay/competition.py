"""Competing offer counts for each vacancy.

A sweep line over salary amounts in descending order avoids a self-join. For a given range, the
higher ranges are those whose lower bound exceeds its upper bound. The overlapping ranges are the
remaining ones whose upper bound is at least its lower bound. Competitor counts are the market's
counts minus the employer's own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, greatest, least, posexplode

from hirelake.functions.pay import positive_income_or_null
from hirelake.operators.joins import Lookup
from hirelake.operators.ordering import OrderedGroups
from hirelake.session import run_concurrently
from hirelake.sources.scratch import materialize

_MARKET_KEYS = ["area_name", "sal_currency"]


def count_competing_offers(vacancies: DataFrame) -> DataFrame:
    """Count other employers' overlapping and higher salary ranges in the same area and currency."""
    bounds = positive_income_or_null(col("sal_from")), positive_income_or_null(
        col("sal_to")
    )
    offers = vacancies.select(
        "vac_id",
        "employer_id",
        *_MARKET_KEYS,
        least(*bounds).alias("bottom"),
        greatest(*bounds).alias("top"),
    ).dropna()
    with_counts, market_counts = run_concurrently(
        vacancies.sparkSession,
        lambda: _with_employer_counts(offers),
        lambda: _count_market_ranges(offers),
    )
    for bound_col, count_col in (("top", "above"), ("bottom", "reaching")):
        bound_counts = market_counts.select(
            *_MARKET_KEYS, col("amount").alias(bound_col), count_col
        )
        with_counts = Lookup(offers, bound_counts, [*_MARKET_KEYS, bound_col]).join(
            with_counts, bound_counts
        )
    higher = col("above") - col("own_above")
    overlapping = col("reaching") - col("own_reaching") - higher
    return with_counts.select(
        "vac_id", overlapping.alias("overlapping"), higher.alias("higher")
    )


def _explode_range_bounds(offers: DataFrame) -> DataFrame:
    """Explode each offer into one row per bound, with ``amount`` and ``is_bottom`` (0 or 1)."""
    return offers.select(
        "*", posexplode(array("top", "bottom")).alias("is_bottom", "amount")
    )


def _count_market_ranges(offers: DataFrame) -> DataFrame:
    """Count salary ranges relative to each distinct amount in each market.

    ``above`` counts the ranges whose lower bound exceeds the amount, and ``reaching`` counts those
    whose upper bound is at least the amount.
    """
    bound_counts = (
        _explode_range_bounds(offers)
        .groupBy(*_MARKET_KEYS, "amount")
        .agg(
            F.sum("is_bottom").alias("bottoms"),
            F.sum(1 - col("is_bottom")).alias("tops"),
        )
    )
    ordered = OrderedGroups.of(
        materialize(bound_counts, "amounts"), _MARKET_KEYS, [desc("amount")]
    )
    running_totals = ordered.with_sums(
        {"passed": col("bottoms"), "reaching": col("tops")}
    ).rows
    above = (col("passed") - col("bottoms")).alias("above")
    return materialize(
        running_totals.select(*_MARKET_KEYS, "amount", above, "reaching"), "amounts"
    )


def _with_employer_counts(offers: DataFrame) -> DataFrame:
    """Add ``own_above`` and ``own_reaching``, the range counts within each employer and market.

    An employer's amounts repeat too rarely to justify a pre-aggregated lookup table.
    """
    is_bottom = col("is_bottom")
    order = [desc("amount"), "is_bottom", "vac_id"]
    ordered = OrderedGroups.of(
        _explode_range_bounds(offers), ["employer_id", *_MARKET_KEYS], order
    )
    running_totals = ordered.with_sums(
        running={"bottoms": is_bottom, "tops": 1 - is_bottom}
    ).rows
    return running_totals.groupBy(*offers.columns).agg(
        F.min("bottoms").alias("own_above"), F.max("tops").alias("own_reaching")
    )
