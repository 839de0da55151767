"""Compute incomes at historical or refreshed exchange rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    signum,
    struct,
    when,
)

from hirelake.functions.dates import HOUR, date_range, period_index, utc_date
from hirelake.functions.logic import is_true
from hirelake.functions.pay import mean_income, net_pay, to_roubles
from hirelake.operators.groups import last_per_key
from hirelake.operators.joins import lookup
from hirelake.plans.rates.downloads import ENTRY_ORDER, merge_rates, get_valid_entries
from hirelake.plans.rates.income import income_at_rate, with_rate
from hirelake.sources.scratch import materialize

# Amounts are bucketed into logarithmic bands about 1% wide.
_BANDS_PER_DOUBLING = 64
_BAND_KEYS = ["sal_currency", "band"]


def compute_refresh_impact(
    vacancies: DataFrame, stored_rates: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Compute a rate refresh's effect on mean income and the above-average list, per currency."""
    old_rates = stored_rates.select("cur_code", col("cur_rate").alias("old_rate"))
    new_rates = merge_rates(stored_rates, downloads).select(
        "cur_code", col("cur_rate").alias("new_rate")
    )
    rates = materialize(new_rates.join(old_rates, "cur_code", "left"), "rates")
    incomes = with_rate(vacancies, rates).select(
        "sal_currency",
        income_at_rate("old_rate").alias("old"),
        income_at_rate("new_rate").alias("new"),
    )
    old_mean = mean_income(col("old"))
    new_mean = mean_income(col("new"))
    global_means = incomes.agg(
        struct(old_mean.alias("old"), new_mean.alias("new"))
    ).scalar()
    was_above = is_true(col("old") > col("market.old"))
    is_above = is_true(col("new") > col("market.new"))
    return (
        incomes.withColumn("market", global_means)
        .groupBy("sal_currency")
        .agg(
            count("*").alias("vacancy_count"),
            old_mean.alias("old_avg_income"),
            new_mean.alias("new_avg_income"),
            count_if(is_above & ~was_above).alias("moved_above"),
            count_if(was_above & ~is_above).alias("moved_below"),
        )
    )


def with_rate_as_of(
    observations: DataFrame, stored_rates: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Add ``cur_rate`` and ``rate_fetched_at`` using an as-of join on each row's ``fetched_at``.

    Before a currency's first download the stored rate applies, with a null ``rate_fetched_at``.
    To avoid sorting the observations, each row selects its rate from a small array built per
    observed currency and hour, containing the opening rate and the rates fetched in that hour.
    """
    join_keys = ["sal_currency", "_hour"]
    hour = period_index("fetched_at", HOUR)
    observations = observations.withColumn("_hour", hour)

    # Stored rates have a null timestamp, so they sort first in each currency's history.
    quotes = (
        last_per_key(
            get_valid_entries(downloads), ["cur_code", "fetched_at"], ENTRY_ORDER
        )
        .unionByName(stored_rates, allowMissingColumns=True)
        .groupBy(col("cur_code").alias("sal_currency"), hour.alias("_hour"))
        .agg(collect_list(struct("fetched_at", "cur_rate")).alias("during"))
    )
    observed_keys = (
        observations.select(*join_keys).distinct().withColumn("in_use", lit(True))
    )
    prior_hours_window = (
        Window.partitionBy("sal_currency")
        .orderBy(asc_nulls_first("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_quote = F.max(array_max("during")).over(prior_hours_window)
    hourly_quotes = (
        observed_keys.join(quotes, join_keys, "full")
        .withColumn(
            "_quotes",
            coalesce(array_append("during", opening_quote), array(opening_quote)),
        )
        .filter("in_use")
        .select(*join_keys, "_quotes")
    )

    known_quotes = F.filter(
        "_quotes", lambda quote: ~is_true(quote.fetched_at > col("fetched_at"))
    )
    return (
        lookup(
            observations, materialize(hourly_quotes, "hourly-rates"), join_keys, "left"
        )
        .withColumn("_quote", array_max(known_quotes))
        .withColumn("cur_rate", col("_quote.cur_rate"))
        .withColumn("rate_fetched_at", col("_quote.fetched_at"))
        .drop("_hour", "_quotes", "_quote")
    )


def average_income_by_day(
    vacancies: DataFrame, stored_rates: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Compute the average income and above-average vacancy count at each download day's rates.

    Vacancies are scanned once rather than once per day. Amounts are pre-aggregated into narrow
    bands per currency, which is sufficient for the means. For the counts, only bands that span
    a day's mean require comparing individual amounts.
    """
    amounts = _bucket_amounts(vacancies)
    days = downloads.select(utc_date("fetched_at").alias("rate_day")).distinct()
    rates = _get_daily_rates(
        amounts.select("sal_currency").distinct(), days, stored_rates, downloads
    )
    bands = _compute_band_incomes(amounts, rates)

    threshold = col("avg_income")
    boundary_bands = bands.filter((col("low") <= threshold) & (col("high") > threshold))
    boundary_bands = boundary_bands.select(
        *_BAND_KEYS, "rate_day", "cur_rate", threshold
    )
    boundary_amounts = lookup(amounts, boundary_bands, _BAND_KEYS, null_safe=True)

    def select_weight_if(df: DataFrame, is_above: Column) -> DataFrame:
        return df.select(
            "rate_day", threshold, when(is_above, col("weight")).alias("above")
        )

    return (
        select_weight_if(bands, col("low") > threshold)
        .unionByName(
            select_weight_if(boundary_amounts, _column_to_roubles("amount") > threshold)
        )
        .unionByName(days, allowMissingColumns=True)
        .groupBy("rate_day")
        .agg(
            F.max(threshold).alias("avg_income"),
            coalesce(F.sum("above"), lit(0)).alias("above_count"),
        )
    )


def _column_to_roubles(column: str) -> Column:
    return to_roubles(col(column), col("cur_rate"))


def _bucket_amounts(vacancies: DataFrame) -> DataFrame:
    """Return distinct non-zero net amounts per currency with a ``band`` and count (``weight``)."""
    amount = col("amount")
    band = struct(signum(amount), floor(log2(F.abs(amount)) * _BANDS_PER_DOUBLING))
    amounts = (
        vacancies.groupBy("sal_currency", net_pay().alias("amount"))
        .agg(count("*").alias("weight"))
        .filter(amount != 0)
        .withColumn("band", band)
    )
    return materialize(amounts, "amounts")


def _compute_band_incomes(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily ``avg_income`` and each positive-income band's ``low`` and ``high`` bounds."""
    bands = amounts.groupBy(*_BAND_KEYS).agg(
        F.sum("weight").alias("weight"),
        F.sum(col("amount") * col("weight")).alias("total"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    )
    bounds = _column_to_roubles("least"), _column_to_roubles("greatest")
    day_window = Window.partitionBy("rate_day")
    mean = F.sum(_column_to_roubles("total")).over(day_window) / F.sum("weight").over(
        day_window
    )
    clamped_mean = least(
        greatest(mean, F.min("low").over(day_window)), F.max("high").over(day_window)
    )
    band_incomes = (
        lookup(bands, rates, "sal_currency", null_safe=True)
        .withColumns({"low": least(*bounds), "high": greatest(*bounds)})
        .filter(col("high") > 0)
        .withColumn("avg_income", clamped_mean)
    )
    return materialize(band_incomes, "priced-bands")


def _get_daily_rates(
    currencies: DataFrame,
    days: DataFrame,
    stored_rates: DataFrame,
    downloads: DataFrame,
) -> DataFrame:
    """Return the end-of-day ``cur_rate`` for each day and currency, including a null currency."""
    first_day, last_day = (
        days.agg(agg_func("rate_day")).scalar() for agg_func in (F.min, F.max)
    )
    column_mapping = {"cur_code": "sal_currency"}
    initial_rates = currencies.join(
        stored_rates.withColumnsRenamed(column_mapping), "sal_currency", "left"
    )
    initial_rates = initial_rates.withColumn("since", date_sub(first_day, 1))
    entries = get_valid_entries(downloads).withColumn("since", utc_date("fetched_at"))
    closing_rates = last_per_key(
        entries, ["cur_code", "since"], ENTRY_ORDER
    ).withColumnsRenamed(column_mapping)
    next_change = lead("since").over(
        Window.partitionBy("sal_currency").orderBy("since")
    )
    rate_intervals = initial_rates.unionByName(
        closing_rates.select(*initial_rates.columns)
    ).withColumn("until", coalesce(date_sub(next_change, 1), last_day))
    rate_day = explode(date_range(col("since"), col("until"))).alias("rate_day")
    daily_rates = rate_intervals.select("sal_currency", "cur_rate", rate_day).join(
        days, "rate_day", "left_semi"
    )
    return materialize(daily_rates, "daily-rates")
