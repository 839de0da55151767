"""Pay statistics across and within areas. All functions require an ``income`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    exp,
    grouping,
    lit,
    log,
    when,
)

from hirelake.functions.pay import (
    partial_income_aggregates,
    mean_income,
    mean_income_from_partials,
)
from hirelake.functions.text import normalize_name
from hirelake.operators.joins import Lookup, lookup
from hirelake.operators.ordering import number_rows_per_group
from hirelake.operators.skew import HotKeys
from hirelake.plans.rates.income import filter_with_salary
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import literal_table


def currency_rollup(vacancies: DataFrame) -> DataFrame:
    """Roll up vacancy count, employer count and mean income by area and currency."""
    partials = vacancies.groupBy("area_name", "sal_currency", "employer_id").agg(
        *partial_income_aggregates()
    )
    # A rollup of empty input has no grand total, so add a zero-count placeholder row.
    placeholder = literal_table(
        vacancies.sparkSession, [(None, None, None, 0, 0, None)], partials.schema
    )
    level = (
        when(grouping("area_name") == 1, "total")
        .when(grouping("sal_currency") == 1, "area")
        .otherwise("area_currency")
    )
    return (
        partials.union(placeholder)
        .rollup("area_name", "sal_currency")
        .agg(
            level.alias("level"),
            F.sum("vacancies").alias("vacancy_count"),
            count_distinct("employer_id").alias("employer_count"),
            mean_income_from_partials().alias("avg_income"),
        )
        .filter((col("vacancy_count") > 0) | (col("level") == "total"))
        .select(
            "level",
            "area_name",
            "sal_currency",
            "vacancy_count",
            "employer_count",
            "avg_income",
        )
    )


def rank_above_area_average(vacancies: DataFrame, margin: float = 0.001) -> DataFrame:
    """Rank each area's vacancies whose income exceeds the area mean by more than ``margin``."""
    incomes = (
        filter_with_salary(vacancies)
        .select("area_name", "vac_id", "income")
        .dropna(subset="area_name")
    )
    area_means = incomes.groupBy("area_name").agg(
        mean_income(col("income")).alias("area_avg_income")
    )
    with_area_mean = lookup(incomes, materialize(area_means, "area-means"), "area_name")
    above_average = with_area_mean.filter(
        col("income") - col("area_avg_income") > margin
    )
    ranked = number_rows_per_group(
        above_average, ["area_name"], [desc("income"), "vac_id"]
    )
    return ranked.select("area_name", "n", "vac_id", "income", "area_avg_income")


def pay_index(vacancies: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each area's pay index, controlling for its mix of job titles; 1 is the baseline.

    Log income is fitted as a title effect plus an area effect by alternating means. Vacancies are
    scanned once and pre-aggregated by title and area, and the iterations use only those aggregates.
    """
    partials = (
        filter_with_salary(vacancies)
        .dropna(subset="area_name")
        .groupBy(normalize_name("vac_name").alias("title"), "area_name")
        .agg(count("*").alias("vacancies"), F.sum(log("income")).alias("log_income"))
    )
    partials = materialize(partials, "cells")
    if not HotKeys(partials, ["title"]):
        # Partition by title up front to avoid shuffling the aggregates on each iteration.
        partials = partials.repartition(len(partials.inputFiles()), "title").persist()
    residual = col("log_income") - col("vacancies") * col("effect")
    mean_residual = F.sum(residual) / F.sum("vacancies")

    def fit_effect(key: str, with_other_effect: DataFrame) -> DataFrame:
        return with_other_effect.groupBy(key).agg(
            mean_residual.alias("effect"), F.sum("vacancies").alias("paid_count")
        )

    with_area_effect = partials.withColumn("effect", lit(0.0))
    title_lookup = Lookup(partials, fit_effect("title", with_area_effect), "title")
    area_lookup = Lookup(
        partials, fit_effect("area_name", with_area_effect), "area_name"
    )
    for _ in range(iterations):
        with_title_effect = title_lookup.join(
            partials, fit_effect("title", with_area_effect)
        )
        area_effects = materialize(
            fit_effect("area_name", with_title_effect), "area-effects"
        )
        with_area_effect = area_lookup.join(partials, area_effects)
    partials.unpersist()
    return area_effects.select(
        "area_name", "paid_count", exp("effect").alias("pay_index")
    )
