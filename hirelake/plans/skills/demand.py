"""Skill demand, pay premiums and frequent skill combinations."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lower,
    size,
    sort_array,
    trim,
)

from hirelake.functions.pay import partial_income_aggregates, mean_income_from_partials
from hirelake.operators.joins import lookup
from hirelake.plans.rates.income import average_income
from hirelake.session import get_shuffle_partitions
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import literal_table

_SKILL_SETS_SCHEMA = (
    "skills array<string>, set_size int, vacancy_count bigint, support double"
)


def extract_skills(details: DataFrame) -> DataFrame:
    """Materialize one row per ``vac_outid`` and normalized ``skill``, across all descriptions."""
    exploded = details.select("vac_outid", explode("key_skills").alias("skill"))
    cleaned = exploded.withColumn("skill", trim(lower("skill"))).filter(
        col("skill") != ""
    )
    return materialize(cleaned.distinct(), "skills")


def count_skill_demand(skills_df: DataFrame) -> DataFrame:
    """Count the vacancies that list each skill, as ``demand``."""
    return skills_df.groupBy("skill").agg(count("*").alias("demand"))


def count_skills_per_vacancy(skills_df: DataFrame) -> DataFrame:
    """Count the skills that each vacancy lists, as ``size``."""
    return skills_df.groupBy("vac_outid").agg(count("*").alias("size"))


def compute_pay_premiums(skills_df: DataFrame, priced_df: DataFrame) -> DataFrame:
    """Compute vacancy and employer counts, average income and pay premium for each skill."""
    partial_aggs = priced_df.groupBy("vac_outid", "employer_id").agg(
        *partial_income_aggregates()
    )
    return (
        lookup(partial_aggs, skills_df, "vac_outid")
        .groupBy("skill")
        .agg(
            F.sum("vacancies").alias("vacancy_count"),
            count_distinct("employer_id").alias("employer_count"),
            mean_income_from_partials().alias("avg_income"),
        )
        .withColumn("premium", col("avg_income") / average_income(priced_df).scalar())
    )


def find_frequent_itemsets(
    skills_df: DataFrame, min_support: float = 0.005, min_vacancies: int = 3
) -> DataFrame:
    """Find all frequent sets of two or more skills using parallel FP-growth.

    Infrequent skills are filtered out before baskets are built, so no basket is larger than the
    number of frequent skills, which is at most the mean list size divided by ``min_support``.
    """
    spark = skills_df.sparkSession
    vacancy_count = count_skills_per_vacancy(skills_df).count()
    min_count = max(
        min_vacancies, math.ceil(Fraction(str(min_support)) * vacancy_count)
    )
    frequent = (
        count_skill_demand(skills_df).filter(col("demand") >= min_count).select("skill")
    )
    filtered = lookup(skills_df, frequent, "skill")
    baskets = filtered.groupBy("vac_outid").agg(collect_list("skill").alias("items"))
    baskets = materialize(baskets.filter(size("items") > 1).select("items"), "baskets")
    basket_count = baskets.count()
    if basket_count < min_count:
        return literal_table(spark, [], _SKILL_SETS_SCHEMA)
    # FP-growth takes a fraction and rounds the count up, so subtract 0.5 to get exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=get_shuffle_partitions(spark),
    )
    model = fp_growth.fit(baskets)
    return model.freqItemsets.filter(size("items") > 1).select(
        sort_array("items").alias("skills"),
        size("items").alias("set_size"),
        col("freq").alias("vacancy_count"),
        (col("freq") / vacancy_count).alias("support"),
    )
