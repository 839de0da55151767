"""Skill report queries that run against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.rates.income import priced_vacancies
from hirelake.plans.skills import demand, related, similar
from hirelake.sources.tables import DataFolder


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's demand and its pay relative to the overall average."""
    data = DataFolder(spark, data_dir)
    return demand.compute_pay_premiums(_load_skills(data), priced_vacancies(data))


def related_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring skills for each skill, for query expansion.

    ``lift`` above 1 means that two skills co-occur more often than they would if independent.
    """
    return related.related_skills(_load_skills(DataFolder(spark, data_dir)))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill sets that appear in at least 0.5% of vacancies with skills."""
    return demand.find_frequent_itemsets(_load_skills(DataFolder(spark, data_dir)))


def similar_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar vacancies for each vacancy, ranked by skill overlap."""
    return similar.find_most_similar(_load_skills(DataFolder(spark, data_dir)))


def _load_skills(data: DataFolder) -> DataFrame:
    return demand.extract_skills(data.table("vacancy_details"))
