"""ML reports over a data folder. Models are saved in ``folder``, which must be new."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.models import occupations, pay_estimate, roles, segments, topics
from hirelake.plans.rates.income import priced_vacancies
from hirelake.sources.scratch import new_scratch_path
from hirelake.sources.tables import DataFolder


def missing_pay_estimate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate the income of every vacancy, mainly to impute it where no pay is stated."""
    priced = priced_vacancies(DataFolder(spark, data_dir), for_text_work=True)
    return pay_estimate.estimate_incomes(
        priced, folder or new_scratch_path(spark, "pay-model")
    )


def vacancy_role_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the role, which many employers leave blank, from the description and skills."""
    details = DataFolder(spark, data_dir).spread("vacancy_details")
    return roles.predict_roles(details, folder or new_scratch_path(spark, "role-model"))


def employer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers into six segments by vacancy count, pay level and pay disclosure rate."""
    return segments.segment_employers(priced_vacancies(DataFolder(spark, data_dir)))


def requirement_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the requirements and return each vacancy's topic distribution."""
    return topics.with_topics(DataFolder(spark, data_dir).spread("vacancies"))


def canonical_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each job title into a grade, base title and occupation for grouping."""
    return occupations.with_occupation(DataFolder(spark, data_dir).spread("vacancies"))
