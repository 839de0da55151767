"""Employer queries over a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.text import mentions_any
from hirelake.plans.employers import identity
from hirelake.plans.loading.ingest import BOARD_HOST, matches_board_host
from hirelake.plans.loading.rebuild import DEFAULT_EMPLOYERS
from hirelake.sources.tables import DataFolder


def employer_url_filter(
    spark: SparkSession, data_dir: str, host: str = BOARD_HOST
) -> DataFrame:
    """Return employers whose URL contains the job board's host."""
    return (
        DataFolder(spark, data_dir).table("employers").filter(matches_board_host(host))
    )


def employer_name_search(
    spark: SparkSession, data_dir: str, names: Sequence[str] = DEFAULT_EMPLOYERS
) -> DataFrame:
    """Return employers whose name contains any of ``names``, ignoring case."""
    return (
        DataFolder(spark, data_dir)
        .table("employers")
        .filter(mentions_any(["empl_name"], names))
    )


def employers_with_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employer that has at least one vacancy."""
    data = DataFolder(spark, data_dir)
    hiring_employer_ids = data.table("vacancies").select("employer_id").distinct()
    return data.table("employers").join(hiring_employer_ids, "employer_id")


def similar_employer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: pairs of employer names that differ by a single character."""
    return identity.find_similar_names(DataFolder(spark, data_dir).table("employers"))


def employer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employers transitively linked by ID or name into companies, with company totals."""
    data = DataFolder(spark, data_dir)
    return identity.resolve_companies(data.table("employers"), data.table("vacancies"))
