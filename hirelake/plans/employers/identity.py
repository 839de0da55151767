"""Entity resolution for known or likely duplicate employers in the company report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from hirelake.functions.text import normalize_name
from hirelake.operators.components import connected_components
from hirelake.operators.joins import lookup
from hirelake.operators.typos import one_edit_pairs
from hirelake.plans.reports.rankings import count_vacancies_by_employer
from hirelake.sources.scratch import materialize


def find_similar_names(employers: DataFrame, min_length: int = 5) -> DataFrame:
    """Return pairs of normalised names at edit distance 1, with the employer count for each."""
    name_counts = employers.groupBy(normalize_name("empl_name").alias("text")).count()
    return one_edit_pairs(name_counts.filter(length("text") >= min_length)).select(
        col("a.text").alias("name_a"),
        col("b.text").alias("name_b"),
        col("a.count").alias("employers_a"),
        col("b.count").alias("employers_b"),
    )


def resolve_companies(employers: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Assign employers linked transitively by a shared external ID or name to the same company.

    Graph nodes are the job board's IDs, so employers that share an ID need no edge. IDs that
    share a name are each linked to the lowest of those IDs rather than pairwise.
    """
    external_id = col("employer_outid")
    name = normalize_name("empl_name")
    employer_names = employers.filter(name != "").select(
        external_id, name.alias("name")
    )
    shared_names = (
        employer_names.groupBy("name")
        .agg(
            F.min(external_id).alias("anchor"),
            (F.min(external_id) < F.max(external_id)).alias("shared"),
        )
        .filter("shared")
    )
    edges = lookup(employer_names, shared_names, "name").select(external_id, "anchor")
    components = connected_components(edges).toDF("employer_outid", "component")
    members = (
        lookup(employers, components, "employer_outid", "left")
        .join(count_vacancies_by_employer(vacancies), "employer_id", "left")
        .select(
            "employer_id",
            coalesce("component", external_id).alias("component"),
            "vacancy_count",
        )
    )
    members = materialize(members, "members")
    company_totals = members.groupBy("component").agg(
        F.min("employer_id").alias("company_id"),
        count("*").alias("company_size"),
        coalesce(F.sum("vacancy_count"), lit(0)).alias("company_vacancies"),
    )
    return lookup(members, company_totals, "component").drop(
        "component", "vacancy_count"
    )
