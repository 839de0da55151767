"""Read-only preview of the changes a reload would make."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

from hirelake.functions.logic import true_condition_names
from hirelake.operators.joins import lookup
from hirelake.plans.loading.fields import VACANCY_FIELDS
from hirelake.schemas import SALARY_COLUMNS
from hirelake.sources.responses import FETCH_TIME_ORDER, ParsedPages

COMPARED_COLUMNS = ("vac_name", *SALARY_COLUMNS)


def diff_against_crawl(
    vacancies: DataFrame, employers: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the added, removed and changed vacancies of the employers covered by the crawl."""
    join_keys = ["employer_outid", "vac_outid"]
    values = struct(*COMPARED_COLUMNS)
    unused = [
        f.column
        for f in VACANCY_FIELDS
        if f.column not in (*join_keys, *COMPARED_COLUMNS)
    ]
    parsed = ParsedPages.of(responses, VACANCY_FIELDS, omit=unused)
    incoming = (
        parsed.records.filter(
            (col("cast_failures") == "") & col("vac_outid").isNotNull()
        )
        .groupBy(*join_keys)
        .agg(max_by(values, struct(*FETCH_TIME_ORDER, "item_pos")).alias("new"))
    )
    crawled_ids = parsed.pages.select("employer_outid").distinct()
    crawled = lookup(
        employers.select("employer_id", "employer_outid"), crawled_ids, "employer_outid"
    )
    existing = (
        lookup(vacancies, crawled, "employer_id")
        .groupBy(*join_keys)
        .agg(min_by(values, "vac_id").alias("old"))
    )
    changed_columns = true_condition_names(
        {
            name: ~col("old")[name].eqNullSafe(col("new")[name])
            for name in COMPARED_COLUMNS
        }
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        existing.join(incoming, join_keys, "full")
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .withColumn(
            "changed_columns", when(col("change_type") == "changed", changed_columns)
        )
        .drop("old", "new")
    )
