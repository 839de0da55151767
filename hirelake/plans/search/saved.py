"""Evaluate all users' saved searches in a single pass over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from hirelake.functions.markup import plain_text
from hirelake.functions.pay import partial_income_aggregates, mean_income_from_partials
from hirelake.functions.text import SUBTERM_SEPARATOR, split_terms
from hirelake.operators.groups import top_per_key
from hirelake.operators.joins import lookup
from hirelake.operators.matching import with_matches
from hirelake.plans.reports.rankings import income_ranking_order, with_employer_name
from hirelake.sources.scratch import materialize


def with_keyword_searches(
    vacancies: DataFrame, searches: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return vacancies matching any saved keyword search, with the search IDs in ``matches``."""
    matched = _with_keyword_matches(
        vacancies, _explode_lowercase_terms(searches, "keywords"), keep_columns
    )
    return matched.filter(size("matches") > 0)


def count_hits_per_term(searches: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Return ``vacancy_count`` per keyword search term, to find unmatched or overly broad terms."""
    terms = _explode_lowercase_terms(searches, "keywords").select(
        col("label").alias("search_id"), "term", xxhash64("term").alias("label")
    )
    hits = _with_keyword_matches(vacancies, terms, []).select(
        explode("matches").alias("label")
    )
    counts = hits.groupBy("label").agg(count("*").alias("vacancy_count"))
    return (
        terms.join(counts, "label", "left").drop("label").fillna({"vacancy_count": 0})
    )


def get_best_paid_matches(
    searches: DataFrame, vacancies: DataFrame, employers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each keyword search's top vacancies by ``income`` and its total match count."""
    keep_columns = ["vac_id", "vac_outid", "employer_id", "income"]
    matched = materialize(
        with_keyword_searches(vacancies, searches, keep_columns), "matches"
    )
    hits = with_employer_name(matched, employers).withColumn(
        "search_id", explode("matches")
    )
    counts = hits.groupBy("search_id").agg(count("*").alias("match_count"))
    top_hits = top_per_key(hits, ["search_id"], income_ranking_order(), limit)
    return top_hits.select("search_id", "n", "vac_id", "income").join(
        counts, "search_id"
    )


def preview_employer_lists(
    searches: DataFrame, vacancies: DataFrame, employers: DataFrame
) -> DataFrame:
    """Return the employer count, vacancy count and average ``income`` per saved employer list."""
    terms = _explode_lowercase_terms(searches, "employers")
    matched = with_matches(employers, [lower("empl_name")], terms, keep=["employer_id"])
    employer_totals = vacancies.groupBy("employer_id").agg(*partial_income_aggregates())
    hits = matched.join(employer_totals, "employer_id", "left").withColumn(
        "search_id", explode("matches")
    )
    search_ids = searches.filter(col("kind") == "employers").select("search_id")
    return (
        hits.unionByName(search_ids, allowMissingColumns=True)
        .groupBy("search_id")
        .agg(
            count("employer_id").alias("employer_count"),
            coalesce(F.sum("vacancies"), lit(0)).alias("vacancy_count"),
            mean_income_from_partials().alias("avg_income"),
        )
    )


def count_term_group_matches(searches: DataFrame, details: DataFrame) -> DataFrame:
    """Count descriptions matching all terms and any term of each term-group search.

    Each description is reduced to its set of matched subterms, and descriptions with the same
    set are pre-aggregated before the join with the searches.
    """
    group_searches = searches.filter(
        (col("kind") == "groups") & col("query_text").isNotNull()
    )
    subterms = _explode_term_groups(group_searches)
    descriptions = details.withColumn("absent", col("description_html").isNull())
    matched = with_matches(
        descriptions, [plain_text("description_html")], subterms, keep=["absent"]
    )
    subterm_sets = matched.groupBy(
        "absent", sort_array("matches").alias("matches")
    ).count()
    subterm_sets = materialize(
        subterm_sets.withColumn("kind", monotonically_increasing_id()), "piece-sets"
    )

    hits = subterm_sets.select("kind", "count", explode("matches").alias("label"))
    search_matches = (
        lookup(hits, subterms.drop("term"), "label")
        .repartition("kind", "search_id")
        .groupBy("kind", "count", "search_id", "terms", "pos")
        .agg((count("*") == F.max("pieces")).alias("holds"))
        .filter("holds")
        .groupBy("kind", "count", "search_id")
        .agg((count("*") == F.max("terms")).alias("holds_all"))
    )
    null_text_count = subterm_sets.filter("absent").agg(F.sum("count")).scalar()
    return (
        search_matches.unionByName(
            group_searches.select("search_id"), allowMissingColumns=True
        )
        .groupBy("search_id")
        .agg(
            F.sum(when(col("holds_all"), col("count"))).alias("all_count"),
            F.sum("count").alias("any_count"),
        )
        .fillna(0)
        .withColumn("all_count", col("all_count") + coalesce(null_text_count, lit(0)))
    )


def _explode_term_groups(group_searches: DataFrame) -> DataFrame:
    """Return one row per subterm (``term``) with its group's ``pos`` and required match counts.

    A group matches when all its ``pieces`` subterms are found; a search has ``terms`` groups.
    """
    terms = array_distinct(split_terms("query_text"))
    subterms = array_distinct(split_terms("group", SUBTERM_SEPARATOR))
    return (
        group_searches.withColumn("terms", size(terms))
        .select("search_id", "terms", posexplode(terms).alias("pos", "group"))
        .withColumn("pieces", size(subterms))
        .withColumn("term", explode(subterms))
        .withColumn("label", xxhash64("term"))
        .drop("group")
    )


def _with_keyword_matches(
    vacancies: DataFrame, terms: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    text_columns = [lower("vac_name"), lower("vac_requirements")]
    return with_matches(
        vacancies, text_columns, terms, keep=keep_columns, wildcards=True
    )


def _explode_lowercase_terms(searches: DataFrame, kind: str) -> DataFrame:
    return searches.filter(col("kind") == kind).select(
        col("search_id").alias("label"),
        explode(array_distinct(split_terms(lower("query_text")))).alias("term"),
    )
