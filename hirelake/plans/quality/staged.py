"""Validation and profiling of a staged batch of vacancies before it is loaded."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    find_in_set,
    length,
    lit,
    nullif,
    split,
    str_to_map,
    trim,
    when,
)

from hirelake.functions.json_values import Field
from hirelake.functions.logic import true_condition_names
from hirelake.operators.constraints import flag_duplicate_keys
from hirelake.operators.skew import HotKeys
from hirelake.plans.feed import each_sighting_once
from hirelake.plans.loading import rules
from hirelake.sources.responses import cast_fields, explode_records, classify_responses
from hirelake.sources.tables import literal_table


def cast_failures(responses: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per record and column whose value is present but has the wrong type."""
    records = cast_fields(explode_records(classify_responses(responses)), fields)
    failures = str_to_map(nullif("cast_failures", lit("")))
    return records.select(
        "response_id", "item_pos", explode(failures).alias("column_name", "json_type")
    )


def find_invalid_rows(
    batch: DataFrame,
    vacancies: DataFrame,
    employers: DataFrame,
    rates: DataFrame,
    *,
    skewed: bool = True,
) -> DataFrame:
    """Return rows that would violate a constraint on insert, listing all violations in ``reason``.

    Unlike in a load, rules are evaluated independently: an invalid row's URL still counts towards
    the uniqueness check. Set ``skewed=False`` for a batch without hot URLs.
    """
    flagged, foreign_key_rules = rules.with_foreign_key_rules(batch, rates, employers)
    existing_urls = vacancies.select("vac_url")
    flagged = flag_duplicate_keys(
        flagged, "vac_url", ["feed_id"], existing_urls, skewed=skewed
    )
    violation_conditions = {
        **rules.null_rules(),
        **rules.length_rules(),
        **foreign_key_rules,
        **rules.url_rules(),
    }
    return filter_rule_violations(flagged, violation_conditions).select(
        *batch.columns, "reason"
    )


def find_invalid_feed_rows(
    feed: DataFrame, vacancies: DataFrame, employers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Apply ``find_invalid_rows`` to the feed and deduplicate redelivered rows.

    Validation shuffles a large feed by URL. Duplicates share a URL, so deduplication reuses that
    shuffle. Only rows with hot URLs are partitioned by ``feed_id`` instead.
    """
    hot_keys = HotKeys(feed, ["vac_url"])
    non_hot_invalid = find_invalid_rows(
        feed.filter(~hot_keys.is_hot()), vacancies, employers, rates, skewed=False
    )
    # Feed rows for the same vacancy mostly repeat its text, so sorting by URL improves compression.
    by_url = non_hot_invalid.sortWithinPartitions("vac_url").repartition("vac_url")
    deduplicated = each_sighting_once(by_url, partitioned_by=["vac_url"])
    if not hot_keys:
        return deduplicated
    hot_invalid = find_invalid_rows(
        feed.filter(hot_keys.is_hot()), vacancies, employers, rates
    )
    return deduplicated.union(each_sighting_once(hot_invalid))


def filter_rule_violations(
    batch: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return rows that violate any of the given rules, listing the violated rules in ``reason``."""
    return batch.withColumn(
        "reason", true_condition_names(violation_conditions)
    ).filter(~rules.is_valid())


def explode_violations(
    invalid_rows: DataFrame, *, has_copies: bool = True
) -> DataFrame:
    """Return one row per ``feed_id`` and violated rule.

    Set ``has_copies=False`` to avoid a shuffle when the input is already deduplicated.
    """
    reasons = invalid_rows.select("feed_id", "reason")
    if has_copies:
        reasons = reasons.distinct()
    return reasons.select("feed_id", explode(split("reason", ",")).alias("violation"))


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    drop_copies: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the row, null and exact distinct counts for each column.

    String columns also get a blank count and a maximum length.

    ``drop_copies`` removes exact duplicates that should count once. Duplicates add no distinct
    values, so only the row, null and blank counts need deduplication, and they require only the
    names of each row's null and blank columns.
    """
    dtypes = dict(df.dtypes)
    string_columns = [c for c in columns if dtypes[c] == "string"]

    def cast_to_string(column: str) -> Column:
        # Adding zero normalises -0.0 to 0.0; the two are equal but cast to different strings.
        value = col(column) + 0.0 if dtypes[column] == "double" else col(column)
        return value.cast("string").alias(column)

    unpivoted = df.select(*map(cast_to_string, columns)).unpivot(
        [], None, "column_name", "value"
    )
    missing_flags = {
        "_nulls": true_condition_names({c: col(c).isNull() for c in columns}),
        "_blanks": true_condition_names({c: trim(c) == "" for c in string_columns}),
    }
    flag_counts = (
        drop_copies(df.withColumns(missing_flags)).groupBy(*missing_flags).count()
    )
    placeholders = literal_table(
        df.sparkSession,
        [(column, None, 0) for column in columns],
        "column_name string, value string, count bigint",
    )
    value = col("value")
    is_string = col("column_name").isin(string_columns)

    def count_flagged_rows(flag_col: str) -> Column:
        return F.sum(
            when(find_in_set("column_name", flag_col) > 0, col("count")).otherwise(0)
        )

    return (
        flag_counts.withColumn("column_name", explode(lit(list(columns))))
        .unionByName(unpivoted.distinct(), allowMissingColumns=True)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_flagged_rows("_nulls").alias("null_count"),
            count(value).alias("distinct_count"),
            when(is_string, count_flagged_rows("_blanks")).alias("blank_count"),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
    )
