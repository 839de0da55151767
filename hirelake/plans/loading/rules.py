"""Validation rules and surrogate key assignment for warehouse loads.

Validation adds a ``reason`` column: a comma-separated list of the rules a row violates, or an
empty string if the row is valid.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, concat_ws, lit, regexp_replace, when

from hirelake.functions.logic import true_condition_names
from hirelake.operators.constraints import (
    truncate_padding,
    flag_duplicate_keys,
    flag_orphans,
    exceeds_length,
)
from hirelake.operators.ordering import number_rows
from hirelake.plans.rates.income import with_income
from hirelake.schemas import PRICED_VACANCIES, VACANCIES
from hirelake.sources.warehouse import Snapshot

# Constraints on the vacancies table: NOT NULL columns, maximum lengths and column defaults.
REQUIRED_COLUMNS = ("vac_outid", "vac_name")
MAX_LENGTHS = {"vac_name": 255, "vac_url": 255, "area_name": 200, "address": 255}
COLUMN_DEFAULTS = {"sal_currency": "RUR"}


class RejectedRecordsError(ValueError):
    """Raised when a strict load encounters invalid records."""


class ValidationResult(NamedTuple):
    """A validated batch, split into rows to store and rows to quarantine."""

    accepted: DataFrame
    rejected: DataFrame


def is_valid() -> Column:
    """Return whether a validated row passed every rule."""
    return col("reason") == ""


def null_rules() -> dict[str, Column]:
    """Return the NOT NULL violation conditions, keyed by rule name."""
    return {f"null_{column}": col(column).isNull() for column in REQUIRED_COLUMNS}


def length_rules() -> dict[str, Column]:
    """Return the maximum length violation conditions, keyed by rule name."""
    return {
        f"long_{column}": exceeds_length(column, limit)
        for column, limit in MAX_LENGTHS.items()
    }


def trim_excess_spaces() -> dict[str, Column]:
    """Return expressions that trim trailing spaces beyond the maximum length, keyed by column."""
    return {
        column: truncate_padding(column, limit) for column, limit in MAX_LENGTHS.items()
    }


def url_rules() -> dict[str, Column]:
    """Return the URL uniqueness rules, which use the flags from ``flag_duplicate_keys``."""
    return {"url_stored": col("key_stored"), "url_repeated": col("key_repeated")}


def cast_rule(otherwise: Column) -> Column:
    """Return a parsed record's ``reason``: its cast failures if any, else ``otherwise``."""
    failures = regexp_replace("cast_failures", r"(\w+):", "wrong_type_$1:")
    return when(col("cast_failures") != "", failures).otherwise(otherwise)


def with_foreign_key_rules(
    df: DataFrame, rates: DataFrame, employers: DataFrame | None = None
) -> tuple[DataFrame, dict[str, Column]]:
    """Flag unknown currencies and, optionally, employers. Return the flagged rows and the rules."""
    flagged = flag_orphans(
        df, "sal_currency", rates.select("cur_code"), "unknown_currency"
    )
    if employers is not None:
        employer_ids = employers.select("employer_id")
        flagged = flag_orphans(flagged, "employer_id", employer_ids, "unknown_employer")
    return flagged, {
        flag: col(flag) for flag in flagged.columns if flag not in df.columns
    }


def validate_vacancies(
    df: DataFrame, rates: DataFrame, employers: DataFrame | None = None
) -> DataFrame:
    """Apply every rule except URL uniqueness, and trim excess trailing spaces."""
    # Validate text columns first so that unused ones can be pruned before the joins.
    violations = true_condition_names({**null_rules(), **length_rules()})
    validated = df.withColumns({"reason": violations, **trim_excess_spaces()})
    flagged, fk_rules = with_foreign_key_rules(validated, rates, employers)
    reason = btrim(concat_ws(",", "reason", true_condition_names(fk_rules)), lit(","))
    if "cast_failures" in df.columns:
        reason = cast_rule(otherwise=reason)
    return flagged.withColumn("reason", reason).drop(*fk_rules)


def validate_unique_urls(
    validated: DataFrame, order: Sequence[str], warehouse: Snapshot
) -> DataFrame:
    """Reject otherwise valid rows whose URL is already stored or used by an earlier valid row."""
    existing_urls = (
        warehouse.read("vacancies").select("vac_url")
        if "vacancies" in warehouse
        else None
    )
    flagged = flag_duplicate_keys(
        validated, when(is_valid(), col("vac_url")), order, existing_urls
    )
    reason = when(is_valid(), true_condition_names(url_rules())).otherwise(
        col("reason")
    )
    return flagged.withColumn("reason", reason).select(*validated.columns)


def assign_surrogate_keys(
    validated: DataFrame, order: Sequence[str], key: str, start: int
) -> ValidationResult:
    """Assign consecutive surrogate keys to the valid rows, sorted by ``order``.

    Rejected rows sort last, so one pass over the input yields both results.
    """
    numbered = number_rows(validated, [~is_valid(), *order], key, start)
    return ValidationResult(
        numbered.filter(is_valid()), numbered.filter(~is_valid()).drop(key)
    )


def get_next_key(warehouse: Snapshot, table: str, key: str) -> int:
    """Return the table's maximum key plus one, or 1 if the table is empty or missing."""
    max_key = (
        warehouse.read(table).agg(F.max(key)).first()[0] if table in warehouse else None
    )
    return (max_key or 0) + 1


def with_defaults(df: DataFrame) -> DataFrame:
    """Add missing vacancy columns with their default values. Explicit nulls are preserved."""
    missing_fields = [
        field for field in VACANCIES if field.name not in (*df.columns, "vac_id")
    ]
    return df.withColumns(
        {
            f.name: lit(COLUMN_DEFAULTS.get(f.name)).cast(f.dataType)
            for f in missing_fields
        }
    )


def get_stored_columns(warehouse: Snapshot) -> list[str]:
    """Return the column names of the vacancies table. A new table includes ``income``."""
    return (
        warehouse.schema("vacancies") if "vacancies" in warehouse else PRICED_VACANCIES
    ).names


def conform_to_stored_schema(vacancies: DataFrame, warehouse: Snapshot) -> DataFrame:
    """Project keyed rows onto the stored schema, computing ``income`` if the schema has it."""
    if "income" in get_stored_columns(warehouse):
        vacancies = with_income(vacancies, warehouse.read("exchange_rate"))
    return vacancies.select(*get_stored_columns(warehouse))
