"""Database-style constraint checks for a batch of rows, since Parquet tables enforce none."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    octet_length,
    rtrim,
    struct,
    substring,
    when,
)

from hirelake.functions.logic import is_true
from hirelake.operators.joins import is_small, lookup
from hirelake.sources.scratch import materialize


def exceeds_length(column: str, limit: int) -> Column:
    """Check if text exceeds ``limit`` code points, ignoring trailing spaces as VARCHAR does."""
    return (octet_length(column) > limit) & (length(rtrim(column)) > limit)


def truncate_padding(column: str, limit: int) -> Column:
    """Truncate text to ``limit`` if the excess is only spaces; otherwise leave it unchanged."""
    return when(exceeds_length(column, limit), col(column)).otherwise(
        substring(column, 1, limit)
    )


def flag_orphans(
    df: DataFrame, key: str, parent_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Flag rows whose non-null foreign key is missing from ``parent_keys``, which must be unique.

    A small parent table is broadcast, and a large one is joined with the distinct keys only.
    Orphans are rare in healthy data, so ``df`` itself needs no shuffle in either case.
    """
    parents = parent_keys.toDF(key)
    marker = lit(True)
    if is_small(parents):
        flagged = df.join(broadcast(parents.withColumn("_known", marker)), key, "left")
        is_orphan = col(key).isNotNull() & col("_known").isNull()
    else:
        unmatched_keys = (
            df.select(key).distinct().join(parents.hint("merge"), key, "left_anti")
        )
        orphans = materialize(unmatched_keys.withColumn("_orphan", marker), "orphans")
        flagged = lookup(df, orphans, key, "left")
        is_orphan = is_true("_orphan")
    return flagged.select(*df.columns, is_orphan.alias(flag_column))


def flag_duplicate_keys(
    df: DataFrame,
    unique_key: Column | str,
    order: Sequence[str],
    stored_keys: DataFrame | None = None,
    *,
    skewed: bool = True,
) -> DataFrame:
    """Flag rows that violate a unique constraint on ``unique_key``. Null keys never conflict.

    ``key_repeated`` is true if an earlier row by ``order`` has the same key, and ``key_stored``
    if the key exists in the single-column ``stored_keys``. Only conflicting keys are joined back
    to ``df``, and for a small batch the stored keys are scanned without a shuffle.

    Set ``skewed=False`` if there are no hot keys. If ``unique_key`` is a column name, a shuffle
    join then leaves the rows partitioned by that column, which later steps can reuse.
    """
    key, key_expr = (
        (unique_key, col(unique_key))
        if isinstance(unique_key, str)
        else ("_claim", unique_key)
    )
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    keyed = df.withColumns({key: key_expr, "_turn": sort_key})
    key_stats = (
        keyed.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("_turn").alias("_first"), (count("*") > 1).alias("_shared"))
    )
    if stored_keys is None:
        key_stats = key_stats.withColumn("_stored", lit(False))
    else:
        key_stats = materialize(key_stats, "claims")
        existing = lookup(
            stored_keys.toDF(key), key_stats.select(key), key, "left_semi"
        )
        key_stats = key_stats.join(
            existing.distinct().withColumn("_stored", lit(True)), key, "left"
        )
    conflicts = materialize(
        key_stats.filter(col("_shared") | col("_stored")), "contested"
    )
    if skewed or is_small(conflicts):
        flagged = lookup(keyed, conflicts, key, "left")
    else:
        flagged = keyed.join(conflicts.hint("merge"), key, "left")
    return flagged.select(
        *df.columns,
        is_true("_stored").alias("key_stored"),
        is_true(col("_turn") > col("_first")).alias("key_repeated"),
    )
