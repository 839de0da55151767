"""Many-to-one joins that handle skewed join keys and lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from hirelake.functions.logic import all_of
from hirelake.operators.skew import HotKeys
from hirelake.sources.scratch import materialize

BROADCAST_SETTING = "spark.hirelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Uncompressed sizes, in bytes, of recently measured file-backed tables.
_measurement_cache: dict[tuple, int] = {}
_MAX_CACHED_MEASUREMENTS = 1024


def is_small(table: DataFrame) -> bool:
    """Return whether the table's uncompressed size is within the broadcast threshold.

    A plain file scan is rejected without running a job if its columns exceed the threshold on
    disk. Otherwise it is measured, and the size is cached until the files change. Any other
    DataFrame has to be evaluated on each call.
    """
    threshold = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    disk_bytes = _bytes_on_disk(table)
    if disk_bytes is None:
        return _measure(table) <= threshold
    if disk_bytes > threshold:
        return False
    cache_key = (table.semanticHash(), disk_bytes, *table.inputFiles())
    size = _measurement_cache.get(cache_key)
    if size is None:
        if len(_measurement_cache) >= _MAX_CACHED_MEASUREMENTS:
            _measurement_cache.clear()
        # For files this small, a single task is faster than a parallel scan plus a shuffle.
        size = _measurement_cache[cache_key] = _measure(table.coalesce(1))
    return size <= threshold


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    A small table is broadcast. Otherwise a sort-merge join is used, with hot keys salted across
    several tasks. ``how`` is inner, left, left_semi or left_anti, and ``null_safe`` lets null
    keys match each other. A table that is more than a simple scan is materialized first, since
    it is also read to measure its size.
    """
    if not _is_scan(table):
        table = materialize(table, "lookup")
    return Lookup(rows, table, on).join(rows, table, how, null_safe=null_safe)


class Lookup:
    """Size and skew statistics for ``lookup``, to reuse or compute on cheaper, similar DataFrames.

    Set ``broadcast=False`` for a table that grows with ``rows``; this also skips the size check.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: str | Sequence[str],
        *,
        broadcast: bool = True,
    ):
        self._keys = [on] if isinstance(on, str) else list(on)
        self._small = broadcast and is_small(table)
        self._hot_keys = None if self._small else HotKeys(rows, self._keys)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        *,
        null_safe: bool = False,
    ) -> DataFrame:
        """Join DataFrames similar in size and key distribution to the ones that were measured."""
        keys = self._keys
        if self._hot_keys:
            keys = [*keys, "_salt"]
            num_buckets = col("_salt")
            # Salting by partition ID is stable across task retries and also spreads duplicate rows.
            row_salt = spark_partition_id() % num_buckets
            all_salts = explode(sequence(lit(0), num_buckets - 1))
            rows = self._hot_keys.with_pieces(rows, "_salt").withColumn(
                "_salt", row_salt
            )
            table = self._hot_keys.with_pieces(table, "_salt").withColumn(
                "_salt", all_salts
            )
        # Without a hint, the planner uses compressed file sizes and might broadcast a large table.
        table = table.hint("broadcast" if self._small else "merge")
        return join_on(rows, table, keys, how, null_safe=null_safe).drop("_salt")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, *, null_safe: bool
) -> DataFrame:
    """Equi-join on same-named columns, optionally null-safe, keeping one copy of each join key."""
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _is_scan(table: DataFrame) -> bool:
    """Return whether the plan is a single source with only filters, projections or explodes."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    return plan.children().isEmpty()


def _bytes_on_disk(table: DataFrame) -> int | None:
    """Return the planner's on-disk size estimate for the columns, or None if not a plain scan."""
    plan = table._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return (
        int(str(plan.stats().sizeInBytes()))
        if source.nodeName() == "LogicalRelation"
        else None
    )


def _measure(table: DataFrame) -> int:
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in table.schema), lit(8).cast("bigint")
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of the field's value in a Spark row."""
    value = col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(8)
    return coalesce(octet_length(value), lit(0)) + 8
