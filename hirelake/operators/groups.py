"""Select the first, last or top N rows per key, reducing each group before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

# Maximum number of salt buckets per group in the first stage of top-N ranking.
_SALT_BUCKETS = 1024


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the ``order`` columns."""
    return _select_per_key(min_by, rows, keys, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by the ``order`` columns."""
    return _select_per_key(max_by, rows, keys, order)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "n",
) -> DataFrame:
    """Return the top ``limit`` rows per key by a total order, with their rank in column ``name``.

    Rows are first ranked within salt buckets, so the task that computes a key's final ranking
    receives at most ``limit`` rows per bucket, regardless of group size.
    """

    def keep_top_n(df: DataFrame, *partition_columns: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_columns).orderBy(*order))
        return df.withColumn(name, rank).filter(col(name) <= limit)

    salted = rows.withColumn("_heat", spark_partition_id() % _SALT_BUCKETS)
    return keep_top_n(keep_top_n(salted, *keys, "_heat"), *keys).drop("_heat")


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    non_key_struct = struct(*[column for column in rows.columns if column not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*rows.columns)
