"""Detect hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, xxhash64

from hirelake.session import get_shuffle_partitions
from hirelake.sources.tables import literal_table

HOT_ROWS_SETTING = "spark.hirelake.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_PER_HOT_KEY = 200
# Target size of a hot key's salt buckets, as a fraction of the average partition size.
_SPLIT_FRACTION = 0.25


class HotKeys:
    """Keys whose row count exceeds both half the average partition size and a configured minimum.

    Counts are estimated from a sample, which affects load balancing but never a job's result.
    The number of hot keys is at most twice the number of shuffle partitions.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        min_rows = int(
            rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / min_rows)
        # Cast other DataFrames' keys first, as equal numbers of different types hash differently.
        self._hash = xxhash64(
            *[col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )

        sample_counts = rows.sample(fraction, seed=0).rollup(self._hash).count()
        top_counts = dict(
            sample_counts.orderBy(desc("count")).take(2 * num_partitions + 1)
        )
        avg_partition_rows = top_counts.pop(None, 0) / num_partitions
        self._pieces = {
            key: math.ceil(count / (_SPLIT_FRACTION * avg_partition_rows))
            for key, count in top_counts.items()
            if count > max(avg_partition_rows / 2, min_rows * fraction)
        }

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def with_pieces(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key (1 unless it is hot)."""
        bucket_counts = list(self._pieces.items())
        table = literal_table(
            df.sparkSession, bucket_counts, f"_key bigint, {name} int"
        )
        joined = df.withColumn("_key", self._hash).join(
            broadcast(table), "_key", "left"
        )
        return joined.select(*df.columns, coalesce(name, lit(1)).alias(name))

    def is_hot(self) -> Column:
        """Return a predicate for hot keys. Never null, so it and its negation cover all rows."""
        return self._hash.isin(list(self._pieces))
