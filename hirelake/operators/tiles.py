"""Generate pairs within groups using a tiled self-join that spreads large groups across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from hirelake.operators.joins import lookup
from hirelake.session import get_shuffle_partitions

# Approximate number of members on each side of a tile.
_TILE_MEMBERS = 256


def pairs_per_key(members: DataFrame, key: str, member_column: str) -> DataFrame:
    """Return all pairs of ``member_column`` values per ``key``, as ``lesser`` and ``greater``.

    ``members`` should be materialized. Each group is hashed into buckets, and each pair of
    buckets is joined as a separate tile.
    """
    group_sizes = members.groupBy(key).count().filter("count > 1")
    bucket_counts = group_sizes.select(
        key, ceil(col("count") / _TILE_MEMBERS).alias("_slices")
    )
    members_with_counts = lookup(members, bucket_counts, key)
    tile_keys = [key, "_row", "_column"]

    def build_join_side(name: str, hashed_axis: str, replicated_axis: str) -> DataFrame:
        replicated = members_with_counts.select(
            key,
            pmod(xxhash64(member_column), "_slices").alias(hashed_axis),
            explode(sequence(lit(0), col("_slices") - 1)).alias(replicated_axis),
            col(member_column).alias(name),
        )
        # Tiles are small but compute-heavy, so Spark must not coalesce them into one partition.
        return replicated.repartition(
            get_shuffle_partitions(members.sparkSession), *tile_keys
        ).hint("merge")

    pairs = build_join_side("lesser", "_row", "_column").join(
        build_join_side("greater", "_column", "_row"), tile_keys
    )
    return pairs.filter(col("lesser") < col("greater")).select(key, "lesser", "greater")
