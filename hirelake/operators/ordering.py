"""Row numbers, running totals and lag values without sending a large group to one task.

Spark processes each window partition in a single task, or the whole table if there is no
``partitionBy``. This module range-partitions such rows into slices on the full sort key, so they
are evenly distributed even with many ties on the leading column. Each slice is processed
independently and then adjusted using aggregates of the other slices.

The slices are materialized once because range boundaries are sampled, so two evaluations of the
same plan could otherwise partition the rows differently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from hirelake.functions.logic import constant_array
from hirelake.operators.joins import join_on
from hirelake.operators.skew import HotKeys
from hirelake.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
# Sequence number that is consecutive within a slice.
_SEQUENCE_COLUMN = "_tick"


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str = "n", start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, sorted by ``order``.

    This costs one shuffle. Only one summary row per slice is collected to the driver.
    """
    sliced = _slice(df, order)
    slice_stats = sorted(
        sliced.groupBy(_SLICE_COLUMN).agg(F.min(_SEQUENCE_COLUMN), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 0)
    for slice_id, min_sequence, row_count in slice_stats:
        offsets[slice_id] = start - min_sequence
        start += row_count
    row_number = col(_SEQUENCE_COLUMN) + get(
        constant_array(offsets, "bigint"), col(_SLICE_COLUMN)
    )
    return sliced.select(row_number.alias(name), *df.columns)


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "n"
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, sorted by ``order``."""
    return OrderedGroups.of(df, keys, order).with_sums(running={name: lit(1)}).rows


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups of any size. Null keys form their own group.

    Only groups with hot keys are sliced. Without any, this is a plain window with one shuffle.
    """

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``. ``order`` must have no ties within a group.

        If ``df`` is expensive to compute, pass its upstream DataFrame as ``sized_like`` to detect
        hot keys there instead.
        """
        hot_keys = HotKeys(df if sized_like is None else sized_like, keys)
        if hot_keys:
            sliced = _slice(df.filter(hot_keys.is_hot()), [*keys, *order])
            df = sliced.unionByName(
                df.filter(~hot_keys.is_hot()), allowMissingColumns=True
            )
        return cls(df, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE_COLUMN, _SEQUENCE_COLUMN)

    def with_sums(
        self, running: Mapping[str, Column], totals: Mapping[str, Column] | None = None
    ) -> "OrderedGroups":
        """Add cumulative sums (``running``) and group totals (``totals``) of non-null values."""
        totals = totals or {}
        exprs = {**running, **totals}
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        frames = {
            name: (start, end if name in totals else Window.currentRow)
            for name in exprs
        }

        def sum_over(expr: Column, name: str, window: WindowSpec) -> Column:
            return F.sum(expr).over(window.rowsBetween(*frames[name]))

        adjusted = self._extend(
            local={
                name: sum_over(exprs[name], name, self._in_slice()) for name in exprs
            },
            summary={name: F.sum(expr) for name, expr in exprs.items()},
            carried={
                f"_{name}": sum_over(col(name), name, self._over_slices()) - col(name)
                for name in exprs
            },
        ).withColumns(
            {name: col(name) + coalesce(f"_{name}", lit(0)) for name in exprs}
        )
        return replace(self, _sliced=adjusted.drop(*[f"_{name}" for name in exprs]))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the lag of a non-null ``value`` within each group. The first row gets null."""
        adjusted = self._extend(
            local={name: lag(value).over(self._in_slice())},
            summary={name: max_by(value, _SEQUENCE_COLUMN)},
            carried={"_before": lag(name).over(self._over_slices())},
        ).withColumn(name, coalesce(name, "_before"))
        return replace(self, _sliced=adjusted.drop("_before"))

    def _extend(
        self,
        local: dict[str, Column],
        summary: dict[str, Column],
        carried: dict[str, Column],
    ) -> DataFrame:
        """Add the per-slice ``local`` window columns and the cross-slice ``carried`` columns.

        The broadcast table has at most one row per slice plus one per hot key.
        """
        df = self._sliced.withColumns(local)
        if _SLICE_COLUMN not in df.columns:
            return df.withColumns({name: lit(None) for name in carried})
        slice_keys = [*self._keys, _SLICE_COLUMN]
        grouped = self._sliced.filter(col(_SLICE_COLUMN).isNotNull()).groupBy(
            *slice_keys
        )
        summaries = grouped.agg(*[value.alias(name) for name, value in summary.items()])
        adjustments = broadcast(
            summaries.withColumns(carried).select(*slice_keys, *carried)
        )
        return join_on(df, adjustments, slice_keys, "left", null_safe=True)

    def _in_slice(self) -> WindowSpec:
        slice_keys = [
            column
            for column in (*self._keys, _SLICE_COLUMN)
            if column in self._sliced.columns
        ]
        return Window.partitionBy(*slice_keys).orderBy(*self._order)

    def _over_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)


def _slice(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        _SEQUENCE_COLUMN: monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns), "sorted")
