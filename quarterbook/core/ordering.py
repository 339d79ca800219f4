"""Row numbers, running sums and lag/lead over groups of any size.

A window over a quarter, a state or a whole table sends all of its rows to one task. This module instead sorts
once into evenly sized range partitions (*slices*), regardless of group boundaries. Each slice is processed
independently, and cross-slice values come from a summary with one row per group and slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize

_SLICE = "_slice"
_SEQUENCE = "_sequence"

Columns = dict[str, Column]


@dataclass(frozen=True)
class SortedGroups:
    """Builder for window columns over sorted groups. Call `sort`, chain `with_*` methods, then read `rows`.

    Columns requested together share three steps: `measured` aggregates each slice, `carried` propagates those
    aggregates across slices, and `added` computes the output columns for the rows of each slice.
    """

    sliced: DataFrame
    groups: tuple[str, ...]
    has_gaps: bool = False
    measured: Columns = field(default_factory=dict)
    carried: Columns = field(default_factory=dict)
    added: Columns = field(default_factory=dict)

    @classmethod
    def sort(
        cls,
        df: DataFrame,
        group_keys: Sequence[str],
        order_by: Sequence[Column | str],
        drop: Sequence[str] = (),
    ) -> Self:
        """Sort and materialize `df`, excluding the columns in `drop`.

        Tied rows end up in the same slice, so `order_by` should end with a unique key. Slice boundaries are sampled,
        and materializing keeps them stable, even across task retries.
        """
        index_columns = {
            _SLICE: spark_partition_id(),
            _SEQUENCE: monotonically_increasing_id(),
        }
        return cls(
            materialize(
                df.orderBy(*group_keys, *order_by)
                .drop(*drop)
                .withColumns(index_columns)
            ),
            tuple(group_keys),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the requested columns. Eagerly computes the summary if any columns were requested."""
        return self._computed().drop(_SLICE, _SEQUENCE)

    def in_order(self) -> DataFrame:
        """Return `rows` partitioned in slice order, allowing an ordered write without a second range sort."""
        num_slices = (self.sliced.agg(F.max(_SLICE)).first()[0] or 0) + 1
        return (
            self._computed()
            .repartitionById(num_slices, _SLICE)
            .sortWithinPartitions(_SEQUENCE)
            .drop(_SLICE, _SEQUENCE)
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows. Columns added afterwards are computed over the filtered rows only."""
        return type(self)(self._computed().where(condition), self.groups, has_gaps=True)

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        count_col = f"_{name}_count"
        first_sequence_col = f"_{name}_first"
        offset_col = f"_{name}_before"
        slice_position = (
            row_number().over(self._rows_in_slice)
            if self.has_gaps
            else col(_SEQUENCE) - col(first_sequence_col) + 1
        )
        return self._plus(
            {count_col: F.count("*"), first_sequence_col: F.min(_SEQUENCE)},
            {offset_col: F.sum(count_col).over(self._slices) - col(count_col)},
            {name: col(offset_col) + slice_position},
        )

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the running sum of `value` within each group, including the current row. `value` must not be null."""
        total_col = f"_{name}_total"
        offset_col = f"_{name}_before"
        return self._plus(
            {total_col: F.sum(value)},
            {offset_col: F.sum(total_col).over(self._slices) - col(total_col)},
            {name: col(offset_col) + F.sum(value).over(self._rows_in_slice)},
        )

    def with_group_sum(self, name: str, value: Column) -> Self:
        """Add the sum of `value` over each row's whole group."""
        total_col = f"_{name}_total"
        group_window = self._slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._plus(
            {total_col: F.sum(value)},
            {total_col: F.sum(total_col).over(group_window)},
            {name: col(total_col)},
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous row's `value` (lag), or null for a group's first row. `value` must not be null."""
        boundary_col = f"_{name}_edge"
        return self._plus(
            {boundary_col: max_by(value, _SEQUENCE)},
            {boundary_col: lag(boundary_col).over(self._slices)},
            {name: coalesce(lag(value).over(self._rows_in_slice), boundary_col)},
        )

    def with_next(self, name: str, value: Column) -> Self:
        """Add the next row's `value` (lead), or null for a group's last row. `value` must not be null."""
        boundary_col = f"_{name}_edge"
        return self._plus(
            {boundary_col: min_by(value, _SEQUENCE)},
            {boundary_col: lead(boundary_col).over(self._slices)},
            {name: coalesce(lead(value).over(self._rows_in_slice), boundary_col)},
        )

    def with_latest(self, name: str, value: Column) -> Self:
        """Add the last non-null `value` at or before each row in its group (forward fill)."""
        boundary_col = f"_{name}_edge"
        preceding_window = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        return self._plus(
            {boundary_col: max_by(value, when(value.isNotNull(), col(_SEQUENCE)))},
            {boundary_col: last(boundary_col, ignorenulls=True).over(preceding_window)},
            {
                name: coalesce(
                    last(value, ignorenulls=True).over(self._rows_in_slice),
                    boundary_col,
                )
            },
        )

    def _plus(self, measured: Columns, carried: Columns, added: Columns) -> Self:
        return replace(
            self,
            measured=self.measured | measured,
            carried=self.carried | carried,
            added=self.added | added,
        )

    def _computed(self) -> DataFrame:
        if not self.added:
            return self.sliced
        keys = [*self.groups, _SLICE]
        summary_df = self.sliced.groupBy(keys).agg(
            *(value.alias(name) for name, value in self.measured.items())
        )
        # Materialize the summary so Spark knows its size and can broadcast it if small, avoiding a shuffle.
        joined_df = skew_aware_join(
            self.sliced, materialize(summary_df.withColumns(self.carried)), keys
        )
        return joined_df.withColumns(self.added).drop(*self.measured, *self.carried)

    @property
    def _rows_in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.groups, _SLICE).orderBy(_SEQUENCE)

    @property
    def _slices(self) -> WindowSpec:
        """Window over a group's summary rows, with at most one row per sort partition."""
        return Window.partitionBy(*self.groups).orderBy(_SLICE)


def with_position(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, and optionally the group size."""
    numbered_groups = SortedGroups.sort(df, group_keys, order_by).with_position(name)
    return (
        numbered_groups.with_group_sum(group_size, lit(1))
        if group_size
        else numbered_groups
    ).rows


def top_n(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top `count` rows with a 1-based `position`. Each task emits at most `count` rows."""
    top_df = (
        df.orderBy(*order_by).limit(count).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
