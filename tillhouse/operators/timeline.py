"""Skew-tolerant ordered windows (lag, lead, running totals) that split a hot key across tasks.

`Window.partitionBy(key)` sends all of a key's rows to one task. Time bucketing does not fix the skew, because
a burst or a resent document fills a single bucket. A timeline instead range-partitions the rows by key and
order, producing evenly sized partitions ("slices") regardless of distribution, and runs the window within
each slice. The few keys that span a slice boundary get the aggregates of their other slices from a summary
that has at most two rows per slice.

    timeline = Timeline.of(orders, keys=["payer_id"], order=["created_at", "order_id"])
    timeline.scan(last_order=timeline.previous("amount"), spent_so_far=before("sum", F.col("amount"))).rows
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import checkpoint_to_scratch

Aggregate = Literal["sum", "min", "max"]
Frame = Literal["before", "after", "overall"]

_SLICE = "_slice"
_KEY_HASH = "_key_hash"
_OTHER_SLICES = "_elsewhere"


@dataclass(frozen=True)
class Scan:
    """An aggregate of `value` over a per-key window frame. An empty frame gives 0 for sum and null for min or max."""

    reach: Frame
    aggregate: Aggregate
    value: Column

    def total(self) -> Column:
        """Return the aggregate expression for a group of rows."""
        return F.call_function(self.aggregate, self.value)

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Return the scan as a window expression."""
        # Spark recomputes a forward-looking frame for every row, so reverse the sort and use a preceding frame.
        direction = F.desc if self.reach == "after" else F.asc
        frame_end = Window.unboundedFollowing if self.reach == "overall" else -1
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        result = self.total().over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.coalesce(result, F.lit(0)) if self.aggregate == "sum" else result

    def merge(self, in_slice: Column, cross_slice: Column) -> Column:
        """Merge the in-slice result with the cross-slice result, which is null if the key is not split."""
        if self.reach == "overall":
            return F.coalesce(cross_slice, in_slice)
        if self.aggregate == "sum":
            return in_slice + F.coalesce(cross_slice, F.lit(0))
        return (
            F.least(in_slice, cross_slice)
            if self.aggregate == "min"
            else F.greatest(in_slice, cross_slice)
        )


def before(aggregate: Aggregate, value: Column) -> Scan:
    """Aggregate over the key's preceding rows."""
    return Scan("before", aggregate, value)


def after(aggregate: Aggregate, value: Column) -> Scan:
    """Aggregate over the key's following rows."""
    return Scan("after", aggregate, value)


def overall(aggregate: Aggregate, value: Column) -> Scan:
    """Aggregate over all of the key's rows."""
    return Scan("overall", aggregate, value)


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by `keys`, sorted by `order` (ascending, nulls first) and range-partitioned into even slices."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_count: int
    split_key_hashes: tuple[int, ...]
    is_placed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        likely_small: bool = False,
    ) -> Timeline:
        """Range-partition `df`, which should contain only the required columns. `order` must be unique within a key.

        Range boundaries are sampled, so the slices are checkpointed to keep them consistent across later reads.

        `likely_small` lets Spark coalesce small partitions, which suits aggregated rows. Coalescing is based on
        compressed size, so it would put the raw duplicates of a resent document back into one task.
        """
        partition_args = (
            () if likely_small else (get_shuffle_partitions(df.sparkSession),)
        )
        helper_cols = {
            _SLICE: F.spark_partition_id(),
            _KEY_HASH: F.xxhash64(F.struct(*keys)),
        }
        sliced = checkpoint_to_scratch(
            df.repartitionByRange(*partition_args, *keys, *order).withColumns(
                helper_cols
            )
        )

        key = F.struct(*keys, _KEY_HASH)
        boundaries = (
            sliced.groupBy(_SLICE)
            .agg(F.min(key)[_KEY_HASH], F.max(key)[_KEY_HASH])
            .collect()
        )
        slices_per_key = Counter(
            key_hash for _, first, last in boundaries for key_hash in {first, last}
        )
        split_key_hashes = sorted(
            key_hash for key_hash, count in slices_per_key.items() if count > 1
        )
        slice_count = max((slice_id for slice_id, _, _ in boundaries), default=0) + 1
        return cls(
            sliced,
            (_KEY_HASH, *keys),
            tuple(order),
            slice_count,
            tuple(split_key_hashes),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding internal helper columns."""
        return self.sliced.drop(_SLICE, _KEY_HASH)

    @property
    def is_split(self) -> Column:
        """Whether a row's key may span multiple slices. Every other key is contained in a single slice."""
        return F.col(_KEY_HASH).isin(*self.split_key_hashes)

    def within_slice(self, *extra_keys: str) -> WindowSpec:
        """Return a window partitioned by key, slice and `extra_keys`. It needs no shuffle after a scan."""
        return Window.partitionBy(*self.keys, _SLICE, *extra_keys)

    def with_columns(self, columns: dict[str, Column]) -> Timeline:
        """Add columns, which may use `is_split` and `within_slice`."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def previous(self, *columns: str | Column) -> Scan:
        """Build a scan for the previous row's order columns and `columns` as a struct; null for a key's first row."""
        return before("max", F.struct(*self.order, *columns))

    def next(self, *columns: str | Column, where: Column | None = None) -> Scan:
        """Build a scan for a struct of the order columns and `columns` of the next row matching `where`, if any."""
        row = F.struct(*self.order, *columns)
        return after("min", row if where is None else F.when(where, row))

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Later scans see only the matching rows and reuse the existing slices."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column for each scan."""
        partition_cols = (*self.keys, _SLICE)
        in_slice_cols = {
            name: scan.over(partition_cols, self.order) for name, scan in scans.items()
        }
        if not self.split_key_hashes:
            return replace(self, sliced=self.sliced.withColumns(in_slice_cols))

        # Give each slice its own task; hash partitioning would put several slices of a hot key in the same one.
        partitioned_df = (
            self.sliced
            if self.is_placed
            else self.sliced.repartitionById(self.slice_count, _SLICE)
        )
        cross_slice = F.col(_OTHER_SLICES)
        join_condition = [
            F.col(name).eqNullSafe(cross_slice[name]) for name in partition_cols
        ]
        result_df = (
            partitioned_df.withColumns(in_slice_cols)
            .join(F.broadcast(self._across_slices(scans)), join_condition, "left")
            .withColumns(
                {
                    name: scan.merge(F.col(name), cross_slice[name])
                    for name, scan in scans.items()
                }
            )
            .drop(_OTHER_SLICES)
        )
        return replace(self, sliced=result_df, is_placed=True)

    def _across_slices(self, scans: dict[str, Scan]) -> DataFrame:
        """Aggregate each split key to one row per slice, then run the scans over those rows.

        Only a slice's first and last key can be split, so the result has at most two rows per slice.
        """
        split_rows = self.sliced.where(self.is_split)
        slice_totals = split_rows.groupBy(_SLICE, *self.keys).agg(
            *[scan.total().alias(name) for name, scan in scans.items()]
        )
        cross_slice_cols = [
            replace(scan, value=F.col(name)).over(self.keys, [_SLICE]).alias(name)
            for name, scan in scans.items()
        ]
        return slice_totals.select(
            F.struct(_SLICE, *self.keys, *cross_slice_cols).alias(_OTHER_SLICES)
        )
