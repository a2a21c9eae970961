"""Looking back and ahead along ordered groups, without putting a whole group in one task.

A window over (key, order) sorts all rows of a key in a single task. Groups are therefore counted
first, and any that is too large for that is cut into blocks. Windows run within each block, and a
second, small window over one summary row per block hands values across the cuts. The result is
exactly that of the plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stopclock.functions import ColumnOrName, as_column
from stopclock.scratch import stash

MAX_WINDOW_ROWS = 500_000
_COUNTING_BUCKETS = 2048


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows on one side of a row, which can be put together from blocks.

    Attributes:
        in_window: The aggregate over a window of values.
        of_block: The aggregate of a whole block, from its values and their places in the order.
        combine: Joins the result within the row's own block with that of the blocks beyond it.
    """

    value: Column
    in_window: Callable[[Column], Column]
    of_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, values: Column, key: Sequence[str], order: Sequence[str]) -> Column:
        """The aggregate of these values as a window."""
        window = Window.partitionBy(*key).orderBy(
            *map(desc if self.looks_ahead else asc, order)
        )
        return self.in_window(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _nearest_non_null(
    value: ColumnOrName, pick: Callable, looks_ahead: bool
) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        in_window=lambda values: last(values, ignorenulls=True),
        of_block=lambda values, place: pick(values, when(values.isNotNull(), place)),
        combine=coalesce,
        looks_ahead=looks_ahead,
    )


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """The nearest non-null value before the row."""
    return _nearest_non_null(value, max_by, looks_ahead=False)


def next_non_null(value: ColumnOrName) -> RunningAggregate:
    """The nearest non-null value after the row."""
    return _nearest_non_null(value, min_by, looks_ahead=True)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """The smallest value before the row."""
    return RunningAggregate(
        as_column(value), F.min, lambda values, _: F.min(values), least
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """The greatest value before the row."""
    return RunningAggregate(
        as_column(value), F.max, lambda values, _: F.max(values), greatest
    )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """The total of the values before the row; 0 for the first."""
    return RunningAggregate(
        as_column(value),
        in_window=F.sum,
        of_block=lambda values, _: F.sum(values),
        combine=lambda near, far: zeroifnull(near) + zeroifnull(far),
    )


def find_skewed_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """The keys that have too many rows for one window, if there are any. This runs a job.

    Rows are first counted by a hash of their key, so that keys are only shuffled from the buckets that are too full.
    """
    bucket = pmod(xxhash64(*key), _COUNTING_BUCKETS)
    full = [
        row[0]
        for row in rows.groupBy(bucket)
        .count()
        .where(f"count > {MAX_WINDOW_ROWS}")
        .collect()
    ]
    if not full:
        return None
    large = (
        rows.where(bucket.isin(full))
        .groupBy(*key)
        .count()
        .where(f"count > {MAX_WINDOW_ROWS}")
        .select(*key)
    )
    return None if large.isEmpty() else stash(large)


class Series:
    """The ordered groups of some rows. Making one runs a job that counts them, so save costly rows first.

    Args:
        key: The non-null columns that name a group.
        order: The non-null columns that order its rows, without ties.
        block: An expression that never falls along the order; it cuts a large group into blocks.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], order: Sequence[str], block: Column
    ):
        self.key = list(key)
        self.order = list(order)
        self.block = block
        self._large_groups = find_skewed_keys(rows, key)

    def annotate(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the named running values to the counted rows, which may have gained columns since."""
        if self._large_groups is None:
            return self._in_one_window(rows, columns)
        small, large = (
            rows.join(self._large_groups, self.key, how)
            for how in ("left_anti", "left_semi")
        )
        return self._in_one_window(small, columns).unionByName(
            self._in_blocks(large, columns)
        )

    def _in_one_window(
        self, rows: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        return rows.withColumns(
            {
                name: r.combine(r.over(r.value, self.key, self.order), lit(None))
                for name, r in columns.items()
            }
        )

    def _in_blocks(
        self, rows: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        block_key = [*self.key, "_block"]
        blocks = rows.withColumn("_block", self.block)
        summaries = blocks.groupBy(*block_key).agg(
            *(
                r.of_block(r.value, struct(*self.order)).alias(name)
                for name, r in columns.items()
            )
        )
        far = {
            f"_far_{name}": r.over(col(name), self.key, ["_block"])
            for name, r in columns.items()
        }
        values = {
            name: r.combine(r.over(r.value, block_key, self.order), col(f"_far_{name}"))
            for name, r in columns.items()
        }
        handed_on = summaries.withColumns(far).select(*block_key, *far)
        return (
            blocks.join(handed_on, block_key).withColumns(values).drop("_block", *far)
        )


def build_sequence_series(rows: DataFrame, key: str, sequence: str) -> Series:
    """Rows ordered by a rising integer, such as the calls of a trip or the points of a shape."""
    return Series(rows, [key], [sequence], floor(col(sequence) / MAX_WINDOW_ROWS))
