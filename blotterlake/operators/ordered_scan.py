"""Running aggregates over ordered groups that may be too large for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotterlake.operators.lookup import Lookup
from blotterlake.sources.scratch import checkpoint_rows


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows of a group, excluding the current row.

    If ``after`` is set, it covers the following rows instead. It is null when there are no values to aggregate.
    """

    function: Literal["min", "max", "sum"]
    value: Column
    after: bool = False

    def aggregate(self) -> Column:
        """Return the aggregate expression, without a window specification."""
        return F.call_function(self.function, self.value)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        if self.function == "sum":
            return F.coalesce(left + right, left, right)
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split: bool,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by ``keys``. ``order`` must define a total order within each group.

    Without ``split`` this uses a plain window. With it, rows are range-partitioned into evenly sized slices
    so that a large group spans many tasks; each slice is scanned independently, then combined with partial
    aggregates from the other slices. The results are identical. Use ``has_hot_key`` to decide whether to split.
    """
    if not split:
        return _add_running_aggregates(rows, keys, order, columns)

    # Checkpoint to pin each row's slice, since a recomputation could sample different range boundaries.
    sliced = checkpoint_rows(
        rows.repartitionByRange(*keys, *order).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "slice"]
    partials = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate().alias(name) for name, agg in columns.items())
    )
    carry_aggs = {
        f"carried_{name}": replace(agg, value=F.col(name))
        for name, agg in columns.items()
    }
    carry_values = _add_running_aggregates(
        partials, keys, ["slice"], carry_aggs
    ).dropna("all", subset=list(carry_aggs))

    carry_lookup = Lookup(
        carry_values.select(*slice_keys, *carry_aggs), slice_keys, null_keys_match=True
    )
    scanned = carry_lookup.join(
        _add_running_aggregates(sliced, slice_keys, order, columns)
    )
    combined = {
        name: agg.combine(F.col(name), F.col(f"carried_{name}"))
        for name, agg in columns.items()
    }
    return scanned.withColumns(combined).drop("slice", *carry_aggs)


def _add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    def apply_window(agg: RunningAggregate) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so ``after`` reverses the sort instead.
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if agg.after else F.asc, order)
        )
        return agg.aggregate().over(window.rowsBetween(Window.unboundedPreceding, -1))

    return rows.withColumns({name: apply_window(agg) for name, agg in columns.items()})
