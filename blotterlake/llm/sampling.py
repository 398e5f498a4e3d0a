"""Deterministic document sampling and per-group budget cutoffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterlake.llm.documents import document_text
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups

_UNIFORM_BITS = 52


def uniform(salt: str, seed: int, *columns: Column) -> Column:
    """Return a uniform pseudo-random number strictly between 0 and 1, hash-based so that it is stable across retries.

    Hashes the row's id and text unless other columns are given. Different salts give independent values.
    """
    hashed = F.xxhash64(
        F.lit(f"{salt} {seed}"),
        *(columns or (F.col("doc_id").cast("bigint"), document_text())),
    )
    return (F.shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5) / float(
        1 << _UNIFORM_BITS
    )


def compute_budget_cutoffs(
    candidates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's ``cutoff``: the largest ``key`` selected for its ``budget``.

    ``size`` is accumulated in ascending key order, and a row is selected if it brings the running total closer to
    the budget. Rows with equal keys are selected or rejected together. A group with no selected rows has no
    cutoff. The sort is split into evenly sized slices, so skewed groups are safe.
    """
    size_by_key = candidates.groupBy(*group_cols, "budget", "key").agg(
        F.sum("size").alias("size")
    )
    running_totals = scan_groups(
        size_by_key,
        group_cols,
        ["key"],
        split=True,
        before=RunningAggregate("sum", F.col("size")),
    )
    return (
        running_totals.filter("coalesce(before, 0) + size / 2 < budget")
        .groupBy(*group_cols)
        .agg(F.max("key").alias("cutoff"))
    )
