"""Helpers for operators implemented entirely with native Spark expressions."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside lambdas, Spark otherwise re-evaluates each reference."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def large_literal(value: object, data_type: str) -> Column:
    """Build a large literal from a single JSON string, avoiding the per-element JVM calls made by ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows, embedded in the query plan as a literal."""
    field_names = StructType.fromDDL(schema).names
    records = large_literal(
        [dict(zip(field_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of a bigint array in O(n log n), versus O(n^2) for repeated appends."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda x, index: x + F.coalesce(F.get(sums, index - stride), F.lit(0))
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(steps, items.cast("array<bigint>"), scan_step)

    return let(values, scan)


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of true conditions, in argument order. Null is treated as false."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
