"""General-purpose helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotterlake.functions.names import quote_identifier


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by case-insensitive column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the schema's columns, using its casing and order. Missing columns are filled with null."""
    existing_columns = {name.lower() for name in df.columns}
    select_exprs = []
    for field in StructType.fromDDL(schema):
        name, null_sql = (
            quote_identifier(field.name),
            f"CAST(NULL AS {field.dataType.simpleString()})",
        )
        select_exprs.append(
            f"{name if field.name.lower() in existing_columns else null_sql} AS {name}"
        )
    return df.selectExpr(*select_exprs)


def evaluate_once(*columns: Column | str) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters and joins do not re-evaluate them.

    Predicate pushdown inlines a projected expression at every reference, which multiplies the cost
    of parsing text. Spark does not push these filters below a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def keep_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` per key. Partial aggregation shuffles one row per key per task."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order, *other_columns)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
