"""Star schema for the dashboards: an offence fact table with station, place and offence type dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig, get_max_task_rows
from blotterlake.operators.lookup import Lookup
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups
from blotterlake.plans.quality.rows import ReconciliationError
from blotterlake.plans.silver.rules import REPORT_DATE, select_silver_columns
from blotterlake.session import side_by_side
from blotterlake.sources.landed import read_delivery
from blotterlake.sources.scratch import materialise_to_parquet
from blotterlake.sources.tables import Namespace, Table

# Natural key columns of each dimension.
DIMENSIONS = {
    "station": ("nome_departamento", "nome_seccional", "nome_delegacia"),
    "place": ("cidade", "bairro", "logradouro"),
    "offence": ("rubrica", "natureza_apurada"),
}

_MEASURES = ("delivery", "row_id", "file_year", "num_bo")
_DIMENSION_KEYS = tuple(f"{dimension}_key" for dimension in DIMENSIONS)
_ATTRIBUTE_COLUMNS = tuple(name for columns in DIMENSIONS.values() for name in columns)


def load_star(namespace: Namespace, silver: DataFrame) -> None:
    """Insert new dimension members and overwrite the fact partitions for each ``file_year`` in the input.

    Dimensions are insert-only and written before the facts, so a failed load leaves no orphaned facts.

    Raises:
        ReconciliationError: If a new fact does not match exactly one member in each dimension.
    """
    source_df = materialise_to_parquet(
        silver.select(*_MEASURES, REPORT_DATE, *_ATTRIBUTE_COLUMNS)
    )
    with side_by_side(
        namespace.spark,
        lambda name: _add_members(namespace, name, source_df),
        DIMENSIONS,
    ) as futures:
        keyed_df = source_df
        for future in futures.values():
            keyed_df = future.result().join(keyed_df)

    date_key = (
        F.year(REPORT_DATE) * 10_000 + F.month(REPORT_DATE) * 100 + F.day(REPORT_DATE)
    )
    fact_table = _get_fact_table(namespace)
    staged = fact_table.stage(
        keyed_df.select(
            *_MEASURES,
            F.coalesce(date_key, F.lit(0)).alias("date_key"),
            *_DIMENSION_KEYS,
        )
    )
    for dimension in DIMENSIONS:
        check_referential_integrity(
            fact_table.read_staged(staged),
            _get_dimension_table(namespace, dimension).read(),
            f"{dimension}_key",
        )
    fact_table.publish(staged, lambda partition: False)


def read_star(namespace: Namespace) -> DataFrame:
    """Read the fact table joined with its dimension attributes."""
    facts_df = _get_fact_table(namespace).read()
    for dimension in DIMENSIONS:
        facts_df = Lookup(
            _get_dimension_table(namespace, dimension).read().drop("first_key"),
            [f"{dimension}_key"],
        ).join(facts_df)
    return facts_df.select(
        *_MEASURES, "date_key", *_DIMENSION_KEYS, *_ATTRIBUTE_COLUMNS
    )


def check_referential_integrity(
    facts_df: DataFrame, dimension_df: DataFrame, key_col: str
) -> None:
    """Raise a ``ReconciliationError`` unless every foreign key matches exactly one dimension row."""
    keys_df = facts_df.selectExpr(key_col, "false AS is_member").union(
        dimension_df.selectExpr(key_col, "true")
    )
    violation = (
        keys_df.groupBy(key_col)
        .agg(F.count_if("is_member").alias("members"))
        .filter("members != 1")
        .first()
    )
    if violation:
        raise ReconciliationError(
            f"The {key_col} {violation[key_col]} has {violation.members} members."
        )


def _get_fact_table(namespace: Namespace) -> Table:
    return namespace.table("fact_offence", partition_by=["file_year"])


def _get_dimension_table(namespace: Namespace, dimension: str) -> Table:
    """Return a dimension table, partitioned by the first surrogate key assigned in each load."""
    return namespace.table(f"dim_{dimension}", partition_by=["first_key"])


def _add_members(namespace: Namespace, dimension: str, source_df: DataFrame) -> Lookup:
    """Insert new members with sequential surrogate keys and return a key lookup for the whole dimension."""
    table = _get_dimension_table(namespace, dimension)
    columns = DIMENSIONS[dimension]
    key_col = f"{dimension}_key"
    members_df = source_df.select(*columns).distinct()
    first_key = 1
    if table.exists():
        members_df = members_df.subtract(table.read().select(*columns))
        first_key = table.read().count() + 1
    members_df = materialise_to_parquet(members_df)
    needs_split = members_df.count() > get_max_task_rows(namespace.spark)
    ranked_df = scan_groups(
        members_df, [], columns, needs_split, rank=RunningAggregate("sum", F.lit(1))
    )
    key_exprs = (
        f"{first_key}L AS first_key",
        f"{first_key}L + coalesce(rank, 0) AS {key_col}",
    )
    table.replace(ranked_df.selectExpr(*key_exprs, *columns))
    return Lookup(table.read().drop("first_key"), columns, null_keys_match=True)


def star_schema_load(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Build the fact and dimension tables, then refresh them incrementally with stable surrogate keys.

    Loads the first delivery, then the reissued current year. Returns ``fact_offence`` with the attributes from
    ``dim_station``, ``dim_place`` and ``dim_offence``.
    """
    namespace = Namespace.open(spark, config.namespace)
    reissued_df = read_delivery(spark, data_dir, 2).filter(
        F.col("file_year") == config.current_year
    )
    for extract_df in (read_delivery(spark, data_dir, 1), reissued_df):
        load_star(
            namespace,
            select_silver_columns(
                extract_df, *_MEASURES, REPORT_DATE, *_ATTRIBUTE_COLUMNS
            ),
        )
    return read_star(namespace)
