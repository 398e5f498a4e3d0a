"""Full rebuilds of the silver table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.names import normalize_header, rename_year_header
from blotterlake.operators.lookup import Lookup
from blotterlake.plans.bronze.archive import load_archive
from blotterlake.plans.indicators.lookups import (
    INDICATOR_SCHEMA,
    merge_lookups_by_day,
    read_landed_downloads,
    write_lookups,
    read_stored_lookups,
)
from blotterlake.plans.silver.rules import REPORT_DATE, reading_of, to_silver
from blotterlake.sources.archive import Archive
from blotterlake.sources.extracts import read_landed_bronze, with_published_headers
from blotterlake.sources.landed import SOURCE_COLUMNS
from blotterlake.sources.tables import CatalogTable, Namespace, Table
from blotterlake.sources.year_table import (
    LOAD_COLUMNS,
    YearTable,
    with_year_as_text,
    get_layer_table,
)

_ARCHIVE_SILVER_SCHEMA = """line_id bigint, ano string, num_bo int, nome_delegacia string, cidade string,
    bairro string, logradouro string, numero_logradouro int, latitude decimal(18,10), longitude decimal(18,10),
    rubrica string, mes_estatistica int, data_comunicacao_bo date, data_ocorrencia_bo date,
    hora_ocorrencia_bo timestamp_ntz, data_hora_registro timestamp_ntz, data_carga string,
    descricao_periodo string, descr_tipolocal string, descr_conduta string, nome_delegacia_circunscricao string"""

# Short, printable ASCII. Underscores are excluded to avoid collisions with hashes and Spark's null partition name.
_SAFE_PARTITION_PATTERN = r"^[ -~&&[^_]]{0,64}\z"


def silver_schema(source_columns: Iterable[str] = SOURCE_COLUMNS) -> str:
    """Return the DDL schema of the enriched silver table for yearly files with the given columns."""
    headers = rename_year_header(
        [normalize_header(name.upper()) for name in source_columns]
    )
    column_definitions = (
        f"{header.lower()} {reading_of(header).data_type}" for header in headers
    )
    return ", ".join(
        ["row_id bigint", "file_year int", *column_definitions, INDICATOR_SCHEMA]
    )


def build_indicator_lookup(indicators: DataFrame) -> Lookup:
    """Build a lookup of daily indicators keyed by report date. Joining it neither adds nor drops silver rows."""
    return Lookup(indicators.withColumnRenamed("data", REPORT_DATE), [REPORT_DATE])


def rebuild_silver(
    namespace: Namespace, config: JobConfig, bronze: DataFrame | None = None
) -> CatalogTable:
    """Overwrite the silver table from the stored bronze table and lookups, without shuffling its rows.

    Accepts any all-string table with ``ano`` and the mandatory columns. Pass ``bronze`` to use a DataFrame instead.
    """
    bronze = namespace.layer(config.bronze_table).read() if bronze is None else bronze
    silver_df = to_silver(with_year_as_text(with_published_headers(bronze)))
    silver = get_layer_table(
        namespace,
        config.silver_table,
        [name for name in LOAD_COLUMNS if name in silver_df.columns],
    )
    silver.overwrite(
        build_indicator_lookup(
            merge_lookups_by_day(read_stored_lookups(namespace))
        ).join(silver_df)
    )
    return silver


def write_partitioned_by_month(
    namespace: Namespace, name: str, silver: DataFrame
) -> Table:
    """Overwrite a silver table partitioned by ``ano`` (kept as a string) and statistical month ``mes``.

    An ``ano`` value that is unsafe as a folder name is replaced by its hash and preserved in ``ano_text``.
    """
    table = namespace.table(name, partition_by=("ano", "mes"))
    unsafe_year = F.when(~F.col("ano").rlike(_SAFE_PARTITION_PATTERN), F.col("ano"))
    partition_value = F.coalesce(
        F.concat(F.lit("sha256_"), F.sha2(unsafe_year, 256)), "ano"
    )
    with_partition_columns = silver.withColumns(
        {
            "ano": partition_value,
            "ano_text": unsafe_year,
            "mes": F.col("mes_estatistica"),
        }
    )
    # Rebalancing writes a small month to a single file and splits a large month across tasks.
    table.overwrite(with_partition_columns.hint("rebalance", "ano", "mes"))
    return table


def silver_rebuild(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Cast and clean bronze, join the indicators on report date and overwrite the silver table.

    Refreshes the lookups first. Falls back to the landed table if the namespace has no bronze table.
    """
    namespace = Namespace.open(spark, config.namespace)
    write_lookups(
        namespace, read_landed_downloads(spark, data_dir, config.series_start)
    )
    bronze = (
        None
        if namespace.table(config.bronze_table).exists()
        else read_landed_bronze(spark, data_dir)
    )
    return rebuild_silver(namespace, config, bronze).read_as(silver_schema())


def silver_from_archive(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Build silver from the text archive, inferring column names and types from its headers.

    Overwrites ``<silver table>_archive``. The archive predates the indicators, so none are joined.
    """
    config = config.for_archive()
    namespace = Namespace.open(spark, config.namespace)
    bronze = load_archive(namespace, Archive.read(spark, data_dir), config)
    silver = YearTable.named(namespace, config.silver_table)
    if bronze.exists():
        silver.overwrite(to_silver(bronze.read()))
    return silver.read_as(_ARCHIVE_SILVER_SCHEMA)


def silver_year_month_folders(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Write silver partitioned by year and month, then read it back and summarize each partition.

    Overwrites ``<silver table>_by_month``, which supports partition pruning by month.
    """
    namespace = Namespace.open(spark, config.namespace)
    table = write_partitioned_by_month(
        namespace,
        f"{config.silver_table}_by_month",
        to_silver(read_landed_bronze(spark, data_dir)),
    )
    return (
        table.read()
        .groupBy(F.coalesce("ano_text", "ano").alias("ano"), "mes")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cidade").alias("cities"),
            F.min(REPORT_DATE).alias("first_reported"),
            F.max(REPORT_DATE).alias("last_reported"),
        )
    )
