"""Incrementally update the current values of the per-city series as points are fetched."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.plans.series.points import (
    OBSERVATION_KEY,
    RECENCY_ORDER,
    parse_point_dates,
    filter_valid_points,
)
from blotterlake.sources.landed import SCHEMAS
from blotterlake.sources.tables import Namespace, Table
from blotterlake.streaming.runner import (
    BATCH_ID_COLUMN,
    append_batch,
    read_landed_stream,
    run_available_now,
    upsert_greatest,
    get_upsert_table,
)

_CURRENT_SCHEMA = "cidade string, serie string, data date, valor string, fetched_at timestamp_ntz, point_id bigint"


def update_current_values(
    stream_df: DataFrame, namespace: Namespace, start_date: date
) -> Table:
    """Upsert incoming points into ``series_current``, quarantining those without a parseable date.

    The most recently fetched point is kept, regardless of arrival order.
    """
    current_table = get_upsert_table(namespace, "series_current", "obs_year")
    quarantine_table = namespace.table(
        "series_current_quarantine", partition_by=[BATCH_ID_COLUMN]
    )

    def write_points(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            quarantine_table,
            parse_point_dates(batch_df).filter("data IS NULL").drop("data"),
            batch_id,
        )
        valid_df = filter_valid_points(batch_df, start_date).withColumn(
            "obs_year", F.year("data")
        )
        upsert_greatest(current_table, valid_df, OBSERVATION_KEY, RECENCY_ORDER)

    run_available_now(stream_df, current_table, write_points)
    return current_table


def stream_series_upsert(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Maintain the table of current series values from a stream of new, revised and redelivered points.

    Returns the ``series_current`` table, with the most recently fetched valid point per city, series and date.
    """
    stream_df = read_landed_stream(
        spark, data_dir, ["local_series"], SCHEMAS["local_series"]
    )
    current_table = update_current_values(
        stream_df, Namespace.open(spark, config.namespace), config.series_start
    )
    return current_table.read_as(_CURRENT_SCHEMA)
