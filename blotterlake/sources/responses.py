"""Read and parse economic series API responses: JSON arrays of records with ``data`` and ``valor`` fields."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.functions.casts import read_day_first_date
from blotterlake.sources.landed import read_landed

_RECORDS_SCHEMA = "array<struct<data: string, valor: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DEFECT_SQL = """CASE
    WHEN payload IS NULL THEN 'no_payload'
    WHEN records IS NULL THEN 'not_an_array_of_records'
    WHEN size(records) = 0 THEN 'no_records'
    WHEN exists(records, record -> record.data IS NULL) THEN 'malformed_date'
    WHEN size(array_distinct(records.data)) < size(records) THEN 'repeated_date'
END"""


def read_landed_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the landed responses and the catalog that maps series codes to names."""
    return read_landed(spark, data_dir, "series_responses"), read_landed(
        spark, data_dir, "series_catalog"
    )


def parse_responses(responses_df: DataFrame, start_date: date) -> DataFrame:
    """Parse each payload into ``records``, setting ``defect`` on invalid responses.

    Keeps records dated from ``start_date`` through the fetch date. An invalid response gets no records: each
    payload is a series' full history, so a partial result would be mistaken for a shorter history.
    """
    # Spark parses a single object as a one-element array and ignores trailing text after an array. Wrapping
    # the payload as the first of two nested arrays ensures that it is exactly one array.
    wrapped_arrays = F.from_json(
        F.concat(F.lit("["), "payload", F.lit(",[]]")),
        f"array<{_RECORDS_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_records = F.transform(
        F.expr("if(size(records) = 2, records[0], NULL)"),
        lambda record: F.struct(
            read_day_first_date(record["data"]).alias("data"),
            record["valor"].alias("valor"),
        ),
    )
    date_filter_expr = f"filter(records, record -> record.data BETWEEN DATE '{start_date}' AND date(fetched_at))"
    return (
        responses_df.withColumn("records", wrapped_arrays)
        .withColumn("records", parsed_records)
        .withColumn("defect", F.expr(_DEFECT_SQL))
        .withColumn(
            "records", F.expr(f"if(defect IS NULL, {date_filter_expr}, array())")
        )
    )
