"""Recover values that fail strict parsing and impute missing coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.functions.casts import (
    read_day_first_date,
    read_decimal,
    read_timestamp,
)
from blotterlake.functions.geo import is_located
from blotterlake.functions.text import has_valid_names
from blotterlake.operators.ordered_scan import RunningAggregate, scan_groups
from blotterlake.operators.skew import has_hot_key
from blotterlake.plans.silver.rules import (
    COORDINATES,
    EVENT_DATE,
    EVENT_TIME,
    REPORT_DATE,
    read_silver,
    silver_value,
)
from blotterlake.sources.landed import read_landed
from blotterlake.sources.scratch import checkpoint_rows

_RECOVERABLE_COLUMNS = (REPORT_DATE, EVENT_DATE, EVENT_TIME, *COORDINATES)


def parse_leniently(extract: DataFrame) -> DataFrame:
    """Parse the dates, time and coordinates of landed rows, falling back to other spreadsheet formats.

    Dates may be day-first or include a time, a time without a date is combined with the event date, and
    coordinates may use a decimal comma. ``recovered`` counts the values that only a fallback could parse.
    """

    def parse_fallback_date(name: str) -> Column:
        return F.coalesce(
            read_day_first_date(F.col(name)), read_timestamp(F.col(name)).cast("date")
        )

    def with_fallback(name: str, fallback: Column) -> Column:
        return F.coalesce(f"strict_{name}", fallback)

    event_timestamp_text = F.expr(
        f"concat({EVENT_DATE}, ' ', {EVENT_TIME}, if(length({EVENT_TIME}) = 5, ':00', ''))"
    )
    recovered_count = sum(
        (F.isnotnull(name) & F.isnull(f"strict_{name}")).cast("int")
        for name in _RECOVERABLE_COLUMNS
    )
    return (
        extract.withColumns(
            {f"strict_{name}": silver_value(name) for name in _RECOVERABLE_COLUMNS}
        )
        .withColumns(
            {
                name: with_fallback(name, parse_fallback_date(name))
                for name in (REPORT_DATE, EVENT_DATE)
            }
        )
        .withColumns(
            {
                name: with_fallback(name, read_decimal(F.translate(name, ",", ".")))
                for name in COORDINATES
            }
        )
        .withColumn(
            EVENT_TIME, with_fallback(EVENT_TIME, read_timestamp(event_timestamp_text))
        )
        .select("row_id", *_RECOVERABLE_COLUMNS, recovered_count.alias("recovered"))
    )


def impute_coordinates(silver: DataFrame) -> DataFrame:
    """Impute missing coordinates from the nearest geolocated house number on the same street (the donor).

    Ties go to the lower number, then the lowest ``row_id``. The donor is the closest candidate below or
    above in house-number order, so two running aggregates replace a self-join on street.
    """
    has_full_address = has_valid_names("cidade", "logradouro") & (F.col("number") > 0)
    # A row with an incomplete address gets a unique grouping key, so it matches no donor.
    street_key = ["cidade", "logradouro", "alone"]
    addresses = checkpoint_rows(
        silver.select(
            "row_id",
            "cidade",
            "logradouro",
            F.col("numero_logradouro").alias("number"),
            *COORDINATES,
        )
        .withColumns(
            {
                "alone": F.when(has_full_address, None).otherwise(F.col("row_id")),
                "needy": ~is_located(),
            }
        )
        .filter("needy OR alone IS NULL")
    )

    def build_donor_struct(tie_break: Column) -> Column:
        return F.when(
            ~F.col("needy"),
            F.struct("number", tie_break.alias("tie_break"), "row_id", *COORDINATES),
        )

    with_donors = scan_groups(
        addresses,
        street_key,
        order=["number", "needy", "row_id"],
        split=has_hot_key(addresses, street_key),
        below=RunningAggregate("max", build_donor_struct(F.bitwise_not("row_id"))),
        above=RunningAggregate("min", build_donor_struct(F.col("row_id")), after=True),
    )
    nearest_donor = F.expr(
        "if(below IS NULL OR above.number - number < number - below.number, above, below)"
    )
    return with_donors.filter("needy").select(
        "row_id",
        nearest_donor["row_id"].alias("donor_row_id"),
        *(nearest_donor[name].alias(name) for name in COORDINATES),
        F.abs(nearest_donor["number"] - F.col("number")).alias("number_gap"),
    )


def lenient_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the dates, times and coordinates that strict parsing turns into null.

    Returns one row per landed row. Values that pass strict parsing are never changed.
    """
    return parse_leniently(read_landed(spark, data_dir, "occurrences"))


def coordinate_imputation(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULTS
) -> DataFrame:
    """Impute missing occurrence coordinates from the nearest geolocated house number on the same street.

    Returns one row per silver row without valid coordinates. ``number_gap`` is the difference from the donor's
    house number. It is null, as are the coordinates, if the address is incomplete or the street has no donor.
    """
    address_columns = ("cidade", "logradouro", "numero_logradouro")
    return impute_coordinates(
        read_silver(spark, data_dir, config, "row_id", *address_columns, *COORDINATES)
    )
