"""The command line: the scheduled monthly run and its stages, single jobs, and housekeeping."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotterlake.config import DEFAULTS, JobConfig
from blotterlake.jobs import JOBS
from blotterlake.plans.bronze.ingest import update_bronze
from blotterlake.plans.indicators.lookups import get_latest_downloads, write_lookups
from blotterlake.plans.monthly.releases import publish_figures
from blotterlake.plans.monthly.run import run_month
from blotterlake.plans.silver.compaction import MAX_ROWS_PER_FILE, compact
from blotterlake.plans.silver.rebuild import rebuild_silver
from blotterlake.session import session_builder
from blotterlake.sources.csv_extracts import SEPARATOR, read_csv_delivery
from blotterlake.sources.extracts import Delivery, to_landed_table
from blotterlake.sources.landed import write_landed
from blotterlake.sources.series_files import (
    NATIONAL_SERIES,
    read_series_files,
    series_catalog,
)
from blotterlake.sources.tables import Namespace
from blotterlake.sources.workbooks import read_workbook_delivery, read_workbook_files

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, so that a scheduler sees a non-zero exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _monthly(options: argparse.Namespace) -> None:
    """Ingest a download, refresh the indicator lookups and rebuild silver."""
    run_month(
        _open_namespace(options),
        _load_delivery(options),
        _load_latest_downloads(options),
        _build_config(options),
    )


def _bronze(options: argparse.Namespace) -> None:
    """Only ingest a download of the yearly files."""
    namespace = _open_namespace(options)
    with namespace.exclusive_run():
        update_bronze(namespace, _load_delivery(options), _build_config(options))


def _indicators(options: argparse.Namespace) -> None:
    """Only refresh the indicator lookups."""
    namespace = _open_namespace(options)
    with namespace.exclusive_run():
        write_lookups(namespace, _load_latest_downloads(options))


def _silver(options: argparse.Namespace) -> None:
    """Only rebuild silver, from the stored bronze table and lookups."""
    namespace = _open_namespace(options)
    with namespace.exclusive_run():
        rebuild_silver(namespace, _build_config(options))


def _release(options: argparse.Namespace) -> None:
    """Add the figures of the stored silver table to the release history, as those of the run date."""
    publish_figures(_open_namespace(options), _build_config(options), options.run_date)


def _land(options: argparse.Namespace) -> None:
    """Turn a download into a new folder of landed tables, which the single jobs read."""
    delivery = _load_delivery(options)
    write_landed(to_landed_table(delivery), options.data_dir, "occurrences")
    if delivery.left_out:
        write_landed(
            delivery.left_out(delivery.years), options.data_dir, "occurrences_left_out"
        )
    write_landed(
        read_series_files(_get_spark_session(), options.series),
        options.data_dir,
        "series_responses",
    )
    write_landed(_load_series_catalog(options), options.data_dir, "series_catalog")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of landed tables, and on the namespace's silver table if it has one."""
    job = JOBS[options.job]
    settings = (
        {"config": _build_config(options)}
        if "config" in inspect.signature(job).parameters
        else {}
    )
    result = job(_get_spark_session(), options.data_dir, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    """Say what one job does and returns."""
    print(inspect.getdoc(JOBS[options.job]))


def _compact(options: argparse.Namespace) -> None:
    """Rewrite a silver table's small files into few that are ordered by report date."""
    namespace = _open_namespace(options)
    with namespace.exclusive_run():
        log.info(
            "Rewrote %d partitions",
            compact(namespace.stored_table(options.table), options.file_rows),
        )


def _superseded(options: argparse.Namespace) -> None:
    """List the folders that a table no longer reads, and that can be deleted."""
    namespace = _open_namespace(options)
    with namespace.exclusive_run():
        for folder in namespace.table(options.table).superseded_folders():
            print(folder)


def _unlock(options: argparse.Namespace) -> None:
    """Free a namespace that a killed run still holds."""
    _open_namespace(options).release()


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _open_namespace(options: argparse.Namespace) -> Namespace:
    spark = _get_spark_session()
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "This session has no metastore, so later runs will not find the tables of %s",
            options.namespace,
        )
    return Namespace.open(spark, options.namespace, options.table_format)


def _load_delivery(options: argparse.Namespace) -> Delivery:
    if options.format == "csv":
        delivery = read_csv_delivery(
            _get_spark_session(), options.extracts, options.delivery, options.separator
        )
    else:
        delivery = read_workbook_delivery(
            read_workbook_files(_get_spark_session(), options.extracts),
            options.delivery,
        )
    if not delivery.years:
        raise FileNotFoundError(
            f"There are no yearly {options.format} files in {options.extracts}."
        )
    return delivery


def _load_series_catalog(options: argparse.Namespace) -> DataFrame:
    return series_catalog(
        _get_spark_session(),
        (
            json.loads(options.catalog.read_bytes())
            if options.catalog
            else NATIONAL_SERIES
        ),
    )


def _load_latest_downloads(options: argparse.Namespace) -> DataFrame:
    return get_latest_downloads(
        read_series_files(_get_spark_session(), options.series),
        _load_series_catalog(options),
        options.series_start,
    )


def _build_config(options: argparse.Namespace) -> JobConfig:
    given = {
        field.name: value
        for field in fields(JobConfig)
        if (value := getattr(options, field.name)) is not None
    }
    return replace(DEFAULTS.on(options.run_date), **given)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotterlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *argument_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    add(
        _monthly,
        _namespace_argument,
        _extract_arguments,
        _series_arguments,
        _config_options,
    )
    add(_bronze, _namespace_argument, _extract_arguments, _config_options)
    add(_indicators, _namespace_argument, _series_arguments, _config_options)
    add(_silver, _namespace_argument, _config_options)
    add(_release, _namespace_argument, _config_options)
    add(_land, _extract_arguments, _series_arguments, _data_dir_argument)
    run = add(_run, _job_argument, _data_dir_argument, _config_options)
    run.add_argument(
        "--namespace",
        help="where the job keeps its tables (default: a new one in scratch space)",
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    add(_list)
    add(_describe, _job_argument)
    compaction = add(_compact, _namespace_argument)
    compaction.add_argument("table")
    compaction.add_argument(
        "--file-rows",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="at most (default: %(default)s)",
    )
    add(_superseded, _namespace_argument).add_argument("table")
    add(_unlock, _namespace_argument)
    return parser


def _namespace_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "namespace", help="namespace of the tables: schema, or catalog.schema"
    )
    parser.add_argument(
        "--table-format",
        help="keep bronze, lookups and silver as plain tables of this format",
    )


def _extract_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "extracts",
        help="folder of yearly files: <name with year>.xlsx, or file_year=<year>/*.csv",
    )
    parser.add_argument(
        "--format",
        choices=["xlsx", "csv"],
        default="xlsx",
        help="of the files (default: xlsx)",
    )
    parser.add_argument(
        "--separator",
        default=SEPARATOR,
        help="between the cells of csv files (default: %(default)s)",
    )
    parser.add_argument(
        "--delivery",
        type=int,
        default=f"{date.today():%Y%m}",
        help="number of this download; repeat it to resume a failed run (default: this year and month)",
    )


def _series_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "series", help="folder of downloaded series, each in a file <code>.json"
    )
    parser.add_argument(
        "--catalog",
        type=Path,
        help="JSON file of codes by series name (default: the national series)",
    )


def _data_dir_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per landed table"
    )


def _job_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs that 'list' shows"
    )


def _config_options(parser: argparse.ArgumentParser) -> None:
    for option, parse, default, meaning in (
        (
            "--run-date",
            date.fromisoformat,
            date.today(),
            "the day that the run stands for",
        ),
        ("--start-year", int, DEFAULTS.start_year, "first yearly file to ingest"),
        ("--current-year", int, None, "the open year, which every run reloads"),
        (
            "--series-start",
            date.fromisoformat,
            DEFAULTS.series_start,
            "first day of the economic series",
        ),
        ("--bronze-table", str, DEFAULTS.bronze_table, "name of the all-text table"),
        (
            "--silver-table",
            str,
            DEFAULTS.silver_table,
            "name of the typed and enriched table",
        ),
        (
            "--archive-start-year",
            int,
            DEFAULTS.archive_start_year,
            "first file of the text archive to ingest",
        ),
        (
            "--last-full-month",
            date.fromisoformat,
            None,
            "first day of the last complete month",
        ),
        (
            "--forecast-from",
            date.fromisoformat,
            None,
            "first day of the first month to predict",
        ),
    ):
        usual = default or "by the run date"
        parser.add_argument(
            option, type=parse, default=default, help=f"{meaning} (default: {usual})"
        )
