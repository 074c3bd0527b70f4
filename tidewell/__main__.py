"""Command-line entry point for ``python -m tidewell`` and ``spark-submit``."""

import argparse
import importlib
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewell import models, plans, streaming
from tidewell.feeds.catalog import FEEDS
from tidewell.plans import compaction, database_loads, ingest, publishing, standard
from tidewell.schema import INPUT_TABLES
from tidewell.session import build_session
from tidewell.sources.warehouse import Warehouse

PASSWORD_ENV_VAR = "TIDEWELL_DATABASE_PASSWORD"


def _load(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    feed_paths = {
        feed.name: getattr(options, feed.name)
        for feed in FEEDS
        if getattr(options, feed.name)
    }
    if not feed_paths:
        raise SystemExit("Name the files of at least one feed")
    stations_df = (
        spark.read.schema(INPUT_TABLES["stations"]).parquet(options.stations)
        if options.stations
        else None
    )
    ingest_options = {
        "run": options.run,
        "strict": options.strict,
        "formats": options.time_format,
    }
    loads = ingest.ingest_files(
        spark, feed_paths, options.warehouse, stations_df, **ingest_options
    )
    inserted_counts = {load.feed: load.inserted for load in loads}
    return {**inserted_counts, "TOTAL": sum(inserted_counts.values())}


def _analyse(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    return standard.publish_analyses(
        Warehouse.existing(spark, options.warehouse), options.output
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    return {
        "marine_signals": compaction.compact(
            Warehouse.existing(spark, options.warehouse)
        ).rows_after
    }


def _export(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    warehouse = Warehouse.existing(spark, options.warehouse)
    settings = {**vars(options), "password": os.environ.get(PASSWORD_ENV_VAR)}
    for name in ("url", "user", "password", "connections"):
        if settings[name] is not None:
            spark.conf.set(f"{database_loads.SETTINGS_PREFIX}.{name}", settings[name])
    database = database_loads.get_configured_database(spark)
    return database_loads.export_to_database(
        warehouse.signals.read(), warehouse.registry.read(), database
    )


def _geojson(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    warehouse = Warehouse.existing(spark, options.warehouse)
    return publishing.export_geojson(
        warehouse.signals.read(), warehouse.registry.read(), options.output
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    jobs()[options.job](spark, options.data_dir).write.parquet(options.output)
    return {options.job: spark.read.parquet(options.output).count()}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all ``<name>_job`` functions for signals and feeds, keyed by ``<name>``."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    members = (member for module in modules for member in vars(module).items())
    return {
        name.removesuffix("_job"): job for name, job in members if name.endswith("_job")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidewell", description="Load and analyse located sensor observations."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.set_defaults(action=action)
        return subparser

    load = add_command("load", _load, "Load CSV files into the warehouse.")
    for feed in FEEDS:
        load.add_argument(
            f"--{feed.name.replace('_', '-')}",
            metavar="PATH",
            help="a CSV file or a folder of them",
        )
    load.add_argument(
        "--stations",
        metavar="PATH",
        help="stations as Parquet; files lie in folders named by code",
    )
    load.add_argument(
        "--run", help="a name for this run; give it again to resume the run"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail if any signal is already stored"
    )
    load.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further datetime pattern for station times",
    )
    analyse = add_command("analyse", _analyse, "Publish the nine standard analyses.")
    analyse.add_argument("output", help="the folder for the results")
    add_command(
        "compact",
        _compact,
        "Fold the signal table's many writes into few sorted files.",
    )
    export = add_command(
        "export", _export, "Copy the registry and signals into a relational database."
    )
    export.add_argument("url", help="the database's JDBC URL")
    export.add_argument(
        "--user",
        help=f"the database user, whose password is taken from {PASSWORD_ENV_VAR}",
    )
    export.add_argument(
        "--connections", type=int, help="how many connections to use at once"
    )
    geojson = add_command("geojson", _geojson, "Publish the signals as GeoJSON files.")
    geojson.add_argument("output", help="the folder for the exports")

    jobs_help = "\n".join(
        f"  {name:28}{job.__doc__}" for name, job in sorted(jobs().items())
    )
    run = subparsers.add_parser(
        "run", help="Run any one job.", epilog=f"jobs:\n{jobs_help}"
    )
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.add_argument("job", choices=jobs(), metavar="job", help="one of the jobs below")
    run.add_argument(
        "data_dir",
        help="a folder of input tables or, for analyses of stored signals, a warehouse",
    )
    run.add_argument("output", help="a new folder for the result, as Parquet")
    run.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the number of rows written."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidewell").setLevel(logging.INFO)
    for name, row_count in options.action(build_session(), options).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
