"""The jobs as commands, for cron or any other scheduler. A failure gives a non-zero exit code."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from brontide.clustering.centres import Centres
from brontide.clustering.history import match_previous_clusters
from brontide.clustering.kmeans import DEFAULT_K
from brontide.operators.freshness import MAX_LAG, series_freshness
from brontide.operators.hours import ALL_HOURS, folder_range
from brontide.plans import clustering, ingest
from brontide.plans.backlog import drain_backlog
from brontide.plans.landing import load_series_folder
from brontide.plans.landing_sink import load_landing_folder
from brontide.plans.reissues import upsert_granules
from brontide.queries.catalogue import queries_by_name
from brontide.queries.common import prepared_points
from brontide.session import start_session, scale_shuffle_partitions
from brontide.sinks.series_csv import SeriesExport
from brontide.sinks.warehouse import Warehouse
from brontide.sources.archive import Archive, ArchiveBucket, ArchiveTable
from brontide.sources.bucket import Bucket
from brontide.sources.files import FILES_PER_BATCH, get_size_bytes
from brontide.sources.landing import LandingFolder
from brontide.sources.tables import DataFolder
from brontide.streaming.archive import start_archive_ingest, start_archive_monitor
from brontide.streaming.clusters import start_moving_centres, start_scoring
from brontide.streaming.control import run_to_end
from brontide.streaming.energy_files import (
    ENERGY_FILES_PER_BATCH,
    ENERGY_TABLE,
    start_energy_load,
)
from brontide.streaming.energy_series import start_hourly_totals, start_preview
from brontide.streaming.positions import start_clean_points, start_position_join

Options = argparse.Namespace


def _open_archive(options: Options, warehouse: Warehouse) -> Archive:
    if options.bucket:
        return ArchiveBucket(warehouse.spark, Bucket(options.bucket, options.anonymous))
    return ArchiveTable(warehouse.spark, options.archive_table)


def hourly(options: Options, warehouse: Warehouse) -> None:
    """Load the previous hour into the geospatial and energy tables."""
    clock = options.clock or datetime.now(UTC)
    overrides = (options.year, options.day_of_year, options.hour)
    ingest.load_hour(
        _open_archive(options, warehouse), warehouse, options.product, clock, *overrides
    )


def backfill(options: Options, warehouse: Warehouse) -> None:
    """Load a range of days and hours, and print each hour's outcome."""
    span = (options.product, options.start, options.end, options.hours)
    report = ingest.backfill_range(_open_archive(options, warehouse), warehouse, *span)
    report.orderBy("hour_start").show(report.count(), truncate=False)


def recover(options: Options, warehouse: Warehouse) -> None:
    """Load every hour of the archive that the hourly schedule has missed."""
    ingest.load_missed_hours(
        _open_archive(options, warehouse), warehouse, options.product
    )


def reload(options: Options, warehouse: Warehouse) -> None:
    """Replace the hours that received files since a given time."""
    archive = _open_archive(options, warehouse)
    ingest.reload_changed(
        archive, warehouse, options.since, options.before, options.load_run
    )


def extract(options: Options, warehouse: Warehouse) -> None:
    """Pack the archive's new objects into the warehouse."""
    ingest.extract(_open_archive(options, warehouse), warehouse).groupBy(
        "status"
    ).count().show()


def export_series(options: Options, warehouse: Warehouse) -> None:
    """Export all flashes as three CSV series."""
    export = SeriesExport(warehouse.spark, options.output)
    ingest.export_series(_open_archive(options, warehouse), warehouse, export)


def land(options: Options, warehouse: Warehouse) -> None:
    """Put a range of days and hours into a landing folder, as three CSV files per granule."""
    span = (options.product, options.start, options.end, options.hours)
    granules = _open_archive(options, warehouse).granules_in(
        folder_range(warehouse.spark, *span)
    )
    ingest.land_series_files(
        granules, warehouse, LandingFolder(warehouse.spark, options.landing)
    )


def load_landing(options: Options, warehouse: Warehouse) -> None:
    """Load a landing folder into the geospatial and energy tables."""
    landing = LandingFolder(warehouse.spark, options.landing)
    load_landing_folder(landing, warehouse, options.table, options.files_per_batch)


def load_series(options: Options, warehouse: Warehouse) -> None:
    """Add a landing folder's new files to the series tables that clustering reads."""
    load_series_folder(LandingFolder(warehouse.spark, options.landing), warehouse)


def merge_granules(options: Options, warehouse: Warehouse) -> None:
    """Merge unpacked granules into the table of current flashes."""
    upsert_granules(
        DataFolder(warehouse.spark, options.data).read("granules"), warehouse
    )


def check_freshness(options: Options, warehouse: Warehouse) -> None:
    """Record how far each series and platform is behind, and fail if any is stale."""
    series = DataFolder(warehouse.spark, options.data).series()
    as_of = options.clock or datetime.now(UTC)
    max_lag = timedelta(minutes=options.max_minutes)
    warehouse.freshness.overwrite(series_freshness(series, as_of, max_lag))
    stale = warehouse.freshness.read().filter("is_stale")
    if count := stale.count():
        stale.show(truncate=False)
        raise SystemExit(
            f"{count} series and platforms are more than {max_lag} behind."
        )


def cluster(options: Options, warehouse: Warehouse) -> None:
    """Cluster the stored coordinates, and choose k for the next run."""
    if options.data:
        points = prepared_points(warehouse.spark, options.data)
    else:
        points = clustering.hourly_points(warehouse)
    run = clustering.run_daily(
        points, warehouse, options.k or clustering.load_saved_k(warehouse)
    )
    warehouse.cluster_results.register(options.table)
    run.silhouettes.orderBy("k").show(100)


def cluster_history(options: Options, warehouse: Warehouse) -> None:
    """Print how the clusters of the latest daily runs carry over from one to the next."""
    warehouse.cluster_results.register(options.table)
    report = match_previous_clusters(warehouse.spark.table(options.table))
    report.orderBy(["run_date", "cluster"], ascending=[False, True]).show(100)


def ingest_and_cluster(options: Options, warehouse: Warehouse) -> None:
    """Load a range of days and hours, and cluster its flashes."""
    span = (options.product, options.start, options.end, options.hours)
    clustering.ingest_and_cluster(
        _open_archive(options, warehouse), warehouse, *span, options.k
    )


def stream_energy(options: Options, warehouse: Warehouse) -> None:
    """Stream a landing folder's energy files into a named table."""
    landing = LandingFolder(warehouse.spark, options.landing)
    pace = (options.files_per_batch, options.interval)
    run_to_end(
        start_energy_load(landing, warehouse, options.table, *pace), options.timeout
    )


def drain_energy(options: Options, warehouse: Warehouse) -> None:
    """Stream a backlog of energy files, and compact their rows into a few files per day."""
    landing = LandingFolder(warehouse.spark, options.landing)
    drain_backlog(landing, warehouse, options.files_per_batch, options.load_run)


def stream_archive(options: Options, warehouse: Warehouse) -> None:
    """Load granules as they reach the archive, or only monitor their arrival."""
    start = start_archive_monitor if options.monitor else start_archive_ingest
    objects = _open_archive(options, warehouse).stream(options.files_per_batch)
    run_to_end(start(objects, warehouse, options.interval), options.timeout)


# Each stream over a data folder, with the tables that it takes.
_TABLE_STREAMS = {
    "preview": (start_preview, ["energy_series"]),
    "hourly-totals": (start_hourly_totals, ["energy_series"]),
    "positions": (start_position_join, ["lon_series", "lat_series"]),
    "clean-points": (start_clean_points, ["lon_series", "lat_series"]),
    "scoring": (start_scoring, ["granules", "start_centres"]),
    "moving-centres": (start_moving_centres, ["granules", "start_centres"]),
}


def stream_tables(options: Options, warehouse: Warehouse) -> None:
    """Run one of the streams that follow the tables of a data folder."""
    data = DataFolder(warehouse.spark, options.data)
    start, tables = _TABLE_STREAMS[options.stream]
    inputs = [
        (
            Centres.first_restart(data.read(table))
            if table == "start_centres"
            else data.stream(table, options.files_per_batch)
        )
        for table in tables
    ]
    run_to_end(start(*inputs, warehouse, interval=options.interval), options.timeout)


def query(options: Options, warehouse: Warehouse) -> None:
    """Run a ready-made query, and store its result under reports/ in the warehouse."""
    result = queries_by_name()[options.name](warehouse.spark, options.data)
    result.write.mode("overwrite").parquet(
        f"{warehouse.path}/reports/{options.name}.parquet"
    )


def _archive_options(parser: argparse.ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--bucket", help="folder or URI of an archive of separate files")
    where.add_argument("--archive-table", help="path of an archive packed into Parquet")
    parser.add_argument(
        "--anonymous", action="store_true", help="read a public S3 bucket"
    )


def _range_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--product", required=True)
    parser.add_argument(
        "--start", type=date.fromisoformat, required=True, help="first day"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, required=True, help="last day"
    )
    parser.add_argument(
        "--hours",
        type=int,
        nargs="+",
        choices=ALL_HOURS,
        default=ALL_HOURS,
        metavar="HOUR",
    )


def _clock_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--clock", type=datetime.fromisoformat, help="UTC; by default, now"
    )


def _data_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of input tables")


def _landing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="folder of CSV series files")


def _results_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", default=clustering.RESULTS_TABLE, help="SQL name of the results"
    )


def _pace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument(
        "--interval", help='keep running at this pace, such as "15 seconds"'
    )
    parser.add_argument(
        "--timeout", type=float, help="fail if not done after this many seconds"
    )


def _parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="brontide", description=__doc__)
    commands = root.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        parser.set_defaults(run=run)
        parser.add_argument(
            "--warehouse", required=True, help="folder of output tables"
        )
        for add_options in option_groups:
            add_options(parser)
        return parser

    parser = command(hourly, _archive_options, _clock_options)
    parser.add_argument("--product", required=True)
    for part in ("--year", "--day-of-year", "--hour"):
        parser.add_argument(part, type=int, help="override this part of the folder")

    command(backfill, _archive_options, _range_options)
    command(recover, _archive_options).add_argument("--product", required=True)

    parser = command(reload, _archive_options)
    parser.add_argument("--since", type=datetime.fromisoformat)
    parser.add_argument("--before", type=datetime.fromisoformat)
    parser.add_argument(
        "--load-run", type=int, default=1, help="number stored with the rows"
    )

    command(extract, _archive_options)
    command(export_series, _archive_options).add_argument("--output", required=True)

    command(land, _archive_options, _range_options, _landing_options)

    parser = command(load_landing, _landing_options)
    parser.add_argument(
        "--table", default=ENERGY_TABLE, help="SQL name of the energy table"
    )
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    command(load_series, _landing_options)
    command(merge_granules, _data_options)

    parser = command(check_freshness, _data_options, _clock_options)
    parser.add_argument(
        "--max-minutes", type=float, default=MAX_LAG / timedelta(minutes=1)
    )

    command(cluster_history, _results_options)

    parser = command(cluster, _results_options)
    parser.add_argument(
        "--data", help="folder of series tables; by default, the hourly loads"
    )
    parser.add_argument(
        "--k", type=int, help=f"by default the saved choice, else {DEFAULT_K}"
    )

    parser = command(ingest_and_cluster, _archive_options, _range_options)
    parser.add_argument("--k", type=int, default=DEFAULT_K)

    parser = command(stream_energy, _landing_options, _pace_options)
    parser.add_argument(
        "--table", default=ENERGY_TABLE, help="SQL name of the energy table"
    )
    parser.set_defaults(files_per_batch=ENERGY_FILES_PER_BATCH)

    parser = command(drain_energy, _landing_options)
    parser.add_argument("--files-per-batch", type=int, default=ENERGY_FILES_PER_BATCH)
    parser.add_argument(
        "--load-run", type=int, default=1, help="number stored with the rows"
    )

    parser = command(stream_archive, _archive_options, _pace_options)
    parser.add_argument("--monitor", action="store_true")

    parser = command(stream_tables, _data_options, _pace_options)
    parser.add_argument("stream", choices=_TABLE_STREAMS)

    parser, queries = command(query, _data_options), queries_by_name()
    parser.add_argument("name", choices=queries, metavar="name", help="a query below")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in queries.items()
    )
    return root


def _estimate_input_bytes(options: Options, warehouse: Warehouse) -> int:
    """The size of the largest table that a command may shuffle."""
    if getattr(options, "data", None):
        return DataFolder(warehouse.spark, options.data).largest_table_bytes()
    if options.run in (cluster, cluster_history):
        return get_size_bytes(warehouse.spark, warehouse.hourly_geospatial.path)
    return 0


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("brontide").setLevel(logging.INFO)
    spark = start_session(f"brontide {options.run.__name__}")
    warehouse = Warehouse(spark, options.warehouse)
    scale_shuffle_partitions(spark, _estimate_input_bytes(options, warehouse))
    options.run(options, warehouse)
