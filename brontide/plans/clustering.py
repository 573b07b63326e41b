"""Jobs that fit models, persist them with their cluster assignments, and reuse them across runs.

These jobs scan ``points`` several times, so pass a stored or materialized table.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    from_utc_timestamp,
    lit,
    to_date,
    unix_date,
)

from brontide.clustering.centres import Centres
from brontide.clustering.kmeans import DEFAULT_K, KMeans
from brontide.clustering.selection import (
    SILHOUETTE_KS,
    rank_by_silhouette,
    rank_restarts,
)
from brontide.functions.geometry import has_position
from brontide.intermediates import materialize
from brontide.operators.hours import ALL_HOURS, folder_range
from brontide.operators.series import deduplicate_by_time
from brontide.plans.ingest import load_folders
from brontide.schemas import AXES
from brontide.sinks.warehouse import Warehouse
from brontide.sources.archive import Archive

RESULTS_TABLE = "cluster_analysis"
# Run dates use the time zone of the daily schedule.
SCHEDULE_ZONE = "America/New_York"


@dataclass(frozen=True)
class DailyRun:
    """Stored results of a daily run: cluster assignments, silhouette scores and recommended k."""

    assignments: DataFrame
    silhouettes: DataFrame
    next_k: int | None


def first_positions(flashes: DataFrame) -> DataFrame:
    """Keep the first flash per timestamp by file and row index, then drop non-finite positions."""
    flash_key = ("object_key", "row_idx")
    renamed = flashes.withColumnRenamed("timestamp", "ts_date")
    return deduplicate_by_time(renamed, *AXES, *flash_key, order=flash_key).filter(
        has_position()
    )


def hourly_points(warehouse: Warehouse) -> DataFrame:
    """Materialize :func:`first_positions` for all flashes stored by hourly loads and backfills."""
    return materialize(first_positions(warehouse.hourly_geospatial.read()))


def run_daily(points: DataFrame, warehouse: Warehouse, k: int = DEFAULT_K) -> DailyRun:
    """Cluster with ``k``, append the assignments, and choose the k for the next run."""
    run_id = _new_run_id()
    with KMeans(points) as kmeans:
        assignments = _store_clusters(kmeans, warehouse, k, run_id)
        next_k = _store_best_k(kmeans, warehouse, run_id)
    scores = warehouse.silhouettes.read().filter(col("run_id") == run_id).drop("run_id")
    return DailyRun(assignments, scores, next_k)


def cluster_and_store(
    points: DataFrame,
    warehouse: Warehouse,
    k: int = DEFAULT_K,
    run_date: date | None = None,
) -> DataFrame:
    """Cluster with ``k``, append to ``cluster_results``, and return this run's stored rows."""
    with KMeans(points) as kmeans:
        return _store_clusters(kmeans, warehouse, k, _new_run_id(), run_date)


def backfill_daily_clusters(
    points: DataFrame,
    warehouse: Warehouse,
    table_name: str = RESULTS_TABLE,
    k: int = DEFAULT_K,
) -> None:
    """Backfill one run per date with points, fitting from scratch on all points through that date.

    Registers ``cluster_results`` for SQL as ``table_name``, including rows from earlier sessions.
    """
    day = _schedule_date(col("ts_date"))
    for (run_date,) in sorted(points.select(day).distinct().collect()):
        cluster_and_store(points.filter(day <= run_date), warehouse, k, run_date)
    warehouse.cluster_results.register(table_name)


def choose_k(points: DataFrame, warehouse: Warehouse) -> int | None:
    """Store the silhouette scores and best k. Return that k, or ``None`` without candidates."""
    with KMeans(points) as kmeans:
        return _store_best_k(kmeans, warehouse, _new_run_id())


def load_saved_k(warehouse: Warehouse) -> int:
    """Return the most recently saved non-null k, falling back to ``DEFAULT_K``."""
    latest = warehouse.chosen_k.read().dropna().orderBy(desc("run_id")).first()
    return DEFAULT_K if latest is None else latest.k


def _schedule_date(timestamp: Column) -> Column:
    return to_date(from_utc_timestamp(timestamp, SCHEDULE_ZONE))


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def _store_clusters(
    kmeans: KMeans,
    warehouse: Warehouse,
    k: int,
    run_id: str,
    run_date: date | None = None,
) -> DataFrame:
    day = lit(run_date) if run_date else _schedule_date(current_timestamp())
    run_metadata = {"run_date": day, "run_id": lit(run_id), "run": lit(run_id)}
    results = warehouse.cluster_results
    results.append(kmeans.label(k).withColumns(run_metadata), rebalance=False)
    return results.read_folders([run_id]).drop(*run_metadata)


def _store_best_k(kmeans: KMeans, warehouse: Warehouse, run_id: str) -> int | None:
    scores = rank_by_silhouette(kmeans.sweep(SILHOUETTE_KS))
    warehouse.silhouettes.append(scores.withColumn("run_id", lit(run_id)))
    best_k_df = scores.filter("is_best").agg(F.max("k").alias("k"))
    warehouse.chosen_k.append(best_k_df.withColumn("run_id", lit(run_id)))
    return best_k_df.first().k


def ingest_and_cluster(
    archive: Archive,
    warehouse: Warehouse,
    product: str,
    start_date: date,
    end_date: date,
    hours: Iterable[int] = ALL_HOURS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Ingest a date range from the archive, then clean and cluster its flashes."""
    folders = folder_range(archive.spark, product, start_date, end_date, hours)
    load_folders(archive, warehouse, folders)
    points = first_positions(warehouse.hourly_geospatial.read_alongside(folders))
    return cluster_and_store(materialize(points.select("ts_date", *AXES)), warehouse, k)


def append_assignments(
    points: DataFrame, centres: Centres, warehouse: Warehouse
) -> None:
    """Label points using fixed centres and append them to ``cluster_assignments``."""
    warehouse.cluster_assignments.append(centres.label(points))


def select_best_restart(
    points: DataFrame, initial_centres: dict[int, Centres], warehouse: Warehouse
) -> DataFrame:
    """Fit all restarts in shared passes, save the best as ``model``, and return their metrics."""
    with KMeans(points) as kmeans:
        ranked = rank_restarts(kmeans.refine(initial_centres))
    if best := ranked.filter("is_best").first():
        centres = Centres(
            initial_centres[best.restart_no].numbers, tuple(map(tuple, best.centres))
        )
        warehouse.model.overwrite(centres.to_table(warehouse.spark))
    return ranked.select("restart_no", "start_sse", "sse", "clusters_used", "is_best")


def refit_day(
    points: DataFrame, run_date: date, initial: Centres, warehouse: Warehouse
) -> None:
    """Fit on all points through ``run_date`` and store the centres in ``daily_models``.

    Warm-starts from the latest centres stored before ``run_date``, falling back to ``initial``.
    """
    with KMeans(points.filter(to_date("ts_date") <= run_date)) as kmeans:
        _refit(kmeans, run_date, initial, warehouse)


def _refit(
    kmeans: KMeans, run_date: date, initial: Centres, warehouse: Warehouse
) -> None:
    models = warehouse.daily_models
    history = models.read().filter(col("run_date") < run_date)
    latest_model = history.filter(
        col("run_date") == history.agg(F.max("run_date")).scalar()
    )
    clusters = kmeans.refine_centres(Centres.from_table(latest_model) or initial)
    models.replace_partitions(
        clusters.withColumnsRenamed(
            {"centre_lon": "lon", "centre_lat": "lat"}
        ).withColumn("run_date", lit(run_date))
    )


def replay_days(points: DataFrame, initial: Centres, warehouse: Warehouse) -> None:
    """Run the equivalent of :func:`refit_day` for each date, packing each day's points once."""
    day = to_date("ts_date")
    dated = points.withColumn("day_no", unix_date(day))
    with KMeans(dated, by="day_no") as kmeans:
        for epoch_day, run_date in sorted(
            dated.select("day_no", day).distinct().collect()
        ):
            _refit(kmeans.up_to(epoch_day), run_date, initial, warehouse)


def score_latest_day(
    points: DataFrame, warehouse: Warehouse, k: int = DEFAULT_K
) -> DataFrame:
    """Fit with the latest date held out, save the result as ``model``, and label all points."""
    day = to_date("ts_date")
    flagged = points.withColumn("is_new", day == lit(points.agg(F.max(day)).first()[0]))
    with KMeans(flagged.filter(~col("is_new"))) as kmeans:
        warehouse.model.overwrite(kmeans.centres(k).to_table(warehouse.spark))
    return Centres.from_table(warehouse.model.read()).label(flagged).drop("cluster_no")
