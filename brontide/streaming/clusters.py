"""Streaming cluster scoring and model updates. Redelivered granules are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hypot, lit, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from brontide.clustering.centres import Centres
from brontide.operators.granules import flatten, valid_granules
from brontide.session import run_concurrently
from brontide.sinks.table import Table
from brontide.sinks.warehouse import Warehouse
from brontide.streaming.control import BatchHandler, start_batches
from brontide.streaming.history import BatchStateStore


def start_scoring(
    granules: DataFrame,
    centres: Centres,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Label each flash with its nearest cluster and append it to ``labelled_flashes``."""

    def score_batch(flashes: DataFrame, batch_id: int) -> None:
        warehouse.labelled_flashes.append_batch(centres.label(flashes), batch_id)

    handler = _make_new_flash_handler(score_batch, warehouse.labelled_granules)
    return start_batches(
        granules, handler, warehouse.progress_of("labelled_flashes"), interval
    )


def start_moving_centres(
    granules: DataFrame,
    start: Centres,
    warehouse: Warehouse,
    decay: float = 0.5,
    interval: str | None = None,
) -> StreamingQuery:
    """Run streaming k-means and append each batch's model to ``moving_centres``.

    Each centre becomes the weighted mean of its previous position and its newly assigned flashes.
    Prior weight is multiplied by ``decay`` per batch: 1 keeps all history, 0 only the latest batch.
    """
    if not 0 <= decay <= 1:
        raise ValueError("decay must lie between 0 and 1.")
    models = warehouse.moving_centres

    def update_model(flashes: DataFrame, batch_id: int) -> None:
        if batch_id:
            previous_model = models.read().filter(col("batch_id") == batch_id - 1)
        else:
            previous_model = start.to_table(warehouse.spark).withColumn(
                "weight", lit(0.0)
            )
        models.append_batch(update_centres(previous_model, flashes, decay), batch_id)

    handler = _make_new_flash_handler(update_model, warehouse.learned_granules)
    return start_batches(
        granules, handler, warehouse.progress_of("moving_centres"), interval
    )


def _make_new_flash_handler(
    handler: BatchHandler, processed_files: Table
) -> BatchHandler:
    """Wrap ``handler`` to receive only flashes from valid granules not in ``processed_files``."""

    def process_batch(granules: DataFrame, batch_id: int) -> None:
        state = BatchStateStore(granules, batch_id)
        new_granules = granules.join(
            state.recall(processed_files), "source_file", "left_anti"
        )
        run_concurrently(
            processed_files.spark,
            lambda: handler(
                flatten(valid_granules(new_granules), "source_file"), batch_id
            ),
            lambda: state.remember(
                processed_files, granules.select("source_file").distinct()
            ),
        )

    return process_batch


def update_centres(model: DataFrame, flashes: DataFrame, decay: float) -> DataFrame:
    """Apply one mini-batch update to a ``model`` with columns ``cluster_no, lon, lat, weight``."""
    offset_sums = (
        Centres.from_table(model)
        .label(flashes)
        .groupBy("cluster_no")
        .agg(
            count("*").alias("points"),
            F.sum(col("lon") - col("centre_lon")).alias("across"),
            F.sum(col("lat") - col("centre_lat")).alias("up"),
        )
    )
    point_count = zeroifnull("points")
    weight = col("weight") * decay + point_count
    delta_lon, delta_lat = (
        zeroifnull(try_divide(name, weight)) for name in ("across", "up")
    )
    return model.join(offset_sums, "cluster_no", "left").select(
        "cluster_no",
        (col("lon") + delta_lon).alias("lon"),
        (col("lat") + delta_lat).alias("lat"),
        weight.alias("weight"),
        point_count.alias("batch_points"),
        hypot(delta_lon, delta_lat).alias("shift_degrees"),
    )
