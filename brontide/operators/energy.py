"""Reports on flash energy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, desc, get, sort_array

from brontide.functions.times import hour_floor
from brontide.functions.values import to_femtojoules, hash_bucket, is_finite
from brontide.intermediates import broadcast_if_small, checkpoint
from brontide.operators.ordering import top_per_group
from brontide.operators.series import rebuild_flashes
from brontide.schemas import FLASH_KEY


def hourly_energy(flashes: DataFrame) -> DataFrame:
    """Compute each hour's flash count and the sum, mean and maximum of its finite energies."""
    energy_fj = to_femtojoules(col("energy"))
    return flashes.groupBy(hour_floor("ts_date").alias("hour_start")).agg(
        F.count("*").alias("flashes"),
        F.count(energy_fj).alias("with_energy"),
        F.sum(energy_fj).alias("total_fj"),
        avg(energy_fj).alias("mean_fj"),
        F.max(energy_fj).alias("max_fj"),
    )


def strongest_per_hour(
    lon: DataFrame, lat: DataFrame, energy: DataFrame, count: int = 10
) -> DataFrame:
    """Return each hour's top ``count`` flashes by energy, with their positions where known."""
    flashes = energy.filter(
        col("ts_date").isNotNull() & is_finite("energy")
    ).withColumn("hour_start", hour_floor("ts_date"))
    order_by = [desc("energy"), *FLASH_KEY]
    candidates = _top_flash_candidates(flashes, count).distinct()
    top_flashes = checkpoint(
        top_per_group(candidates, ["hour_start"], order_by, count, "seq")
    )

    key = list(FLASH_KEY)
    top_keys = broadcast_if_small(top_flashes.select(*key), top_flashes.count())
    positions = rebuild_flashes(
        {
            "lon": lon.join(top_keys, key, "left_semi"),
            "lat": lat.join(top_keys, key, "left_semi"),
        }
    )
    energy_fj = to_femtojoules(col("energy")).alias("energy_fj")
    return top_flashes.join(positions.select(*key, "lon", "lat"), key, "left").select(
        "hour_start", "seq", *key, "ts_date", energy_fj, "lon", "lat"
    )


def _top_flash_candidates(flashes: DataFrame, count: int) -> DataFrame:
    """Prune flashes that cannot be in their hour's top ``count``, without shuffling flash rows.

    The maxima of ``count`` hash buckets belong to ``count`` distinct flashes, even with duplicate
    rows. The smallest of these maxima is therefore a lower bound on the energy of the top flashes.
    """
    bucket_maxima = flashes.groupBy(
        "hour_start", hash_bucket(8 * count, *FLASH_KEY)
    ).agg(F.max("energy").alias("peak"))
    threshold = get(sort_array(collect_list("peak"), asc=False), count - 1)
    thresholds = broadcast_if_small(
        bucket_maxima.groupBy("hour_start").agg(threshold.alias("bar"))
    )
    return (
        flashes.join(thresholds, "hour_start")
        .filter(col("bar").isNull() | (col("energy") >= col("bar")))
        .drop("bar")
    )
