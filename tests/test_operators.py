"""Tests for operators on hot keys and large groups, with limits lowered to exercise distributed paths."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from brontide import intermediates
from brontide.operators import skew
from brontide.operators.audits import discarded_rows
from brontide.operators.energy import strongest_per_hour
from brontide.operators.maps import sample_frames, with_geometry
from brontide.operators.ordering import number_rows, running_total
from brontide.operators.profiling import QUARTILES
from brontide.operators.quantiles import exact_quantiles
from brontide.operators.series import join_on_time
from brontide.queries import maps, series
from brontide.queries.common import read_points
from brontide.queries.sql import get_statement
from brontide.schemas import MEASURES, series_schema
from tests.support.brute_force import points_in
from tests.support.compare import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    to_table,
)
from tests.support.tables import at, make_dataframe


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(intermediates, "BROADCAST_ROWS", 0)


def test_tiled_join_spreads_hot_timestamp_across_partitions(spark, either_join):
    lons = [1.0] * 40 + [None, *map(float, range(30))]
    lats = [2.0] * 25 + [None, 3.0]
    lon_df, lat_df = (
        make_dataframe(
            spark,
            [(at(0), value) for value in values] + [(at(1), 7.0), (None, 8.0)],
            schema,
        )
        for values, schema in (
            (lons, "ts_date timestamp, lon double"),
            (lats, "ts_date timestamp, lat double"),
        )
    )
    joined_df = join_on_time(lon_df, lat_df, tile_rows=8)
    assert_rows_equal(joined_df, [(at(1), 7.0, 7.0), *product([at(0)], lons, lats)])
    max_partition_size = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < len(lons) * len(lats) / 4


def test_tied_rows_get_consecutive_row_numbers(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        least("id", lit(100)).alias("value")
    )
    expected = [(min(index, 100), index + 1) for index in range(5000)]
    assert_rows_equal(number_rows(df, ["value"], "seq"), expected)


def test_positions_are_sorted_by_sequence_number(spark, realistic_dir):
    seq_numbers = to_table(series.positions_in_time_order(spark, realistic_dir))[
        "seq"
    ].to_pylist()
    assert seq_numbers == list(range(1, len(seq_numbers) + 1))


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(300).withColumn("odd", col("id") % 2)
    expected = [(n, n % 2, sum(range(n % 2, n + 1, 2))) for n in range(300)]
    assert_rows_equal(running_total(df, ["odd"], "id", "id", "total"), expected)


def test_quantiles_are_exact_for_any_distribution(spark, either_join):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=30_001),
        "narrow": 1.7e9 + rng.random(20_000),
        "heavy tail": rng.standard_cauchy(20_000) ** 5,
        "one hot value": np.where(rng.random(20_002) < 0.4, 0.5, rng.random(20_002)),
        "two values": np.repeat([-1.0, 1e300], 5_000),
        "small": np.array([0.0, 1.0, 4.0, 5.0]),
    }
    samples = pd.concat(
        pd.DataFrame({"name": name, "x": values}) for name, values in groups.items()
    )
    result = exact_quantiles(spark.createDataFrame(samples), ["name"], "x", QUARTILES)
    actual = {name: quartiles for name, *quartiles in result.collect()}
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-15
        )


def test_strongest_per_hour_ignores_duplicate_flashes(spark, either_join):
    flashes = [(at(index), float(index), "a.nc", index) for index in range(500)]
    series_dfs = (
        make_dataframe(spark, flashes + flashes[-1:] * 300, series_schema(measure))
        for measure in MEASURES
    )
    result = strongest_per_hour(*series_dfs, count=3).select("seq", "row_idx", "lon")
    assert_rows_equal(result, [(1, 499, 499.0), (2, 498, 498.0), (3, 497, 497.0)])


def test_salted_join_does_not_drop_or_duplicate_hot_key_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10_000)
    df = spark.range(0, 400_000, numPartitions=16).withColumn(
        "key", least("id", lit(9))
    )
    joined_df = skew.salted_join(df, df.groupBy("key").count(), ["key"], "count")
    counts_match_df = joined_df.groupBy("key").agg(count("*") == F.max("count"))
    assert_rows_equal(counts_match_df, product(range(10), [True]))


@pytest.mark.parametrize("rows_per_salt", [100, skew.ROWS_PER_SALT])
def test_discarded_rows_for_hot_timestamp_reference_retained_row(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    flashes = [(at(0), 1.0, "a.nc", index) for index in range(3000)]
    lon_df = make_dataframe(
        spark, [*flashes, flashes[0], (at(1), 1.0, "b.nc", 0)], series_schema("lon")
    )
    result = discarded_rows({"lon": lon_df}).select(
        "row_idx", "discarded", "kept_row_idx", "reason"
    )
    shared_time_rows = [(index, 1, 0, "shared_time") for index in range(1, 3000)]
    assert_rows_equal(result, [(0, 1, 0, "reloaded"), *shared_time_rows])


def test_salted_join_scales_partitions_beyond_session_default(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000, raising=False)
    df = spark.range(0, 20_000, numPartitions=4).withColumn("key", col("id") % 10_000)
    joined_df = skew.salted_join(df, df.groupBy("key").count(), ["key"], "count")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1_500


def test_duplicate_counts_are_aggregated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    flashes = [(at(0), 1.0, "b.nc", 0)] * 50 + [(at(0), 1.0, "a.nc", 7)] * 3
    lon_df = make_dataframe(
        spark, flashes + [(at(1), 1.0, "c.nc", 0)] * 2, series_schema("lon")
    )
    result = discarded_rows({"lon": lon_df}).select(
        "source_file", "discarded", "kept_file"
    )
    assert_rows_equal(
        result, [("a.nc", 2, "a.nc"), ("b.nc", 50, "a.nc"), ("c.nc", 1, "c.nc")]
    )


def test_wkt_does_not_use_scientific_notation(spark):
    points_df = make_dataframe(
        spark, [(1e-7, -0.5), (1e15, 12.3456789)], "lon double, lat double"
    )
    assert_rows_equal(
        with_geometry(points_df).select("wkt", "srid"),
        [
            ("POINT (0.000000 -0.500000)", 4326),
            ("POINT (1000000000000000.000000 12.345679)", 4326),
        ],
    )


def test_point_layer_contains_all_points(spark, filled_dir):
    layer = (
        to_table(maps.point_layer(spark, filled_dir)).to_pandas().sort_values("ts_date")
    )
    points = points_in(filled_dir)
    assert list(layer.ts_date) == list(points.ts_date)
    wkt_coords = layer.wkt.str.extract(r"^POINT \((-?\d+\.\d+) (-?\d+\.\d+)\)$").astype(
        float
    )
    np.testing.assert_allclose(wkt_coords, points[["lon", "lat"]], rtol=0, atol=1e-6)


def test_frame_samples_are_representative_and_deterministic(spark, realistic_dir):
    sample_df = maps.frame_plot_sample(spark, realistic_dir)
    assert_rows_equal(
        sample_frames(read_points(spark, realistic_dir).repartition(7)),
        collect_sorted_rows(sample_df),
    )
    samples_by_hour = to_table(sample_df).to_pandas().groupby("hour_start")
    for hour, points in points_in(realistic_dir).groupby("hour_start"):
        sample = samples_by_hour.get_group(hour)
        assert sorted(sample.pick_no) == list(range(1, min(len(points), 500) + 1))
        assert set(sample.frame_points) == {len(points)}
        assert sample.ts_date.is_unique and len(sample.merge(points)) == len(sample)
        for column in ("ts_date", "lon", "lat"):
            population = np.sort(points[column])
            counts_below = (
                np.sort(dataset[column]).searchsorted(population)
                for dataset in (sample, points)
            )
            ecdfs = [
                counts / len(dataset)
                for counts, dataset in zip(counts_below, (sample, points))
            ]
            assert np.abs(np.subtract(*ecdfs)).max() < 0.1


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    rows = run_sql(get_statement("reported_values"), data_dir).to_pandas().dropna()
    daily_values = rows.groupby(["series", rows.ts_date.dt.date]).value
    result = collect_sorted_rows(series.series_quartiles_approx(spark, data_dir))
    assert len(result) == len(daily_values)
    for name, day, n, minimum, *quartiles, maximum in result:
        values = np.sort(daily_values.get_group((name, day)))
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        for p, estimate in zip(QUARTILES.values(), quartiles):
            low, high = np.clip(
                [np.floor((p - 0.001) * n) - 1, np.ceil((p + 0.001) * n)], 0, n - 1
            )
            assert values[int(low)] <= estimate <= values[int(high)]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = (
        run_sql(get_statement("stacked_series"), data_dir)
        .to_pandas()
        .dropna(subset="ts_date")
    )
    by_day = rows.assign(period=rows.ts_date.dt.strftime("%F"))
    overall = rows.assign(period="all")
    periods = pd.concat([by_day, overall]).groupby(["series", "period"])
    result = collect_sorted_rows(series.series_distinct_approx(spark, data_dir))
    assert len(result) == len(periods)
    for name, period, row_count, *estimates in result:
        group = periods.get_group((name, period))
        assert row_count == len(group)
        exact_counts = [group.ts_date.nunique(), group.source_file.nunique()]
        assert estimates == pytest.approx(exact_counts, rel=0.03)
