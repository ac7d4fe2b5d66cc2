"""Check approximate and non-deterministic queries against exact results, within error bounds."""

import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.models import day_profiles, flow_forecast, road_categories
from kerbline.operators.profiling import frequent_values
from kerbline.operators.refining import build_gold_traffic
from kerbline.queries import analytics, audits, files, streams, table_writes
from kerbline.queries.shared_sql import GOLD_ROWS
from kerbline.schemas import BRONZE_TRAFFIC
from kerbline.sources.datasets import read_dataset
from tests.comparing import to_multiset, connect_duckdb, to_tuples
from tests.odd_data import count

DAYTIME_COUNTS_SQL = (
    f"(FROM ({GOLD_ROWS}) WHERE count_point_id <> 0 AND hour BETWEEN 7 AND 18)"
)


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    return to_tuples(connect_duckdb(data_dir).sql(sql).to_arrow_table())


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_reference_query(
        data_dir,
        """SELECT region_id, year, count(*), count(DISTINCT record_id),
            count(DISTINCT count_point_id), count(DISTINCT road_name)
        FROM traffic_counts GROUP BY ALL""",
    )
    rows = audits.approx_distinct_by_region_year(spark, data_dir).collect()
    estimates = {row[:3]: row[3:] for row in rows}
    assert estimates == {
        exact[:3]: pytest.approx(exact[3:], rel=0.05) for exact in exact_rows
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sorted_values = dict(
        run_reference_query(
            data_dir,
            f"""SELECT road_category_id, list_sort(list(vehicle_intensity))
            FROM ({GOLD_ROWS}) WHERE link_length_km <> 0 GROUP BY ALL""",
        )
    )
    rows = analytics.approx_intensity_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in sorted_values.items()
    }
    for category, row_count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row_count) + 1, row_count)
            assert (
                sorted_values[category][min_rank - 1]
                <= estimate
                <= sorted_values[category][max_rank - 1]
            )


def test_frequent_roads_include_all_heavy_hitters_and_exclude_rare_roads(
    spark, data_dir
):
    sql = "SELECT road_name, count(*) FROM traffic_counts WHERE road_name NOTNULL GROUP BY ALL"
    exact_counts = dict(run_reference_query(data_dir, sql))
    total = sum(exact_counts.values())
    rows = audits.approx_frequent_roads(spark, data_dir).collect()
    assert {row[0] for row in rows} >= {
        road for road in exact_counts if exact_counts[road] >= total * 0.005
    }
    for road, estimate, reported_total in rows:
        assert (
            exact_counts[road] >= total * 0.0025 >= abs(estimate - exact_counts[road])
        )
        assert reported_total == total


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(200_000)
    name_col = F.when(F.col("id") % 200 == 0, "barely").when(
        F.col("id") % 500 == 1, "rare"
    )
    df = ids_df.select(name_col.otherwise(F.col("id").cast("string")).alias("name"))
    ((value, estimate, _),) = frequent_values(df, "name", 0.005).collect()
    assert value == "barely" and abs(estimate - 1000) <= 250
    assert frequent_values(df.filter("name IS NULL"), "name", 0.005).isEmpty()


def test_dedup_with_expiring_state_keeps_distinct_rows_and_drops_recent_duplicates(
    spark, data_dir
):
    def group_extract_times(df) -> dict[tuple, list[datetime]]:
        times_by_row = defaultdict(list)
        for *values, extract_time in to_multiset(df).elements():
            times_by_row[tuple(values)].append(extract_time)
        return times_by_row

    input_times = group_extract_times(read_dataset(spark, data_dir, "traffic_counts"))
    output_times = group_extract_times(
        streams.stream_dedup_expiring_state(spark, data_dir)
    )
    assert output_times.keys() == input_times.keys()
    for row, times in output_times.items():
        assert len(set(times)) == len(times) and set(times) <= set(input_times[row])
        assert len(times) == 1 or max(input_times[row]) - min(
            input_times[row]
        ) >= timedelta(days=90)


def test_preview_returns_ten_rows_from_table(spark, data_dir):
    preview = to_multiset(table_writes.employment_head_rows(spark, data_dir))
    assert preview.total() == 10 and preview <= to_multiset(
        run_reference_query(data_dir, "FROM employment")
    )


def test_file_inventory_matches_files_on_disk(spark, data_dir):
    csv_by_id = dict(
        run_reference_query(data_dir, "SELECT file_id, csv_text FROM traffic_files")
    )
    inventory = files.file_inventory(spark, data_dir).collect()
    assert sorted(row.file_id for row in inventory) == sorted(csv_by_id)
    for file_id, file_path, size_bytes, modified_at in inventory:
        path = Path(re.sub("^file:", "", file_path))
        assert (
            path.read_bytes() == f"{csv_by_id[file_id].removesuffix('\n')}\n".encode()
        )
        assert size_bytes == path.stat().st_size
        assert (
            modified_at
            == f"{datetime.fromtimestamp(int(path.stat().st_mtime), UTC):%F %T}"
        )


class TestForecast:
    def test_beats_median_baseline_on_holdout_year(self, spark, medium_data):
        sql = f"""SELECT count_point_id, hour, avg(motor_vehicles_count)
            FROM {DAYTIME_COUNTS_SQL} WHERE year = 2023 GROUP BY ALL"""
        actual_flows = {
            row[:2]: row[2] for row in run_reference_query(medium_data, sql)
        }
        sql = f"SELECT median(motor_vehicles_count) FROM {DAYTIME_COUNTS_SQL} WHERE year BETWEEN 1 AND 2022"
        ((median,),) = run_reference_query(medium_data, sql)
        rows = analytics.hourly_flow_forecast(spark, medium_data).collect()
        assert {row[:2]: row.actual_flow for row in rows} == pytest.approx(actual_flows)
        mae = np.mean([abs(row.actual_flow - row.predicted_flow) for row in rows])
        assert mae <= 0.4 * np.mean(
            [abs(flow - median) for flow in actual_flows.values()]
        )

    def test_holdout_counts_do_not_leak_into_predictions(
        self, spark, odd_data, workspace
    ):
        gold_df = build_gold_traffic(read_dataset(spark, odd_data, "traffic_counts"))
        flow = F.col("motor_vehicles_count")
        perturbed_df = gold_df.withColumn(
            "motor_vehicles_count",
            F.when(F.col("year") >= 2023, flow * 9).otherwise(flow),
        )
        results = (
            flow_forecast.backtest(df, 2023, workspace)
            for df in (gold_df, perturbed_df)
        )
        original, perturbed = (
            {row[:2]: row[3] for row in result.forecasts.collect()}
            for result in results
        )
        assert original == pytest.approx(perturbed)
        assert all(0 <= forecast < math.inf for forecast in original.values())

    def test_predicts_zero_without_training_data(self, frame, workspace):
        result = flow_forecast.backtest(
            build_gold_traffic(frame(BRONZE_TRAFFIC, count())), 2021, workspace
        )
        assert to_multiset(result.forecasts) == {(10, 8, 140.0, 0.0): 1}
        assert (result.model_error, result.baseline_error) == (140.0, None)


class TestRoadCategories:
    def test_is_accurate_on_unseen_count_points(self, spark, medium_data):
        rows = analytics.road_category_prediction(spark, medium_data).collect()
        sql = """SELECT count_point_id FROM traffic_counts WHERE count_point_id NOTNULL GROUP BY ALL
            HAVING coalesce(min(year), 2021) >= 2021 OR count(road_category_id) = 0"""
        assert to_multiset(row[:1] for row in rows) == to_multiset(
            run_reference_query(medium_data, sql)
        )
        assert (
            np.mean(
                [
                    actual == predicted
                    for _, actual, predicted in rows
                    if actual is not None
                ]
            )
            > 0.85
        )

    def test_predicts_known_category_for_point_with_null_counts(self, frame, workspace):
        null_row = dict.fromkeys(BRONZE_TRAFFIC.names) | {"count_point_id": 2}
        traffic_df = frame(
            BRONZE_TRAFFIC,
            count(road_category_id=2**60 + 1),
            count(road_category_id=2**61),
            null_row,
        )
        result = road_categories.evaluate(traffic_df, 2022, workspace)
        assert (to_multiset(result.predictions), result.accuracy) == (
            {(2, None, 2**60 + 1): 1},
            None,
        )
        untrained_df = road_categories.evaluate(traffic_df, 2000, workspace).predictions
        assert to_multiset(untrained_df) == to_multiset(
            [(2, None, None), (10, 2**60 + 1, None)]
        )


class TestDayProfiles:
    def test_clusters_explain_most_variance(self, spark, medium_data):
        sql = f"""SELECT count_point_id, list(flow ORDER BY hour)
            FROM (SELECT count_point_id, hour, avg(motor_vehicles_count) AS flow
                FROM {DAYTIME_COUNTS_SQL} GROUP BY ALL)
            GROUP BY ALL HAVING count(*) = 12 AND sum(flow) > 0"""
        hourly_flows = {
            point: np.array(flows)
            for point, flows in run_reference_query(medium_data, sql)
        }
        rows = analytics.count_point_profile_clusters(spark, medium_data).collect()
        assert {row[0]: row[1] for row in rows} == pytest.approx(
            {point: flows.sum() for point, flows in hourly_flows.items()}
        )

        def sum_squared_deviations(members) -> float:
            profiles = np.array(
                [hourly_flows[point] / day_flow for point, day_flow, _ in members]
            )
            return ((profiles - profiles.mean(axis=0)) ** 2).sum()

        within_cluster_sse = sum(
            sum_squared_deviations(row for row in rows if row.cluster_no == i)
            for i in range(4)
        )
        assert within_cluster_sse <= 0.35 * sum_squared_deviations(rows)

    def test_identical_profiles_share_cluster_regardless_of_volume(
        self, frame, workspace
    ):
        hourly_counts = [
            (point, hour, point * hour) for point in (1, 8) for hour in range(7, 19)
        ]
        gold_df = frame(
            "count_point_id long, hour int, motor_vehicles_count long",
            *hourly_counts,
            (3, 7, 5),
        )
        clustered_df = day_profiles.cluster_profiles(
            day_profiles.build_day_profiles(gold_df), workspace
        )
        assert to_multiset(clustered_df.drop("profile")) == to_multiset(
            [(1, 150.0, 0), (8, 1200.0, 0)]
        )
