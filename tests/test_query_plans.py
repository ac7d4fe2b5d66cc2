"""Test the physical plan properties that determine whether jobs scale."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.edits import latest_per_key, merging
from kerbline.operators.joins import lookup_join
from kerbline.queries import (
    all_queries,
    analytics,
    audits,
    files,
    layers,
    table_writes,
    versions,
)
from kerbline.session import overriding
from kerbline.sources.headed_csv import headed_csv
from kerbline.sources.landing import list_landed_files
from kerbline.streaming import dedup
from kerbline.streaming.flows import run_flows
from kerbline.streaming.joins import join_batch
from kerbline.tables.folders import append_files


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df: DataFrame) -> str:
        with overriding(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_record_range_filter_is_pushed_down(spark, small_data, plan_of):
    plan = plan_of(layers.silver_record_range(spark, small_data))
    assert (
        "GreaterThanOrEqual(record_id,37086), LessThanOrEqual(record_id,37096)" in plan
    )


def test_time_travel_version_filter_is_pushed_down(spark, small_data, plan_of):
    plan = plan_of(versions.as_of_version(spark, small_data))
    (scan,) = re.findall(r"FileScan.*employment_changes.*", plan)
    assert "LessThanOrEqual(version_no,4)" in scan


def test_queries_prune_unused_columns(spark, small_data, plan_of):
    def get_scanned_columns(query) -> set[str]:
        schemas = re.findall(
            r"ReadSchema: struct<(.*)>", plan_of(query(spark, small_data))
        )
        return set(re.findall(r"(\w+):", " ".join(schemas)))

    assert get_scanned_columns(table_writes.merge_preview) == {"line_number"}
    assert get_scanned_columns(audits.traffic_late_rows) == {
        "count_date",
        "extract_time",
    }
    assert "content" not in get_scanned_columns(files.file_inventory)


@pytest.mark.parametrize(
    "query", [analytics.gold_flow_outliers, analytics.gold_region_year_rollup]
)
def test_queries_reusing_gold_rows_scan_source_once(spark, medium_data, plan_of, query):
    assert plan_of(query(spark, medium_data)).count("FileScan") == 1


def test_each_log_line_is_parsed_once(spark, small_data, plan_of):
    assert (
        plan_of(files.log_small_file_report(spark, small_data)).count("parseJson") == 1
    )


def test_csv_records_are_mapped_to_headers_in_one_scan_without_sort(
    spark, landing, plan_of
):
    (landing / "a.csv").write_text("a,b\n1,2\n")
    (landing / "b.csv").write_text("b\n3\n")
    with headed_csv(list_landed_files(spark, str(landing))) as csv_files:
        plan = plan_of(csv_files.read(csv_files.text_schema()))
    assert len(re.findall("FileScan (csv|text)", plan)) == 1
    assert not re.search("Sort|Exchange hash|content", plan.replace(str(landing), ""))


def test_csv_files_with_common_headers_are_read_without_shuffle(
    spark, landing, plan_of
):
    for index in range(200):
        (landing / f"{index}.csv").write_text("a,b\n1,2\n" if index % 2 else "b\n3\n")
    with (
        overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        headed_csv(list_landed_files(spark, str(landing))) as csv_files,
    ):
        plan = plan_of(csv_files.read(csv_files.text_schema()))
    assert plan.count("FileScan csv") == 2
    assert not re.search("Join|Exchange|from_json", plan)


def test_dedup_computes_and_broadcasts_matching_hashes_once(spark, workspace, plan_of):
    df = spark.range(100).withColumn("note", F.hex("id"))
    incoming_df, existing_df = (
        workspace.materialize(df.filter(predicate))
        for predicate in ("id >= 40", "id < 60")
    )
    unseen_df = dedup._unseen(incoming_df, existing_df.filter("id >= 40"), df.columns)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(unseen_df)
    assert (plan.count("- BroadcastExchange"), plan.count("- ReusedExchange")) == (1, 2)
    assert "InMemoryTableScan" not in plan
    assert sorted(row.id for row in unseen_df.collect()) == list(range(60, 100))


def test_window_group_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    df = spark.range(100).select((F.col("id") % 2).alias("key"), "id")
    for ranked_df in (
        latest_per_key(df, ["key"], ["id"]),
        analytics.gold_busiest_count_points(spark, small_data),
    ):
        assert re.search(r"WindowGroupLimit.*Partial", plan_of(ranked_df))


def test_merge_with_small_source_does_not_shuffle_target(spark, plan_of):
    target_df = spark.range(50_000).withColumn("payload", F.hex("id"))
    source_df = spark.range(5).withColumn("payload", F.bin("id"))
    with (
        overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}),
        merging(target_df, source_df, "id") as merged,
    ):
        plan = plan_of(merged.rows)
    assert "Exchange" not in plan[: plan.index("Range (0, 50000")]


class TestHotKeysWhenNothingIsSmallEnoughToBroadcast:
    @pytest.fixture
    def rows(self, spark) -> Iterator[DataFrame]:
        skew_join_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
        with overriding(spark, skew_join_conf):
            yield spark.range(60_000).select(
                F.greatest("id", F.lit(50_000)).alias("key"), "id"
            )

    def test_lookup_join_uses_skew_join_where_native_join_does_not(self, rows, plan_of):
        counts_df = rows.groupBy("key").count()
        assert "skew=true" not in plan_of(rows.join(counts_df, "key", "left"))
        assert "skew=true" in plan_of(lookup_join(rows, counts_df, ["key"]))

    def test_merge_handles_skew_on_either_side(self, rows, plan_of):
        small_df = rows.filter("id BETWEEN 50000 AND 50009")
        for target_df, source_df in ((rows, small_df), (small_df, rows)):
            with merging(target_df, source_df, "key") as merged:
                assert "skew=true" in plan_of(merged.rows)

    def test_stream_stream_join_handles_skew(self, rows, plan_of):
        small_df = rows.filter("id BETWEEN 50000 AND 50009").toDF("key", "road_id")
        assert "skew=true" in plan_of(join_batch(rows, small_df, ["key"]))

    def test_batch_handlers_run_with_aqe_enabled(self, rows, stream_table):
        source = stream_table("source").create(rows.schema)
        aqe_settings = []
        append_files(rows, source.path)

        def record_aqe_setting(batch_df: DataFrame, _: int) -> None:
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

        run_flows(stream_table("target").handling(source.stream(), record_aqe_setting))
        assert aqe_settings == ["true"]


@pytest.mark.parametrize(
    "query_name",
    [
        "approx_frequent_roads",
        "gold_road_type_summary",
        "history_integrity_check",
        "industry_totals_by_version",
        "landing_file_audit",
        "row_lifetimes",
        "traffic_late_rows",
    ],
)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    spark, small_data, plan_of, query_name
):
    plan = plan_of(all_queries()[query_name](spark, small_data))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)
