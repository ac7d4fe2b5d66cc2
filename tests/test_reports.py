"""Test reports on small inputs against manually calculated results."""

import json
from datetime import date

import pytest
from pyspark.sql.types import StructType

from kerbline.operators.refining import build_gold_traffic
from kerbline.reports import loads, traffic
from kerbline.reports.deliveries import find_header_mismatches
from kerbline.reports.write_logs import find_expired_files, summarize_logged_versions
from kerbline.schemas import BRONZE_TRAFFIC, DELIVERIES, ROADS
from kerbline.sources.write_logs import flatten_entries, parse_entries
from tests.comparing import to_multiset
from tests.odd_data import count, files, make_road_row, parse_utc

DAY_MILLIS = 86_400_000


@pytest.fixture
def gold(frame):
    return lambda *rows: build_gold_traffic(frame(BRONZE_TRAFFIC, *rows))


@pytest.fixture
def entries(frame):
    return lambda *lines: flatten_entries(
        parse_entries(frame("line string", *zip(lines)), "line")
    )


def make_log_line(version: int, **action: dict) -> str:
    return json.dumps({"table": "t", "version": version, **action})


class TestTraffic:
    """The default row has 140 motor vehicles, including 100 cars and 3 EVs, on a 2 km link."""

    def test_daily_flow_averages_only_complete_days(self, gold):
        first_day = [count(hour=hour) for hour in range(7, 19)] + [
            count(hour=7, cars_and_taxis=120)
        ]
        second_day = [
            count(count_date="2021-05-05", hour=h, cars_and_taxis=0)
            for h in range(7, 19)
        ]
        partial_day = [
            count(count_date="2021-05-06", hour=hour) for hour in range(7, 18)
        ]
        report = traffic.compute_daily_flow_by_year(
            gold(*first_day, *second_day, *partial_day)
        )
        assert to_multiset(report) == to_multiset(
            [(10, "N", 2021, 2, (1690 + 480) / 2)]
        )

    def test_rollup_sums_counts_and_excludes_zero_length_links_from_average(self, gold):
        gold_df = gold(
            count(),
            count(year=2022, link_length_km=1.0),
            count(region_id=2, link_length_km=0.0),
        )
        assert to_multiset(traffic.rollup_by_region_year(gold_df)) == to_multiset(
            [
                ("region_year", 1, 2021, 1, 140, 3, 70.0),
                ("region_year", 1, 2022, 1, 140, 3, 140.0),
                ("region_year", 2, 2021, 1, 140, 3, None),
                ("region", 1, None, 2, 280, 6, 105.0),
                ("region", 2, None, 1, 140, 3, None),
                ("total", None, None, 3, 420, 9, 105.0),
            ]
        )

    def test_road_type_is_derived_from_category(self, gold, frame):
        gold_df = gold(
            count(), count(hour=9), count(road_category_id=2), count(road_category_id=3)
        )
        roads_df = frame(
            ROADS, make_road_row(), make_road_row(road_category_id=2, road_category="M")
        )
        assert to_multiset(
            traffic.summarize_by_road_type(gold_df, roads_df)
        ) == to_multiset(
            [
                ("Major", 2021, 2, 280, 20, 100),
                ("Minor", 2021, 1, 140, 10, 50),
                ("NA", 2021, 1, 140, 10, 50),
            ]
        )

    def test_previous_share_is_null_when_prior_year_is_missing(self, gold):
        gold_df = gold(count(year=2020), count(ev_car=62), count(year=2023))
        report = traffic.compute_electric_share_trend(gold_df)
        assert to_multiset(
            report.select("year", "electric_share", "previous_share")
        ) == to_multiset(
            [(2020, 3 / 140, None), (2021, 0.315, 3 / 140), (2023, 3 / 140, None)]
        )

    def test_ties_are_broken_by_lowest_count_point_id_and_earliest_hour(self, gold):
        off_peak_row = count(hour=7, cars_and_taxis=0)
        gold_df = gold(count(), count(hour=9), off_peak_row, count(count_point_id=11))
        assert to_multiset(
            traffic.find_busiest_count_points(gold_df, top=1)
        ) == to_multiset([(1, 1, 10, 70.0, 3)])
        expected_peaks = [(10, "N", 8, 140.0, 3), (11, "N", 8, 140.0, 1)]
        assert to_multiset(traffic.find_peak_hours(gold_df)) == to_multiset(
            expected_peaks
        )

    def test_outliers_exceed_five_times_the_median(self, gold):
        car_counts = [100, 100, 100, 660, 661]
        gold_df = gold(
            *(
                count(record_id=n, cars_and_taxis=car_count)
                for n, car_count in enumerate(car_counts)
            )
        )
        report = traffic.find_flow_outliers(gold_df).select(
            "record_id", traffic.FLOW_COLUMN, "median_flow"
        )
        assert to_multiset(report) == to_multiset([(4, 701, 140.0)])


class TestLoads:
    def test_corrections_exclude_unchanged_redeliveries(self, frame):
        june, july, august = (
            parse_utc(f"2021-0{month}-03T02:00") for month in (6, 7, 8)
        )
        bronze_df = frame(
            BRONZE_TRAFFIC,
            count(extract_time=june),
            count(extract_time=july),
            count(extract_time=august, road_name=None, cars_and_taxis=90),
        )
        correction = (1, august, july, "road_name,cars_and_taxis", -10)
        assert to_multiset(loads.find_corrections(bronze_df)) == to_multiset(
            [correction]
        )

    def test_missing_hours_lists_only_incomplete_days(self, frame):
        complete_day = [
            count(direction_of_travel="S", hour=hour) for hour in range(7, 19)
        ]
        partial_day = [count(hour=hour) for hour in (*range(8, 12), *range(13, 18), 99)]
        bronze_df = frame(
            BRONZE_TRAFFIC, *complete_day, *partial_day, count(count_date="04/05/2021")
        )
        assert to_multiset(loads.missing_hours(bronze_df)) == to_multiset(
            [(10, "N", date(2021, 5, 4), "7,12,18")]
        )

    def test_headers_are_compared_by_position(self, frame):
        contents = "Road ID,NAME\n1,a", "\nName,Road ID,More\n", "road_id"
        deliveries_df = frame(
            DELIVERIES, *files(*(("04T10:00", content) for content in contents))
        )
        schema = StructType.fromDDL("road_id int, name string")
        assert to_multiset(
            find_header_mismatches(deliveries_df, schema)
        ) == to_multiset(
            [
                (9, 1, "road_id", "Name"),
                (9, 2, "name", "Road ID"),
                (9, 3, None, "More"),
                (10, 2, "name", None),
            ]
        )


class TestWriteLogs:
    def test_duplicate_log_lines_are_counted_once(self, entries):
        add_line = make_log_line(
            0, add={"path": "a", "size": 10, "stats": {"numRecords": 3}}
        )
        commit_line = make_log_line(
            0, commitInfo={"timestamp": DAY_MILLIS, "operation": "WRITE"}
        )
        no_size_line = make_log_line(0, add={"path": "b"})
        remove_line = make_log_line(1, remove={"path": "a"})
        lines = add_line, add_line, no_size_line, commit_line, remove_line
        assert to_multiset(summarize_logged_versions(entries(*lines))) == to_multiset(
            [
                ("t", 0, parse_utc("1970-01-02"), "WRITE", 2, 0, 10, 3),
                ("t", 1, None, None, 0, 1, 0, 0),
            ]
        )

    def test_files_expire_one_week_after_removal_unless_added_again(self, entries):
        removal_days = {"old": 3, "recent": 4, "back": 1}
        lines = [
            make_log_line(0, add={"path": path, "size": 10}) for path in removal_days
        ]
        for path, day in removal_days.items():
            lines.append(
                make_log_line(
                    1, remove={"path": path, "deletionTimestamp": day * DAY_MILLIS}
                )
            )
        report = find_expired_files(
            entries(*lines, make_log_line(2, add={"path": "back"})), "1970-01-11"
        )
        assert to_multiset(report) == to_multiset(
            [("t", "old", 10, parse_utc("1970-01-04"))]
        )

    def test_duplicate_json_keys_are_not_treated_as_malformed(self, entries):
        line = (
            '{"table":"s","table":"t","version":1,"add":{"path":"a","size":1,"size":2}}'
        )
        entries_df = entries(line, line[:-1], f"{line} x", '{"x":1,"x":2}', "{'x':1}")
        assert to_multiset(
            entries_df.select("action", "table_name", "version_no", "size_bytes")
        ) == {
            ("add", "t", 1, 2): 1,
            ("other", None, None, None): 1,
            ("malformed", None, None, None): 3,
        }
