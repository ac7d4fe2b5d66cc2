"""Small edge-case datasets. All data, including the malformed text, is synthetic."""

import itertools
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline import schemas

NAN = float("nan")
INT_MAX = 2**31 - 1


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def count(**overrides) -> dict:
    """Build a default bronze traffic row: 140 motor vehicles (3 electric) on 2 km of road."""
    location = (1, "North", "Ashby", "A1", 1, "B1", "B2", 52.5, -1.25, 2.0)
    vehicles = (50, 3, 100, 4, 20, 10, 2, 1)
    values = (
        1,
        10,
        "N",
        2021,
        "2021-05-04",
        8,
        *location,
        *vehicles,
        parse_utc("2021-06-03T02:00"),
    )
    return dict(zip(schemas.BRONZE_TRAFFIC.names, values, strict=True)) | overrides


def make_road_row(**overrides) -> dict:
    """Build a default road statistics row."""
    return (
        dict(zip(schemas.ROADS.names, (1, 1, "TA", 1, "North", 16.0, 10.0, 5e6)))
        | overrides
    )


def line(**overrides) -> dict:
    """Build a default employment row."""
    values = ("Bachelor", 1, 4500, 500, "IT", "Male", "2023-07-12", 1)
    return dict(zip(schemas.EMPLOYMENT.names, values)) | overrides


def files(*deliveries: tuple[str, str]) -> list[dict]:
    """Build file rows from (landing time, CSV text) pairs; times like ``04T10:00`` are in March 2024."""
    return [
        {
            "file_id": file_id,
            "file_name": "feed.csv",
            "landed_at": parse_utc(f"2024-03-{landing_time}"),
            "csv_text": csv_text,
        }
        for file_id, (landing_time, csv_text) in enumerate(deliveries, 8)
    ]


def write_datasets(output_dir: Path, datasets: dict[str, list[dict]]) -> str:
    """Write all twelve datasets to ``output_dir`` as Parquet; omitted datasets are written empty."""
    for name, schema in schemas.DATASETS.items():
        table = pa.Table.from_pylist(datasets.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_edge_case_datasets() -> dict[str, list[dict]]:
    """Build every dataset with edge cases that are rare in or absent from generated data."""
    return {
        "traffic_counts": _build_traffic_counts(),
        "road_stats": _build_road_stats(),
        "employment": _build_employment(),
        "employment_updates": _build_employment_updates(),
        "employment_changes": _build_employment_changes(),
        "employment_commits": _build_employment_commits(),
        "storage_log": _build_storage_log(),
        "traffic_files": _build_traffic_files(),
        "road_files": _build_road_files(),
        "employment_files": _build_employment_files(),
        "population_files": _build_population_files(),
        "population_drift_files": _build_population_drift_files(),
    }


def _build_traffic_counts() -> list[dict]:
    late = parse_utc("2022-06-03T23:30")
    later = parse_utc("2023-02-03T00:30")
    null_row = dict.fromkeys(schemas.TRAFFIC.names)
    road_chain = [
        count(
            record_id=200 + i,
            count_point_id=20 + i,
            road_category_id=2 if i == 0 else 5,
            road_name=f"C{i}",
            start_junction_road_name=f"C{i + 1}",
            end_junction_road_name=None,
        )
        for i in range(12)
    ]
    full_day_counts = [
        count(
            record_id=30,
            count_point_id=point,
            year=year,
            hour=hour,
            cars_and_taxis=point * hour,
        )
        for point, year, hour in itertools.product((40, 41), (2019, 2023), range(7, 19))
    ]
    return [
        *[count()] * 3,
        count(extract_time=late),
        count(extract_time=parse_utc("2021-06-03T02:00:00.000001")),
        *[count(**null_row)] * 2,
        count(**null_row, extract_time=later),
        count(record_id=2, ev_car=None),
        count(record_id=2, ev_car=0),
        count(record_id=2, ev_car=None, hgv_type=4, extract_time=later),
        *(count(record_id=3, link_length_km=km) for km in (None, NAN, NAN, 0.0, -1.5)),
        count(record_id=3, link_length_km=NAN, extract_time=late),
        count(record_id=4, cars_and_taxis=INT_MAX, lgv_type=INT_MAX, ev_car=INT_MAX),
        count(record_id=5, hgv_type=-130, year=2020, local_authority_name="Ashby "),
        *(
            count(record_id=6, region_name=name)
            for name in (None, "Unknown", "", "～", "😀")
        ),
        *(count(record_id=2**53 + i, count_point_id=0, hour=99) for i in (0, 1)),
        *(
            count(record_id=record_id, year=2022)
            for record_id in (-7, 0, 37085, 37086, 37096, 370900)
        ),
        count(record_id=37090, year=2022, extract_time=later),
        count(
            record_id=7,
            year=2023,
            count_point_id=11,
            road_category_id=9,
            extract_time=later,
        ),
        *(
            count(
                record_id=8, count_date=text, direction_of_travel="n", extract_time=late
            )
            for text in (
                "2021-02-30",
                "04/05/2021",
                "2021-5-4",
                "2021-05-04 ",
                "",
                "0000-01-01",
            )
        ),
        *(
            count(record_id=9, count_date=text, extract_time=late)
            for text in ("2021-04-03", "2021-04-04", "2030-01-01", "1500-01-01")
        ),
        *(
            count(record_id=10, end_junction_road_name="😀" * length)
            for length in (255, 256)
        ),
        count(record_id=11, year=None, road_name="x" + " " * 255, road_category_id=0),
        count(
            record_id=12,
            road_name="",
            start_junction_road_name="Lone",
            road_category_id=2,
        ),
        count(
            record_id=13,
            road_name="a1",
            start_junction_road_name="a1",
            end_junction_road_name="",
        ),
        *road_chain,
        *full_day_counts,
    ]


def _build_road_stats() -> list[dict]:
    return [
        *[make_road_row()] * 2,
        make_road_row(road_id=None, road_category="M"),
        make_road_row(road_category=None),
        make_road_row(
            road_id=2,
            road_category_id=2,
            road_category="TM",
            region_id=7,
            region_name="",
        ),
        make_road_row(
            road_id=3, road_category_id=2, road_category="tm", region_name=None
        ),
        make_road_row(
            road_id=4, road_category_id=5, road_category="M", all_motor_vehicles=None
        ),
        make_road_row(
            road_id=4, road_category_id=5, road_category="M", all_motor_vehicles=0.0
        ),
        make_road_row(
            road_id=4, road_category_id=5, road_category="M ", all_motor_vehicles=NAN
        ),
        make_road_row(
            road_id=5, road_category_id=0, road_category="PA", region_id=None
        ),
        make_road_row(
            road_id=6, road_category_id=None, road_category="PM", region_id=8
        ),
        make_road_row(road_id=7, road_category_id=8, road_category="XX"),
        *[dict.fromkeys(schemas.ROADS.names)] * 2,
    ]


def _build_employment() -> list[dict]:
    return [
        *[line()] * 2,
        line(employed=1),
        *[dict.fromkeys(schemas.EMPLOYMENT.names)] * 2,
        *(
            line(line_number=2, education_level=level)
            for level in ("PhD", "Phd", "PhD ", "School")
        ),
        *[line(line_number=3, education_level="High School", dense_rank=5)] * 2,
        line(line_number=4, education_level="high school", dense_rank=2),
        line(line_number=5, education_level=None, industry="Networking", employed=None),
        line(
            line_number=5, education_level="PhD", industry="Networking", employed=None
        ),
        *(
            line(line_number=number, dense_rank=20)
            for number in (99, 101, 101, 102, 2**40, -3)
        ),
        *(
            line(line_number=6, gender=text)
            for text in ("😀" * 10, "x" * 11, "x" + " " * 10)
        ),
        *(
            line(line_number=7, date_inserted=day)
            for day in (None, "", "2023-7-12", "2023-02-29")
        ),
    ]


def _build_employment_updates() -> list[dict]:
    early = parse_utc("2023-11-02T09:00")
    late = parse_utc("2023-11-28T09:00")
    updates = [
        line(employed=None, industry=None, changed_at=early),
        line(line_number=2, employed=2, changed_at=late),
        line(line_number=2, employed=3, changed_at=early),
        *[line(line_number=3, education_level="High School", changed_at=late)] * 2,
        line(
            line_number=4,
            industry="y" * 51,
            date_inserted="12/07/2023",
            changed_at=early,
        ),
        line(line_number=4, changed_at=None),
        line(line_number=5, changed_at=None, max_salary_usd=INT_MAX),
        *[line(line_number=None, industry="Networking", changed_at=early)] * 2,
        *(
            line(line_number=2**41, employed=employed, changed_at=None)
            for employed in (9, 8)
        ),
        line(line_number=50, date_inserted=" 2023-07-12", changed_at=late),
    ]
    return [
        update | {"update_id": update_id}
        for update_id, update in enumerate(updates, -2)
    ]


def _build_employment_changes() -> list[dict]:
    null_row = dict.fromkeys(schemas.EMPLOYMENT.names)
    weights_by_version = [
        (line(), [(1, 3), (2, -1), (7, -2), (20, 1)]),
        (null_row, [(1, 1), (1, 1), (5, 4), (21, -2)]),
        (
            line(line_number=2, industry="Retail"),
            [(2, 1), (3, -1), (3, -1), (8, 1), (20, 1)],
        ),
        (line(line_number=3, employed=None), [(3, 1), (3, -1), (7, 0), (8, 2)]),
        (line(line_number=4, employed=INT_MAX), [(2, -1), (21, 5), (22, 1)]),
    ]
    return [
        row | {"version_no": version, "weight": weight}
        for row, weights in weights_by_version
        for version, weight in weights
    ]


def _build_employment_commits() -> list[dict]:
    commit_times = {
        21: "12-20T00:00",
        0: "11-01T00:00",
        1: "11-02T00:00",
        2: "11-02T00:00",
        3: "12-09T00:00",
        7: "12-08T05:06:44",
        8: "12-13T00:00",
        9: "12-13T00:00:00.000001",
        20: "12-19T00:00",
    }
    return [
        {
            "version_no": version,
            "committed_at": parse_utc(f"2023-{time}"),
            "operation": "WRITE",
        }
        for version, time in commit_times.items()
    ]


def _build_storage_log() -> list[dict]:
    def make_entry(version: object = 1, table: str | None = "t", **actions) -> str:
        return json.dumps(
            {**actions, "version": version, "table": table}, ensure_ascii=False
        )

    add_action = {
        "path": "a",
        "size": 5,
        "modificationTime": 1700000000123,
        "stats": {"numRecords": 7},
    }
    log_lines = [
        *[make_entry(add=add_action)] * 2,
        make_entry(
            2, remove={"path": "a", "deletionTimestamp": 1700000005000, "size": 9}
        ),
        make_entry(3, add=add_action | {"size": 2**24}),
        make_entry(add={"path": "b"}, remove={"path": "a"}),
        make_entry(remove={"path": "b", "deletionTimestamp": 1700000005000}),
        make_entry(remove={"path": "never added"}, add=None),
        *(
            make_entry(table="ü", add={"path": "c", "size": size})
            for size in ("12", 1.5, None, [1])
        ),
        make_entry(table="ü", add={"path": "d", "size": 10**30, "stats": "none"}),
        make_entry("4", add=add_action | {"path": "e"}),
        make_entry(table=None, add=add_action),
        make_entry(add={}),
        make_entry(add="text", commitInfo={"timestamp": -1, "operation": "MERGE"}),
        make_entry(metaData={"format": "parquet", "columns": []}),
        make_entry(Add=add_action),
        make_entry(add=add_action)[:-1],
        make_entry(add=add_action) + " trailing",
        make_entry(add=add_action) * 2,
        f"[{make_entry(add=add_action)}]",
        *("{}", "[]", "null", "7", '"text"', "{'table':'t'}", "", "   ", "{}]"),
    ]
    return [
        {"entry_id": entry_id, "log_line": text}
        for entry_id, text in enumerate(log_lines)
    ]


def _build_traffic_files() -> list[dict]:
    header = ",".join(name.replace("_", " ").title() for name in schemas.TRAFFIC.names)

    def make_record(**overrides) -> str:
        return ",".join(str(count(**overrides)[name]) for name in schemas.TRAFFIC.names)

    numeric_edge_cases = [
        *(
            make_record(year=text)
            for text in ("", " 2021", "2021.0", "n/a", '"1,204"', 2**31, "+2022")
        ),
        *(
            make_record(latitude=text)
            for text in ("12d", "1.2km", "0x1p3", "1e2", "-3", '"4.5"')
        ),
        make_record(record_id=2**63),
    ]
    valid_csv = f"{header}\n{make_record()}\n{make_record()}\n"
    string_edge_case = make_record(
        road_name='"A1, north"', region_name=" Ünï ", local_authority_name='""'
    )
    return files(
        ("06T10:00", valid_csv),
        ("01T10:00", valid_csv),
        ("01T10:00", valid_csv),
        (
            "02T10:00",
            "\r\n".join(
                ["", "  ", header.upper(), *numeric_edge_cases, " ", header, "# end"]
            ),
        ),
        (
            "05T00:00",
            f"{header},road_NAME,\n{string_edge_case}\n{make_record()},extra,,\n7,8\n,\n",
        ),
        ("03T10:00", header),
        ("03T11:00", ""),
        ("07T11:00", "\n \n"),
    )


def _build_road_files() -> list[dict]:
    header = 'Road ID,"Category, id",Road category'
    return files(
        (
            "07T09:00",
            f"{header}\n1,1,TA,1,North,16,10,5e6\n1,1,TA,1,North,16,10,5e6\n,,,,,,,\n",
        ),
        (
            "01T09:00",
            f"{header}\r\n,1,M,?, ,1.2km,,\r\n3,1,TA,1,,1,1,1\r\n4,,PA,1,South",
        ),
    )


def _build_employment_files() -> list[dict]:
    return files(
        (
            "01T09:00",
            'Education_Level,Line_Number,Employed\nPhD,1,n/a,5,"IT, other"\n\nPhD\n',
        ),
        (
            "02T09:00",
            "GENDER,Line_Number,gender,Notes\r\nMale,3000000000,Female,x,y\r\n",
        ),
        ("03T09:00", "dense_rank\n"),
    )


def _build_population_files() -> list[dict]:
    header = "Country,Citizens\n"
    return files(
        (
            "01T09:00",
            f"{header}India,{INT_MAX}\nIndia,{INT_MAX}\nindia,-5\n,7\nChad,many\n",
        ),
        (
            "06T00:00",
            f'{header}India,{INT_MAX + 1}\n"Korea, South",3,x\n India,1\n"",2\nPeru',
        ),
        ("07T09:00", header),
    )


def _build_population_drift_files() -> list[dict]:
    return files(
        ("02T09:00", "\nCITIZENS,country\r\n3000000000,Peru\r\n"),
        (
            "03T09:00",
            "Country,Citizens,citizens\nChad,many,4\nCountry,Citizens,citizens\n,\n",
        ),
        ("03T09:00", "Country,Area_km2,City\n"),
        ("01T09:00", 'Country\n"Korea, South",9\n'),
        ("04T09:00", "Country,Citizens\nMali,1\n"),
        (
            "06T09:00",
            'city,Citizens,Census_Year,CITY\n"Lïma, P",3.5,2020,x\n,,\nOslo\n',
        ),
        (
            "07T09:00",
            "Area_km2,a.b `c`, City,Country\n1e3,9223372036854775808,x,Fiji\n4,1\n",
        ),
        ("07T10:00", ""),
    )
