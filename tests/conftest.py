"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.plans.environment import Environment, Locations
from kerbline.session import LOCAL_DISK_SETTINGS, build_session
from kerbline.sources.datasets import from_records
from kerbline.streaming.tables import StreamTable
from kerbline.workspace import Workspace, temporary_workspaces
from tests.odd_data import build_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        **LOCAL_DISK_SETTINGS,
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Run outside UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def scratch_space() -> Iterator[None]:
    with temporary_workspaces():
        yield


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("odd"), build_edge_case_datasets())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema or DDL string and rows as tuples or dicts."""

    def create_df(schema: StructType | str, *rows: tuple | dict) -> DataFrame:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return from_records(spark, records, schema)

    return create_df


@pytest.fixture
def name() -> str:
    """Return a catalog name unique to this test."""
    return f"test_{uuid.uuid4().hex[:10]}"


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def environment(spark, tmp_path, name) -> Environment:
    return Environment(spark, name, Locations.under(str(tmp_path))).set_up()


@pytest.fixture
def stream_table(spark, tmp_path, name) -> Callable[[str], StreamTable]:
    """Return a factory for a flow's source and sink tables."""
    return lambda suffix: StreamTable(
        spark,
        f"{name}_{suffix}",
        str(tmp_path / suffix),
        str(tmp_path / "checkpoints" / suffix),
    )


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder
