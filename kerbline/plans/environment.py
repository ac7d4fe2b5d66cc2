"""Layers, tables, landing folders and checkpoints for an environment such as dev or uat."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StructField

from kerbline.schemas import BRONZE_TRAFFIC, ROADS
from kerbline.storage import make_folder
from kerbline.streaming.tables import StreamTable
from kerbline.tables.catalog import create_database

LAYERS = ("bronze", "silver", "gold")
BRONZE_SCHEMAS = {"traffic": BRONZE_TRAFFIC, "roads": ROADS}
FEEDS = tuple(BRONZE_SCHEMAS)

# Bronze traffic tracks each row's source file, and silver traffic tracks which nulls were filled.
FILE_ID, GAPS = "_file_id", "_gaps"
_HIDDEN_COLUMNS = {"raw_traffic": [FILE_ID], "silver_traffic": [GAPS]}


@dataclass(frozen=True)
class Locations:
    """Base storage paths, each containing one subfolder per environment."""

    landing: str
    checkpoints: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return locations that are all subfolders of ``root``."""
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


@dataclass(frozen=True)
class Environment:
    """An environment with one database per layer, named ``<database_prefix><name>_<layer>``."""

    spark: SparkSession
    name: str
    locations: Locations
    database_prefix: str = ""

    def database(self, layer: str) -> str:
        """Return the database name for a layer."""
        return f"{self.database_prefix}{self.name}_{layer}"

    def folder(self, location: str) -> str:
        """Return this environment's folder in the given storage location."""
        return f"{getattr(self.locations, location)}/{self.name}"

    def landing(self, feed: str) -> str:
        """Return the landing folder for a feed's incoming files."""
        return f"{self.folder('landing')}/raw_{feed}"

    def table(self, layer: str, name: str) -> StreamTable:
        """Return the named table in a layer, with its own checkpoint location."""
        return StreamTable(
            self.spark,
            name=f"{self.database(layer)}.{name}",
            path=f"{self.folder(layer)}/{name}",
            checkpoint=f"{self.folder('checkpoints')}/{layer}/{name}",
            hidden=[
                StructField(column, LongType())
                for column in _HIDDEN_COLUMNS.get(name, ())
            ],
        )

    def feed_table(self, layer: str, feed: str) -> StreamTable:
        """Return a feed's table in a layer, such as ``raw_traffic`` or ``gold_roads``."""
        return self.table(layer, f"{'raw' if layer == 'bronze' else layer}_{feed}")

    def set_up(self) -> Self:
        """Create the layer databases, bronze tables and landing folders if they do not exist."""
        for layer in LAYERS:
            create_database(self.spark, self.database(layer), self.folder(layer))
        for feed, schema in BRONZE_SCHEMAS.items():
            make_folder(self.spark, self.landing(feed))
            self.feed_table("bronze", feed).create(schema)
        return self
