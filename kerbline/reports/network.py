"""Road network graph built from traffic rows, each linking a road to its two junction roads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.roads import MOTORWAY_CODES
from kerbline.operators.graph import connected_components, hops_from
from kerbline.workspace import Workspace

_NAME_COLUMNS = ("road_name", "start_junction_road_name", "end_junction_road_name")


class RoadNetwork:
    """Graph of distinct road links, materialized so the traffic data is scanned only once."""

    def __init__(self, traffic: DataFrame, workspace: Workspace):
        links = traffic.select(
            *map(_empty_to_null, _NAME_COLUMNS), "road_category_id"
        ).distinct()
        self._workspace = workspace
        self._links = workspace.materialize(links)
        road_names = self._links.select(
            F.explode(F.array(*_NAME_COLUMNS)).alias("node")
        )
        self._nodes = road_names.dropna().distinct()
        self._edges = self._links.select(
            F.col("road_name").alias("node"),
            F.explode(F.array(*_NAME_COLUMNS[1:])).alias("neighbour"),
        )

    def networks(self) -> DataFrame:
        """Return each road's connected component (``network``, named after its first road) and size."""
        components = connected_components(self._nodes, self._edges, self._workspace)
        return components.toDF("road_name", "network", "network_size")

    def hops_from_motorways(self, roads: DataFrame) -> DataFrame:
        """Return each road's hop count to the nearest motorway, or null if unreachable."""
        motorway_categories = roads.filter(F.col("road_category").isin(*MOTORWAY_CODES))
        motorways = self._links.join(
            motorway_categories, "road_category_id", "left_semi"
        )
        source_nodes = motorways.select(F.col("road_name").alias("node")).dropna()
        distances = hops_from(source_nodes, self._nodes, self._edges, self._workspace)
        return distances.withColumnRenamed("node", "road_name")


def _empty_to_null(column: str) -> Column:
    return F.nullif(F.col(column), F.lit("")).alias(column)
