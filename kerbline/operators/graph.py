"""Connected components and shortest-path distances in an undirected graph.

A graph consists of a ``nodes`` DataFrame with a ``node`` column and an ``edges`` DataFrame with
``node`` and ``neighbour`` columns. Each iteration is materialized in a workspace to truncate
lineage, so losing an executor costs at most the current iteration. Neighbours are always
aggregated, never collected into a list.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.operators.joins import lookup_join
from kerbline.workspace import Workspace


def connected_components(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is merged into
    the neighbour with the smallest hash until no edges remain. The graph shrinks by a constant
    factor per iteration, so even a long chain needs only a logarithmic number of iterations.
    """
    mappings = []
    edges = workspace.materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = workspace.materialize(
            _choose_representatives(edges, seed=len(mappings))
        )
        edges = _map_to_representatives(
            _map_to_representatives(edges, "node", mapping), "neighbour", mapping
        )
        edges = workspace.materialize(_normalize_edges(edges))
        mappings.append(mapping)

    # Compose the mappings in reverse order, smallest first, so that each is joined only once.
    identity_mapping = nodes.select("node", F.col("node").alias("leader"))
    labelled = workspace.materialize(
        functools.reduce(
            lambda acc, previous: _map_to_representatives(previous, "leader", acc),
            [*mappings[::-1], identity_mapping],
        )
    )
    components = labelled.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labelled, components, ["leader"]).drop("leader")


def hops_from(
    source_nodes: DataFrame, nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each ``node`` with its minimum ``hops`` from any source node, or null if unreachable.

    Runs a breadth-first search until a level contains no new nodes. Edges are materialized once,
    partitioned by node hash, and each level reads only the partitions containing its nodes. An edge
    never spans more than one level, so the last two levels are enough to exclude visited nodes.
    """
    spark = workspace.spark
    bucket = F.pmod(F.hash("node"), F.lit(spark.sparkContext.defaultParallelism))
    adjacency = _symmetrize_edges(_normalize_edges(edges)).withColumn("bucket", bucket)
    adjacency = workspace.materialize(
        adjacency.hint("rebalance", "bucket"), partition_by=["bucket"]
    )

    levels = []
    frontier = source_nodes.select(
        F.col("node").cast(adjacency.schema["node"].dataType)
    )
    for hops in itertools.count():
        observation = Observation()
        level = frontier.distinct().observe(
            observation, F.collect_set(bucket).alias("buckets")
        )
        levels.append(workspace.materialize(level.withColumn("hops", F.lit(hops))))
        if not (buckets := observation.get.get("buckets")):
            break
        out_edges = adjacency.filter(F.col("bucket").isin(buckets)).join(
            levels[-1], "node", "left_semi"
        )
        frontier = out_edges.select(F.col("neighbour").alias("node"))
        frontier = frontier.join(
            functools.reduce(DataFrame.union, levels[-2:]), "node", "left_anti"
        )
    return nodes.join(functools.reduce(DataFrame.union, levels), "node", "left")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    non_loops = edges.filter(F.col("node") != F.col("neighbour"))
    return (
        non_loops.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "neighbour").union(edges.select("neighbour", "node"))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("leader")
        )

    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    mapping = edges_by_node.agg(
        F.min(F.least(sort_key("node"), sort_key("neighbour")))["leader"].alias(
            "leader"
        )
    )
    return _map_to_representatives(mapping, "leader", mapping)


def _map_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df, mapping.select("node", "leader").toDF(column, "_next"), [column]
    )
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")
