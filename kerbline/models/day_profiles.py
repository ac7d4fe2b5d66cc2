"""Cluster count points by their daily traffic profile, normalized for volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.refining import COUNTING_HOURS, filter_to_counting_hours
from kerbline.workspace import Workspace


def build_day_profiles(gold: DataFrame) -> DataFrame:
    """Compute ``day_flow`` and ``profile`` (hourly shares) for points with every counting hour."""
    hourly_means = [
        F.avg(F.when(F.col("hour") == hour, F.col("motor_vehicles_count")))
        for hour in COUNTING_HOURS
    ]
    by_point = filter_to_counting_hours(gold).groupBy("count_point_id")
    daily_flows = by_point.agg(
        sum(hourly_means).alias("day_flow"), F.array(*hourly_means).alias("means")
    )
    shares = F.transform("means", lambda mean: mean / F.col("day_flow"))
    return (
        daily_flows.filter(F.col("day_flow") > 0)
        .withColumn("profile", shares)
        .drop("means")
    )


def cluster_profiles(
    profiles: DataFrame, workspace: Workspace, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost of ``num_runs`` randomly initialized k-means runs.

    A single run can easily waste a cluster on a few outliers with a miscounted hour.
    """
    materialized = workspace.materialize(profiles)
    if materialized.isEmpty():
        return materialized.withColumn("cluster_no", F.lit(0))
    points = materialized.withColumn("features", array_to_vector("profile"))
    models = (
        KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster_no").fit(
            points
        )
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
