"""Predict a count point's road category from its traffic."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import holds
from kerbline.functions.vehicles import motor_vehicles
from kerbline.operators.profiling import most_frequent
from kerbline.workspace import Workspace

POINT_KEY = "count_point_id"
ACTUAL = "actual_category_id"
PREDICTED = "predicted_category_id"
# Electric vehicle counts are excluded: their share depends more on the year than on the road.
_VEHICLE_MIX_COLUMNS = (
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "buses_and_coaches",
    "lgv_type",
    "hgv_type",
)
_FEATURES = ("log_flow", "link_length_km", *_VEHICLE_MIX_COLUMNS)
_MISSING_FEATURE_VALUE = -1.0


@dataclass(frozen=True)
class HoldoutResult:
    """Predictions for the held-out count points.

    ``accuracy`` is the fraction of labelled points predicted correctly, or None if there are none.
    """

    predictions: DataFrame
    accuracy: float | None


def build_point_features(traffic: DataFrame) -> DataFrame:
    """Compute the features, ``first_year`` and most frequent category of each count point."""
    valid_traffic = traffic.filter(F.col(POINT_KEY).isNotNull())
    flow = F.greatest(motor_vehicles(), F.lit(0))
    length = F.col("link_length_km")

    def compute_share(col_name: str) -> Column:
        is_valid = F.col(col_name) >= 0
        return F.try_divide(
            F.sum(F.when(is_valid, F.col(col_name))), F.sum(F.when(is_valid, flow))
        )

    features = valid_traffic.groupBy(POINT_KEY).agg(
        F.min("year").alias("first_year"),
        F.avg(F.log1p(flow)).alias("log_flow"),
        F.avg(F.when((length > 0) & (length < float("inf")), length)).alias(
            "link_length_km"
        ),
        *(compute_share(col_name).alias(col_name) for col_name in _VEHICLE_MIX_COLUMNS),
    )
    labels = most_frequent(valid_traffic, POINT_KEY, "road_category_id").toDF(
        POINT_KEY, ACTUAL
    )
    return features.fillna(_MISSING_FEATURE_VALUE, list(_FEATURES)).join(
        labels, POINT_KEY, "left"
    )


def train(points: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit a random forest to labelled rows from :func:`build_point_features`."""
    label_indexer = StringIndexer(
        inputCol=ACTUAL, outputCol="label", handleInvalid="error"
    ).fit(points)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            RandomForestClassifier(numTrees=30, maxDepth=7, seed=seed),
            IndexToString(
                inputCol="prediction", outputCol=PREDICTED, labels=label_indexer.labels
            ),
        ]
    )
    return pipeline.fit(label_indexer.transform(points))


def evaluate(
    traffic: DataFrame, cutoff_year: int, workspace: Workspace
) -> HoldoutResult:
    """Train on labelled points first counted before ``cutoff_year``, and predict all others."""
    points = workspace.materialize(build_point_features(traffic))
    is_training = holds(F.col(ACTUAL).isNotNull() & (F.col("first_year") < cutoff_year))
    training = points.filter(is_training)
    holdout = points.filter(~is_training)
    if training.isEmpty():
        scored = holdout.withColumn(PREDICTED, F.lit(None))
    else:
        scored = train(training).transform(holdout)
    predictions = scored.select(POINT_KEY, ACTUAL, F.col(PREDICTED).cast("long"))
    (accuracy,) = predictions.agg(
        F.avg((F.col(ACTUAL) == F.col(PREDICTED)).cast("int"))
    ).first()
    return HoldoutResult(predictions, accuracy)
