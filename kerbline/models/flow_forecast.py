"""Forecast the mean hourly motor vehicle flow at each count point.

The model is multiplicative, with factors for the road category's daily profile, the count point,
the year, and the point-by-hour interaction. Each factor is a grouped mean of the residuals from
the previous factors, so fitting takes only a few aggregations. The model is a set of tables that
scales with the number of points and does not need to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.cleaning import MISSING_NUMBER
from kerbline.operators.joins import lookup_join
from kerbline.operators.profiling import most_frequent
from kerbline.operators.refining import filter_to_counting_hours
from kerbline.workspace import Workspace

POINT_KEY = "count_point_id"
# Each factor's grouping keys, in fitting order, mapped to the pseudocount that shrinks its effect
# towards zero where data is sparse.
_FACTORS = {
    ("road_category_id", "hour"): 0.5,
    (POINT_KEY,): 0.1,
    ("year",): 1.0,
    (POINT_KEY, "hour"): 1.0,
}


@dataclass(frozen=True)
class FlowModel:
    """The fitted factors, stored as additive effects on log flow."""

    overall: float
    last_year: int | None
    effects: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, observations: DataFrame, workspace: Workspace) -> "FlowModel":
        """Fit the model on one ``flow`` value per count point, category, year and hour."""
        log_flow = F.log1p(F.greatest("flow", F.lit(0.0)))
        global_mean, last_year = observations.agg(
            F.avg(log_flow), F.max("year")
        ).first()
        model = cls(global_mean or 0.0, last_year, {})
        for keys, pseudocount in _FACTORS.items():
            effect = F.sum(log_flow - F.col("_log_flow")) / (F.count("*") + pseudocount)
            effects = (
                model._add_effects(observations)
                .groupBy(*keys)
                .agg(effect.alias("_effect"))
            )
            model.effects[keys] = workspace.materialize(effects)
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_flow``, using the year effect of the latest training year.

        Unseen count points fall back to the daily profile of their road category.
        """
        at_last_year = df.withColumn("year", F.lit(self.last_year).cast("int"))
        flow = F.greatest(F.expm1("_log_flow"), F.lit(0.0)).alias("predicted_flow")
        return self._add_effects(at_last_year).select(*df.drop("year").columns, flow)

    def _add_effects(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("_log_flow", F.lit(self.overall))
        for keys, effects in self.effects.items():
            total = F.col("_log_flow") + F.zeroifnull("_effect")
            df = (
                lookup_join(df, effects, keys)
                .withColumn("_log_flow", total)
                .drop("_effect")
            )
        return df


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts for a held-out year and their mean absolute error (None without forecasts).

    The baseline always predicts the median flow of the training rows.
    """

    forecasts: DataFrame
    model_error: float | None
    baseline_error: float | None


def backtest(gold: DataFrame, year: int, workspace: Workspace) -> BacktestResult:
    """Train on the years before ``year``, and forecast each point and hour observed in ``year``."""
    is_training = (F.col("year") < year) & (F.col("year") != MISSING_NUMBER)
    counts = workspace.materialize(
        filter_to_counting_hours(gold).select(
            POINT_KEY,
            "year",
            "hour",
            "road_category_id",
            F.col("motor_vehicles_count").alias("flow"),
        )
    )
    observations = workspace.materialize(_mean_flows(counts))
    model = FlowModel.fit(observations.filter(is_training), workspace)
    predictions = model.predict(observations.filter(F.col("year") == year))
    forecasts = workspace.materialize(
        predictions.select(
            POINT_KEY, "hour", F.col("flow").alias("actual_flow"), "predicted_flow"
        )
    )
    (median,) = counts.filter(is_training).agg(F.percentile_approx("flow", 0.5)).first()
    errors = forecasts.agg(
        F.avg(F.abs(F.col("actual_flow") - F.col("predicted_flow"))),
        F.avg(F.abs(F.col("actual_flow") - F.lit(median))),
    )
    return BacktestResult(forecasts, *errors.first())


def _mean_flows(counts: DataFrame) -> DataFrame:
    """Compute mean flow per point, year and hour, and add each point's most frequent category."""
    with_category = counts.filter(F.col("road_category_id") != MISSING_NUMBER)
    categories = most_frequent(with_category, POINT_KEY, "road_category_id")
    means = counts.groupBy(POINT_KEY, "year", "hour").agg(F.avg("flow").alias("flow"))
    return lookup_join(means, categories, [POINT_KEY])
