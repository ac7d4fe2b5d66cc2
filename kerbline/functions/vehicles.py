"""Metrics derived from the vehicle counts in a traffic row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ELECTRIC_COUNTS = ("ev_car", "ev_bike")
MOTOR_COUNTS = (
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgv_type",
    "hgv_type",
    *ELECTRIC_COUNTS,
)


def _sum_counts(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"coalesce({column}, 0L)" for column in columns))


def electric_vehicles() -> Column:
    """Sum the electric car and bike counts, treating nulls as 0."""
    return _sum_counts(ELECTRIC_COUNTS)


def motor_vehicles() -> Column:
    """Sum all vehicle counts except pedal cycles, treating nulls as 0."""
    return _sum_counts(MOTOR_COUNTS)


def vehicle_intensity() -> Column:
    """Return motor vehicles per km of road link for a silver row, or null if the length is 0."""
    return F.try_divide("motor_vehicles_count", "link_length_km")
