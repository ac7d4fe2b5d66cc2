"""Lookups for road category codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published name for each category code. The inconsistent capitalization matches the source.
CATEGORY_NAMES = {
    "TA": "Class A Trunk Road",
    "TM": "Class A Trunk Motor",
    "PA": "Class A Principal road",
    "PM": "Class A Principal Motorway",
    "M": "Class B road",
}
# Road type for each class that can appear in a category name, most important first.
ROAD_TYPES = {"Class A": "Major", "Class B": "Minor"}
UNCLASSIFIED = "NA"
MOTORWAY_CODES = ("TM", "PM")

_CATEGORY_TYPES = {
    code: road_type
    for code, name in CATEGORY_NAMES.items()
    for road_class, road_type in ROAD_TYPES.items()
    if road_class in name
}


def _lookup_label(code: Column, labels: dict[str, str]) -> Column:
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(label_map, code), F.lit(UNCLASSIFIED))


def category_name(code: Column) -> Column:
    """Return the name for a category code, or ``NA`` if there is no exact match."""
    return _lookup_label(code, CATEGORY_NAMES)


def road_type(code: Column) -> Column:
    """Return ``Major`` for class A codes, ``Minor`` for class B codes and ``NA`` otherwise."""
    return _lookup_label(code, _CATEGORY_TYPES)
