"""Quarantine traffic rows that would violate the constraints of a strict bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.quality import has_text_longer_than, split_invalid_rows
from kerbline.plans.environment import Environment
from kerbline.tables.managed import Table

BRONZE_TEXT_LIMIT = 255


def quarantine_traffic(
    environment: Environment, bronze_df: DataFrame
) -> tuple[Table, Table]:
    """Overwrite the valid and quarantined traffic tables, and return them in that order.

    Quarantined rows retain all their columns, plus a flag for each validation rule.
    """
    violation_conditions = {
        "missing_year": F.col("year").isNull(),
        "text_too_long": has_text_longer_than(BRONZE_TEXT_LIMIT, bronze_df.schema),
    }

    def overwrite_table(name: str, df: DataFrame) -> Table:
        target = environment.table("silver", name)
        table = Table(environment.spark, target.name, target.path, df.schema)
        table.overwrite(df)
        return table

    environment.set_up()
    valid_df, invalid_df = split_invalid_rows(bronze_df, violation_conditions)
    return overwrite_table("traffic_valid", valid_df), overwrite_table(
        "traffic_quarantine", invalid_df
    )
