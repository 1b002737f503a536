"""Deduplicate cube cells that were delivered more than once, possibly under different spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from panelkit.vocabulary import CELL_KEY

SOURCE_CELL_KEY = ("source", *CELL_KEY)


def deduplicate_by_mode(cells_df: DataFrame) -> DataFrame:
    """Deduplicate cleaned source rows with non-null values to one row per cell, keeping the most frequent ``value``.

    Ties go to the largest value, so neither row order nor a full redelivery changes the chosen value. Each row also has
    the cell's row count (``copies``), the frequency of the mode (``votes``), and the count and range of its distinct
    ``values``. Duplicates are counted before the shuffle, and a cell's rows are never collected into a list.
    """
    value_counts_df = cells_df.groupBy(*SOURCE_CELL_KEY, "value", "integer").agg(
        count("*").alias("votes")
    )
    deduplicated_df = value_counts_df.groupBy(*SOURCE_CELL_KEY).agg(
        F.max(struct("votes", "value", "integer")).alias("kept"),
        F.sum("votes").alias("copies"),
        count("*").alias("values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return deduplicated_df.select("*", "kept.*").drop("kept")
