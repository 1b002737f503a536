"""Map the age bands of census and non-census years to three common age groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from panelkit.functions.parsing import parse_age_band
from panelkit.operators.cleaning import clean_labels, filter_total_rows
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.operators.tally import compute_plain_sums
from panelkit.vocabulary import OVERALL, POPULATION

# Inclusive age range of each group.
AGE_GROUPS = {
    "children": (0, 14),
    "working_age": (15, 64),
    "seniors": (65, float("inf")),
}


def figures_with_ages(df: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``sources`` by state and year, treating each age group's population as an additional source.

    A band counts toward a group only if it is fully contained in the group's age range.
    """
    df = clean_labels(
        filter_total_rows(df.filter("value IS NOT NULL"), ethnicity=OVERALL), ["age"]
    )
    df = with_columns_evaluated_once(
        df, **dict(zip(("first_age", "last_age"), parse_age_band(col("age"))))
    )
    source = when(col("age") == OVERALL, col("source"))
    for group, (min_age, max_age) in AGE_GROUPS.items():
        is_in_range = (col("first_age") >= min_age) & col("last_age").between(
            col("first_age"), max_age
        )
        source = source.when((col("source") == POPULATION) & is_in_range, group)
    return compute_plain_sums(df.withColumn("source", source), [*sources, *AGE_GROUPS])
