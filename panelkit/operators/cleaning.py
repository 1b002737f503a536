"""Normalize the labels of source rows, and filter a cube to its subtotal or detail rows."""

import json
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from panelkit.functions.labels import clean_sex, clean_state, parse_sex
from panelkit.functions.parsing import parse_iso_year
from panelkit.functions.text import folded, equals_normalized
from panelkit.operators.hot_keys import skew_aware_lookup
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.sources.dense_tables import count_scan_tasks
from panelkit.vocabulary import CELL_KEY, OVERALL, Spellings

# Column metadata key that propagates custom spellings through aggregations to the cleaning step.
_SPELLINGS_KEY = "spellings"


def with_spellings(df: DataFrame, spellings: Spellings) -> DataFrame:
    """Attach custom spellings to ``state`` and ``sex`` as column metadata, overriding the defaults for cleaning."""
    if spellings == Spellings():
        return df
    metadata = {_SPELLINGS_KEY: json.dumps(spellings)}
    return df.withMetadata("state", metadata).withMetadata("sex", metadata)


def get_spellings(df: DataFrame) -> Spellings:
    """Return the spellings stored in the column metadata, or the defaults if there are none."""
    serialized = (
        field.metadata[_SPELLINGS_KEY]
        for field in df.schema
        if _SPELLINGS_KEY in field.metadata
    )
    return Spellings(*map(tuple, json.loads(next(serialized, "[]"))))


def clean_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Normalize the given label columns of source rows. Values that can't be parsed become null."""
    spellings = get_spellings(df)
    return with_columns_evaluated_once(
        df, **{label: _clean_label_expr(label, spellings) for label in labels}
    )


@cache
def _clean_label_expr(label: str, spellings: Spellings) -> Column:
    """Build a label's cleaning expression. Cached, as it takes hundreds of JVM calls and isn't bound to any plan."""
    cleaners = {
        "state": lambda state: clean_state(state, spellings),
        "district": lambda district: coalesce(district, lit("")),
        "year": lambda year: coalesce(year, parse_iso_year(col("date"))),
        "sex": lambda sex: clean_sex(sex, spellings),
        "age": folded,
        "ethnicity": folded,
    }
    return cleaners[label](col(label))


@cache
def sex_if_known(spellings: Spellings) -> Column:
    """Return a source row's parsed sex, or null if its spelling is unknown."""
    return parse_sex(col("sex"), spellings)


def cell_rows(df: DataFrame) -> DataFrame:
    """Normalize all cell key columns and drop rows where any of them is null."""
    return clean_labels(df, CELL_KEY).dropna(subset=list(CELL_KEY)).drop("date")


def repartition_cell_rows(df: DataFrame) -> DataFrame:
    """Split :func:`cell_rows` into small partitions by source, state, district and year, for grouping by cell.

    Nearly every row has a unique cell key, so map-side aggregation would only waste memory. Rows in the same
    partition share most labels, so they compress well.
    """
    num_partitions = count_scan_tasks(df)
    # The coalesce merges no partitions. It splits codegen for filtering and cleaning, which is too large to compile as one.
    return cell_rows(df.coalesce(num_partitions)).repartition(
        num_partitions, "source", "state", "district", "year"
    )


def filter_total_rows(df: DataFrame, **total_labels: str) -> DataFrame:
    """Keep rows where each given dimension equals its total label, ignoring case and surrounding whitespace."""
    for dimension, label in total_labels.items():
        df = df.filter(equals_normalized(col(dimension), label))
    return df


def filter_detail_rows(df: DataFrame, *dimensions: str) -> DataFrame:
    """Keep rows where each of ``dimensions`` has a label other than ``overall``."""
    for dimension in dimensions:
        df = df.filter(~equals_normalized(col(dimension), OVERALL))
    return df


def filter_by_sex(df: DataFrame, sexes: Sequence[str]) -> DataFrame:
    """Keep source rows whose parsed sex is in ``sexes``, leaving the original spelling unchanged."""
    return df.filter(sex_if_known(get_spellings(df)).isin(*sexes))


def is_overall() -> Column:
    """Return whether a source row has a value and is a total over all ages and ethnic groups."""
    return (
        col("value").isNotNull()
        & equals_normalized(col("age"), OVERALL)
        & equals_normalized(col("ethnicity"), OVERALL)
    )


def filter_overall_rows(df: DataFrame) -> DataFrame:
    """Keep only overall totals, to avoid double counting; see :func:`is_overall`."""
    return df.filter(is_overall())


def apply_aliases(
    df: DataFrame, aliases_df: DataFrame, *, spread: bool = False
) -> DataFrame:
    """Map each cleaned ``state`` through the alias table once; aliases aren't resolved transitively.

    ``spread`` enables a skew-aware join for unaggregated data, where one state may have too many rows for a task.
    """
    lookup_df = aliases_df.select(
        col("alias_name").alias("state"), col("state").alias("new_name")
    )
    joined_df = (
        skew_aware_lookup(df, lookup_df, ["state"])
        if spread
        else df.join(lookup_df, "state", "left")
    )
    return joined_df.withColumn("state", coalesce("new_name", "state")).drop("new_name")
