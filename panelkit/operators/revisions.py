"""Apply revisions to cells of the birth and death cubes.

A revision updates a cell's value or withdraws the cell. Revisions can arrive late, out of order and more
than once, so precedence is determined by issue time and revision id, never by arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct, when

from panelkit.functions.exact import exact_sum, zero_if_null, to_amount
from panelkit.functions.parsing import finite_or_null, parse_year_with_formats
from panelkit.operators.cleaning import (
    cell_rows,
    clean_labels,
    filter_overall_rows,
    with_spellings,
)
from panelkit.operators.hot_keys import with_row_number
from panelkit.operators.reshape import union_all
from panelkit.operators.tally import (
    pivot_by_state_year,
    select_headlines,
    aggregate_long,
)
from panelkit.vocabulary import OVERALL, PANEL_KEY, STATE_YEAR, VITAL_EVENTS, Spellings
from panelkit.workspace import materialize

EVENT_CELL_KEY = ("state", "district", "year", "sex", "ethnicity")
REVISED_KEY = ("source", *EVENT_CELL_KEY)
PRECEDENCE_COLUMNS = ("issued_at", "revision_id")
_DISTRICT_KEY = (*PANEL_KEY, "district")


def clean_revisions(
    feed: DataFrame, date_formats: Sequence[str], spellings: Spellings
) -> DataFrame:
    """Normalize the feed's cell keys and add ``amount`` (null if withdrawn) and ``is_usable``.

    A revision is usable if it is for births or deaths, has a complete cell key, and is withdrawn or has a value.
    """
    parsed = feed.select(
        *PRECEDENCE_COLUMNS,
        "withdrawn",
        when(~col("withdrawn"), finite_or_null(col("abs"))).alias("amount"),
        col("dataset").alias("source"),
        "state",
        "district",
        "date",
        parse_year_with_formats(col("date"), date_formats).cast("int").alias("year"),
        "sex",
        "ethnicity",
    )
    has_complete_key = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in EVENT_CELL_KEY)
    )
    is_usable = (
        col("source").isin(*VITAL_EVENTS)
        & has_complete_key
        & (col("withdrawn") | col("amount").isNotNull())
    )
    return (
        clean_labels(with_spellings(parsed, spellings), EVENT_CELL_KEY)
        .drop("date")
        .withColumn("is_usable", is_usable)
    )


def get_usable_revisions(
    feed: DataFrame, date_formats: Sequence[str], spellings: Spellings
) -> DataFrame:
    """Return the usable rows from :func:`clean_revisions`. Redelivered revisions are not deduplicated."""
    return (
        clean_revisions(feed, date_formats, spellings)
        .filter("is_usable")
        .drop("is_usable")
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest usable revision for each cell. Each task deduplicates locally before the shuffle."""
    latest_first_window = Window.partitionBy(*REVISED_KEY).orderBy(
        *map(desc, PRECEDENCE_COLUMNS)
    )
    return (
        revisions.withColumn("age", row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )


def build_baseline_cells(source_rows: DataFrame) -> DataFrame:
    """Sum birth and death source rows by cell into the revision schema, with a null revision id and issue time."""
    cells = (
        cell_rows(source_rows)
        .groupBy(*REVISED_KEY)
        .agg(zero_if_null(exact_sum(col("value"))).cast("double").alias("amount"))
    )
    return cells.withColumns(
        {
            "revision_id": lit(None).cast("long"),
            "issued_at": lit(None).cast("timestamp_ntz"),
            "withdrawn": lit(False),
        }
    )


def filter_newer_revisions(revisions: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each cell's latest revision if it is newer than any stored for that cell in ``cells``."""
    stored = cells.filter("revision_id IS NOT NULL").select(
        *REVISED_KEY, struct(*PRECEDENCE_COLUMNS).alias("stored")
    )
    is_newer = col("stored").isNull() | (struct(*PRECEDENCE_COLUMNS) > col("stored"))
    return (
        get_latest_revisions(revisions)
        .join(stored, list(REVISED_KEY), "left")
        .filter(is_newer)
        .select(cells.columns)
    )


def sum_overall_cells(source_rows: DataFrame) -> DataFrame:
    """Compute partial sums of the overall cells that contribute to headline totals."""
    return aggregate_long(filter_overall_rows(source_rows), _DISTRICT_KEY)


def compute_revised_headlines(cells: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions to the output of :func:`sum_overall_cells` and return headlines for affected state-years only.

    Only a revision to an overall cell can change a headline. It replaces all of that cell's rows.
    """
    latest = materialize(
        get_latest_revisions(revisions.filter(col("ethnicity") == OVERALL))
    )
    cells_in_revised_years = cells.join(
        latest.select(*STATE_YEAR).distinct(), list(STATE_YEAR), "left_semi"
    )
    unchanged_cells = cells_in_revised_years.join(
        latest, ["source", *_DISTRICT_KEY], "left_anti"
    )
    # A withdrawal has a null amount, but keeps its state-year in the result even if no other rows remain.
    revised_cells = latest.select(
        "source", *_DISTRICT_KEY, to_amount(col("amount")).alias("amount")
    )
    return select_headlines(
        pivot_by_state_year(union_all([unchanged_cells, revised_cells]), VITAL_EVENTS),
        VITAL_EVENTS,
    )


def versions(revisions: DataFrame) -> DataFrame:
    """Build each cell's version history: distinct revisions with ``version_no``, validity period and amount change."""
    numbered = with_row_number(
        revisions.distinct(),
        REVISED_KEY,
        PRECEDENCE_COLUMNS,
        "version_no",
        neighbours=["issued_at", "amount"],
    )
    amount_change = to_amount(col("amount")) - to_amount(col("previous.amount"))
    return numbered.select(
        "revision_id",
        *REVISED_KEY,
        col("version_no").cast("int"),
        col("issued_at").alias("valid_from"),
        col("next.issued_at").alias("valid_to"),
        "amount",
        amount_change.cast("double").alias("amount_change"),
    )
