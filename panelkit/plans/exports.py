"""CSV exports for spreadsheets and reporting tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from panelkit.functions.parsing import finite_or_null
from panelkit.operators.grid import complete_grid, year_list
from panelkit.operators.hot_keys import with_row_number
from panelkit.operators.panels import to_published_panel, build_population_panel
from panelkit.operators.stored_sums import materialize_sums
from panelkit.sources.csv_tables import read_export
from panelkit.sources.inputs import Inputs, read_targets
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import read_sources, read_typed
from panelkit.vocabulary import PANEL_KEY, PANEL_YEARS, POPULATION, SEXES
from panelkit.workspace import materialize


def cube_csv_round_trip(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Export the raw population cube as spreadsheet-friendly CSV and read it back.

    Case, padding, accents, commas, quotes and line breaks are preserved. Missing-value markers
    such as ``NA`` are read back as null, as are NaN and infinite values.
    """
    cube = read_typed(spark, inputs, POPULATION)
    cube = cube.withColumns(
        {
            name: finite_or_null(cube[name])
            for name, dtype in cube.dtypes
            if dtype in ("float", "double")
        }
    )
    job_output = JobOutput(spark, "cube_csv_round_trip", output)
    job_output.report(rows=job_output.csv(cube, "population_cube", bom=True))
    return read_export(spark, job_output.path("population_cube"), cube.schema)


def ordered_population_export(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Export the full population grid in target-list order, with line numbers and missing values left empty.

    Every state has the same number of lines, so only the states are ranked and line numbers are computed as offsets.
    """
    ranked = with_row_number(
        read_targets(spark, inputs, states), [], ["list_order", "state"], "place"
    )
    targets = ranked.select("state", (col("place") - 1).alias("list_order"))
    sums = materialize_sums(
        read_sources(spark, inputs, [POPULATION], years=years),
        [POPULATION],
        sexes=SEXES,
    )
    state_year_index = (
        col("list_order") * len(set(years))
        + array_position(year_list(years), col("year"))
        - 1
    )
    line_no = state_year_index * len(SEXES) + array_position(
        lit(list(SEXES)), col("sex")
    )
    panel = to_published_panel(
        build_population_panel(complete_grid(targets, years, sums))
    )
    lines = materialize(
        panel.select(line_no.alias("line_no"), *PANEL_KEY, "population")
    )
    job_output = JobOutput(spark, "ordered_population_export", output)
    job_output.report(
        rows=job_output.csv(lines.orderBy("line_no"), job_output.job, bom=True)
    )
    return lines
