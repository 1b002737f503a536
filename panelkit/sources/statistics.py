"""Read the population, birth, death and enrolment tables into one DataFrame with a common schema."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelkit.layouts import LOOSE, UNTYPED, Layout, Layouts
from panelkit.operators.cleaning import with_spellings
from panelkit.operators.reshape import union_all
from panelkit.operators.roles import normalize_cube, infer_types, normalize_enrolment
from panelkit.session import run_in_parallel
from panelkit.sources.inputs import Inputs, as_inputs, read_input
from panelkit.vocabulary import STUDENTS


def read_sources(
    spark: SparkSession,
    inputs: Inputs | str,
    sources: Sequence[str],
    layouts: Layouts = LOOSE,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Read and union ``sources``, with raw labels, in the schema defined by :mod:`panelkit.operators.roles`.

    ``years`` is a pushdown hint that tells the scans which years the caller will keep.
    """
    inputs = as_inputs(inputs)

    def read_source(source: str) -> DataFrame:
        df = read_input(spark, inputs, source)
        if source == STUDENTS:
            return normalize_enrolment(
                df,
                years,
                inputs.year_columns.get(source),
                inputs.count_columns.get(source),
            )
        return normalize_cube(
            df, source, resolve_layout(inputs, source, layouts), years
        )

    source_dfs = run_in_parallel(
        spark, [partial(read_source, source) for source in sources]
    )
    return with_spellings(union_all(source_dfs), inputs.spellings)


def resolve_layout(inputs: Inputs | str, cube: str, layouts: Layouts) -> Layout:
    """Return the layout for ``cube`` with the date formats and column overrides from ``inputs`` applied."""
    inputs = as_inputs(inputs)
    layout = replace(
        layouts[cube],
        date_formats=tuple(inputs.date_formats),
        year_name=inputs.year_columns.get(cube),
    )
    if cube in inputs.count_columns:
        return replace(
            layout, count_names=(inputs.count_columns[cube],), count_by_type=False
        )
    return layout


def read_typed(spark: SparkSession, inputs: Inputs | str, source: str) -> DataFrame:
    """Read one source with all its original columns, inferring column types for CSV input."""
    df = read_input(spark, inputs, source)
    return (
        infer_types(df)
        if any(field.metadata.get(UNTYPED) for field in df.schema)
        else df
    )
