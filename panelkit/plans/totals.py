"""Population, births, deaths and their rates per state and year, from the cubes' published totals."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count_if, greatest, lit

from panelkit.errors import InputError
from panelkit.functions.exact import is_wide
from panelkit.functions.rates import build_vital_rate_columns
from panelkit.layouts import PUBLISHED
from panelkit.operators.grid import in_years
from panelkit.operators.panels import filter_grand_totals, join_vital_totals
from panelkit.operators.quality import first_rows
from panelkit.operators.stored_sums import materialize_headlines
from panelkit.session import run_in_parallel
from panelkit.sources import files
from panelkit.sources.inputs import (
    Inputs,
    conform_to_schema,
    has_input,
    is_path,
    read_aliases,
    read_table,
)
from panelkit.sources.outputs import JobOutput, write_table
from panelkit.sources.stages import is_export, read_stage, run_stage
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    CUBES,
    PANEL_YEARS,
    POPULATION,
    POPULATION_UNIT,
    ROW_COUNT_NAMES,
    STATE_YEAR,
    VITAL_EVENTS,
)
from panelkit.workspace import materialize, materialize_with_metrics

STAGE_NAME = "population_stage"
STAGE_COLUMNS = {"state": "string", "year": "int", "population": "double"}


def population_totals(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    stage: str | None = None,
    years: Sequence[int] = PANEL_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Extract each state's published total population, export it, and persist it at ``stage`` for the rate jobs.

    Each grand-total row of the cube yields one row with its raw state label; nothing is aggregated. Rows with
    a missing or unparseable date are quarantined, and with ``strict`` an unparseable date fails the job.
    """
    out = JobOutput(spark, "population_totals", output)
    totals = _extract_population(spark, inputs, out, years, strict)
    write_stage = partial(
        _stage_totals,
        spark,
        inputs,
        stage or out.path(STAGE_NAME),
        lambda: totals,
        years,
        strict,
    )
    run_in_parallel(spark, [write_stage, partial(_export, out, totals, sample_size=5)])
    return totals


def vital_rates(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    stage: str | None = None,
    years: Sequence[int] = PANEL_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Join total births and deaths to the population totals, and derive rates and natural increase.

    The join uses raw state labels, duplicate join keys fan out, and population is used as stored, in thousands;
    :func:`corrected_vital_rates` has none of these quirks.

    Totals are read from ``stage``, by default where :func:`population_totals` writes them in the same ``output``.
    That job's CSV export is also accepted. The population cube is required only if no totals exist yet; if it is
    present and has changed, a persisted stage is rebuilt.
    """
    out = JobOutput(spark, "vital_rates", output)
    stage = stage or out.path(STAGE_NAME)
    if files.exists(spark, stage) and (
        is_export(spark, stage) or not has_input(spark, inputs, POPULATION)
    ):
        population = read_stage(spark, stage, STAGE_COLUMNS).filter(in_years(years))
    else:
        extract = partial(_extract_population, spark, inputs, out, years, strict)
        population = _stage_totals(spark, inputs, stage, extract, years, strict)
    return _publish_rates(inputs, population, out, years, strict)


def rates_from_stored_totals(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    totals: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute :func:`vital_rates` from totals persisted by an earlier run, without reading the population cube.

    ``totals`` is the output folder of :func:`population_totals` (by default this job's own), its stage or its CSV
    export, or a catalog table with the same columns. The totals determine which states and years appear and are
    not modified. Only births and deaths are read from ``inputs``.
    """
    out = JobOutput(spark, "rates_from_stored_totals", output)
    totals = totals or out.folder
    if not is_path(totals):
        population = conform_to_schema(
            read_table(spark, totals), STAGE_COLUMNS, "totals"
        )
    elif not is_export(spark, totals) and files.exists(spark, f"{totals}/{STAGE_NAME}"):
        population = read_stage(spark, f"{totals}/{STAGE_NAME}", STAGE_COLUMNS)
    else:
        population = read_stage(spark, totals, STAGE_COLUMNS)
    return _publish_rates(inputs, materialize(population), out, None, strict)


def corrected_vital_rates(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    use_aliases: bool = True,
    population_unit: float = POPULATION_UNIT,
) -> DataFrame:
    """Compute corrected crude birth and death rates for every state and year that has a population.

    Labels are cleaned, aliases applied and districts aggregated, so there is one row per key.
    ``population_unit`` is the number of persons represented by a population value of 1.
    """
    aliases = read_aliases(spark, inputs) if use_aliases else None
    headlines = materialize_headlines(
        read_sources(spark, inputs, CUBES), aliases
    ).filter("population IS NOT NULL")
    measures = build_vital_rate_columns(
        *map(col, CUBES), population_unit, col("natural_increase")
    )
    rates = materialize(headlines.select(*STATE_YEAR, *measures))
    out = JobOutput(spark, "corrected_vital_rates", output)
    out.report(rows=out.csv(rates, out.job))
    return rates


def merge_fanout(
    spark: SparkSession, inputs: Inputs | str, *, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Find the join keys that would fan out or go unmatched in :func:`vital_rates`, without running it."""
    totals = filter_grand_totals(read_sources(spark, inputs, CUBES, PUBLISHED, years))
    counts = (
        totals.filter(in_years(years) & col("state").isNotNull())
        .groupBy(*STATE_YEAR)
        .agg(
            *(
                count_if(col("source") == cube).alias(ROW_COUNT_NAMES[cube])
                for cube in CUBES
            )
        )
    )
    population_rows, birth_rows, death_rows = row_counts = [
        col(ROW_COUNT_NAMES[cube]) for cube in CUBES
    ]
    is_one_to_one = (population_rows == 1) & (birth_rows == 1) & (death_rows == 1)
    merged_rows = reduce(mul, (greatest(row_count, lit(1)) for row_count in row_counts))
    return counts.filter((population_rows > 0) & ~is_one_to_one).withColumn(
        "merged_rows", merged_rows
    )


def _publish_rates(
    inputs: Inputs | str,
    population: DataFrame,
    out: JobOutput,
    years: Sequence[int] | None,
    strict: bool,
) -> DataFrame:
    events, has_wide = _read_dated_totals(
        out.spark, inputs, VITAL_EVENTS, years, strict, out.path("undated_events")
    )
    rates = materialize(join_vital_totals(population, events, has_wide=has_wide))
    _export(out, rates, sample_size=10)
    return rates


def _stage_totals(
    spark: SparkSession,
    inputs: Inputs | str,
    path: str,
    build: Callable[[], DataFrame],
    years: Sequence[int],
    strict: bool,
) -> DataFrame:
    settings = {"years": sorted(set(years)), "strict": strict}
    return run_stage(
        spark, inputs, path, build, made_from=[POPULATION], settings=settings
    )


def _extract_population(
    spark: SparkSession,
    inputs: Inputs | str,
    out: JobOutput,
    years: Sequence[int],
    strict: bool,
) -> DataFrame:
    totals, _ = _read_dated_totals(
        spark, inputs, [POPULATION], years, strict, out.path("undated_population")
    )
    return totals.select(*STATE_YEAR, col("value").alias("population"))


def _read_dated_totals(
    spark: SparkSession,
    inputs: Inputs | str,
    sources: Sequence[str],
    years: Sequence[int] | None,
    strict: bool,
    quarantine_path: str,
) -> tuple[DataFrame, bool]:
    """Return the grand totals for ``years`` (all years if None) and whether any value satisfies ``is_wide``.

    A single scan of the cubes yields both these totals and the undated rows, which are quarantined.
    """
    totals = filter_grand_totals(read_sources(spark, inputs, sources, PUBLISHED))
    filtered_totals = (
        totals
        if years is None
        else totals.filter(in_years(years) | col("year").isNull())
    )
    totals, metrics = materialize_with_metrics(
        filtered_totals, wide=count_if(is_wide(col("value")))
    )
    undated_rows = write_table(
        totals.filter("year IS NULL").drop("year"), quarantine_path
    )
    if strict and (invalid_row := undated_rows.filter("date IS NOT NULL").first()):
        raise InputError(
            f"unreadable {invalid_row.source} date {invalid_row.date!r}; see {quarantine_path} for all"
        )
    return totals.filter("year IS NOT NULL"), bool(metrics["wide"])


def _export(out: JobOutput, table: DataFrame, sample_size: int) -> None:
    sort_order = [asc_nulls_last(name) for name in table.columns]
    actions = [
        partial(out.csv, table, out.job),
        partial(first_rows, table, sort_order, sample_size),
    ]
    row_count, sample = run_in_parallel(out.spark, actions)
    out.report(rows=row_count, columns=len(table.columns), first_rows=sample)
