"""Data quality reports on the panels: coverage, dropped rows, double counting and version differences."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when

from panelkit.functions.exact import zero_if_null, to_count
from panelkit.functions.rates import rate
from panelkit.layouts import ONE_RUN_BUILD, STUDENT_BUILD
from panelkit.operators.allocation import allocate_totals
from panelkit.operators.cleaning import is_overall
from panelkit.operators.grid import complete_grid, in_years, unpivot_by_sex
from panelkit.operators.panels import (
    fill_population,
    build_gapless_panel,
    build_observed_panel,
    one_run_split_rule,
    build_population_panel,
)
from panelkit.operators.quality import (
    summarize_completeness,
    first_rows_in_grid_order,
    filter_zero_or_null,
)
from panelkit.operators.reshape import unpivot, union_all
from panelkit.operators.series import year_runs
from panelkit.operators.tally import (
    EVENTS,
    amount,
    amount_name,
    compute_figures,
    headline,
    select_headlines,
    unpivot_by_event,
    compute_plain_sums,
    relabel_source,
    aggregate_long,
)
from panelkit.sources.inputs import Inputs, read_targets
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    BIRTHS,
    BOTH,
    CUBES,
    DEATHS,
    KNOWN_SEXES,
    MEASURE_NAMES,
    PANEL_KEY,
    PANEL_YEARS,
    POPULATION,
    SEXES,
    SOURCES,
    STATE_YEAR,
)
from panelkit.workspace import materialize, materialize_with_metrics


def grid_coverage(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Report each source's coverage per panel key, distinguishing true zeros from missing data.

    The status is ``present``, ``zero`` (sums to zero), ``blank`` (only null values), ``total_only``
    (a both-sexes row but none for this sex) or ``absent``.
    """
    rows = relabel_source(
        read_sources(spark, inputs, SOURCES, years=years),
        col("value").isNull(),
        "blank",
    )
    blank_labels = {source: f"{source}_blank" for source in SOURCES}
    sums = compute_plain_sums(rows, [*SOURCES, *blank_labels.values()], for_grid=True)
    signs = sums.withColumns(
        {name: signum(name) for name in sums.drop(*STATE_YEAR).columns}
    )

    def build_status_column(source: str, sex: str) -> Column:
        return (
            when(amount(source, sex) != 0, "present")
            .when(amount(source, sex) == 0, "zero")
            .when(amount(blank_labels[source], sex).isNotNull(), "blank")
            .when(
                coalesce(
                    amount(source, BOTH), amount(blank_labels[source], BOTH)
                ).isNotNull(),
                "total_only",
            )
            .otherwise("absent")
        )

    grid = complete_grid(read_targets(spark, inputs, states), years, signs)
    return unpivot_by_sex(
        grid,
        lambda sex: {
            f"{source}_status": build_status_column(source, sex) for source in SOURCES
        },
        keep=STATE_YEAR,
    )


def panel_quality_summary(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Report expected and actual row counts, and zero counts, for the student panel and the complete panel."""
    targets = read_targets(spark, inputs, states)
    sums = compute_plain_sums(
        read_sources(spark, inputs, SOURCES, STUDENT_BUILD, years),
        SOURCES,
        for_grid=True,
    )
    grid = materialize(complete_grid(targets, years, sums))
    panels = {
        "student_panel": build_observed_panel(grid),
        "complete_panel": build_gapless_panel(grid, one_run_split_rule()),
    }
    return union_all(
        summarize_completeness(panel, targets, years).select(
            lit(name).alias("panel"), "*"
        )
        for name, panel in panels.items()
    )


def missing_population_keys(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
    count: int = 20,
) -> DataFrame:
    """Return the first ``count`` panel keys with zero or null population, and the total number of such keys."""
    sums = compute_plain_sums(
        read_sources(spark, inputs, [POPULATION], years=years),
        [POPULATION],
        for_grid=True,
    )
    missing_keys = filter_zero_or_null(
        build_population_panel(
            complete_grid(read_targets(spark, inputs, states), years, sums)
        ),
        "population",
    )
    missing_keys, metrics = materialize_with_metrics(
        missing_keys.drop("population"), entries=F.count("*")
    )
    return first_rows_in_grid_order(missing_keys, count).select(
        "place", *PANEL_KEY, lit(metrics["entries"]).cast("long").alias("missing_total")
    )


def dropped_rows_report(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Count and sum all source rows by outcome of the state, year and sex filters: kept, or the drop reason."""
    aggregates = aggregate_long(
        read_sources(spark, inputs, SOURCES), keep_unreadable=True
    )
    outcome = (
        when(col("state").isNull(), "no_state")
        .when(col("year").isNull(), "no_year")
        .when(col("sex").isNull(), "no_sex")
        .when(col("list_order").isNull(), "other_state")
        .when(~in_years(years), "other_year")
        .when(col("sex") == BOTH, "both_sexes")
        .when(~col("sex").isin(*SEXES), "other_sex")
        .otherwise("kept")
    )
    return (
        aggregates.join(read_targets(spark, inputs, states), "state", "left")
        .groupBy("source", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount").cast("double").alias("total"),
        )
    )


def year_gaps(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Find the ranges of consecutive years in which a target state has no headline total in a source."""
    figures = compute_figures(
        read_sources(spark, inputs, SOURCES, years=years), SOURCES, for_grid=True
    )
    grid = select_headlines(
        complete_grid(read_targets(spark, inputs, states), years, figures), SOURCES
    )
    gap_flags = unpivot(
        grid,
        STATE_YEAR,
        "source",
        SOURCES,
        lambda source: {"is_gap": col(source).isNull()},
    )
    return year_runs(gap_flags.filter("is_gap"), ["source", "state"])


def overcount_reconciliation(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Measure how far the panels' plain sums exceed the headline totals; a complete cube gives a factor of about 4."""
    rows = relabel_source(read_sources(spark, inputs, CUBES), is_overall(), "overall")
    sums = compute_plain_sums(rows, [*CUBES, *(f"{cube}_overall" for cube in CUBES)])

    def build_comparison_columns(cube: str) -> dict[str, Column]:
        source_sex_pairs = product(
            [cube, f"{cube}_overall"], SEXES if cube == POPULATION else KNOWN_SEXES
        )
        return {
            "headline": headline(f"{cube}_overall"),
            "summed": sum(zero_if_null(amount(*pair)) for pair in source_sex_pairs),
        }

    headline_total = col("headline")
    plain_sum = col("summed")
    comparison = unpivot(sums, STATE_YEAR, "source", CUBES, build_comparison_columns)
    return comparison.filter(headline_total.isNotNull()).select(
        "source",
        *STATE_YEAR,
        headline_total.cast("double"),
        plain_sum.cast("double"),
        rate(plain_sum, headline_total).alias("factor"),
        (plain_sum > headline_total).alias("is_overcounted"),
    )


def panel_version_diff(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """List the counts that differ between the one-run and two-stage panels because of their split rules.

    Both are built from the same sums. For differences that come from reading different columns, see
    :func:`panelkit.plans.file_checks.count_rule_conflicts`.
    """
    sums = compute_plain_sums(
        read_sources(spark, inputs, CUBES, ONE_RUN_BUILD, years), CUBES, for_grid=True
    )
    grid = unpivot_by_event(
        complete_grid(read_targets(spark, inputs, states), years, sums)
    )
    # Apply the staged split to a copy of the amount columns, so both versions can be compared without a join.
    grid = grid.withColumns(
        {amount_name("staged", sex): amount(EVENTS, sex) for sex in KNOWN_SEXES}
    )
    grid = allocate_totals(
        fill_population(allocate_totals(grid, [EVENTS], one_run_split_rule())),
        ["staged"],
    )
    measure = when(col("source") == BIRTHS, MEASURE_NAMES[BIRTHS]).otherwise(
        MEASURE_NAMES[DEATHS]
    )

    def build_diff_columns(sex: str) -> dict[str, Column]:
        one_run_count = to_count(amount(EVENTS, sex))
        staged_count = to_count(amount("staged", sex))
        return {
            "measure": measure,
            "one_run_count": one_run_count,
            "staged_count": staged_count,
            "difference": staged_count - one_run_count,
        }

    return unpivot_by_sex(grid, build_diff_columns, keep=STATE_YEAR).filter(
        "difference != 0"
    )
