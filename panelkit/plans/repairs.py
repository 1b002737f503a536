"""Cube repair jobs: rebuild subtotals, rake detail to its margins, impute missing values and link renamed states."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from panelkit.functions.exact import check_overflow, zero_if_null
from panelkit.operators.age_profiles import (
    build_age_group_profiles,
    split_groups_into_bands,
)
from panelkit.operators.cleaning import filter_detail_rows, filter_total_rows
from panelkit.operators.grid import complete_grid, unpivot_by_sex
from panelkit.operators.linkage import find_mutual_successors
from panelkit.operators.raking import NUM_ITERATIONS, rake
from panelkit.operators.recovery import ENTRY_KEY, build_cube_entries, solve_gaps
from panelkit.operators.reshape import unpivot
from panelkit.operators.series import interpolate
from panelkit.operators.tally import (
    amount,
    sum_row_counts,
    compute_figures,
    headline,
    compute_plain_sums,
    summed,
    aggregate_by_sex,
)
from panelkit.session import use_small_tasks
from panelkit.sources.dense_tables import count_scan_tasks, store_dense
from panelkit.sources.inputs import Inputs, read_targets
from panelkit.sources.outputs import JobOutput
from panelkit.sources.statistics import read_sources
from panelkit.vocabulary import (
    BOTH,
    CUBES,
    DETAIL_LABELS,
    KNOWN_SEXES,
    OVERALL,
    PANEL_KEY,
    PANEL_YEARS,
    POPULATION,
    SEXES,
    STATE_YEAR,
)
from panelkit.workspace import materialize


def cube_rebuild(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Rebuild every subtotal of the population cube from its detail rows, aggregated across districts.

    Spark's built-in ``cube`` would shuffle each row eight times. Here the aggregated detail is repartitioned once by
    state-year, and subtotals are computed within each partition. Task count, not task size, scales with the input.
    """
    keys = [*STATE_YEAR, *DETAIL_LABELS]
    rows = filter_detail_rows(read_sources(spark, inputs, [POPULATION]), *DETAIL_LABELS)
    cells = aggregate_by_sex(rows, [POPULATION], keys).repartition(
        count_scan_tasks(rows), *STATE_YEAR
    )
    for dimension in DETAIL_LABELS:
        cells = cells.withColumn(dimension, explode(array(dimension, lit(OVERALL))))
    cube = cells.groupBy(*keys).agg(
        *(
            zero_if_null(check_overflow(summed(POPULATION, sex))).alias(
                f"{sex}_population"
            )
            for sex in SEXES
        ),
        *(sum_row_counts(POPULATION, sex).alias(f"{sex}_rows") for sex in SEXES),
    )

    def build_population_columns(sex_label: str) -> dict[str, Column]:
        sexes = SEXES if sex_label == BOTH else [sex_label]
        return {
            "population": sum(col(f"{sex}_population") for sex in sexes).cast("double"),
            "detail_rows": sum(col(f"{sex}_rows") for sex in sexes),
        }

    rebuilt_cube = unpivot(
        cube, keys, "sex", KNOWN_SEXES, build_population_columns
    ).filter("detail_rows > 0")
    return rebuilt_cube.select(*PANEL_KEY, *DETAIL_LABELS, "population", "detail_rows")


def raked_population(
    spark: SparkSession, inputs: Inputs | str, *, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Rake each state's age-by-ethnicity detail to both published margins (iterative proportional fitting)."""
    keys = [*STATE_YEAR, *DETAIL_LABELS]
    cells = compute_plain_sums(
        read_sources(spark, inputs, [POPULATION]), [POPULATION], labels=keys
    )
    sums = unpivot_by_sex(
        cells, lambda sex: {"value": amount(POPULATION, sex).cast("double")}, keys
    ).filter("value > 0")
    return rake(sums, PANEL_KEY, DETAIL_LABELS, num_iterations).withColumnRenamed(
        "value", "population"
    )


def population_interpolation(
    spark: SparkSession,
    inputs: Inputs | str,
    *,
    states: Sequence[str] | None = None,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Interpolate gaps in the population panel from neighbouring years instead of filling them with zero.

    A year counts as observed if its population is above 0. Observed years outside the panel are also used.
    """
    targets = read_targets(spark, inputs, states)
    grid = complete_grid(targets, years).select(
        *STATE_YEAR, lit(True).alias("is_wanted")
    )
    figures = compute_figures(read_sources(spark, inputs, [POPULATION]), [POPULATION])
    series = unpivot_by_sex(
        figures.join(grid, list(STATE_YEAR), "full"),
        lambda sex: {
            "population": when(
                amount(POPULATION, sex) > 0, amount(POPULATION, sex).cast("double")
            )
        },
        keep=(*STATE_YEAR, "is_wanted"),
    )
    interpolated_series = interpolate(series, ["state", "sex"], "population")
    return interpolated_series.filter("is_wanted").select(
        *PANEL_KEY, "population", "method"
    )


def five_year_age_panel(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each state's population by sex and five-year age band, including intercensal years.

    Those years have only three broad age groups. Each is split using the state's nearest census age profile, falling
    back to the all-states profile and then to an even split; ``method`` records which. Values aren't rounded, so bands
    sum to their group.
    """
    rows = read_sources(spark, inputs, [POPULATION])
    with use_small_tasks(spark, count_scan_tasks(rows)):
        return split_groups_into_bands(build_age_group_profiles(rows))


def missing_cell_recovery(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Derive missing, blank, negative and conflicting cells from the cubes' subtotals where possible.

    Returns each such cell with its recovered amount and the iteration and dimension that solved it, or nulls if
    unsolved. The ``repaired_cubes`` table holds all cells with the same columns plus a ``status``: reported, recovered
    or unknown.
    """
    cells = solve_gaps(build_cube_entries(read_sources(spark, inputs, CUBES)))
    recovery_columns = ["round_no", "solved_by"]
    status = (
        when(isnull("amount"), "unknown")
        .when(isnull("round_no"), "reported")
        .otherwise("recovered")
    )
    job_output = JobOutput(spark, "missing_cell_recovery", output)
    repaired_cubes = job_output.table(
        cells.select(*ENTRY_KEY, "amount", status.alias("status"), *recovery_columns),
        "repaired_cubes",
    )
    job_output.report(**dict(repaired_cubes.groupBy("status").count().collect()))
    return store_dense(
        repaired_cubes.filter("status != 'reported'").drop("status"), "gaps"
    )


def renamed_state_linkage(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    max_distance_percent: float = 5.0,
    max_break_years: int = 2,
) -> DataFrame:
    """Link states whose series ends because of a rename, matching on population profile rather than name.

    A state's last population by ethnic group is compared with the first of each state that appears shortly after.
    Mutual nearest neighbours within the distance limit are written to ``proposed_aliases``, which can be used as the
    aliases input.
    """
    keys = [*STATE_YEAR, "ethnicity"]
    rows = filter_total_rows(
        read_sources(spark, inputs, [POPULATION]).filter("value IS NOT NULL"),
        age=OVERALL,
    )
    sums = compute_plain_sums(
        filter_detail_rows(rows, "ethnicity"), [POPULATION], labels=keys
    ).filter(headline(POPULATION) > 0)
    profile = map_from_entries(collect_list(struct("ethnicity", headline(POPULATION))))
    profiles = sums.groupBy(*STATE_YEAR).agg(profile.alias("profile"))
    links = materialize(
        find_mutual_successors(profiles, max_distance_percent, max_break_years)
    )
    aliases = links.select(col("former_state").alias("alias_name"), "state")
    JobOutput(spark, "renamed_state_linkage", output).table(aliases, "proposed_aliases")
    return links
