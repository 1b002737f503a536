"""Link discontinued time series to series that start shortly afterwards, using only their values.

A *profile* maps labels to positive amounts. The *distance* between two profiles is their Bray-Curtis dissimilarity: the
sum of absolute differences divided by the sum of all amounts. Profiles within distance r differ by at most 2 atanh(r)
in their log total, and by no more in the share of any subset of labels. Profiles are therefore indexed on a grid of
these coordinates, and only those in neighbouring cells are compared. The nearest-neighbour search starts with a radius
at which cells are sparse and expands only for unmatched profiles. No match within the maximum distance is missed.
"""

from math import atanh, ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    create_map,
    explode,
    floor,
    getbit,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from panelkit.functions.exact import (
    AMOUNT_TYPE,
    exceeds_percent,
    zero_if_null,
    ratio_sort_key,
)
from panelkit.functions.rates import nearest_ratio
from panelkit.operators.reshape import union_all, with_columns_evaluated_once
from panelkit.workspace import materialize, materialize_with_metrics

# Number of grid dimensions besides the total. Each is the share of a pseudo-random half of the labels.
_NUM_SHARES = 2

# Up to this many profiles are searched in one pass at the full radius. Larger inputs take more passes, with the same result.
SMALL_PROFILE_COUNT = 4096

# Factor by which the search radius grows on each pass.
_RADIUS_GROWTH_FACTOR = 4

_ENDPOINT_KEY = ("direction", "state")


def find_mutual_successors(
    profiles: DataFrame, max_percent: float, max_gap_years: int
) -> DataFrame:
    """Find states that are mutual nearest neighbours across a series break, given ``state``, ``year`` and ``profile``.

    The successor must start 1 to ``max_gap_years`` years after ``former_state`` ends, and their profiles in those years
    must be at most ``max_percent`` apart. Distances are compared exactly; ties are broken by name in ascending order.
    """
    if not (0 < max_percent < 100 and max_gap_years >= 1):
        raise ValueError(
            "the distance must be between 0 and 100 percent, and the break at least one year"
        )
    nearest = _find_nearest_neighbours(
        _get_series_endpoints(profiles), max_percent, max_gap_years
    )
    forward_matches = nearest.filter("direction = 1").select(
        col("state").alias("former_state"),
        col("partner").alias("state"),
        col("year").alias("last_year"),
        col("partner_year").alias("first_year"),
        "distance",
    )
    backward_matches = nearest.filter("direction = -1").select(
        col("partner").alias("former_state"), "state"
    )
    return forward_matches.join(
        backward_matches, ["former_state", "state"], "left_semi"
    )


def _get_series_endpoints(profiles: DataFrame) -> DataFrame:
    """Return each state's last (``direction`` 1) and first (``direction`` -1) profile with its grid coordinates.

    Identical endpoints are deduplicated to the state that sorts first, since it would win any tie.
    """
    year_profile = struct("year", sort_array(map_entries("profile")).alias("entries"))
    endpoints = profiles.groupBy("state").agg(
        create_map(lit(1), F.max(year_profile), lit(-1), F.min(year_profile)).alias(
            "ends"
        )
    )
    endpoints = endpoints.select("state", explode("ends").alias("direction", "end"))
    deduplicated = endpoints.groupBy("direction", "end").agg(
        F.min("state").alias("state")
    )
    entries = col("end.entries")
    total = _sum_amounts(entries["value"])

    def compute_share(hash_bit: int) -> Column:
        subset = F.filter(
            entries, lambda entry: getbit(xxhash64(entry["key"]), lit(hash_bit)) == 1
        )
        return _sum_amounts(subset["value"]).cast("double") / total.cast("double")

    point = array(F.log(total), *map(compute_share, range(_NUM_SHARES)))
    profile = map_from_entries(entries)
    return deduplicated.select(
        *_ENDPOINT_KEY,
        "end.year",
        profile.alias("profile"),
        total.alias("total"),
        point.alias("point"),
    )


def _find_nearest_neighbours(
    endpoints: DataFrame, max_percent: float, max_gap_years: int
) -> DataFrame:
    endpoints, metrics = materialize_with_metrics(endpoints, rows=count("*"))
    num_expansions = ceil(
        log(
            max(metrics["rows"] / SMALL_PROFILE_COUNT, 1),
            _RADIUS_GROWTH_FACTOR ** (_NUM_SHARES + 1),
        )
    )
    matches, unmatched = [], endpoints
    for level in range(num_expansions, -1, -1):
        matches.append(
            materialize(
                _find_nearest_within_radius(
                    unmatched,
                    endpoints,
                    max_percent / _RADIUS_GROWTH_FACTOR**level,
                    max_gap_years,
                )
            )
        )
        unmatched = unmatched.join(matches[-1], list(_ENDPOINT_KEY), "left_anti")
    return union_all(matches)


def _find_nearest_within_radius(
    queries: DataFrame, endpoints: DataFrame, radius_percent: float, max_gap_years: int
) -> DataFrame:
    """Find the nearest ``partner`` within ``radius_percent``, if any, for each query endpoint.

    Grid cells are twice as wide as the search radius, so probing two per axis is enough.
    """
    grid_radius = 2 * atanh(radius_percent / 100) + 1e-12
    cell_cols = [f"cell_{axis}" for axis in range(_NUM_SHARES + 1)]

    def cell_index(axis: int, offset: float = 0.0) -> Column:
        return floor((col("point")[axis] + offset) / (2 * grid_radius))

    candidate_years = transform(
        sequence(lit(1), lit(max_gap_years)),
        lambda gap: col("year") + col("direction") * gap,
    )
    probes = queries.withColumn("partner_year", explode(candidate_years))
    for axis, name in enumerate(cell_cols):
        probes = probes.withColumn(
            name,
            explode(
                sequence(cell_index(axis, -grid_radius), cell_index(axis, grid_radius))
            ),
        )
    candidates = endpoints.select(
        (-col("direction")).alias("direction"),
        col("year").alias("partner_year"),
        *(cell_index(axis).alias(name) for axis, name in enumerate(cell_cols)),
        struct("state", "profile", "total").alias("other"),
    )
    abs_diffs = map_zip_with(
        "profile",
        "other.profile",
        lambda _, left, right: F.abs(zero_if_null(left) - zero_if_null(right)),
    )
    pairs = with_columns_evaluated_once(
        probes.join(candidates, ["direction", "partner_year", *cell_cols]),
        apart=_sum_amounts(map_values(abs_diffs)),
        together=(col("total") + col("other.total")).cast(AMOUNT_TYPE),
    )
    l1_distance = col("apart")
    combined_total = col("together")
    scored_match = struct(
        ratio_sort_key(l1_distance, combined_total).alias("order"),
        col("other.state").alias("partner"),
        "partner_year",
        nearest_ratio(l1_distance, combined_total).alias("distance"),
    )
    within_radius = pairs.filter(
        ~exceeds_percent(l1_distance, combined_total, radius_percent)
    )
    return (
        within_radius.groupBy(*_ENDPOINT_KEY, "year")
        .agg(F.min(scored_match).alias("best"))
        .select(*_ENDPOINT_KEY, "year", "best.*")
    )


def _sum_amounts(amounts: Column) -> Column:
    return aggregate(
        amounts,
        lit(0).cast(AMOUNT_TYPE),
        lambda acc, x: (acc + x.cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE),
    )
