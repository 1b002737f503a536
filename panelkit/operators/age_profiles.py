"""Disaggregate broad age groups into five-year bands, using the age profile of the nearest year that has one.

A group's *profile* is the array of its bands' populations. It is applied as a unit, so all bands of a group come from
the same year and sum to the group total.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    forall,
    get,
    inline,
    isnotnull,
    last,
    lit,
    size,
    struct,
    when,
)

from panelkit.operators.cleaning import (
    filter_by_sex,
    filter_detail_rows,
    filter_total_rows,
)
from panelkit.operators.tally import aggregate_long
from panelkit.sources.dense_tables import count_scan_tasks, store_dense
from panelkit.vocabulary import OVERALL, PANEL_KEY, SEXES


def _band_labels(first_age: int, stop_age: int) -> list[str]:
    return [f"{age}-{age + 4}" for age in range(first_age, stop_age, 5)]


# Maps each age group reported between censuses to the bands reported in census years.
GROUP_BANDS = {
    "0-14": _band_labels(0, 15),
    "15-64": _band_labels(15, 65),
    "65+": [*_band_labels(65, 85), "85+"],
}

_MAX_BANDS = max(map(len, GROUP_BANDS.values()))


def build_age_group_profiles(df: DataFrame) -> DataFrame:
    """Aggregate population rows to a nullable ``total`` and ``profile`` per state, year, sex and ``group``.

    A group has a profile only if all its bands are reported and at least one is positive. Negative values are excluded.
    """
    detail_df = filter_detail_rows(
        filter_total_rows(
            filter_by_sex(df.filter("value >= 0"), SEXES), ethnicity=OVERALL
        ),
        "age",
    )
    age = col("age")
    group = coalesce(
        *(when(age.isin(name, *bands), name) for name, bands in GROUP_BANDS.items())
    )
    sums_df = (
        aggregate_long(detail_df, [*PANEL_KEY, "age"])
        .withColumn("group", group)
        .dropna(subset="group")
    )
    sums_df = sums_df.withColumn("band_no", array_position(_bands_of_group(), age))

    def sum_band(band_no: int) -> Column:
        return F.sum(when(col("band_no") == band_no, col("amount")))

    bands = _as_profile([sum_band(band_no) for band_no in range(1, _MAX_BANDS + 1)])
    groups_df = sums_df.groupBy(*PANEL_KEY, "group").agg(
        sum_band(0).alias("total"), bands.alias("profile")
    )
    is_valid_profile = forall("profile", isnotnull) & (array_max("profile") > 0)
    groups_df = groups_df.withColumn("profile", when(is_valid_profile, col("profile")))
    return groups_df.dropna(how="all", subset=["total", "profile"])


def split_groups_into_bands(groups_df: DataFrame) -> DataFrame:
    """Explode :func:`build_age_group_profiles` to one row per band (``age``), with its ``population`` and ``method``.

    The method is ``observed`` if the group has a profile. Otherwise its total is split by the ``nearest`` profile of
    the same state and sex (the earlier on ties), falling back to that sex's ``pooled`` profiles, then an ``even`` split.
    """
    groups_df = store_dense(groups_df, "age_groups")
    pooled_profile = _as_profile(
        [F.sum(get("profile", index)) for index in range(_MAX_BANDS)]
    ).cast("array<double>")
    pooled_df = (
        groups_df.filter("profile IS NOT NULL")
        .groupBy("sex", "group")
        .agg(pooled_profile.alias("pooled"))
    )

    window = Window.partitionBy("state", "sex", "group")
    observation = when(isnotnull("observed"), struct("year", "observed"))
    before, after = (
        last(observation, True).over(window.orderBy(order))
        for order in (asc("year"), desc("year"))
    )
    is_after_nearer = after["year"] - col("year") < col("year") - before["year"]
    nearest = when(is_after_nearer, after).otherwise(coalesce(before, after))[
        "observed"
    ]
    # The pooled profiles are safe to broadcast: there are only two sexes and three groups.
    candidates_df = (
        groups_df.repartition(count_scan_tasks(groups_df), "state", "sex", "group")
        .withColumn("observed", col("profile").cast("array<double>"))
        .withColumns(
            {
                "nearest": nearest,
                "even": array_repeat(lit(1.0), size(_bands_of_group())),
            }
        )
        .join(broadcast(pooled_df), ["sex", "group"], "left")
    )

    methods = ("observed", "nearest", "pooled", "even")
    method = coalesce(*(when(isnotnull(name), name) for name in methods))
    weights = coalesce(*methods)
    scale = col("total").cast("double") / aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight
    )
    selected_df = candidates_df.select(
        *PANEL_KEY,
        _bands_of_group().alias("age"),
        weights.alias("weight"),
        when(isnotnull("observed"), 1.0).otherwise(scale).alias("scale"),
        method.alias("method"),
    )
    bands_df = selected_df.select(
        *PANEL_KEY, inline(arrays_zip("age", "weight")), "scale", "method"
    )
    return bands_df.select(
        *PANEL_KEY, "age", (col("weight") * col("scale")).alias("population"), "method"
    )


def _bands_of_group() -> Column:
    return coalesce(
        *(when(col("group") == name, lit(bands)) for name, bands in GROUP_BANDS.items())
    )


def _as_profile(band_sums: list[Column]) -> Column:
    """Return the sums as an array, truncated to the number of bands in the row's group."""
    return F.slice(array(*band_sums), 1, size(_bands_of_group()))
