"""Predict column roles for delivered files whose headers the naming rules reject.

Files that the rules accept by name provide labelled examples of state, year, sex and count columns. A random
forest is trained on field values alone, so it also works on files with headers in an unseen language.
"""

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    lower,
    pmod,
    row_number,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelkit.functions.file_roles import is_count_name, name_at, year_rule
from panelkit.functions.labels import parse_sex
from panelkit.functions.parsing import to_number, parse_iso_year
from panelkit.layouts import BY_CONTENT, LOOSE
from panelkit.operators.delivered_files import (
    ACCEPTED,
    assess_files,
    file_columns,
    role_place,
)
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.sources.deliveries import read_deliveries
from panelkit.sources.inputs import Inputs
from panelkit.sources.outputs import JobOutput
from panelkit.vocabulary import OVERALL, STUDENTS
from panelkit.workspace import materialize_with_metrics

OTHER = "other"
ROLES = (OTHER, "state", "year", "sex", "count")

# One in this many labelled files is held out from training to evaluate the model.
HOLDOUT_MODULUS = 5


def column_role_model(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Predict a ``proposed_role`` and its ``confidence`` for every column of each well-formed but rejected file.

    Each role is assigned to at most one column per file; the rest are ``other``. The report includes the
    model's accuracy on held-out columns. Predictions are null if there is no training data.
    """
    is_labelled = col("known_role").isNotNull()
    is_training = is_labelled & ~col("is_held_out")
    columns, counts = materialize_with_metrics(
        extract_column_features(read_deliveries(spark, inputs)),
        examples=count_if(is_training),
    )
    if counts["examples"]:
        columns = columns.withColumn("features", array_to_vector(col("features")))
        label = array_position(lit(list(ROLES)), col("known_role")) - 1
        model = RandomForestClassifier(numTrees=24, maxDepth=7, seed=1).fit(
            columns.filter(is_training).withColumn("label", label)
        )
        columns = model.transform(columns.filter(~is_training)).withColumn(
            "odds", vector_to_array(col("probability"))
        )
    else:
        columns = columns.withColumn("odds", lit(None).cast("array<double>"))
    is_correct = when(
        is_labelled, col("known_role").eqNullSafe(col("proposed_role")).cast("double")
    )
    predictions, metrics = materialize_with_metrics(
        _predict_roles(columns),
        held_out_columns=count(is_correct),
        accuracy=avg(is_correct),
    )
    JobOutput(spark, "column_role_model", output).report(
        training_columns=counts["examples"], **metrics
    )
    return predictions.filter(col("status") != ACCEPTED).drop("known_role")


def extract_column_features(deliveries: DataFrame) -> DataFrame:
    """Compute ``features`` for the columns of rejected and labelled files, with ``known_role`` set for the latter."""
    files = assess_files(deliveries).filter("defect IS NULL")
    files = files.filter((col("status") != ACCEPTED) | _is_resolved_by_name())
    # Hash the records so that a file and its redelivered copies fall in the same train/holdout split.
    files = files.withColumn(
        "is_held_out", pmod(xxhash64("records"), lit(HOLDOUT_MODULUS)) == 0
    )
    columns = file_columns(files).withColumn(
        "known_role", when(col("status") == ACCEPTED, _known_role())
    )
    columns = columns.filter(
        (col("status") != ACCEPTED) | col("known_role").isNotNull()
    )
    columns = with_columns_evaluated_once(
        columns, entries=array_distinct(array_compact("fields"))
    )
    columns = with_columns_evaluated_once(
        columns, numbers=transform("entries", to_number)
    )
    return columns.select(
        "file_id",
        "status",
        (col("place") + 1).alias("column_no"),
        "column_name",
        "known_role",
        "is_held_out",
        array(
            *(
                coalesce(feature.cast("double"), lit(0.0))
                for feature in _feature_columns()
            )
        ).alias("features"),
    )


def _is_resolved_by_name() -> Column:
    """Check whether all of a file's roles were resolved by column name. Content-based rules are often wrong."""
    count_name = name_at(role_place("count"))
    is_named = when(col("dataset") == STUDENTS, count_name.isNotNull()).otherwise(
        is_count_name(count_name, LOOSE)
    )
    return (
        is_named & (year_rule(role_place("year")) != BY_CONTENT) & (size("records") > 0)
    )


def _known_role() -> Column:
    """Return a column's rule-based role; null for extra year or count columns that were only outranked by another."""
    name = col("column_name")
    is_candidate = lower(name).contains("year") | is_count_name(name, LOOSE).eqNullSafe(
        True
    )
    role_matches = (
        when(col("place") == role_place(role), role) for role in ROLES if role != OTHER
    )
    return coalesce(*role_matches, when(~is_candidate, OTHER))


def _feature_columns() -> list[Column]:
    """Build features for a column's null rate, cardinality and the average properties of its distinct values."""

    def array_mean(array_col: str, func: Callable[[Column], Column]) -> Column:
        total = aggregate(
            array_col,
            lit(0.0),
            lambda acc, value: acc + coalesce(func(value).cast("double"), lit(0.0)),
        )
        return try_divide(total, size(array_col))

    return [
        array_mean("fields", isnull),
        try_divide(size("entries"), size("fields")),
        log1p(size("entries")),
        array_mean("numbers", isnotnull),
        array_mean(
            "numbers", lambda number: number.between(1900, 2100) & (number % 1 == 0)
        ),
        array_mean("numbers", lambda number: number % 1 != 0),
        array_mean("numbers", lambda number: log1p(F.abs(number))),
        array_mean("entries", lambda text: parse_iso_year(text).isNotNull()),
        array_mean("entries", lambda text: parse_sex(text).isNotNull()),
        array_mean("entries", lambda text: lower(text).contains(OVERALL)),
        array_mean("entries", lambda text: text.rlike(r"\p{Lu}.*\p{Lu}")),
        array_mean("entries", lambda text: text.rlike("[0-9]")),
        array_mean("entries", lambda text: log1p(length(text))),
    ]


def _predict_roles(columns: DataFrame) -> DataFrame:
    """Assign each column its most probable role, or ``other`` if another column in its file ranks higher for it."""
    top_role = get(
        lit(list(ROLES)), array_position("odds", array_max("odds")).cast("int") - 1
    )
    role_window = Window.partitionBy("file_id", top_role).orderBy(
        array_max("odds").desc(), "column_no"
    )
    is_top_ranked = (row_number().over(role_window) == 1) | col("odds").isNull()
    return columns.select(
        "file_id",
        "status",
        "column_no",
        "column_name",
        when(is_top_ranked, top_role).otherwise(OTHER).alias("proposed_role"),
        when(is_top_ranked, array_max("odds"))
        .otherwise(get("odds", ROLES.index(OTHER)))
        .alias("confidence"),
        "known_role",
    )
