"""Profile the delivered CSV files: their encodings, records, column types and column roles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    forall,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from panelkit.functions.csv_text import (
    LATIN_1,
    UTF_8,
    decode_text,
    is_utf8,
    starts_with_bom,
)
from panelkit.functions.exact import array_total, zero_if_null
from panelkit.functions.file_roles import (
    count_place,
    field,
    fields_at,
    is_count_name,
    name_at,
    year_place,
    year_rule,
)
from panelkit.functions.parsing import (
    is_readable,
    to_integer,
    to_number,
    to_year,
    parse_year_with_formats,
    parse_iso_year,
)
from panelkit.layouts import BY_DATE, LOOSE, ONE_RUN_BUILD, STAGED_BUILD
from panelkit.operators.delivered_files import (
    ACCEPTED,
    file_columns,
    parse_files,
    sound_files,
)
from panelkit.operators.reshape import with_columns_evaluated_once
from panelkit.operators.tally import aggregate_long
from panelkit.sources.deliveries import (
    delivered_rows,
    delivery_verdicts,
    read_deliveries,
)
from panelkit.sources.inputs import Inputs, as_inputs
from panelkit.sources.outputs import JobOutput
from panelkit.vocabulary import CUBES, STATE_YEAR, VITAL_EVENTS
from panelkit.workspace import materialize


def file_transcoding(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Decode every file as UTF-8, falling back to Latin-1, and store its text as UTF-8 keyed by file ID.

    Returns each file's encoding, length and checksum. The checksum is independent of the source encoding.
    """
    content, text = col("content"), col("text")
    texts = read_deliveries(spark, inputs).select(
        "file_id",
        when(is_utf8(content), UTF_8).otherwise(LATIN_1).alias("encoding"),
        (starts_with_bom(content) & is_utf8(content)).alias("has_bom"),
        decode_text(content).alias("text"),
    )
    texts = texts.withColumns(
        {"characters": length(text).cast("long"), "text_sha256": sha2(text, 256)}
    )
    return (
        JobOutput(spark, "file_transcoding", output).table(texts, "texts").drop("text")
    )


def file_records(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Parse files of mixed encodings and layouts into records, with missing fields as nulls.

    Malformed files don't fail the job; they are listed with their errors in ``broken_files``.
    """
    files = materialize(parse_files(read_deliveries(spark, inputs)))
    job_output = JobOutput(spark, "file_records", output)
    n_malformed = job_output.table(
        files.filter("defect IS NOT NULL").drop("header", "records"), "broken_files"
    ).count()
    job_output.report(broken_files=n_malformed)
    records = files.select(
        "file_id",
        array_size("header").alias("width"),
        posexplode("records").alias("place", "record"),
    )
    fields = transform(
        sequence(lit(0), col("width") - 1), lambda index: field(col("record"), index)
    )
    return records.select(
        "file_id",
        (col("place") + 1).cast("long").alias("record_no"),
        fields.alias("fields"),
    )


def file_column_types(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Infer the column types of every well-formed file from all its values, to reveal schema drift."""
    record_count = size("fields").cast("long")
    column_type = (
        when(record_count == 0, "string")
        .when(forall("fields", lambda text: to_integer(text).isNotNull()), "long")
        .when(forall("fields", is_readable), "double")
        .otherwise("string")
    )
    return file_columns(sound_files(read_deliveries(spark, inputs))).select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        "column_name",
        column_type.alias("column_type"),
        record_count.alias("records"),
        (record_count - _count_non_null("fields")).alias("missing_fields"),
    )


def year_column_detection(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Detect the year column of each well-formed cube file and report its year range."""
    column_index = col("place")
    formats = as_inputs(inputs).date_formats
    from_dates = transform(
        fields_at(column_index),
        lambda date: coalesce(
            parse_year_with_formats(date, formats), parse_iso_year(date)
        ),
    )
    from_numbers = transform(_parse_numbers_at(column_index), to_year)
    files = with_columns_evaluated_once(
        _read_valid_files(spark, inputs, CUBES), place=year_place()
    )
    files = with_columns_evaluated_once(
        files,
        years=when(year_rule(column_index) == BY_DATE, from_dates).otherwise(
            from_numbers
        ),
    )
    return files.select(
        "file_id",
        coalesce(year_rule(column_index), lit("none")).alias("found_by"),
        name_at(column_index).alias("year_column"),
        zero_if_null(_count_non_null("years")).alias("dated_records"),
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
    )


def count_column_detection(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Detect the count column of each well-formed cube file and report how many of its values parse as numbers."""
    column_index = col("place")
    found_by = (
        when(column_index.isNull(), "none")
        .when(is_count_name(name_at(column_index), LOOSE), "name")
        .otherwise("type")
    )
    files = with_columns_evaluated_once(
        _read_valid_files(spark, inputs, CUBES), place=count_place(LOOSE)
    )
    return with_columns_evaluated_once(
        files, numbers=_parse_numbers_at(column_index)
    ).select(
        "file_id",
        found_by.alias("found_by"),
        name_at(column_index).alias("count_column"),
        _count_non_null("numbers").alias("number_fields"),
        (_count_non_null(fields_at(column_index)) - _count_non_null("numbers")).alias(
            "junk_fields"
        ),
        array_total(col("numbers")).alias("total"),
    )


def count_rule_conflicts(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """List the birth and death files for which the one-run build and the staged build would sum different columns."""
    one_run_index = col("one_run")
    staged_index = col("staged")
    files = with_columns_evaluated_once(
        _read_valid_files(spark, inputs, VITAL_EVENTS).filter(size("records") > 0),
        one_run=count_place(ONE_RUN_BUILD),
        staged=count_place(STAGED_BUILD),
    )
    return files.filter(
        ~name_at(one_run_index).eqNullSafe(name_at(staged_index))
    ).select(
        "file_id",
        name_at(one_run_index).alias("one_run_column"),
        name_at(staged_index).alias("staged_column"),
        array_total(_parse_numbers_at(one_run_index)).alias("one_run_total"),
        array_total(_parse_numbers_at(staged_index)).alias("staged_total"),
    )


def delivery_validation(
    spark: SparkSession, inputs: Inputs | str, output: str | None = None
) -> DataFrame:
    """Validate every file before a build, report rejection reasons and quarantine rejected files."""
    validation_results = materialize(
        delivery_verdicts(
            read_deliveries(spark, inputs, any_size=True), as_inputs(inputs)
        )
    )
    JobOutput(spark, "delivery_validation", output).table(
        validation_results.filter(col("status") != ACCEPTED), "rejected_files"
    )
    record_count = when(col("status") != "unknown_dataset", col("records"))
    return validation_results.select("file_id", "status", record_count.alias("records"))


def delivery_overlaps(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find state-years covered by multiple accepted files of one dataset, which a panel would sum together.

    ``surplus`` is the total from all files except the latest. ``is_conflict`` distinguishes files with
    different sums from duplicate deliveries.
    """
    rows = delivered_rows(
        read_deliveries(spark, inputs, any_size=True), as_inputs(inputs)
    )
    file_sums = (
        aggregate_long(rows, STATE_YEAR, flags=["file_id", "received_at"])
        .groupBy(col("source").alias("dataset"), *STATE_YEAR, "file_id", "received_at")
        .agg(F.sum("amount").alias("total"))
    )
    latest = F.max(struct("received_at", "file_id", "total"))
    return (
        file_sums.groupBy("dataset", *STATE_YEAR)
        .agg(
            count("*").alias("files"),
            latest.file_id.alias("latest_file_id"),
            latest.total.cast("double").alias("latest_total"),
            (F.sum("total") - latest.total).cast("double").alias("surplus"),
            (F.min("total") != F.max("total")).alias("is_conflict"),
        )
        .filter("files > 1")
    )


def _read_valid_files(
    spark: SparkSession, inputs: Inputs | str, datasets: tuple[str, ...]
) -> DataFrame:
    return sound_files(
        read_deliveries(spark, inputs).filter(col("dataset").isin(*datasets))
    )


def _parse_numbers_at(column_index: Column) -> Column:
    return when(
        column_index.isNotNull(),
        transform("records", lambda record: to_number(get(record, column_index))),
    )


def _count_non_null(values: Column | str) -> Column:
    return array_size(array_compact(values)).cast("long")
