"""Incrementally update vital rates as files arrive, with newer files superseding older ones.

A *claim* is a struct of a file's arrival time, its ID and its headline total for a state and year. The maximum
claim is kept. Taking the maximum is order-independent and idempotent, so late files are handled correctly and
replaying a batch after a restart has no effect. The output table is the job's only state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from panelkit.functions.exact import check_overflow
from panelkit.functions.rates import build_vital_rate_columns
from panelkit.operators.delivered_files import (
    ACCEPTED,
    figures_and_verdicts,
    is_meant_for,
)
from panelkit.sources.deliveries import delivered_rows, on_all_cores
from panelkit.sources.inputs import Inputs, as_inputs
from panelkit.sources.outputs import JobOutput
from panelkit.sources.versioned import KeyedTable
from panelkit.streaming.runner import run_batches, stream_table
from panelkit.vocabulary import BOTH, CUBES, KNOWN_SEXES, STATE_YEAR
from panelkit.workspace import materialize

_ARRIVAL_ORDER_COLUMNS = ("received_at", "file_id")


def stream_delivered_rates(
    spark: SparkSession,
    inputs: Inputs | str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: int | None = None,
) -> DataFrame:
    """Update each state's yearly rates from delivered cube files, recording the source file of every value.

    Population, births and deaths each come from the latest file with a headline total for that state and year;
    values are never summed across files. A batch upserts only the state-years whose latest claims changed. Invalid
    files are recorded with a rejection reason in the keyed table ``rejected_deliveries``.
    """
    inputs, job_output = as_inputs(inputs), JobOutput(
        spark, "stream_delivered_rates", output
    )
    rates_table = KeyedTable(spark, job_output.path(job_output.job), STATE_YEAR)
    rejected_table = KeyedTable(
        spark, job_output.path("rejected_deliveries"), ["file_id"]
    )

    def process_batch(files_df: DataFrame) -> None:
        totals_df = materialize(
            figures_and_verdicts(
                delivered_rows(on_all_cores(files_df), inputs),
                flags=_ARRIVAL_ORDER_COLUMNS,
            )
        )
        rejected_table.upsert(
            totals_df.select("verdict.*").filter(col("status") != ACCEPTED)
        )
        claims_df = _select_best_claims(totals_df)
        rates_table.upsert(
            _compute_rates(
                _find_changed_claims(claims_df, rates_table.read())
                if rates_table.exists()
                else claims_df
            )
        )

    deliveries_df = stream_table(spark, inputs, "deliveries", files_per_batch).filter(
        is_meant_for(CUBES)
    )
    run_batches(job_output, deliveries_df, process_batch, every)
    if not rates_table.exists():
        process_batch(spark.createDataFrame([], deliveries_df.schema))
    return rates_table.read().drop("claims")


def _select_best_claims(totals_df: DataFrame) -> DataFrame:
    """Return a ``claims`` struct per state and year, holding the batch's latest claim for each cube, or null."""
    valid_df = totals_df.dropna(subset=list(STATE_YEAR)).filter(
        col("sex").isin(*KNOWN_SEXES)
    )
    headline = coalesce(F.sum(when(col("sex") == BOTH, col("amount"))), F.sum("amount"))
    file_totals_df = valid_df.groupBy(
        "source", *_ARRIVAL_ORDER_COLUMNS, *STATE_YEAR
    ).agg(headline.alias("headline"))
    latest_claims = (
        F.max(
            when(col("source") == cube, struct(*_ARRIVAL_ORDER_COLUMNS, "headline"))
        ).alias(cube)
        for cube in CUBES
    )
    return file_totals_df.groupBy(*STATE_YEAR).agg(
        struct(*latest_claims).alias("claims")
    )


def _find_changed_claims(claims_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Merge incoming and stored claims, keeping the latest per cube, and return the state-years that changed."""
    stored_df = rates_df.select(*STATE_YEAR, col("claims").alias("stored"))
    matched_df = stored_df.join(
        claims_df.select(*STATE_YEAR), list(STATE_YEAR), "left_semi"
    )
    latest_claims = struct(
        *(greatest(f"claims.{cube}", f"stored.{cube}").alias(cube) for cube in CUBES)
    )
    merged_df = claims_df.join(matched_df, list(STATE_YEAR), "left").withColumn(
        "claims", latest_claims
    )
    return merged_df.filter(~col("claims").eqNullSafe(col("stored")))


def _compute_rates(claims_df: DataFrame) -> DataFrame:
    def get_claim_field(cube: str, field: str) -> Column:
        return col("claims")[cube][field]

    measures = build_vital_rate_columns(
        *(check_overflow(get_claim_field(cube, "headline")) for cube in CUBES)
    )
    lineage_columns = (
        get_claim_field(cube, "file_id").alias(f"{cube}_file") for cube in CUBES
    )
    return claims_df.select(*STATE_YEAR, *measures, *lineage_columns, "claims").drop(
        "natural_increase"
    )
