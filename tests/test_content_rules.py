"""Tests that content-based column rules scan only as far as needed for a correct result, using synthetic data."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from panelkit.layouts import BY_CONTENT
from panelkit.operators.roles import Header, find_year_column, infer_types
from panelkit.sources.csv_tables import read_csv

N_ROWS = 5000


def column(fill_value: str, last_value):
    return when(col("id") < N_ROWS - 1, fill_value).otherwise(last_value)


def table(spark, **columns):
    return spark.range(N_ROWS, numPartitions=1).withColumns(columns).drop("id")


def test_year_detection_skips_full_scan_on_early_match_in_first_column(spark):
    df = table(
        spark, when=column("2001", raise_error("read to the end")), state=lit("Alta")
    )
    assert find_year_column(Header(df), [BY_CONTENT]).place == 0


def test_year_detection_prefers_earlier_column_matching_only_in_last_row(spark):
    df = table(spark, state=lit("Alta"), code=column("x", "1999"), when=lit("2001"))
    assert find_year_column(Header(df), [BY_CONTENT]).place == 1


def test_type_inference_short_circuits_text_columns_and_fully_scans_others(spark):
    last_values = {"whole": "7", "fraction": "7.5", "gap": None, "word": "x"}
    numeric_cols = {
        name: column("1", last_value) for name, last_value in last_values.items()
    }
    df = table(
        spark,
        state=column("Alta", raise_error("read to the end")),
        **numeric_cols,
        late=column("1.5", "x")
    )
    assert [
        dtype for _, dtype in infer_types(df).dtypes
    ] == "string bigint double double string string".split()


def test_extra_fields_error_includes_file_name_for_multiline_csv(spark, tmp_path):
    (tmp_path / "long.csv").write_text('a,b\n"x\ny",1\n1,2,\n')
    with pytest.raises(Exception, match="longer than the header of .*long.csv"):
        read_csv(spark, str(tmp_path / "long.csv")).collect()
