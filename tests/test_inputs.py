"""Tests for input resolution, CSV parsing and column mapping. All files, including malformed ones, are synthetic."""

import csv
import logging
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from panelkit import InputError, Inputs, jobs
from panelkit.layouts import LOOSE, ONE_RUN_BUILD, STAGED_BUILD, STUDENT_BUILD
from panelkit.operators.cleaning import clean_labels
from panelkit.operators.roles import normalize_cube, infer_types, normalize_enrolment
from panelkit.sources import csv_records
from panelkit.sources.csv_tables import read_csv
from panelkit.sources.outputs import write_csv
from tests.made_up_tables import write_tables
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, settings


@pytest.fixture
def table(spark, tmp_path):
    """Return a function that reads CSV text into a DataFrame."""

    def read(text: str):
        (tmp_path / "table.csv").write_text(text, encoding="utf-8")
        return read_csv(spark, str(tmp_path / "table.csv"))

    return read


def test_encoding_is_detected_per_file(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("état,n\nCafé,1\n", encoding="utf-8")
    (tmp_path / "marked [1].csv").write_bytes(
        'état,n\r\n"Café\n""Nord""",2\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "old 100%.csv").write_text(
        "\nétat,n\nÃ©,3\nCafé,N/A\n", encoding="latin-1"
    )
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["état", "n"]
    assert set(df.collect()) == {
        ("Café", "1"),
        ('Café\n"Nord"', "2"),
        ("Ã©", "3"),
        ("Café", None),
    }


def test_large_file_without_quoted_line_breaks_is_split(spark, table):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        df = table("state,n\n" + '"Alta, Upper",1\n' * 10_000)
        assert df.rdd.getNumPartitions() > 4
        assert df.groupBy("state").count().collect() == [("Alta, Upper", 10_000)]


@pytest.mark.parametrize("max_broadcast", [csv_records.MAX_BROADCAST_SPLITS, 0])
def test_large_files_with_quoted_line_breaks_are_split(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_SPLITS", max_broadcast)
    rng = random.Random(0)
    notes = ["plain", "é, too", 'a "b"\n\nc', "x\r\n1,2\ny", '\n"\n', "long\n" * 3000]
    records = [
        (str(number), *rng.choices(notes, [300, 100, 100, 100, 100, 1], k=2))
        for number in range(3000)
    ]
    for encoding, line_end in {"utf-8-sig": "\n", "latin-1": "\r\n"}.items():
        with (tmp_path / f"{encoding}.csv").open(
            "w", encoding=encoding, newline=""
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("n", "first\nnote", "second"), *records]
            )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "7k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        df = read_csv(spark, str(tmp_path))
        assert df.columns == ["n", "first\nnote", "second"]
        assert df.select(spark_partition_id()).distinct().count() >= 8
        assert_same_rows(df, records * 2)


@pytest.mark.parametrize(
    "records, complaint",
    [
        ('1,"2\n3,4\n5,6\n', "never closed"),
        ('1,2"\n' + "3,4\n" * 500 + '5,6"\n', "out of place"),
        ('1,"2"x\n', "out of place"),
        ("1,2,,9\n", "longer than the header"),
        ("1,2,\n", "longer than the header"),
    ],
    ids=["unclosed", "two strays", "after a quote", "surplus value", "surplus comma"],
)
def test_malformed_file_raises_with_file_name(table, records, complaint):
    with pytest.raises(Exception, match=f"{complaint} .*table.csv"):
        table(f"a,b\n{records}").select("a").count()


@pytest.mark.parametrize(
    "opening, closing, complaint",
    [
        ('1,2"', '5,6"', "out of place"),
        ('1,"2', '5,"6', "out of place"),
        ('1,"2', '5,6"', "too long"),
    ],
)
def test_stray_quotes_in_distant_splits_raise_on_first_scan(
    spark, table, monkeypatch, opening, closing, complaint
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 50_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7k"}), pytest.raises(
        InputError, match=complaint
    ):
        table(f"a,b\n{opening}\n" + "3,4\n" * 20_000 + f"{closing}\n")


def test_changing_splits_between_scans_raises(spark, table):
    df = table("a,b\n" + "1,2\n" * 5000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7k"}), pytest.raises(
        Exception, match="splits changed"
    ):
        df.collect()


def test_record_identical_to_multiline_header_is_preserved(table):
    name = "line\n" * 1500
    df = table(f'"{name}",b\n' * 2)
    assert df.columns == [name, "b"] and df.collect() == [(name, "b")]


def test_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("state,n\nAlta,1\n")
    (tmp_path / "b.csv").write_text("n,state\n1,Alta\n")
    with pytest.raises(InputError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_short_records_are_padded_and_long_records_raise(table):
    assert table("state,n\nAlta\n").collect() == [("Alta", None)]
    with pytest.raises(Exception, match="longer than the header"):
        table("state,n\nAlta,1,234\n").collect()


def test_empty_file_raises(table):
    with pytest.raises(InputError, match="no header"):
        table("")


def test_type_inference_handles_missing_values(table):
    typed_df = infer_types(table("a,b,c,d\n1,1,1,\n 2 ,NA,2x,\n"))
    assert typed_df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "double"),
    ]
    assert typed_df.collect() == [(1, 1.0, "1", None), (2, None, "2x", None)]


@pytest.mark.parametrize(
    "layouts, source, columns, fields, year, value",
    [
        (ONE_RUN_BUILD, "population", "year,pop,value", "2001,1,2", 2001, 2),
        (STAGED_BUILD, "population", "year,value,pop", "2001,2,1", 2001, 1),
        (STUDENT_BUILD, "births", "year,ref_year,n", "2001,1999,5", 2001, 1999),
        (ONE_RUN_BUILD, "births", "year,ref_year,n", "2001,1999,5", 2001, 5),
        (STAGED_BUILD, "births", "year,ref_year,abs", "2001,1999,5", 2001, 2001),
        (
            ONE_RUN_BUILD,
            "deaths",
            "Year,year,Deaths,deaths",
            "1999,2001.0,1,2",
            2001,
            2,
        ),
        (ONE_RUN_BUILD, "deaths", "date,year,abs", "junk,2001,junk", None, None),
        (STAGED_BUILD, "population", "n,period", "3456,2001", 3456, 3456),
        (STUDENT_BUILD, "births", "Ref. Year,Live Births", "2001,7", 2001, 7),
    ],
)
def test_each_layout_resolves_year_and_count_columns(
    table, layouts, source, columns, fields, year, value
):
    df = normalize_cube(
        table(f"state,sex,{columns}\nAlta,m,{fields}\n"), source, layouts[source]
    )
    assert clean_labels(df, ["year"]).select("year", "value", "ethnicity").first() == (
        year,
        value,
        "overall",
    )


@pytest.mark.parametrize(
    "header, missing",
    [
        ("State,sex,year,abs", "state"),
        ("state,sex,when,abs", "year"),
        ("state,sex,year,note", "count"),
    ],
)
def test_missing_column_raises(table, header, missing):
    with pytest.raises(InputError, match=f"no {missing} column"):
        normalize_cube(
            table(f"{header}\nAlta,m,2001,x\n"), "births", ONE_RUN_BUILD["births"]
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "School Year,Gender,State name,Head count\n2001,m,Alta,9",
            ("Alta", 2001, "m", 9),
        ),
        ("State,Sesi,Sex,Students\nAlta,2001,m,9", ("Alta", 2001, "m", 9)),
        ("Year,State\n2001,Alta", ("Alta", 2001, "Both", 0)),
    ],
)
def test_enrolment_header_variants_are_normalized(table, caplog, text, expected):
    with caplog.at_level(logging.WARNING):
        assert (
            normalize_enrolment(table(text))
            .select("state", "year", "sex", "value")
            .first()
            == expected
        )
    assert ("no count column" in caplog.text) == (expected[-1] == 0)


@pytest.mark.parametrize(
    "header, complaint",
    [("Year,Sex,State,Country,Value", "rival"), ("Year,State,Students", "no sex")],
)
def test_invalid_enrolment_headers_raise(table, header, complaint):
    with pytest.raises(InputError, match=complaint):
        normalize_enrolment(table(header))


def test_missing_input_raises(spark, awkward_folder, tmp_path):
    with pytest.raises(InputError, match="deaths input is missing"):
        jobs.complete_panel(
            spark, Inputs(awkward_folder, deaths=str(tmp_path / "absent.csv"))
        )
    with pytest.raises(InputError, match="no data folder"):
        jobs.sex_weights(spark, Inputs())


def test_year_filter_is_pushed_down_for_date_columns(spark, tmp_path):
    days = [date(1999, 12, 31), date(2000, 1, 1), date(2001, 12, 31), date(2002, 1, 1)]
    cube = spark.createDataFrame(
        [("Alta", "m", day, 1) for day in days],
        "state string, sex string, date date, abs int",
    )
    cube.write.parquet(str(tmp_path / "cube"))
    df = normalize_cube(
        spark.read.parquet(str(tmp_path / "cube")),
        "births",
        LOOSE["births"],
        range(2000, 2002),
    )
    assert (
        "GreaterThanOrEqual(date,2000-01-01), LessThan(date,2002-01-01)"
        in physical_plan(df)
    )
    assert sorted(row.year for row in df.collect()) == [2000, 2001]


def test_custom_date_formats_are_parsed(spark, tmp_path):
    days = [
        "2001-01-01",
        " 31/12/2002",
        "2003-01-01 08:00",
        "31/02/2004",
        "1/1/2005 and more",
    ]
    folder = write_tables(
        tmp_path,
        population=[("Alta", day, "both", "overall", "overall", 1.0) for day in days],
    )
    inputs = Inputs(folder, date_formats=["dd/MM/yyyy", "yyyy-MM-dd HH:mm"])
    assert sorted(
        row.year for row in jobs.population_totals(spark, inputs).collect()
    ) == [2001, 2002, 2003]
    assert {
        row.date for row in jobs.cube_row_validation(spark, inputs).collect()
    } == set(days[3:])


def test_catalog_table_is_accepted_as_input(spark, awkward_folder):
    spark.read.parquet(
        f"{awkward_folder}/population_cube.parquet"
    ).createOrReplaceTempView("residents")
    assert_matches_sql(
        jobs.sex_weights(spark, Inputs(population="table:residents")),
        awkward_folder,
        "sex_weights",
    )


@pytest.fixture(scope="module")
def csv_folder(spark, sample_data, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("csv")
    for name in (
        "population_cube",
        "birth_cube",
        "death_cube",
        "student_counts",
        "target_states",
        "state_aliases",
    ):
        write_csv(
            spark.read.parquet(str(sample_data / "sf0.001" / f"{name}.parquet")),
            str(folder / name),
            bom=True,
        )
    return folder
