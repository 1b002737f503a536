"""Tests that the jobs on delivered files match the pure-Python reference parser."""

import hashlib
import re
from codecs import BOM_UTF8
from collections import defaultdict
from decimal import Decimal

import pytest

from panelkit import jobs
from panelkit.layouts import ONE_RUN_BUILD
from panelkit.vocabulary import CUBES, KNOWN_SEXES, SOURCES, VITAL_EVENTS
from tests.plain_reader import (
    DeliveredFile,
    number,
    read_files,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="session")
def files(data_folder) -> list[DeliveredFile]:
    return read_files(data_folder)


def filter_well_formed_files(files, datasets=None):
    return [
        file
        for file in files
        if file.is_sound and (datasets is None or file.dataset in datasets)
    ]


def filter_accepted_files(files, datasets):
    return [
        file for file in files if file.status == "accepted" and file.dataset in datasets
    ]


def get_records(file):
    return file.cube_records() if file.dataset in CUBES else file.student_records()


def parse_numeric_column(file, index):
    return [value for value in map(number, file.columns[index]) if value is not None]


def test_transcoding(spark, data_folder, files):
    expected = [
        (
            file.file_id,
            "UTF-8" if file.is_utf8 else "ISO-8859-1",
            file.is_utf8 and file.content.startswith(BOM_UTF8),
            len(file.text),
            hashlib.sha256(file.text.encode()).hexdigest(),
        )
        for file in files
    ]
    assert_same_rows(jobs.file_transcoding(spark, data_folder), expected)


def test_records(spark, data_folder, files):
    expected = [
        (file.file_id, record_no, list(fields))
        for file in filter_well_formed_files(files)
        for record_no, fields in enumerate(zip(*file.columns), start=1)
    ]
    assert_same_rows(jobs.file_records(spark, data_folder), expected)


def test_column_types(spark, data_folder, files):
    def is_long(field):
        return (
            re.fullmatch("[+-]?[0-9]+", (field or "").strip())
            and -(2**63) <= int(field) < 2**63
        )

    def infer_column_type(fields):
        if not fields or any(
            field is not None and number(field) is None for field in fields
        ):
            return "string"
        return "long" if all(map(is_long, fields)) else "double"

    expected = [
        (
            file.file_id,
            column_no,
            name,
            infer_column_type(fields),
            len(fields),
            fields.count(None),
        )
        for file in filter_well_formed_files(files)
        for column_no, (name, fields) in enumerate(
            zip(file.header, file.columns), start=1
        )
    ]
    assert_same_rows(jobs.file_column_types(spark, data_folder), expected)


def test_year_column_detection(spark, data_folder, files):
    def build_expected_row(file):
        rule, index = file.year_column()
        years = list(filter(None, file.years()))
        name = None if index is None else file.header[index]
        return (
            file.file_id,
            rule,
            name,
            len(years),
            min(years, default=None),
            max(years, default=None),
        )

    assert_same_rows(
        jobs.year_column_detection(spark, data_folder),
        map(build_expected_row, filter_well_formed_files(files, CUBES)),
    )


def test_count_column_detection(spark, data_folder, files):
    def build_expected_row(file):
        rule, index = file.count_column()
        if index is None:
            return file.file_id, rule, None, None, None, None
        numbers = parse_numeric_column(file, index)
        invalid_count = file.size - file.columns[index].count(None) - len(numbers)
        return (
            file.file_id,
            rule,
            file.header[index],
            len(numbers),
            invalid_count,
            sum(numbers, 0.0),
        )

    assert_same_rows(
        jobs.count_column_detection(spark, data_folder),
        map(build_expected_row, filter_well_formed_files(files, CUBES)),
    )


def test_count_rule_conflicts(spark, data_folder, files):
    expected = []
    for file in filter_well_formed_files(files, VITAL_EVENTS):
        column_indices = [
            file.count_column(ONE_RUN_BUILD)[1],
            file.first_numeric(skip_years=False),
        ]
        names = [
            None if index is None else file.header[index] for index in column_indices
        ]
        totals = [
            None if index is None else sum(parse_numeric_column(file, index), 0.0)
            for index in column_indices
        ]
        if file.size and names[0] != names[1]:
            expected.append((file.file_id, *names, *totals))
    assert_same_rows(jobs.count_rule_conflicts(spark, data_folder), expected)


def test_validation(spark, data_folder, files):
    expected = [
        (
            file.file_id,
            file.status,
            None if file.status == "unknown_dataset" else file.size,
        )
        for file in files
    ]
    assert_same_rows(jobs.delivery_validation(spark, data_folder), expected)


def test_delivery_overlaps(spark, data_folder, files):
    sums = defaultdict(lambda: defaultdict(Decimal))
    for file in filter_accepted_files(files, SOURCES):
        for state, year, *_, amount in get_records(file):
            sums[file.dataset, state, year][file.received_at, file.file_id] += Decimal(
                str(amount or 0)
            )
    expected = []
    for key, totals in sums.items():
        if None not in key and len(totals) > 1:
            (_, file_id), latest = max(totals.items())
            surplus = sum(totals.values()) - latest
            expected.append(
                (
                    *key,
                    len(totals),
                    file_id,
                    float(latest),
                    float(surplus),
                    len(set(totals.values())) > 1,
                )
            )
    assert_same_rows(jobs.delivery_overlaps(spark, data_folder), expected)


def test_delivery_register(spark, data_folder, files):
    files_by_content = defaultdict(list)
    for file in sorted(files, key=lambda file: (file.received_at, file.file_id)):
        files_by_content[file.dataset, file.content].append(file)
    expected = [
        (
            first.file_id,
            first.dataset,
            first.received_at,
            1 + len(duplicates),
            first.is_sound,
            first.size,
        )
        for first, *duplicates in files_by_content.values()
    ]
    assert_same_rows(jobs.stream_delivery_register(spark, data_folder), expected)


def test_delivered_rates_use_latest_file_with_overall_total(spark, data_folder, files):
    latest_totals = defaultdict(dict)
    for file in sorted(
        filter_accepted_files(files, CUBES),
        key=lambda file: (file.received_at, file.file_id),
    ):
        sums = defaultdict(lambda: defaultdict(Decimal))
        for state, year, sex, *labels, amount in file.cube_records():
            if (
                None not in (state, year, amount)
                and sex in KNOWN_SEXES
                and labels == ["overall"] * 2
            ):
                sums[state, year][sex] += Decimal(str(amount))
        for key, by_sex in sums.items():
            latest_totals[key][file.dataset] = (
                float(by_sex.get("Both", sum(by_sex.values()))),
                file.file_id,
            )

    expected = []
    for key, by_dataset in latest_totals.items():
        (population, *counts), file_ids = zip(
            *(by_dataset.get(cube, (None, None)) for cube in CUBES)
        )
        rates = (
            count / population if count is not None and (population or 0) > 0 else None
            for count in counts
        )
        expected.append((*key, population, *counts, *rates, *file_ids))
    assert_same_rows(jobs.stream_delivered_rates(spark, data_folder), expected)
