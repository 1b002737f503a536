"""Pure-Python reference parser for delivered files, used to verify the Spark expressions."""

import math
import re
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

from panelkit.layouts import LOOSE
from panelkit.vocabulary import MISSING_TOKENS, STATE_PREFIXES


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if a quote is unclosed or misplaced."""
    records = []
    fields = []
    field = ""
    state = "start"
    pos = 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        if state == "quoted":
            if not char:
                return None
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"':
            if state == "bare":
                return None
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in ("", "\n") or text.startswith("\r\n", pos):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "bare", field + char
        pos += 1
    return records


def number(field: str | None) -> float | None:
    if field is None or not set(field.strip()) <= set("0123456789+-.eE"):
        return None
    try:
        return float(field) if math.isfinite(float(field)) else None
    except ValueError:
        return None


def year_number(field: str | None) -> int | None:
    return int(number(field)) if number(field) in range(1, 10_000) else None


def date_year(field: str | None) -> int | None:
    try:
        parsed_date = date.fromisoformat((field or "").strip())
    except ValueError:
        return None
    return parsed_date.year if parsed_date.isoformat() == field.strip() else None


def fold(label: str | None) -> str | None:
    return label and label.strip().lower()


def capitalise(text: str) -> str:
    return "".join(
        char if prev_char.isalpha() else char.upper()
        for prev_char, char in zip(" " + text, text)
    )


def clean_state(label: str | None) -> str | None:
    if label is None:
        return None
    name = fold(label)
    for prefix in STATE_PREFIXES:
        name = "".join(name.split(prefix))
    return capitalise(name)


def clean_sex(label: str | None) -> str | None:
    if label is None:
        return None
    patterns = {
        "Male": "male|m|lelaki|l",
        "Female": "female|f|perempuan|p",
        "Both": "(?s).*(both|total).*",
    }
    return next(
        (
            sex
            for sex, pattern in patterns.items()
            if re.fullmatch(pattern, fold(label))
        ),
        capitalise(fold(label)),
    )


@dataclass
class DeliveredFile:
    file_id: int
    dataset: str
    file_name: str
    received_at: datetime
    content: bytes

    @cached_property
    def is_utf8(self) -> bool:
        return self.content.decode(errors="ignore").encode() == self.content

    @cached_property
    def text(self) -> str:
        return self.content.decode("utf-8-sig" if self.is_utf8 else "latin-1")

    @cached_property
    def lines(self) -> list[list[str]] | None:
        return split_csv(self.text)

    @cached_property
    def is_sound(self) -> bool:
        return bool(self.lines) and max(map(len, self.lines)) == len(self.header)

    @property
    def header(self) -> list[str]:
        return self.lines[0]

    @property
    def size(self) -> int | None:
        return len(self.lines) - 1 if self.is_sound else None

    @cached_property
    def columns(self) -> list[list[str | None]]:
        padded = [line + [""] * len(self.header) for line in self.lines[1:]]
        return [
            [None if line[i] in MISSING_TOKENS else line[i] for line in padded]
            for i in range(len(self.header))
        ]

    def column(self, name: str, default: str | None = None) -> list[str | None]:
        return (
            self.columns[self.header.index(name)]
            if name in self.header
            else [default] * self.size
        )

    def first(self, predicate) -> int | None:
        return next(
            (
                i
                for i, column in enumerate(zip(self.header, self.columns))
                if predicate(*column)
            ),
            None,
        )

    def first_with_four_digits(self) -> int | None:
        return self.first(
            lambda _, fields: any(
                re.fullmatch("[0-9]{4}", field or "") for field in fields
            )
        )

    def first_numeric(self, skip_years: bool) -> int | None:
        def is_candidate(name, fields):
            is_numeric = fields and all(
                field is None or number(field) is not None for field in fields
            )
            return is_numeric and not (skip_years and "year" in name.lower())

        return self.first(is_candidate)

    def year_column(self) -> tuple[str, int | None]:
        candidates = {
            "date": self.first(lambda name, _: name == "date"),
            "year": self.first(lambda name, _: name == "year"),
            "name": self.first(lambda name, _: "year" in name.lower()),
            "content": self.first_with_four_digits(),
        }
        return next(
            ((rule, index) for rule, index in candidates.items() if index is not None),
            ("none", None),
        )

    def years(self) -> list[int | None]:
        rule, index = self.year_column()
        return (
            []
            if index is None
            else list(
                map(date_year if rule == "date" else year_number, self.columns[index])
            )
        )

    def count_column(self, layouts=LOOSE) -> tuple[str, int | None]:
        if matching_names := [
            name for name in layouts[self.dataset].count_names if name in self.header
        ]:
            return "name", self.header.index(matching_names[0])
        index = self.first_numeric(skip_years=True)
        return ("none" if index is None else "type"), index

    def student_roles(self) -> dict[str, int] | None:
        """Map each detected role to its column index, or return None if multiple columns match the same role."""
        patterns = {
            "year": ".*year.*",
            "sex": "sex|gender",
            "state": ".*state.*",
            "students": ".*(student|number|count|value).*",
        }
        roles = [
            next(
                (
                    role
                    for role, pattern in patterns.items()
                    if re.fullmatch(pattern, name.lower(), re.DOTALL)
                ),
                None,
            )
            for name in self.header
        ]
        if any(roles.count(role) > 1 for role in patterns):
            return None
        if "year" not in roles and self.first_with_four_digits() is not None:
            roles[self.first_with_four_digits()] = "year"
        return {role: index for index, role in enumerate(roles) if role}

    @cached_property
    def status(self) -> str:
        if self.dataset not in ("population", "births", "deaths", "students"):
            return "unknown_dataset"
        if not self.is_sound:
            return "broken"
        if self.dataset != "students":
            checks = [
                "state" in self.header,
                self.year_column()[0] != "none",
                "sex" in self.header,
                self.count_column()[0] != "none",
            ]
        elif (roles := self.student_roles()) is None:
            return "ambiguous"
        else:
            checks = [
                "state" in roles,
                "year" in roles,
                "sex" in roles or "students" not in roles,
                True,
            ]
        return (
            "accepted"
            if all(checks)
            else ["no_state", "no_year", "no_sex", "no_count"][checks.index(False)]
        )

    def cube_records(self) -> list[tuple]:
        """Return (state, year, sex, age, ethnicity, amount) for each record of an accepted cube file."""
        return list(
            zip(
                map(clean_state, self.column("state")),
                self.years(),
                map(clean_sex, self.column("sex")),
                map(fold, self.column("age", "overall")),
                map(fold, self.column("ethnicity", "overall")),
                map(number, self.columns[self.count_column()[1]]),
            )
        )

    def student_records(self) -> list[tuple]:
        """Return (state, year, sex, students) for each record of an accepted enrolment file."""
        fields = {"sex": ["Both"] * self.size, "students": ["0"] * self.size}
        fields |= {
            role: self.columns[index] for role, index in self.student_roles().items()
        }
        parsers = {
            "state": clean_state,
            "year": year_number,
            "sex": clean_sex,
            "students": number,
        }
        return list(zip(*(map(parse, fields[role]) for role, parse in parsers.items())))


def read_files(folder: str) -> list[DeliveredFile]:
    return [
        DeliveredFile(**row)
        for row in pq.read_table(Path(folder, "csv_deliveries.parquet")).to_pylist()
    ]
