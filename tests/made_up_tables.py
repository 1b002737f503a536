"""Small input tables for the tests. All names, values and malformed files in them are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelkit.sources.inputs import TABLE_NAMES
from panelkit.sources.schemas import SCHEMAS

COLUMNS = SCHEMAS | {
    "students": {
        "year": "int",
        "sex": "string",
        "state": "string",
        "number_of_students": "long",
    }
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

ALL = "overall"
LONG_NAME = "Upper Valley And Outer Isles Joint Administrative District"
STATES = [
    *[
        "Alta",
        "Alta",
        " alta\t",
        "WP Alta",
        "Dije-Loda",
        "wp dije-loda\xa0",
        "Bora Selm",
        "Bora Pulau Selm",
    ]
    * 3,
    *[
        "Old Cora",
        "Cora",
        "ÉLAN",
        "élan",
        "Unlisted",
        "Federation",
        "w.p.dije",
        "Rita'Bu",
        "wp  gap",
        "9th zone",
    ],
    *[
        'Note ("a",\r\nb)',
        "NA",
        "",
        " ",
        None,
        "Tesa",
        "Tess",
        "Tese",
        LONG_NAME.upper(),
        "Isle \N{DESERT ISLAND}",
    ],
]
TARGETS = [
    *[
        ("Dije-Loda", 5),
        ("Alta", 5),
        ("Bora Selm", -1),
        ("Cora", 40),
        ("Élan", 7),
        ("Nowhere", 8),
        ("alta", 9),
    ],
    *[
        ("Tes", 10),
        ("Rita'Bu", 11),
        ("NA", 12),
        ("Isle", 13),
        ("X" + LONG_NAME[:-1], 14),
        ("Nulisted", 15),
    ],
]
ALIASES = [
    *[
        ("Old Cora", "Cora"),
        ("Cora", "Élan"),
        ("Unlisted", "Unlisted"),
        ("Tesa", "Tes"),
        ("Na", "Unlisted"),
    ],
    *[
        ("Ping", "Pong"),
        ("Pong", "Pang"),
        ("Pang", "Ping"),
        ("Into", "Ping"),
        ("alta", "Nowhere"),
    ],
    *[(f"Link {step}", f"Link {step + 1}") for step in range(21)],
]
YEARS = [1999, *range(2000, 2010), 2012, 2019, 2020]
EDGE_CASE_DATES = [
    None,
    "",
    "2001",
    "2001-02-30",
    "2001-1-1",
    "01/01/2001",
    "2001-01-01 00:00",
    "0000-01-01",
    "9999-12-31",
]
SEXES = [
    *["male", "female", "both"] * 5,
    " M ",
    "PEREMPUAN",
    "\xa0Both",
    "subtotal",
    "overall",
    "not-stated",
    "",
    None,
]
AGES = [
    *["overall"] * 8,
    " OVERALL\t",
    *["0-14", "15-64", "65+"] * 3,
    " 0-4 ",
    "85+",
    "10-19",
    "9-5",
    "60+",
    "",
    None,
]
ETHNICITIES = [
    *["overall"] * 6,
    "Overall ",
    "averin",
    " AVERIN",
    "oröveni",
    "ORÖVENI",
    "not overall",
    " ",
    None,
]
DISTRICTS = [None, None, None, "", "North", "north", "South"]
VALUES = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -0.0,
    0.1,
    0.2,
    -0.3,
    0.7,
    1.0,
    1.0,
    2.5,
    5.0,
    7.0,
    -4.5,
    10000.0,
]


def people(
    value, year=2000, sex="both", state="Alta", age=ALL, ethnicity=ALL, district=None
):
    return state, f"{year}-01-01", sex, age, ethnicity, value, district


def events(value, year=2000, sex="both", state="Alta", ethnicity=ALL, district=None):
    return state, f"{year}-01-01", sex, ethnicity, value, district


def pupils(value, year=2000, sex="m", state="Alta"):
    return year, sex, state, value


def revision(revision_id, issued_at, value, withdrawn=False, **dimensions):
    return revision_id, issued_at, "births", *events(value, **dimensions), withdrawn


def series(make_row, values, first_year=2000, **dimensions):
    """Build one row per value for consecutive years, skipping years whose value is None."""
    return [
        make_row(value, year, **dimensions)
        for year, value in enumerate(values, first_year)
        if value is not None
    ]


def write_table(path: Path, name: str, rows) -> None:
    """Write rows, given as tuples in the order of the table's columns, to one Parquet file."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    for name, table in TABLE_NAMES.items():
        write_table(folder / f"{table}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case tables with low-cardinality keys, so gaps, ties, duplicates and cancelling sums are common."""
    rng = random.Random(seed)

    def random_date() -> str | None:
        if rng.random() < 0.06:
            return rng.choice(EDGE_CASE_DATES)
        return rng.choice(["{}-01-01", "{}-01-01", " {}-12-31\xa0"]).format(
            rng.choice(YEARS)
        )

    def random_value() -> float | None:
        return (
            rng.choice(VALUES)
            if rng.random() < 0.6
            else round(rng.uniform(1, 400), rng.choice([0, 1, 3]))
        )

    def make_cube_row(*ages: str | None) -> tuple:
        dimensions = (
            rng.choice(STATES),
            random_date(),
            rng.choice(SEXES),
            *ages,
            rng.choice(ETHNICITIES),
        )
        return *dimensions, random_value(), rng.choice(DISTRICTS)

    def make_student_row() -> tuple:
        n_students = rng.choice(
            [None, 0, -3, 1, 7, rng.randrange(1000), rng.randrange(1000)]
        )
        return (
            rng.choice([*YEARS, 2012, 2013, None]),
            rng.choice(SEXES),
            rng.choice(STATES),
            n_students,
        )

    def make_revision_row(revision_id: int, cell: tuple) -> tuple:
        issued_at = datetime(2023, 3, 25) + timedelta(hours=12 * rng.randrange(6))
        dataset = rng.choice(
            ["births", "births", "births", "deaths", "deaths", "Births"]
        )
        return (
            revision_id,
            issued_at,
            dataset,
            *cell[:4],
            random_value(),
            cell[5],
            rng.random() < 0.25,
        )

    births, deaths = ([make_cube_row() for _ in range(2500)] for _ in range(2))
    cells = rng.sample(births + deaths, 150) + [make_cube_row() for _ in range(30)]
    revisions = [
        make_revision_row(revision_id, rng.choice(cells))
        for revision_id in rng.sample(range(5000), 700)
    ]
    return {
        "population": [make_cube_row(rng.choice(AGES)) for _ in range(6000)],
        "births": births,
        "deaths": deaths,
        "students": [make_student_row() for _ in range(1500)],
        "targets": TARGETS,
        "aliases": ALIASES,
        "revisions": revisions + rng.sample(revisions, 80),
        "deliveries": _make_edge_case_deliveries(rng),
    }


EDGE_CASE_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"\r\n\n",
    b"\r",
    b'""',
    b"state,year,sex,abs",
    b"\xef\xbb\xbf\xef\xbb\xbfstate,year,sex,abs\nAlta,2001,m,1\n",
    b"\xef\xbb\xbfstate,year,sex,abs\n\xc9lan,2001,m,1\n",
    b"state,year,sex,abs\n\xed\xa0\x80,2001,m,1\n",
    b'state,year,sex,abs\n"Alta,2001,m,1\n',
    b'state,year,sex,abs\nAl"ta",2001,m,1\n',
    b'state,year,sex,abs\n"Alta" ,2001,m,1\n',
    b'state,year,sex,abs\nAlta,2001,m,"1"\r',
    b"state,year,sex,abs\nAlta,2001,m,1,\n",
    b'state,year,sex,abs\r\r\nAl\rta,2001\n \n""\n,,,\n"a""\r\n\n,b",2001,"",2\r',
    b',"",NA,year\n1,2,3,4',
    b"state,sex,count\nAlta,m,2001\n",
]


def _make_edge_case_deliveries(rng: random.Random) -> list[tuple]:
    numbers = [
        "12",
        " 7 ",
        "+14",
        "1e3",
        "2.5",
        "-.5",
        "3.",
        "0.1",
        "2005",
        "",
        "NA",
        "9223372036854775807",
    ]
    invalid_numbers = ["1,234", "12d", "inf", "1e999", "-", " NA", "0x1F", "١٢"]
    years = ["2001", "2002", "2005.0", " 2003", "2004.5", "0", "10000", "", "n/a"]
    values_by_headers = {
        ("state", "state", "state", "State", "State name"): [
            name for name in STATES if name is not None
        ],
        ("sex", "sex", "sex", "Gender", "SEX", "sex\n"): [
            label for label in SEXES if label is not None
        ],
        ("date",): ["2001-01-01", " 2002-06-30", "2001", "2001-02-30", ""],
        ("year", "year", "Year", "student year", "sesi"): years,
        (
            "abs",
            "value",
            "population",
            "Live Births",
            "births",
            "Deaths",
            "n",
            "Head count",
            "décès",
        ): numbers[:-1],
        ("pop", "jumlah", "live births", "Students", "n"): numbers[:-1] * 3
        + invalid_numbers,
        ("age", "ethnicity", "remarks"): ["overall", " 0-14 ", "Averin", "", "null"],
        ("ref_year",): [
            "1",
            "-9223372036854775808",
            numbers[-1],
            numbers[-1],
            "9223372036854775808",
        ],
    }
    column_probabilities = [0.95, 0.85, 0.3, 0.8, 0.7, 0.35, 0.5, 0.1]

    def encode_csv_field(field: str) -> str:
        needs_quotes = any(char in field for char in '",\n') or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    def make_csv_content() -> bytes:
        columns = [
            headers
            for headers, probability in zip(values_by_headers, column_probabilities)
            if rng.random() < probability
        ]
        rng.shuffle(columns)
        lines = [[rng.choice(headers) for headers in columns]]
        for _ in range(rng.choice([0, 1, 3, 6, 12])):
            lines.append(
                [rng.choice(values_by_headers[headers]) for headers in columns][
                    : rng.choice([0, 2, 9, 9, 9, 9, 9, 9])
                ]
            )
        text = rng.choice(["\n", "\r\n"]).join(
            ",".join(map(encode_csv_field, line)) for line in lines
        ) + rng.choice(["", "\n"])
        return text.encode(
            rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace"
        )

    datasets = ["population", "births", "deaths", "students"]
    files = [
        (dataset, content)
        for content in EDGE_CASE_FILES
        for dataset in ("births", "students")
    ]
    files += [
        (rng.choice(datasets * 5 + ["Births"]), make_csv_content()) for _ in range(500)
    ]
    files += rng.choices(files, k=40)
    return [
        (
            file_id,
            dataset,
            f"{dataset}.csv",
            datetime(2023, 1, rng.randint(1, 3)),
            content,
        )
        for file_id, (dataset, content) in zip(
            rng.sample(range(10_000), len(files)), files
        )
    ]
