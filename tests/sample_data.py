"""Small test tables of edge-case rows. All survey answers and malformed text are synthetic."""

from __future__ import annotations

import datetime
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.schema import TABLES, Star
from pulsemart.sources.csv_text import NULL_VALUES
from pulsemart.sources.tables import ARCHIVE_NAMES, DELIVERIES_DDL, DELIVERIES_TABLE
from pulsemart.surveys import REMOTE_WORK, SURVEYS, TECH_SURVEY, Survey

Row = dict[str, object]

SCHEMAS = {
    **{survey.table: survey.ddl for survey in SURVEYS},
    **{ARCHIVE_NAMES[table.name]: table.ddl for table in TABLES},
    DELIVERIES_TABLE: DELIVERIES_DDL,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MISSING_VALUES = [None, None, "", " ", "N/A"]
NUMBERS = [
    *(
        "0",
        "-0",
        "0.0",
        ".5",
        "1",
        "2",
        "3",
        "4",
        "4.9",
        "5.",
        "9",
        "-2",
        "1e-999",
        "1e999",
    ),
    *(
        "\xa03 ",
        "\t4\n",
        "+2",
        "4d",
        "1_0",
        "0x10",
        "inf",
        "NaN",
        "３",
        "3,5",
        " false ",
    ),
]
FREE_TEXT = [
    *MISSING_VALUES,
    "Unknown",
    'a "b", c',
    "two\nlines",
    "back\\",
    "物流",
    "～",
    "😕",
    "x" * 300,
]
YES_OR_NO = [
    None,
    "Yes",
    "Yes",
    "No",
    "No",
    "yes",
    "NO",
    "Yes ",
    "1",
    "1.0",
    "0",
    "TRUE",
    "False",
]

ANSWERS = {
    "work_location": [
        "Remote",
        "Remote",
        "Hybrid",
        "In-Person",
        "REMOTE",
        "Remote ",
        *FREE_TEXT,
    ],
    "industry": [
        "Banking",
        "banking",
        " Banking",
        "Bankng",
        "Mining",
        "Dining",
        "Ålvik",
        *FREE_TEXT,
    ],
    "employment_status": [None, "Full-time", "full-time", "Contract", "y" * 101],
    "company_size": [
        *MISSING_VALUES,
        "1-5",
        "11-50",
        " SMALL ",
        "26-100",
        "100-500",
        "500-1000",
        "1000+",
        "0",
    ],
    "hours_worked_per_week": [
        *(
            None,
            "40",
            "40",
            "39.5",
            "40.49",
            "35",
            "45.5",
            "50",
            "80",
            "80.5",
            "-0.5",
            "0",
            "4e1",
        ),
        *("2147483647.4", "2147483647.5", "-2147483648.4", "1e300", "forty", ""),
    ],
    "age": [
        *MISSING_VALUES,
        *(
            "17.9",
            "18",
            "25.9",
            "26",
            "032",
            "45",
            "55",
            "65",
            "66",
            "80",
            "81",
            "-29",
            "1e30",
        ),
    ],
    "gender": [
        *MISSING_VALUES,
        "Male",
        "Female",
        "FEMALE",
        "\tm\n",
        "\xa0Woman",
        "Cis Male",
        "Other",
        "femenıno",
    ],
    "stress_level": [
        *MISSING_VALUES,
        *NUMBERS,
        "Low",
        " HIGH\n",
        "none",
        "mid",
        "very high",
    ],
    "work_life_balance": [
        *MISSING_VALUES,
        *NUMBERS,
        "Very Bad",
        "bad",
        "unwell",
        "Very Good",
        "Excellent",
    ],
    "productivity": [
        *MISSING_VALUES,
        *NUMBERS,
        "Very Low",
        "below average",
        "level 15",
        "Very High",
        "fine",
    ],
    "mental_health_condition": [
        *MISSING_VALUES,
        "0",
        "false",
        "Burnout",
        "Poor sleep",
        "Good",
        "5",
    ],
    "access_to_mental_health_resources": [
        *YES_OR_NO,
        "Offered",
        "available",
        " yes",
        "yes\n",
    ],
    "submitted_at": [
        *MISSING_VALUES,
        *(
            "2024-03-15",
            " 2024-12-31 23:59:59\n",
            "2024-02-29T00:00:00",
            "3/4/2024",
            "11/30/2023",
        ),
        *(
            "2024-02-30",
            "25/12/2024",
            "2024-01-01 24:00:00",
            "2024-1-1",
            "2024-05-05T10:00",
        ),
        "soon",
        *("1677-12-31", "1678-01-01", "12/31/2261", "2262-01-01", "0000-00-00"),
    ],
    **dict.fromkeys(["job_title", "region", "country", "state", "comments"], FREE_TEXT),
}
ANSWERS["work_interfere"] = ANSWERS["stress_level"]
ANSWERS["no_employees"] = ANSWERS["company_size"]
ANSWERS["timestamp"] = ANSWERS["date"] = ANSWERS["submitted_at"]


def create_df(
    spark: SparkSession, ddl: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from row mappings, filling omitted columns with null."""
    column_names = _arrow_schema(ddl).names
    return create_small_dataframe(
        spark, [[row.get(name) for name in column_names] for row in rows], ddl
    )


def responses(
    spark: SparkSession, rows: Sequence[Row], survey: Survey = REMOTE_WORK
) -> DataFrame:
    """Create a survey response DataFrame, defaulting ``row_idx`` to the zero-based row position."""
    return create_df(
        spark, survey.ddl, [{"row_idx": i, **row} for i, row in enumerate(rows)]
    )


def star(spark: SparkSession, **tables: Sequence[Row]) -> Star:
    """Build a star schema from the given rows, leaving unspecified tables empty."""
    return {
        table.name: create_df(spark, table.ddl, tables.get(table.name, []))
        for table in TABLES
    }


def write_parquet(path: Path, ddl: str, rows: Sequence[Row]) -> None:
    pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(ddl)), path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Sequence[Row]]) -> str:
    """Write every source table to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for name, ddl in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", ddl, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    rng = random.Random(seed)
    return {
        REMOTE_WORK.table: generate_edge_case_responses(rng, REMOTE_WORK, 900),
        TECH_SURVEY.table: generate_edge_case_responses(rng, TECH_SURVEY, 450),
        DELIVERIES_TABLE: generate_edge_case_deliveries(rng, 40),
        **_generate_edge_case_archive(rng),
    }


def generate_edge_case_responses(
    rng: random.Random, survey: Survey, count: int
) -> list[Row]:
    """Generate shuffled responses with sparse ``row_idx`` values; a third duplicate one response."""
    rows = [
        {q: _generate_answer(rng, q) for q in survey.answers}
        for _ in range(count - count // 3 - 5)
    ]
    rows += [rows[0]] * (count // 3) + [rows[1], {}, {}, {"age": ""}, {"gender": ""}]
    row_indices = rng.sample(range(-(2**40), 2**61), count)
    rng.shuffle(rows)
    return [
        {"row_idx": row_idx, **row}
        for row_idx, row in zip(row_indices, rows, strict=True)
    ]


def generate_edge_case_deliveries(rng: random.Random, count: int) -> list[Row]:
    """Generate correctly quoted CSV files in varied layouts, with redeliveries and timestamp ties."""
    contents = [
        "",
        "\ufeff",
        "\n\r\n",
        "Age",
        'Age\n""\n \n',
        "Age,Age,Gender\n1,2\n1,2,\n1,2,,\n",
    ]
    surveys = [rng.choice(SURVEYS) for _ in range(count)]
    contents += [
        _generate_edge_case_csv(rng, survey) for survey in surveys[len(contents) :]
    ]
    return [
        {
            "file_id": file_id,
            "dataset": survey.dataset,
            "file_name": f"file_{rng.randrange(count // 4)}.csv",
            "delivered_at": datetime.datetime(2024, 1, rng.randint(1, 4)),
            "content": content,
        }
        for file_id, survey, content in zip(
            rng.sample(range(2**50), count), surveys, contents, strict=True
        )
    ]


def _generate_answer(rng: random.Random, question: str) -> str | None:
    return rng.choice(ANSWERS.get(question.lower(), YES_OR_NO))


def _generate_edge_case_csv(rng: random.Random, survey: Survey) -> str:
    extra_columns = [
        *REMOTE_WORK.expected_header,
        *TECH_SURVEY.expected_header,
        "age",
        " Age",
        "x,y",
    ]
    column_fraction = rng.choice([0.4, 0.8, 1.0])
    header = [name for name in survey.expected_header if rng.random() < column_fraction]
    header += rng.sample(extra_columns, rng.randint(0, 12))
    header += rng.sample(
        ["Region", "job_title", "timestamp", "Date", "Timestamp"], rng.randint(1, 5)
    )
    rng.shuffle(header)

    records = []
    for _ in range(rng.choice([0, 1, 10, 40])):
        values = [_generate_answer(rng, name) for name in header] + ["", "surplus"]
        record = values[
            : max(1, len(header) + rng.choice([0, 0, 0, 0, 0, -3, -1, 1, 2]))
        ]
        records += [record] * rng.choice([1] * 30 + [2])

    def format_field(value: str | None) -> str:
        text = rng.choice(NULL_VALUES) if value is None else value
        needs_quotes = (
            any(character in text for character in ',"\n') or rng.random() < 0.1
        )
        return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text

    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    lines = [",".join(map(format_field, record)) for record in [header, *records]]
    return (
        rng.choice(["", "\ufeff", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _generate_edge_case_archive(rng: random.Random) -> dict[str, list[Row]]:
    def generate_rows(
        key_column: str, ids: Sequence[object], **choices: Sequence[object]
    ) -> list[Row]:
        return [
            {key_column: i, **{c: rng.choice(values) for c, values in choices.items()}}
            for i in ids
        ]

    work_ids = rng.sample(range(-(2**40), 2**62), 150)
    scores = [None, 1, 2, 3, 4, 5, 5, 0, 9, -30]
    year_months = [
        (year, month) for year in (2020, 2021, 2023) for month in (1, 2, 2, 7, 13)
    ]
    return {
        "archive_work": generate_rows(
            "work_id",
            work_ids,
            work_mode=["Remote", "Remote", "Hybrid", None, "～", "😕", "x" * 300],
            industry=["Banking", "banking", "Mining", "Unknown", None],
            role=["Full-time", "Unknown", None],
            company_size=["Micro (1-5)", "Unknown", None],
            weekly_hours=[None, -5, 20, 35, 36, 40, 40, 41, 46, 50, 51, 80, 168],
        ),
        "archive_demographics": generate_rows(
            "demo_id",
            range(60),
            gender=["Male", "Male", "Female", "Female", "Other", "female", None],
            age_band=["Under 18", "18-25", "56-65", "65+", "Unknown", None],
            region=["Unknown", "物流", None, "é" * 51],
            country=["Unknown", None],
        ),
        "archive_time": [
            {
                "time_id": i,
                "year": y,
                "month": m,
                "quarter": (m + 2) // 3,
                "half": (m + 5) // 6,
            }
            for i, (y, m) in enumerate(year_months)
        ],
        "archive_support": generate_rows(
            "support_id",
            range(8),
            support_type=['"Quiet",\nroom', "", None],
            available=[True, None],
        ),
        "archive_fact": 2
        * generate_rows(
            "employee_id",
            [f"{i % 700:016x}" for i in range(1000)],
            work_id=[*work_ids, *[work_ids[0]] * 80, None, None, 7],
            demo_id=[*range(62), None],
            time_id=[*range(16), None],
            support_id=[*range(9), None],
            stress=scores,
            balance=scores,
            productivity=scores,
            wellbeing=[None, 1.0, 2.67, 4.35, 8.2, 9.33, 10.0],
            has_support=[True, False, None],
            satisfaction=scores,
            record_date=[None, datetime.date(2021, 3, 28), datetime.date(1700, 1, 1)],
        ),
    }


def _arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.split(", "))
    return pa.schema(
        [(name.strip("`"), _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
