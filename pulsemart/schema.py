"""The star schema: four dimensions and one fact table, with their types, comments and constraints.

File formats do not enforce constraints, so they are declared here once and validated by
``pulsemart.quality.constraints``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Star = Mapping[str, DataFrame]
"""The DataFrames of a star schema, keyed by table name."""


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Nulls pass ``between`` and ``max_length``."""

    name: str
    type: str
    comment: str
    required: bool = True
    between: tuple[int, int] | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition in the star schema."""

    name: str
    comment: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names, in order."""
        return tuple(field.name for field in self.fields)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table whose first column is its surrogate key.

    The fact table references it through a foreign key of the same name.
    """

    natural_key: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return self.columns[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        """All column names except the surrogate key."""
        return self.columns[1:]


DIM_TIME = Dimension(
    name="dim_time",
    comment="One row per calendar month",
    fields=(
        Field("time_id", "bigint", "Months counted from January 2020, which is 1"),
        Field("year", "int", "Calendar year"),
        Field("month", "int", "Month of the year", between=(1, 12)),
        Field("quarter", "int", "Quarter of the year", between=(1, 4)),
        Field("half", "int", "Half of the year", between=(1, 2)),
    ),
    natural_key=("year", "month"),
)

DIM_WORK = Dimension(
    name="dim_work",
    comment="One row per distinct work profile",
    fields=(
        Field("work_id", "bigint", "Surrogate key, in order of first appearance"),
        Field(
            "work_mode",
            "string",
            "Remote, Hybrid or In-Person, as answered",
            max_length=20,
        ),
        Field(
            "industry",
            "string",
            "Industry, as answered",
            required=False,
            max_length=100,
        ),
        Field(
            "role",
            "string",
            "Employment status or job title",
            required=False,
            max_length=100,
        ),
        Field(
            "company_size", "string", "Head-count band", required=False, max_length=32
        ),
        Field("weekly_hours", "int", "Hours worked per week, rounded", required=False),
    ),
    natural_key=("work_mode", "industry", "role", "company_size", "weekly_hours"),
)

DIM_DEMOGRAPHICS = Dimension(
    name="dim_demographics",
    comment="One row per distinct demographic profile",
    fields=(
        Field("demo_id", "bigint", "Surrogate key, in order of first appearance"),
        Field("gender", "string", "Male, Female or Other", max_length=20),
        Field("age_band", "string", "Age band, or Unknown", max_length=20),
        Field(
            "region",
            "string",
            "Region or state, as answered",
            required=False,
            max_length=50,
        ),
        Field(
            "country", "string", "Country, as answered", required=False, max_length=50
        ),
    ),
    natural_key=("gender", "age_band", "region", "country"),
)

DIM_SUPPORT = Dimension(
    name="dim_support",
    comment="One row per kind of mental-health support",
    fields=(
        Field("support_id", "bigint", "Surrogate key"),
        Field("support_type", "string", "Kind of support", max_length=50),
        Field("available", "boolean", "Whether this kind stands for support on offer"),
    ),
    natural_key=("support_type", "available"),
)

FACT = Table(
    name="fact_wellbeing",
    comment="One row per response, with its scores and dimension keys",
    fields=(
        Field(
            "employee_id",
            "string",
            "Pseudonym hashed from position and age",
            max_length=64,
        ),
        Field("work_id", "bigint", "Row of dim_work"),
        Field("demo_id", "bigint", "Row of dim_demographics"),
        Field("time_id", "bigint", "Row of dim_time"),
        Field("support_id", "bigint", "Row of dim_support"),
        Field("stress", "int", "Stress; higher is worse", between=(1, 5)),
        Field("balance", "int", "Work-life balance; higher is better", between=(1, 5)),
        Field("productivity", "int", "Productivity; higher is better", between=(1, 5)),
        Field(
            "wellbeing",
            "double",
            "Twice the mean of inverted stress, balance and productivity",
        ),
        Field("has_support", "boolean", "Whether mental-health support is accessible"),
        Field(
            "satisfaction",
            "int",
            "Scored health answer",
            required=False,
            between=(1, 5),
        ),
        Field("record_date", "date", "Day of submission", required=False),
    ),
)

DIMENSIONS = (DIM_TIME, DIM_WORK, DIM_DEMOGRAPHICS, DIM_SUPPORT)

TABLES = (*DIMENSIONS, FACT)
"""All five tables in load order: the dimensions, then the fact table that references them."""

TABLE_NAMES = tuple(table.name for table in TABLES)
