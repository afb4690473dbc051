"""Star schema constraint checks, run as queries because file formats do not enforce constraints.

Each check skips tables that are missing from the given star schema.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pulsemart.runtime.frames import union_all
from pulsemart.schema import DIMENSIONS, FACT, TABLES, Dimension, Star, Table


def row_constraint_violations(star: Star) -> DataFrame:
    """Count violations of each not-null, range and length constraint in one scan per table."""

    def count_violations(table: Table) -> DataFrame:
        counts = ", ".join(
            f"struct('{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"COUNT_IF({violation_sql}) AS violations)"
            for column, rule, violation_sql in _row_constraints(table)
        )
        return star[table.name].selectExpr(f"inline(array({counts}))")

    return union_all(count_violations(table) for table in TABLES if table.name in star)


def violates_row_constraint(table: Table) -> Column:
    """Flag rows that violate any not-null, range or length constraint. The flag is never null."""
    return expr(
        f"({' OR '.join(violation_sql for *_, violation_sql in _row_constraints(table))}) IS TRUE"
    )


def count_duplicate_keys(star: Star) -> DataFrame:
    """Count duplicate surrogate and natural keys per dimension. As in SQL, nulls are distinct."""

    def count_duplicates(
        dimension: Dimension, key_kind: str, key_columns: tuple[str, ...]
    ) -> DataFrame:
        has_null_key = " OR ".join(f"{name} IS NULL" for name in key_columns)
        return (
            star[dimension.name]
            .groupBy(*key_columns)
            .agg(expr("COUNT(*) AS n"))
            .selectExpr(
                f"'{dimension.name}' AS table_name",
                f"'{key_kind}' AS key_kind",
                f"COUNT_IF(n > 1 AND NOT ({has_null_key})) AS repeated_keys",
                f"COALESCE(SUM(IF({has_null_key}, 0, n - 1)), 0) AS surplus_rows",
                f"COALESCE(SUM(IF({has_null_key}, n, 0)), 0) AS exempt_rows",
            )
        )

    return union_all(
        count_duplicates(dimension, key_kind, key_columns)
        for dimension in _dimensions_in(star)
        for key_kind, key_columns in (
            ("surrogate", (dimension.key,)),
            ("natural", dimension.natural_key),
        )
    )


def find_missing_foreign_keys(star: Star) -> DataFrame:
    """Return foreign keys with no matching dimension row, and the fact count for each.

    Facts are counted per key in one scan before the anti join, so hot keys cannot skew it.
    """
    dimensions = _dimensions_in(star)
    dimension_keys = union_all(
        star[d.name].selectExpr(f"'{d.key}' AS key_column", f"{d.key} AS missing_id")
        for d in dimensions
    )
    return (
        star[FACT.name]
        .unpivot(
            [], [dimension.key for dimension in dimensions], "key_column", "missing_id"
        )
        .where("missing_id IS NOT NULL")
        .groupBy("key_column", "missing_id")
        .agg(expr("COUNT(*) AS n"))
        .join(dimension_keys, ["key_column", "missing_id"], "left_anti")
    )


def summarize_constraint_violations(star: Star) -> DataFrame:
    """Return the violation count for each failed row-level, unique or foreign key constraint."""
    violation_dfs = [row_constraint_violations(star)]
    if _dimensions_in(star):
        violation_dfs.append(
            count_duplicate_keys(star).selectExpr(
                "table_name",
                "key_kind || ' key' AS column_name",
                "'unique' AS rule",
                "surplus_rows AS violations",
            )
        )
    if _dimensions_in(star) and FACT.name in star:
        violation_dfs.append(
            find_missing_foreign_keys(star)
            .groupBy(col("key_column").alias("column_name"))
            .agg(F.sum("n").alias("violations"))
            .withColumns({"table_name": lit(FACT.name), "rule": lit("foreign_key")})
        )
    return union_all(violation_dfs).where("violations > 0")


def _dimensions_in(star: Star) -> list[Dimension]:
    return [dimension for dimension in DIMENSIONS if dimension.name in star]


def _row_constraints(table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield the column name, rule name and SQL violation condition for each constraint."""
    for field in table.fields:
        if field.required:
            yield field.name, "not_null", f"{field.name} IS NULL"
        if field.between:
            yield field.name, "range", "{} NOT BETWEEN {} AND {}".format(
                field.name, *field.between
            )
        if field.max_length:
            yield field.name, "max_length", f"length({field.name}) > {field.max_length}"
