"""Run data quality rule suites on response tables and delivered files.

A suite needs one scan and one shuffle of narrow rows, regardless of its rule count: each response
is reduced to a fingerprint and one boolean per rule, then grouped by fingerprint and aggregated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    when,
)

from pulsemart.functions.keys import array_fingerprint, fingerprint
from pulsemart.operators.conform import Answers, answer_columns
from pulsemart.quality.rules import SUITES, Suites
from pulsemart.runtime.frames import create_small_dataframe, union_all
from pulsemart.sources.deliveries import (
    FILE_COLUMNS,
    SINGLE_HEADER_QUESTIONS,
    RECORD,
    ParsedFiles,
)
from pulsemart.surveys import SURVEYS, was_asked


def check_tables(
    datasets: Mapping[str, DataFrame], suites: Suites = SUITES
) -> DataFrame:
    """Return one row per dataset and rule, with its ``status`` and passed and total rule counts.

    Rules on columns missing from the table are skipped.
    """

    def evaluate_dataset(dataset: str, responses: DataFrame) -> DataFrame:
        answer_cols = answer_columns(responses)
        header_df = responses.sparkSession.range(0, 1, numPartitions=1).select()
        df = union_all(
            [responses.withColumn("identity", fingerprint(*answer_cols)), header_df]
        )
        metadata_cols = {"dataset": lit(dataset), "column_count": lit(len(answer_cols))}
        return _evaluate_rules(
            df.withColumns(metadata_cols), {dataset: suites[dataset]}, ["dataset"]
        )

    results_df = union_all(evaluate_dataset(*item) for item in datasets.items())
    return _aggregate_rule_results(results_df, suites, ["dataset"]).drop("observed")


def check_each_file(parsed: ParsedFiles, suites: Suites = SUITES) -> DataFrame:
    """Return one row per file and rule applicable to its header.

    Duplicate detection compares all of the file's columns.
    """
    row_hash = array_fingerprint(col("cells"))
    return _check_files(parsed.rows, suites, row_hash, FILE_COLUMNS).drop("observed")


def check_files_together(parsed: ParsedFiles, suites: Suites = SUITES) -> DataFrame:
    """Validate each dataset's files, if any, as one table and return one row per dataset and rule.

    That table has the union of all header columns, with nulls where a file lacks one. Depending on
    the rule, ``observed`` counts records, columns, duplicates, answers or violations. Headers are
    read in a separate pass, so stage the files first.
    """
    header_names = parsed.rows.select("dataset", explode("header")).distinct()
    column_counts = dict(header_names.groupBy("dataset").count().collect())
    column_count = coalesce(
        *(when(col("dataset") == d, column_counts.get(d, 0)) for d in suites)
    )

    datasets_df = create_small_dataframe(
        parsed.rows.sparkSession, [(d,) for d in suites], "dataset string"
    )
    df = union_all([parsed.rows, datasets_df]).withColumn("column_count", column_count)
    row_hash = array_fingerprint(concat(array(*SINGLE_HEADER_QUESTIONS), "other_cells"))
    observed = when(col("rule") == "min_columns", column_count).otherwise(
        col("observed")
    )
    return _check_files(df, suites, row_hash, ["dataset"]).withColumn(
        "observed", observed
    )


def missing_columns(files_df: DataFrame) -> DataFrame:
    """Return one row for each expected column missing from a file's header."""
    # A plain explode would add a filter on the array, causing the header to be parsed twice.
    missing_df = files_df.select(
        *FILE_COLUMNS, explode_outer(missing_header_names()).alias("column_name")
    )
    return missing_df.where("column_name IS NOT NULL")


def missing_header_names() -> Column:
    """Return an array of the expected header names missing from each row's file."""
    cases = []
    for survey in SURVEYS:
        expected = survey.expected_header
        missing_exprs = (
            f"IF({was_asked(name.lower())}, NULL, '{name}')" for name in expected
        )
        cases.append(f"WHEN '{survey.dataset}' THEN array({', '.join(missing_exprs)})")
    return expr(f"array_compact(CASE dataset {' '.join(cases)} END)")


def _check_files(
    df: DataFrame, suites: Suites, row_hash: Column, by: Sequence[str]
) -> DataFrame:
    df = df.where(col("dataset").isin(*suites))
    df = df.withColumn("identity", when(col("kind") == RECORD, row_hash))
    return _aggregate_rule_results(_evaluate_rules(df, suites, by), suites, by)


def _evaluate_rules(df: DataFrame, suites: Suites, by: Sequence[str]) -> DataFrame:
    """Evaluate each row against its dataset's rules, returning null where a rule does not apply.

    Besides the responses, ``df`` has one header row with a null ``identity`` per table or file,
    so that empty inputs are also validated.
    """
    answers = Answers(df)
    exprs_by_rule = defaultdict(list)
    for rule in dict.fromkeys(rule for rules in suites.values() for rule in rules):
        applies = when(
            col("dataset").isin([d for d in suites if rule in suites[d]]), True
        )
        if rule.question:
            if rule.question not in answers:
                continue
            applies = answers.if_asked(rule.question, applies, lit(None))
        # Mask the result by comparing it with true or null. A conditional branch would prevent
        # Spark's subexpression elimination from reusing the repeated parsing.
        exprs_by_rule[rule.name].append(rule.holds() == applies)
    result_cols = (
        coalesce(*exprs).alias(name) for name, exprs in exprs_by_rule.items()
    )
    return df.select(*by, "identity", *result_cols)


def _aggregate_rule_results(
    results_df: DataFrame, suites: Suites, by: Sequence[str]
) -> DataFrame:
    """Summarize each rule, counting failing rows for ``every_row`` rules and passing rows otherwise."""
    every_row = {
        rule.name: rule.every_row for rules in suites.values() for rule in rules
    }
    rule_names = [name for name in every_row if name in results_df.columns]
    count_exprs = (
        f"SUM(INT({'NOT ' * every_row[name]}{name})) AS {name}" for name in rule_names
    )
    expects_zero = col("rule").isin("no_duplicates", *filter(every_row.get, rule_names))
    passed = (col("observed") == 0) == expects_zero
    group_window = Window.partitionBy(*by)
    # Use ``stack``: after ``unpivot``, Spark 4.1 generates Java for ``passed`` that does not compile.
    stack_args = [
        f"'{name}', {name}" for name in ("has_rows", "no_duplicates", *rule_names)
    ]
    return (
        results_df.groupBy(*by, "identity")
        .agg(count("identity").alias("copies"), *map(expr, count_exprs))
        .groupBy(*by)
        .agg(
            expr("SUM(copies) AS has_rows"),
            expr("SUM(copies) - COUNT(identity) AS no_duplicates"),
            *(F.sum(name).alias(name) for name in rule_names),
        )
        .selectExpr(
            *by,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (rule, observed)",
        )
        .where("observed IS NOT NULL")
        .select(
            *by,
            "rule",
            "observed",
            when(passed, "PASS").otherwise("FAIL").alias("status"),
            count_if(passed).over(group_window).alias("rules_passed"),
            count("rule").over(group_window).alias("rules_total"),
        )
    )
