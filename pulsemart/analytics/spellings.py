"""Fuzzy grouping of spelling variants in free-text answers, so typos do not split a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, length, lit, lower

from pulsemart.functions.matching import strip
from pulsemart.operators.components import connected_components
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.runtime.scratch import materialize
from pulsemart.surveys import ROW_IDX

MIN_TYPO_LENGTH = 6
"""Shorter words that differ in one letter are more often different words than typos."""

_BLOCK_SIZE = 128


def group_spelling_variants(
    responses: DataFrame, answer_col: str, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return each spelling with its count ``n`` and its group's most frequent spelling and count.

    Spellings are linked if they are within edit distance 1, ignoring case and leading or trailing
    whitespace. Each group is a connected component of the resulting graph.
    """
    spellings = materialize(
        responses.where(isnotnull(answer_col))
        .groupBy(answer_col)
        .agg(count(lit(1)).alias("n"), F.min(ROW_IDX).alias(ROW_IDX))
        .withColumn("form", lower(strip(col(answer_col)))),
        "spellings",
    )
    forms = spellings.groupBy("form").agg(F.min(ROW_IDX).alias("node"))
    components = connected_components(
        build_one_edit_edges(forms.where(length("form") >= min_length))
    )
    form_groups = forms.join(components, "node", "left").selectExpr(
        "form", "COALESCE(component, node) AS component"
    )
    form_lookup = Lookup(materialize(form_groups, "forms"), ["form"])
    grouped_spellings = join_lookups(spellings, form_lookup, spread_by=[ROW_IDX])
    groups = grouped_spellings.groupBy("component").agg(
        expr(f"min_by(`{answer_col}`, struct(-n, `{answer_col}`)) AS canonical"),
        F.sum("n").alias("group_n"),
    )
    component_lookup = Lookup(materialize(groups, "groups"), ["component"])
    canonicalized_df = join_lookups(
        grouped_spellings, component_lookup, spread_by=[ROW_IDX]
    )
    return canonicalized_df.select(answer_col, "n", "canonical", "group_n")


def build_one_edit_edges(forms: DataFrame) -> DataFrame:
    """Build enough edges (``a``, ``b``) to connect all normalized forms at edit distance 1.

    Each form emits one blocking key per position where a wildcard can replace a character or be
    inserted. Forms are one edit apart if and only if they share a key, so each is linked to the
    smallest node with that key, avoiding pairwise comparisons. A key matches at most one form per
    Unicode character, which bounds the window partition size.

    Keys store only the block around the wildcard. The rest of the text is hashed once per block,
    which limits the cost of answers with many thousands of characters.
    """
    block_sql = f"substr(form, start + 1, {_BLOCK_SIZE} + removed)"
    remainder_sql = (
        f"left(form, start) || substr(form, start + 1 + {_BLOCK_SIZE} + removed)"
    )
    blocking_key_window = Window.partitionBy("start", "gap", "near", "far")
    return (
        forms.withColumn(
            "start", expr(f"explode(sequence(0, length(form), {_BLOCK_SIZE}))")
        )
        .withColumn("removed", expr("explode(array(0, 1))"))
        .selectExpr(
            "node",
            "start",
            "removed",
            f"{block_sql} AS near",
            f"{remainder_sql} AS far",
        )
        .withColumn("far", expr("IF(far = '', far, sha2(far, 256))"))
        .withColumn(
            "gap", expr(f"explode(sequence(0, least(length(near), {_BLOCK_SIZE - 1})))")
        )
        .where("gap + removed <= length(near)")
        .withColumn("near", expr("left(near, gap) || substr(near, gap + 1 + removed)"))
        .select(
            col("node").alias("a"), F.min("node").over(blocking_key_window).alias("b")
        )
    )
