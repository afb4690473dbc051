"""Survey weighting: stratified sampling and raking to the distribution of earlier years."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, count, expr, lit, row_number, xxhash64

from pulsemart.functions.vocabulary import AGE_BANDS, GENDERS, UNKNOWN
from pulsemart.operators.conform import conform
from pulsemart.operators.totals import aggregate_facts
from pulsemart.runtime.frames import create_small_dataframe
from pulsemart.runtime.threads import map_concurrently
from pulsemart.schema import Star
from pulsemart.surveys import ROW_IDX

STRATA = ("work_mode", "industry")

RAKED_CATEGORIES = {"gender": GENDERS, "age_band": (*AGE_BANDS, UNKNOWN)}


def stratified_sample(
    responses: DataFrame, per_stratum: int = 30, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` responses per work mode and industry, with sampling weights.

    Rows with the lowest ``row_idx`` hashes are selected, so partitioning does not affect the sample.
    Spark also applies rank limits of up to 1,000 before the shuffle, in which case even the largest
    stratum shuffles only ``per_stratum`` rows per task.
    """
    respondents = conform(responses, *STRATA)
    stratum_sizes = respondents.groupBy(*STRATA).agg(count(lit(1)).alias("stratum_n"))
    sample_window = Window.partitionBy(*STRATA).orderBy(
        xxhash64(lit(seed), ROW_IDX), ROW_IDX
    )
    return (
        respondents.withColumn("draw_no", row_number().over(sample_window))
        .where(f"draw_no <= {per_stratum:d}")
        .join(stratum_sizes, list(STRATA))
        .selectExpr(
            *STRATA,
            "draw_no",
            ROW_IDX,
            "stratum_n",
            f"stratum_n / least(stratum_n, {per_stratum:d}) AS weight",
        )
    )


def rake(responses: DataFrame, baseline: Star, iterations: int = 50) -> DataFrame:
    """Weight responses to match the marginal gender and age band distributions of ``baseline``.

    Responses with the same gender and age band share a weight, so iterative proportional fitting
    runs on a 3 by 8 contingency table instead of rescanning the inputs on every iteration.
    """
    attributes = list(RAKED_CATEGORIES)
    respondents = conform(responses, *attributes)
    observed_counts, baseline_counts = map_concurrently(
        responses.sparkSession,
        _build_contingency_table,
        [
            respondents.withColumn("n", lit(1)),
            aggregate_facts(baseline, attributes, {"n": "1"}),
        ],
    )
    weights = _fit_margins(observed_counts, baseline_counts, iterations)
    weight_rows = (
        (gender, band, weights[row, column])
        for row, gender in enumerate(RAKED_CATEGORIES["gender"], start=1)
        for column, band in enumerate(RAKED_CATEGORIES["age_band"], start=1)
    )
    ddl = "gender string, age_band string, weight double"
    weights_df = broadcast(
        create_small_dataframe(responses.sparkSession, weight_rows, ddl)
    )
    return respondents.join(weights_df, attributes, "left").select(
        ROW_IDX, *weights_df.columns
    )


def _build_contingency_table(counts_df: DataFrame) -> np.ndarray:
    """Sum ``n`` by gender and age band. Row 0 and column 0 hold all unlisted categories."""
    category_indices = [
        expr(f"COALESCE(array_position(array{categories}, {attribute}), 0)")
        for attribute, categories in RAKED_CATEGORIES.items()
    ]
    table = np.zeros([len(categories) + 1 for categories in RAKED_CATEGORIES.values()])
    for row, column, n in counts_df.groupBy(*category_indices).sum("n").collect():
        table[row, column] = n
    return table


def _fit_margins(
    observed: np.ndarray, baseline: np.ndarray, iterations: int
) -> np.ndarray:
    targets = {}
    for axis in (1, 0):
        baseline_margin = baseline.sum(axis, keepdims=True) * (
            observed.sum(axis, keepdims=True) > 0
        )
        targets[axis] = observed.sum() * baseline_margin / max(baseline_margin.sum(), 1)
    weights = np.ones_like(observed)
    for _ in range(iterations):
        for axis, target in targets.items():
            margin = (weights * observed).sum(axis, keepdims=True)
            weights *= np.divide(
                target, margin, out=np.zeros_like(target), where=margin > 0
            )
    return weights
