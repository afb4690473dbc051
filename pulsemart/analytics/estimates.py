"""Sketch-based estimates, computed in a single pass without shuffling response rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from pulsemart.operators.conform import Answers, conform
from pulsemart.plans.standard_reports import MIN_INDUSTRY_SAMPLE
from pulsemart.plans.star import PROFILE_ATTRIBUTES, PROFILE_DIMENSIONS
from pulsemart.quality.rules import HOURS

SKETCH_BITS = 14
"""2**14 registers estimate a distinct count with a standard error of about 0.8%."""

QUANTILE_ACCURACY = 1000
"""The relative rank error of a quantile is at most ``1 / QUANTILE_ACCURACY``."""

HOURS_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Merge in two stages, since sketches from a million tasks would overload a single reducer.
_MERGE_BUCKETS = 1000


def dimension_sizes(responses: DataFrame) -> DataFrame:
    """Return the response count ``n`` and a cardinality ``estimate`` for each profile dimension."""
    sketches = (
        hll_sketch_agg(xxhash64(*dimension.attributes), SKETCH_BITS).alias(
            dimension.name
        )
        for dimension in PROFILE_DIMENSIONS
    )
    size_structs = ", ".join(
        f"struct('{dimension.name}' AS table_name, COALESCE(SUM(n), 0) AS n, "
        f"hll_sketch_estimate(hll_union_agg({dimension.name})) AS estimate)"
        for dimension in PROFILE_DIMENSIONS
    )
    return (
        conform(responses, *PROFILE_ATTRIBUTES)
        .withColumn("merger", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("merger")
        .agg(count(lit(1)).alias("n"), *sketches)
        .selectExpr(f"inline(array({size_structs}))")
    )


def hours_quantiles(
    responses: DataFrame, min_n: int = MIN_INDUSTRY_SAMPLE
) -> DataFrame:
    """Estimate quantiles of plausible weekly hours per industry with at least ``min_n`` values."""
    probabilities = list(HOURS_QUANTILES.values())
    quantiles = percentile_approx("hours", probabilities, QUANTILE_ACCURACY)
    columns = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(HOURS_QUANTILES)
    ]
    return (
        responses.withColumn("hours", HOURS.plausible_value())
        .groupBy(*Answers(responses).attributes("industry"))
        .agg(count("hours").alias("n"), quantiles.alias("quantiles"))
        .where(f"n >= {max(min_n, 1)}")
        .selectExpr("industry", "n", *columns)
    )
