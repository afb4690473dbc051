"""Mix sources to target weights by systematic sampling.

Each document covers an interval in the cumulative sum of its source's expected copy counts, shifted
by one random offset per source. The document is emitted once for every integer in that interval,
so its copy count is the expected count rounded up or down. Documents are sorted by size, which
keeps each source's sampled word count within one document of its target.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pulsemart.llm.corpus import deduplicate_by_id, extract_words
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.operators.numbering import number_rows
from pulsemart.runtime.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_COPY_SCALE = 1 << 24
"""Fixed-point scale for expected copy counts, so that their sums are exact."""


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    Sizes are word counts, for texts of any length; a null text has size 0. A null source is treated
    as a separate source. A source with no words or zero weight gets no copies. Ties in size are
    broken deterministically by a hash of the id. Rows with a null id are dropped, and the rest are
    deduplicated by id. Empty input returns no rows.

    Args:
        docs: a corpus with a ``source`` column.
        weights: a mapping of source to weight, where unlisted sources get 0; or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
        share: the size of the mix as a multiple of the size of the corpus.
        max_copies: caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources.
        seed: seed for each source's sampling offset.

    Returns:
        ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (the size times
        the copies), ``source`` and ``copies``.

    Raises:
        ValueError: if ``weights`` is empty, or a setting is negative or not finite.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in (*values, share, max_copies)
    ):
        raise ValueError(
            "A mix needs weights, and no setting may be negative or infinite."
        )
    size = F.size(extract_words("text")).cast("long").alias("size")
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", "source", size), "sizes"
    )
    sources = _compute_source_targets(doc_sizes, weights, share, max_copies)

    rate = coalesce(try_divide("target", "source_size"), lit(0))
    expected = F.round(rate * _COPY_SCALE).cast("long")
    sources = sources.withColumns(
        {"expected": expected, "stretch": expected * col("n_docs")}
    )
    sources = number_rows(sources, ["source"], "source_start", start=0, size="stretch")

    intervals = join_lookups(
        doc_sizes, Lookup(sources, ["source"]), spread_by=["doc_id"]
    )
    sort_keys = ["source", "size", xxhash64(lit(seed), "doc_id"), "doc_id"]
    intervals = number_rows(intervals, sort_keys, "start", start=0, size="expected")

    offset = pmod(xxhash64(lit(seed), "source"), _COPY_SCALE)
    start_fraction = (col("start") - col("source_start") + offset) % _COPY_SCALE
    copies = floor((start_fraction + col("expected")) / _COPY_SCALE)
    sampled_words = (copies * col("size")).alias("taken")
    return intervals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, preserving all columns."""
    plan = plan_mix(docs, weights, share, max_copies, seed)
    copy_counts = plan.where("copies > 0").select("doc_id", "copies")
    return (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(copy_counts.hint("merge"), "doc_id")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, document count and target, without collecting the sources.

    Uses water-filling: the words per unit of weight increase until no more sources hit their cap.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = number_rows(sources, [asc_nulls_last("source")], "rank", start=0)
    weight = _source_weight(weights)
    cap = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        budget = share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0))
        (next_level,) = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            target = least(cap, level * weight).alias("target")
            return sources.select("source", "source_size", "n_docs", target)
        level = next_level


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(w) for w in weights]), (col("rank") % len(weights)).cast("int")
        )
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return coalesce(*cases, lit(0.0))
