"""Exact deduplication with multi-stage blocking, using only DataFrame operations.

Texts are grouped by length, then by prefix hash, then by full-content hash. Each stage prefilters
the next by its duplicate keys, so only candidate duplicates are fully hashed and no text is
shuffled. Each grouping uses partial aggregation, so heavily duplicated texts do not cause task
skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from pulsemart.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    select_texts_by_id,
)
from pulsemart.llm.sieve import prefilter_by_keys, prefiltered_join
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.runtime.scratch import materialize, materialize_with_cleanup

PREFIX_CHARS = 128


def find_exact_duplicates(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``keep_id`` (largest id with the same text), ``group_size`` and ``kept`` per document.

    Texts are compared in full, without normalization; null equals the empty string. Rows with a
    null id are dropped, and rows that share an id count as one document. Empty input returns an
    empty result.

    Args:
        docs: the corpus.
        extra_cols: additional aliased expressions over ``text``, computed in the same scan.
    """
    texts = select_texts_by_id(docs)
    doc_keys = materialize(
        texts.select("doc_id", *_blocking_key_columns(), *extra_cols), "outlines"
    )
    keep_id = coalesce("keep_id", "doc_id")
    return doc_keys.join(
        _find_duplicate_docs(texts, doc_keys).hint("merge"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        *texts.select(*extra_cols).columns,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all of their columns."""
    docs = deduplicate_by_id(docs)
    texts = select_id_and_text(docs)

    def find_ids_to_drop() -> DataFrame:
        doc_keys = materialize(
            texts.select("doc_id", *_blocking_key_columns()), "outlines"
        )
        return (
            _find_duplicate_docs(texts, doc_keys)
            .where("doc_id != keep_id")
            .select("doc_id")
        )

    ids_to_drop = materialize_with_cleanup(
        docs.sparkSession, find_ids_to_drop, "dropped"
    )
    return prefiltered_join(docs, ids_to_drop, "doc_id", "left_anti")


def _blocking_key_columns() -> list[Column]:
    return [
        octet_length("text").alias("length"),
        xxhash64(substring("text", 1, PREFIX_CHARS)).alias("prefix_hash"),
    ]


def _find_duplicate_docs(texts: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents with duplicated text."""
    same_length, _ = prefilter_by_keys(
        doc_keys, _find_duplicate_groups(doc_keys, "length"), ["length"]
    )
    key_cols = ["length", "prefix_hash"]
    same_prefix, _ = prefilter_by_keys(
        texts.select("*", *_blocking_key_columns()),
        _find_duplicate_groups(same_length, *key_cols),
        key_cols,
    )
    digests = same_prefix.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    digests = materialize(digests, "digests")
    groups = Lookup(_find_duplicate_groups(digests, "digest"), ["digest"])
    return (
        join_lookups(digests, groups, spread_by=["doc_id"])
        .where("group_size > 1")
        .drop("digest")
    )


def _find_duplicate_groups(df: DataFrame, *key_cols: str) -> DataFrame:
    groups = df.groupBy(*key_cols).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return materialize(groups.where("group_size > 1"), "groups")
