"""Shared corpus helpers for document ids, null handling and word tokenization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    max_by,
    split,
    struct,
    to_json,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row whose JSON form sorts last is kept, so the result is deterministic.
    The duplicate check reads only the id column; a table without duplicates is not shuffled.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    keyed = df.select(key, struct("*").alias("row"))
    return (
        keyed.groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_id_and_text`` and deduplicate by id."""
    return deduplicate_by_id(select_id_and_text(docs))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return array_remove(split(null_to_empty(text), WHITESPACE_PATTERN), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a projected column into a lambda, where it would be recomputed for
    every array element. A lambda variable is never inlined.
    """
    return transform(array(value), func)[0]
