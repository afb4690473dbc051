"""Reduce shuffle size by prefiltering rows with a broadcast bitmap of hashed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_KEYS_PER_WORD = 2
_SATURATION_KEYS_PER_WORD = 48


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], max_words: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``keys_df``.

    If the keys would saturate the bitmap, nothing is broadcast and every row is a possible match.

    Args:
        df: the DataFrame to split. Both outputs keep its schema.
        keys_df: the keys to match. Should be materialized, since it is counted first.
        on: the join key columns.
        max_words: the maximum number of bitmap rows, each a pair of bigints.
    """
    n_keys = keys_df.count()
    if n_keys > _SATURATION_KEYS_PER_WORD * max_words:
        return df, df.limit(0)
    n_words = min(max_words, n_keys // _KEYS_PER_WORD + 1)

    def get_word_and_mask(table: DataFrame) -> tuple[Column, Column]:
        hashed = xxhash64(
            *(table[name].cast(keys_df.schema[name].dataType) for name in on)
        )
        mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(hashed, 64).cast("int")
        )
        return shiftrightunsigned(hashed, 6) % n_words, mask

    word, mask = get_word_and_mask(keys_df)
    bitmap = broadcast(
        keys_df.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word, mask = get_word_and_mask(df)
    might_match = (word == bitmap["word"]) & (bitmap["bits"].bitwiseAND(mask) != 0)
    return df.join(bitmap, might_match, "left_semi"), df.join(
        bitmap, might_match, "left_anti"
    )
