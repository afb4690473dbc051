"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsemart.runtime.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  two  spaces , and\n\n lines\r\n\tof it's odd's 'll 42nd...!? ",
    "no-break\u00a0 space\u2003 \u3000 next\u0085 line \x1c sep \u180e \x00 nul",
    "İstanbul ΟΔΟΣ. Straße e\u0301 J\u030c, ＡＢＣ ﬁn",
    "漢字と仮名 😀👍🏽 \U0010fffd ▁mark▁▁ <s> </s> <unk>",
    "a <|endoftext|>  <|endoftext|>b, <|startoftext|>.",
    "a" * 3000,
    "ab " * 700,
]

CONFLICTING_COLUMN_NAMES = (
    "row key count word bits length size kept keep_id digest copies label leader reason statistics "
    "positions spans data start offset sequence_id ids original payload component_id"
).split()


def generate_words(seed: object, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition corpus DataFrame with sequential document IDs starting at 0."""
    return create_corpus_df(spark, enumerate(texts))


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` rows.

    Extra columns reuse the names of columns the operators create, to expose name collisions.
    """
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))
