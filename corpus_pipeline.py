"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return rows of ``docs`` with the input schema preserved. Texts are never truncated, and every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemart.llm.exact_dedup import drop_exact_duplicates
from pulsemart.llm.mixing import mix_sources
from pulsemart.llm.near_dedup import drop_near_duplicates
from pulsemart.llm.quality_rules import drop_low_quality
from pulsemart.llm.queries import (
    SOURCE_WEIGHTS,
    learn_rules_from_folder,
    build_packing_plan,
    read_documents,
)
from pulsemart.runtime import filesystem
from pulsemart.runtime.scratch import (
    create_scratch_folder,
    scratch_scope,
    short_lived_shuffles,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static quality rules or those learned from ``sf_dir``'s labels.

    Null and empty texts are dropped. Each row is evaluated independently, regardless of its id.
    """
    return drop_low_quality(docs, learn_rules_from_folder(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id.

    Null and empty texts are treated as equal. Rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar texts, keeping one row with the smallest id.

    Texts with no words are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document 0 to 3 times to match the target source weights.

    Null is treated as a separate source. Duplicate ids count once; rows with a null id are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens, including duplicates. A null text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = filesystem.join(scratch_dir, name)
        with scratch_scope(spark), short_lived_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
