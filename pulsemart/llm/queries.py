"""Queries that run each operator on a full table from a data folder, with production settings.

The folder holds ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``pages`` (``page_id``, ``url``, ``html``), each as ``<name>.parquet``. Tokenizer
files come from ``TOKENIZER_DIR``. Where an operator returns texts or tokens, these queries return
their digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size, substring_index, when

from pulsemart.llm import warc
from pulsemart.llm.decision_lists import DecisionList
from pulsemart.llm.exact_dedup import find_exact_duplicates
from pulsemart.llm.mixing import plan_mix
from pulsemart.llm.near_dedup import find_near_duplicates
from pulsemart.llm.packing import tokenize_into_pieces, pack_pieces
from pulsemart.llm.quality_rules import evaluate_quality, learn_quality_rules
from pulsemart.llm.substring_dedup import remove_repeated_windows
from pulsemart.llm.suffix_dedup import remove_repeated_bytes
from pulsemart.llm.token_counts import count_tokens
from pulsemart.llm.token_files import read_token_files, write_token_files
from pulsemart.llm.tokenizing import vocabulary_path
from pulsemart.runtime.scratch import create_scratch_folder
from pulsemart.sources.tables import table_path

CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table from the data folder."""
    return spark.read.parquet(table_path(sf_dir, "documents"))


def learn_rules_from_folder(spark: SparkSession, sf_dir: str) -> DecisionList:
    """Learn quality rules from the labeled documents in the data folder."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return learn_quality_rules(read_documents(spark, sf_dir), labels)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece to a training sequence, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, vocabulary_path("word_bpe_49k.json"), 1, CONTEXT_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exact duplicates and flag the document to keep in each group."""
    return find_exact_duplicates(
        read_documents(spark, sf_dir), sha2("text", 256).alias("text_sha256")
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return build_packing_plan(read_documents(spark, sf_dir))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_windows(read_documents(spark, sf_dir), window=35)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back and checksum each document."""
    folder = create_scratch_folder(spark, "tokens")
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    write_token_files(read_documents(spark, sf_dir), folder, tokenizer_path, end_id=2)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return counts and a digest of each remaining text."""
    return remove_repeated_bytes(read_documents(spark, sf_dir), length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights 1, 2, 3 and at most 3 copies."""
    return plan_mix(
        read_documents(spark, sf_dir), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    return evaluate_quality(
        read_documents(spark, sf_dir), learn_rules_from_folder(spark, sf_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have a Jaccard similarity of at least 75%."""
    return find_near_duplicates(read_documents(spark, sf_dir))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC files and read back each page's record metadata.

    Size and digest come from the payload for response records and from the headers for revisits.
    """
    folder = create_scratch_folder(spark, "warc")
    warc.archive_pages(
        spark.read.parquet(table_path(sf_dir, "pages")), folder, min_revisit_bytes=0
    )
    columns = ["record_type", "payload_digest", "headers", "http_headers", "payload"]
    records = warc.read_warc(
        spark, folder, columns, where="record_type IN ('response', 'revisit')"
    )
    is_response = col("record_type") == "response"
    declared_size = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index("payload_digest", ":", -1)
    return records.select(
        col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long"),
        when(is_response, length("payload")).otherwise(declared_size),
        when(is_response, warc.sha1_base32("payload")).otherwise(declared_digest),
        "record_type",
        col("headers")[warc.REFERS_TO_PAGE_ID_HEADER.lower()].cast("long"),
    ).toDF("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, sf_dir), vocabulary_path("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
