"""Write web pages to WARC files with payload deduplication, and read WARC archives."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    spark_partition_id,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from pulsemart.llm.corpus import bind_once, deduplicate_by_id, null_to_empty
from pulsemart.llm.sieve import prefiltered_join
from pulsemart.llm.warc_source import COLUMN_TYPES, WarcDataSource, build_schema_ddl
from pulsemart.llm.workers import ship_package
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.runtime import filesystem
from pulsemart.runtime.scratch import materialize

# Extension headers that link a record to its row in the page table.
PAGE_ID_HEADER = "X-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "X-Refers-To-Page-ID"

# WARC 1.1 profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Base32 digits produced by ``conv``, and the RFC 4648 alphabet they map to.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources.

    Spark 4.1 caches the filters last pushed down to a loaded Python source and reapplies them to
    later queries that push none. Reload the source for each query, or use ``read_warc``.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = tuple(COLUMN_TYPES),
    where: Column | str = "TRUE",
) -> DataFrame:
    """Read WARC files as one row per record. The result is safe to reuse across queries.

    Args:
        spark: the Spark session.
        path: a file, or a directory to read recursively.
        columns: the columns to return, including those used in ``where``. Blocks are only
            decompressed if ``payload`` or an ``http_`` column is selected.
        where: the filter condition. Predicates on header columns, such as ``record_type =
            'response'``, are pushed down and evaluated before a record's block is decompressed.
    """
    register_warc(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    reader = (
        spark.read.format("warc")
        .schema(build_schema_ddl(columns))
        .option("partition_bytes", split_bytes)
    )
    # A non-deterministic filter blocks pushdown of later ones, so all queries push the same set.
    barrier = spark_partition_id() >= 0
    return reader.load(filesystem.qualify_path(spark, path)).where(where).where(barrier)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page, deduplicating identical payloads.

    Among pages with the same payload, the smallest id is written as a ``response``. The rest become
    ``revisit`` records that reference it by record id, and by the URI and date that replay tools
    use. A null ``html`` is written as an empty payload, and payloads are never truncated. A null or
    empty ``url`` becomes ``urn:page:<id>``; spaces, tabs and line breaks in URLs are
    percent-encoded. Rows with a null id are dropped and the rest are deduplicated by id. Empty
    input produces an empty directory.

    Args:
        pages: a DataFrame with ``page_id``, ``url`` and ``html`` columns.
        output_dir: a directory accessible to all executors. Existing files are preserved.
        min_revisit_bytes: payloads smaller than this are not deduplicated.
        captured_at: the timestamp of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    payload = null_to_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), _target_uri().alias("uri"), payload
    )
    pages = deduplicate_by_id(pages, "page_id")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = prefiltered_join(
        pages, _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    )

    register_warc(spark)
    writer = (
        records.select(_build_warc_headers(date), _build_http_block())
        .write.format("warc")
        .mode("append")
    )
    writer.save(filesystem.qualify_path(spark, output_dir))


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 digest as uppercase Base32, encoding 40 bits at a time."""

    def hex_to_base32(digest: Column) -> Column:
        parts = [
            conv(substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        digits = concat(*(lpad(part, 8, "0") for part in parts))
        return translate(digits, _BASE32_DIGITS, _BASE32_ALPHABET)

    return bind_once(sha1(data), hex_to_base32)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate ``page_id`` to its ``original``, the lowest-id page with that payload."""
    digests = pages.where(length("payload") >= min_bytes).select(
        "page_id", "uri", unhex(sha2("payload", 256)).alias("digest")
    )
    digests = materialize(digests, "digests")
    groups = digests.groupBy("digest").agg(F.min(struct("page_id", "uri")), count("*"))
    groups = materialize(
        groups.toDF("digest", "original", "n").where("n > 1"), "groups"
    )
    revisits = join_lookups(digests, Lookup(groups, ["digest"]), spread_by=["page_id"])
    return materialize(
        revisits.where("page_id != original.page_id").select("page_id", "original")
    )


def _target_uri() -> Column:
    uri = col("url")
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(uri, lit("")), format_string("urn:page:%s", "page_id"))


def _record_id(page_id: Column, date: str) -> Column:
    """Build a name-based UUID so a revisit can derive its original's id. Null for a null id."""
    digest = md5(concat(lit(date), page_id.cast("string")))
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_warc_headers(date: str) -> Column:
    original_id = col("original.page_id")
    fields = {
        "WARC-Type": when(original_id.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": _record_id(col("page_id"), date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32("payload")),
        "WARC-Profile": when(original_id.isNotNull(), IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(original_id, date),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(original_id.isNotNull(), date),
        "Content-Type": lit("application/http; msgtype=response"),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        REFERS_TO_PAGE_ID_HEADER: original_id.cast("string"),
    }
    return map_from_arrays(lit(list(fields)), array(*fields.values())).alias("headers")


def _build_http_block() -> Column:
    """Build the HTTP response. Revisits omit the body but keep the full ``Content-Length``."""
    header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    body = when(col("original").isNull(), col("payload")).otherwise(lit(b""))
    return concat(header, body).alias("block")
