"""Streaming ingestion of survey files, keeping only the latest delivery of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pulsemart.runtime.scratch import materialize
from pulsemart.runtime.threads import map_concurrently
from pulsemart.sources.deliveries import parse_deliveries
from pulsemart.streaming.job import StreamJob
from pulsemart.streaming.tables import BATCH_ID, PartitionedTable
from pulsemart.surveys import ASKED, HEADER_NAMES

SHARD_BYTES = 1024**3

FILE_KEY = ["dataset", "file_name"]

_LEDGER_DDL = "file_id bigint, dataset string, file_name string, delivered_at timestamp_ntz, shard string"

_RECORDS_DDL = ", ".join(
    [
        f"file_id bigint, dataset string, record_no bigint, column_count int, {ASKED} string",
        *(f"`{question}` string" for question in HEADER_NAMES),
    ]
)


class FileIngestionJob(StreamJob):
    """Maintains the records of each file's latest delivery and a ledger of all deliveries.

    The latest delivery has the greatest ``delivered_at``, with ties broken by ``file_id``,
    regardless of arrival order. Each micro-batch writes its records to new partitions (*shards*)
    of about ``shard_bytes`` of file content each, so deleting a superseded delivery rewrites only
    its shard.
    """

    def __init__(
        self, spark: SparkSession, root: str, shard_bytes: int = SHARD_BYTES
    ) -> None:
        super().__init__(spark, root)
        self.shard_bytes = shard_bytes
        self._ledger = PartitionedTable(self.store, "deliveries", _LEDGER_DDL)
        self._records = PartitionedTable(
            self.store, "records", _RECORDS_DDL, "shard", "string"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        min_file_id, max_copies, total_bytes = (
            batch_df.groupBy("file_id")
            .agg(expr("COUNT(*) AS copies"), expr("MAX(octet_length(content)) AS size"))
            .agg(F.min("file_id"), F.max("copies"), F.sum("size"))
            .first()
        )
        if min_file_id is None:
            return
        if max_copies > 1:
            batch_df = materialize(batch_df.dropDuplicates(["file_id"]), "deliveries")
        n_shards = 1 + total_bytes // self.shard_bytes
        shard_col = expr(f"'{batch_id}_' || pmod(xxhash64(file_id), {n_shards})")

        seen_df = self._ledger.read().where(
            f"{BATCH_ID} < {batch_id} AND file_id >= {min_file_id}"
        )
        new_deliveries_df = batch_df.drop("content").join(
            seen_df, "file_id", "left_anti"
        )
        self._ledger.replace_partition(
            batch_id, new_deliveries_df.withColumn("shard", shard_col)
        )

        changes_df = materialize(self._changes_of_winner(batch_id), "changes")
        latest_df = batch_df.join(
            changes_df.select("winner.file_id"), "file_id", "left_semi"
        )
        records_df = parse_deliveries(latest_df, spread=True).records.withColumn(
            "shard", shard_col
        )
        records_df = records_df.drop("header", "cells", "other_cells", "answer_count")
        # Rebalance by shard to avoid every task writing a small file to every shard.
        output_df = (
            records_df.hint("rebalance", "shard") if n_shards > 1 else records_df
        )
        self._records.replace_partitions(output_df)
        self._remove(changes_df.where("loser IS NOT NULL").select("loser.*"), batch_id)

    def records(self) -> DataFrame:
        """Return the stored records."""
        return self._records.read().drop("shard")

    def result(self) -> DataFrame:
        """Return the latest ``file_id``, delivery count and stored record count per file key."""
        record_counts_df = self.records().groupBy("file_id").count()
        return (
            self._ledger.read()
            .join(record_counts_df, "file_id", "left")
            .groupBy(*FILE_KEY)
            .agg(
                expr("max_by(file_id, struct(delivered_at, file_id)) AS file_id"),
                expr("COUNT(*) AS deliveries"),
                expr("COALESCE(SUM(count), 0) AS records"),
            )
        )

    def _changes_of_winner(self, batch_id: int) -> DataFrame:
        """Return the file keys whose latest delivery is in this batch.

        ``winner`` is that delivery, and ``loser`` is the delivery it supersedes, if any.
        """
        delivery_struct = f"struct(delivered_at, file_id, shard, {BATCH_ID})"
        ledger_df = self._ledger.read()
        batch_keys_df = (
            ledger_df.where(f"{BATCH_ID} = {batch_id}").select(*FILE_KEY).distinct()
        )
        # Spark pushes the semi join below the aggregation when the keys can be broadcast.
        return (
            ledger_df.where(f"{BATCH_ID} <= {batch_id}")
            .groupBy(*FILE_KEY)
            .agg(
                expr(f"MAX({delivery_struct}) AS winner"),
                expr(
                    f"MAX(IF({BATCH_ID} < {batch_id}, {delivery_struct}, NULL)) AS loser"
                ),
            )
            .join(batch_keys_df, FILE_KEY, "left_semi")
            .where(f"winner.{BATCH_ID} = {batch_id}")
        )

    def _remove(self, superseded_df: DataFrame, batch_id: int) -> None:
        """Delete the records of superseded deliveries by rewriting their shards."""
        shards = _collect_shards(superseded_df)
        if not shards:
            return
        affected_df = self._records.read().where(col("shard").isin(*shards))
        retained_df = affected_df.join(superseded_df, "file_id", "left_anti")
        retained_df = self._records.rewrite_partitions(retained_df, batch_id)

        empty_shards = shards - _collect_shards(retained_df)
        empty_df = retained_df.limit(0)
        map_concurrently(
            self.spark,
            lambda s: self._records.replace_partition(s, empty_df),
            empty_shards,
        )


def _collect_shards(df: DataFrame) -> set[str]:
    return {shard for (shard,) in df.select("shard").distinct().collect()}
