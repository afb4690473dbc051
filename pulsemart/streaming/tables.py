"""Tables with idempotent writes, so replaying a failed micro-batch creates no duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulsemart.runtime import filesystem
from pulsemart.runtime.frames import estimate_size_bytes, create_small_dataframe
from pulsemart.sources.stores import ParquetStore

BATCH_ID = "batch_id"

BATCHES_PER_MERGE = 8

_TARGET_FILE_BYTES = 128 * 1024 * 1024


class StreamTable:
    """A table with an explicit schema, so it can be read before the first batch is written."""

    def __init__(self, store: ParquetStore, name: str, ddl: str) -> None:
        self.store = store
        self.name = name
        self.ddl = ddl

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        spark = self.store.spark
        if not self.store.exists(self.name):
            return create_small_dataframe(spark, [], self.ddl)
        return spark.read.schema(self.ddl).parquet(self.store.path(self.name))


class PartitionedTable(StreamTable):
    """A table updated by overwriting whole partitions, by default one per micro-batch."""

    def __init__(
        self,
        store: ParquetStore,
        name: str,
        ddl: str,
        partition_col: str = BATCH_ID,
        partition_type: str = "bigint",
    ) -> None:
        super().__init__(store, name, f"{ddl}, {partition_col} {partition_type}")
        self.partition = partition_col

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        partition_dir = filesystem.join(
            self.store.claim(self.name), f"{self.partition}={value}"
        )
        df.drop(self.partition).write.parquet(partition_dir, mode="overwrite")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.store.claim(self.name), mode="overwrite", partitionBy=self.partition
        )

    def rewrite_partitions(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite partitions with rows partly read from this table and return the staged rows.

        The rows are first written to a staging table, which is reused if the batch is replayed,
        because a crash during an overwrite can leave a partition missing.
        """
        staging_table = f"_{self.name}_rewritten"
        marker_path = self.store.path(f"{staging_table}_by")
        if filesystem.read_text_file(self.store.spark, marker_path) != str(batch_id):
            self.store.replace(staging_table, df)
            filesystem.write_text_file(self.store.spark, marker_path, str(batch_id))
        staged_df = self.store.read(staging_table)
        self.replace_partitions(staged_df)
        return staged_df


class BatchHistory:
    """A compacted copy of selected columns from a table's earlier batches.

    Tiered compaction keeps the number of directories to read small: every eight batches are copied
    into one directory, every eight of those into another, and so on. The source table is never
    modified, so its readers never see a compaction in progress.
    """

    def __init__(self, table: PartitionedTable, columns: Sequence[str]) -> None:
        self._table = table
        self._columns = columns

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        paths, n_batches = [], 1
        while batch_id:
            if batch_id % (n_batches * BATCHES_PER_MERGE):
                batch_id -= n_batches
                paths.append(self._folder(batch_id, n_batches))
            else:
                n_batches *= BATCHES_PER_MERGE
        return self._read(paths)

    def _folder(self, start: int, n_batches: int) -> str:
        """Return the directory of ``n_batches`` batches from ``start``, compacting on first use."""
        store, name = self._table.store, self._table.name
        if n_batches == 1:
            return filesystem.join(store.path(name), f"{BATCH_ID}={start}")
        path = filesystem.join(
            store.claim(f"_{name}_history"), f"{start}-{start + n_batches - 1}"
        )
        marker_path = filesystem.join(path, "_merged")
        if not filesystem.exists(store.spark, marker_path):
            step = n_batches // BATCHES_PER_MERGE
            df = self._read(
                [self._folder(i, step) for i in range(start, start + n_batches, step)]
            )
            n_files = 1 + estimate_size_bytes(df) // _TARGET_FILE_BYTES
            df.coalesce(n_files).write.parquet(path, mode="overwrite")
            filesystem.write_text_file(store.spark, marker_path, "")
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self._table.store.spark.read.schema(self._table.ddl)
        return reader.parquet(*paths).select(*self._columns)
