"""Shared streaming components: landing zone reader, checkpointing and micro-batch execution."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsemart.runtime.scratch import scratch_scope
from pulsemart.sources.stores import ParquetStore


def read_landing(
    spark: SparkSession, landing_dir: str, ddl: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``.

    After a stop or a crash, a new job with the same root resumes from the uncommitted batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.store = ParquetStore(spark, root)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations whose output is passed to ``apply_batch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Implementations must be idempotent."""

    def query_settings(self) -> dict[str, str]:
        """Return the session settings that apply only to this job's query."""
        return {}

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.plan(_with_isolated_session(stream_df, self.query_settings()))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.store.path("_progress"))
            .foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply_batch(batch_df, batch_id)


def _with_isolated_session(
    stream_df: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a copy of its session so config overrides do not affect other jobs."""
    shared_session = stream_df.sparkSession
    job_session = shared_session.newSession()
    initial_conf = job_session.conf.getAll
    for name, value in {**shared_session.conf.getAll, **overrides}.items():
        if initial_conf.get(name) != value:
            job_session.conf.set(name, value)
    view = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view)
    try:
        return job_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view)
