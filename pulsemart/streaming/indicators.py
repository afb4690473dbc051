"""Stateful streaming jobs that incrementally update KPIs and data quality metrics.

None of these jobs uses a watermark: a late response must still update its own month or day, and a
duplicate must be detected no matter how long after the original it arrives.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit

from pulsemart.functions.keys import fingerprint
from pulsemart.functions.measures import (
    alias_expressions,
    get_measures_ddl,
    get_measure_formulas,
    get_measure_parts,
    sum_parts,
)
from pulsemart.operators.conform import Answers, answer_columns, score_responses
from pulsemart.operators.totals import aggregate_facts
from pulsemart.plans.standard_reports import HEADLINE_MEASURES, KPI_BY_WORK_MODE
from pulsemart.quality.rules import AGE, HOURS
from pulsemart.runtime.frames import union_all
from pulsemart.runtime.scratch import materialize
from pulsemart.schema import DIM_WORK, FACT
from pulsemart.streaming.job import StreamJob
from pulsemart.streaming.tables import PartitionedTable, StreamTable

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StatefulJob(StreamJob):
    """A job that runs in update mode, so each micro-batch holds only the changed state rows.

    Args:
        spark: the Spark session.
        root: directory for the job's tables and checkpoint.
        state_partitions: number of state store partitions; defaults to one per core. Every batch
            checkpoints every partition, and the number cannot change after the job's first start.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, root)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    def query_settings(self) -> dict[str, str]:
        return {_SHUFFLE_PARTITIONS_SETTING: str(self.state_partitions)}


class MonthlyIndicators(StatefulJob):
    """Computes the headline KPIs by submission month and work mode from raw responses.

    The state holds one row of partial sums per month and work mode. Each batch emits only the
    updated rows, and only their month partitions are read and rewritten.
    """

    MEASURES = ("n", *HEADLINE_MEASURES)
    GROUP = ("month_start", "work_mode")

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, root, state_partitions)
        ddl = f"work_mode string, {get_measures_ddl(self.MEASURES)}"
        self._months = PartitionedTable(
            self.store, "monthly_kpis", ddl, "month_start", "date"
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        parts = get_measure_parts(self.MEASURES)
        attributes = Answers(stream_df).attributes(
            "record_date", "work_mode", "has_support"
        )
        return (
            score_responses(stream_df, *attributes)
            .where("record_date IS NOT NULL")
            .selectExpr(
                "trunc(record_date, 'MONTH') AS month_start",
                "work_mode",
                *alias_expressions(parts),
            )
            .groupBy(*self.GROUP)
            .agg(*sum_parts(parts))
            .selectExpr(*self.GROUP, *get_measure_formulas(self.MEASURES))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df, "months")
        months = [
            month for (month,) in updates_df.select("month_start").distinct().collect()
        ]
        existing_df = self.result().where(
            col("month_start").isin(list(map(str, months)))
        )
        unchanged_df = existing_df.join(
            updates_df.hint("merge"), list(self.GROUP), "left_anti"
        )
        upserted_df = unchanged_df.unionByName(updates_df).hint(
            "rebalance", "month_start"
        )
        self._months.rewrite_partitions(upserted_df, batch_id)

    def result(self) -> DataFrame:
        """Return the stored KPIs. Responses without a parseable date are excluded."""
        return self._months.read().select(*self.GROUP, *self.MEASURES)


class DeduplicatingJob(StatefulJob):
    """A job that keeps every distinct row in state and maintains running totals across batches."""

    def query_settings(self) -> dict[str, str]:
        """Default to RocksDB with changelog checkpointing, since the state is unbounded."""
        state_settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        return {**state_settings, **super().query_settings()}

    @staticmethod
    def first_sightings(stream_df: DataFrame) -> DataFrame:
        """Deduplicate the stream, emitting each distinct row in the batch where it first arrives.

        ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas a partial
        aggregation combines them before the shuffle. A row is new if all its occurrences have the
        same batch timestamp, which Spark preserves when it replays a batch.
        """
        return (
            stream_df.withColumn("_batch_time", current_timestamp())
            .groupBy(*stream_df.columns)
            .agg(expr("MIN(_batch_time) = MAX(_batch_time) AS _is_new"))
            .where("_is_new")
            .drop("_is_new")
        )

    def accumulate(
        self, sums_df: DataFrame, group_cols: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Add a batch's partial sums to the running totals and return the updated totals.

        Writes alternate between two tables, so a replayed batch can still read the previous
        batch's totals.
        """
        if batch_id > 0:
            previous_totals_df = self.store.read(f"_totals_{(batch_id - 1) % 2}")
            sums_df = sums_df.unionByName(previous_totals_df)
        parts = [name for name in sums_df.columns if name not in group_cols]
        self.store.replace(
            f"_totals_{batch_id % 2}",
            sums_df.groupBy(*group_cols).agg(*sum_parts(parts)),
        )
        return self.store.read(f"_totals_{batch_id % 2}")


class WorkModeIndicators(DeduplicatingJob):
    """Deduplicates a stream of fact rows and computes KPIs by work mode."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        work_dimension: DataFrame,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, root, state_partitions)
        self.work_dimension = work_dimension
        ddl = f"work_mode string, {get_measures_ddl(KPI_BY_WORK_MODE.measures)}"
        self._result = StreamTable(self.store, "kpi_by_work_mode", ddl)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return self.first_sightings(stream_df.select(*FACT.columns))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        report = KPI_BY_WORK_MODE
        star = {FACT.name: batch_df, DIM_WORK.name: self.work_dimension}
        totals_df = self.accumulate(
            aggregate_facts(star, report.by, report.parts), report.by, batch_id
        )
        kpis_df = totals_df.selectExpr(
            *report.by, *get_measure_formulas(report.measures)
        )
        self.store.replace(self._result.name, kpis_df)

    def result(self) -> DataFrame:
        """Return the stored KPIs."""
        return self._result.read()


class QualityMonitor(DeduplicatingJob):
    """Counts duplicates and implausible ages and hours per submission date.

    Violations log a warning and do not fail the job.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, root, state_partitions)
        counts_ddl = "n bigint, duplicates bigint, bad_age bigint, bad_hours bigint"
        ddl = f"record_date date, {counts_ddl}, passed boolean"
        self._result = StreamTable(self.store, "daily_quality", ddl)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        date_col = Answers(stream_df).record_date().alias("record_date")
        checks_df = stream_df.select(
            date_col,
            lit(1).alias("n"),
            AGE.is_violated().cast("int").alias("bad_age"),
            HOURS.is_violated().cast("int").alias("bad_hours"),
        )
        fingerprints_df = stream_df.select(
            date_col, fingerprint(*answer_columns(stream_df)).alias("identity")
        )
        distinct_df = self.first_sightings(fingerprints_df).selectExpr(
            "record_date", "1 AS originals"
        )
        return union_all([checks_df, distinct_df])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        report_df = self.accumulate(batch_df, ["record_date"], batch_id).selectExpr(
            "record_date",
            "n",
            "n - originals AS duplicates",
            "bad_age",
            "bad_hours",
            "n = originals AND bad_age = 0 AND bad_hours = 0 AS passed",
        )
        self.store.replace(self._result.name, report_df)
        if failed_days := self.result().where("NOT passed").count():
            log.warning(
                "After batch %d, %d days of responses break a rule",
                batch_id,
                failed_days,
            )

    def result(self) -> DataFrame:
        """Return the stored report. Responses without a parseable date are grouped under null."""
        return self._result.read()
