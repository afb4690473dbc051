"""Tests that streaming results match batch results across restarts, replays and crashes."""

from __future__ import annotations

import datetime
import random
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from pulsemart.plans.standard_reports import KPI_BY_WORK_MODE
from pulsemart.schema import DIM_WORK, FACT
from pulsemart.sources.stores import ParquetStore
from pulsemart.sources.tables import DELIVERIES_DDL
from pulsemart.streaming.file_intake import FileIngestionJob
from pulsemart.streaming.indicators import (
    MonthlyIndicators,
    QualityMonitor,
    WorkModeIndicators,
)
from pulsemart.streaming.job import read_landing
from pulsemart.streaming.star_loader import StarLoader
from pulsemart.streaming.tables import BatchHistory, PartitionedTable
from pulsemart.surveys import REMOTE_WORK
from tests import sample_data
from tests.comparison import collect_sorted_rows
from tests.event_log import recorded


@pytest.fixture
def root(tmp_path):
    return tmp_path / "tables"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file and runs a job to process it.

    With ``crash``, the first attempt fails after all its writes, so the batch is applied twice.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, ddl, rows, crash=False):
        sample_data.write_parquet(
            landing_dir / f"{uuid.uuid4().hex}.parquet", ddl, rows
        )
        stream_df = read_landing(spark, str(landing_dir), ddl, files_per_batch=1)
        if crash:
            original_apply_batch = job.apply_batch

            def apply_and_crash(batch_df, batch_id):
                original_apply_batch(batch_df, batch_id)
                raise OSError("power cut")

            job.apply_batch = apply_and_crash
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.catch_up(stream_df)
            del job.apply_batch
        job.catch_up(stream_df)
        return job

    return write_and_process


def test_late_rows_do_not_trigger_full_history_shuffle(spark, root, tmp_path):
    loader = StarLoader(spark, root)
    shuffled_row_counts = []
    for batch_id in range(20):
        on_time_df = spark.range(
            1000 * (batch_id + 1), 1000 * (batch_id + 2), numPartitions=1
        )
        batch_df = on_time_df.union(
            spark.range(batch_id, batch_id + 1, numPartitions=1)
        ).toDF("row_idx")
        with recorded(spark, tmp_path / f"log{batch_id}") as event_log:
            loader.apply_batch(batch_df, batch_id)
        shuffled_row_counts.append(event_log.rows_shuffled())
    assert max(shuffled_row_counts) <= 1.05 * shuffled_row_counts[1]

    loader.apply_batch(spark.range(15, 25).toDF("row_idx"), 20)
    assert loader.star()[FACT.name].count() == 20 * 1001 + 5


def test_batch_history_is_read_from_compacted_files(spark, root, monkeypatch):
    monkeypatch.setattr("pulsemart.streaming.tables.BATCHES_PER_MERGE", 3)
    table = PartitionedTable(ParquetStore(spark, root), "numbers", "id bigint")
    for batch_id in range(14):
        table.replace_partition(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    history_df = BatchHistory(table, ["id"]).before(13)
    assert collect_sorted_rows(history_df) == [(batch_id,) for batch_id in range(13)]
    assert len(history_df.inputFiles()) == 3


def test_stream_uses_isolated_spark_session(
    spark, root, deliver, no_broadcast, monkeypatch
):
    observed_batches = []
    job = MonthlyIndicators(spark, root, state_partitions=3)
    job.apply_batch = lambda batch_df, _: observed_batches.append(
        (batch_df.count(), batch_df.sparkSession.conf.getAll)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda *_: pytest.fail("The shared session was changed.")
        )
        deliver(
            job,
            REMOTE_WORK.ddl,
            [{"submitted_at": f"2024-0{m}-01"} for m in (1, 2)] + [{}],
        )
        deliver(job, REMOTE_WORK.ddl, [{"submitted_at": "2024-01-09"}])
    assert [row_count for row_count, _ in observed_batches] == [2, 1]
    assert observed_batches[0][1]["spark.sql.shuffle.partitions"] == "3"
    assert observed_batches[0][1]["spark.sql.autoBroadcastJoinThreshold"] == "-1"


def test_deduplicates_facts_regardless_of_lateness(spark, root, deliver, join_strategy):
    archive = sample_data.generate_edge_case_tables()
    facts = archive["archive_fact"]
    star = sample_data.star(
        spark, dim_work=archive["archive_work"], fact_wellbeing=facts[:1000]
    )
    for rows, crash in [
        (facts[:600] + facts[:50], True),
        ([], False),
        (facts[600:], True),
        (facts, False),
    ]:
        job = WorkModeIndicators(spark, root, star[DIM_WORK.name], state_partitions=2)
        deliver(job, FACT.ddl, rows, crash)
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        KPI_BY_WORK_MODE.run(star)
    )
    assert any(root.glob("_progress/state/**/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_response_overwrites_only_its_month_partition(spark, root, deliver):
    def make_response(submitted_at, work_mode="Remote", stress="Low"):
        return {
            "submitted_at": submitted_at,
            "work_location": work_mode,
            "stress_level": stress,
        }

    initial_rows = [
        make_response("2024-01-05"),
        make_response("2024-01-06", None),
        make_response("2/1/1700"),
        make_response("soon"),
    ]
    deliver(MonthlyIndicators(spark, root), REMOTE_WORK.ddl, initial_rows)
    unaffected_files = set(root.glob("monthly_kpis/month_start=1700-02-01/*"))
    late_rows = [make_response("2024-01-31", stress="High")]
    job = deliver(
        MonthlyIndicators(spark, root), REMOTE_WORK.ddl, late_rows, crash=True
    )
    assert collect_sorted_rows(job.result()) == [
        (datetime.date(1700, 2, 1), "Remote", 1, 7.33, 0, 0, 0),
        (datetime.date(2024, 1, 1), "Remote", 2, 6, 50, 0, 0),
        (datetime.date(2024, 1, 1), "Unknown", 1, 7.33, 0, 0, 0),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_quality_monitor_logs_warning_and_continues(spark, root, deliver, caplog):
    valid_row = {"submitted_at": "2024-05-01", "age": "30"}
    invalid_row = {"age": "9", "hours_worked_per_week": "x"}
    job = deliver(
        QualityMonitor(spark, root), REMOTE_WORK.ddl, [{**valid_row, "row_idx": 0}]
    )
    assert collect_sorted_rows(job.result()) == [
        (datetime.date(2024, 5, 1), 1, 0, 0, 0, True)
    ]
    assert "break a rule" not in caplog.text

    second_batch = [
        {**row, "row_idx": i}
        for i, row in enumerate([valid_row, invalid_row, invalid_row, {}], start=1)
    ]
    job = deliver(
        QualityMonitor(spark, root), REMOTE_WORK.ddl, second_batch, crash=True
    )
    assert collect_sorted_rows(job.result()) == [
        (datetime.date(2024, 5, 1), 2, 1, 0, 0, False),
        (None, 3, 1, 2, 2, False),
    ]
    assert "break a rule" in caplog.text


def make_delivery(file_id, file_name, day, record_count):
    return {
        "file_id": file_id,
        "dataset": "remote_work",
        "file_name": file_name,
        "delivered_at": datetime.datetime(2024, 1, day),
        "content": "Age\n" + f"{file_id}\n" * record_count,
    }


@pytest.mark.parametrize("shard_bytes", [10, 10_000])
def test_stores_only_latest_delivery_per_file(spark, root, deliver, shard_bytes):
    batches = [
        [
            make_delivery(1, "kept", 5, 1),
            make_delivery(2, "tied", 5, 2),
            make_delivery(3, "emptied", 5, 3),
        ],
        [
            make_delivery(4, "kept", 4, 4),
            make_delivery(5, "tied", 5, 5),
            make_delivery(1, "kept", 5, 1),
        ],
        [
            make_delivery(6, "emptied", 6, 0),
            make_delivery(7, "tied", 7, 7),
            make_delivery(8, "tied", 6, 8),
        ]
        * 2,
    ]
    for batch_id, rows in enumerate(batches):
        job = deliver(
            FileIngestionJob(spark, root, shard_bytes),
            DELIVERIES_DDL,
            rows,
            crash=batch_id == 1,
        )
    assert collect_sorted_rows(job.result().drop("dataset")) == [
        ("emptied", 6, 2, 0),
        ("kept", 1, 2, 1),
        ("tied", 7, 4, 7),
    ]
    stored_counts_df = (
        spark.read.parquet(str(root / "records")).groupBy("file_id", "age").count()
    )
    assert collect_sorted_rows(stored_counts_df) == [(1, "1", 1), (7, "7", 7)]


def test_recovers_from_crash_during_shard_overwrite_without_data_loss(
    spark, root, deliver, monkeypatch
):
    job = FileIngestionJob(spark, root)
    deliver(
        job,
        DELIVERIES_DDL,
        [make_delivery(1, "neighbour", 1, 2), make_delivery(2, "replaced", 1, 3)],
    )
    original_replace_partitions = PartitionedTable.replace_partitions

    def truncate_shard_and_crash(table, df):
        if not df.where("shard = '0_0'").isEmpty():
            table.replace_partition("0_0", df.limit(0))
            raise OSError("power cut")
        original_replace_partitions(table, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "replace_partitions", truncate_shard_and_crash)
        deliver(job, DELIVERIES_DDL, [make_delivery(3, "replaced", 2, 1)])
    job = deliver(FileIngestionJob(spark, root), DELIVERIES_DDL, [])
    assert collect_sorted_rows(job.records().groupBy("file_id").count()) == [
        (1, 2),
        (3, 1),
    ]
