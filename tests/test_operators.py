"""Test row numbering, lookup joins and connected components against plain Python results."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    collect_list,
    desc_nulls_first,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from pulsemart.operators import lookup
from pulsemart.operators.components import connected_components
from pulsemart.operators.lookup import Lookup, join_lookups
from pulsemart.operators.numbering import number_rows
from pulsemart.runtime.frames import fits_broadcast, create_small_dataframe
from pulsemart.runtime.scratch import materialize
from tests.comparison import get_query_plan, collect_sorted_rows, setting


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    positions = [*random.Random(0).sample(range(10**6), 3000), -(2**62), 2**62]
    df = create_small_dataframe(
        spark, [(p,) for p in positions], "position bigint"
    ).repartition(5)
    numbered_df = number_rows(df, ["position"], "number", start=10)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (p, n) for n, p in enumerate(sorted(positions), start=10)
    ]


def test_row_numbering_respects_custom_sort_order(spark, many_partitions):
    df = create_small_dataframe(spark, [("a",), (None,), ("é",), ("B",)], "name string")
    numbered_df = number_rows(df, [desc_nulls_first("name")], "number")
    assert dict(numbered_df.collect()) == {None: 1, "é": 2, "a": 3, "B": 4}


def test_row_numbering_with_size_column_returns_cumulative_offsets(
    spark, many_partitions
):
    sizes = random.Random(0).choices(range(5), k=500)
    df = create_small_dataframe(
        spark, enumerate(sizes), "place int, size bigint"
    ).repartition(3)
    numbered_df = number_rows(df, ["place"], "offset", start=0, size="size")
    assert collect_sorted_rows(numbered_df) == [
        (i, size, sum(sizes[:i])) for i, size in enumerate(sizes)
    ]


def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark, join_strategy):
    keys = [("a", 1), ("a", None), (None, None), ("b", 2)]
    df = create_small_dataframe(
        spark, [(i, *keys[i % 4]) for i in range(80)], "id int, name string, size int"
    )
    lookup_df = create_small_dataframe(
        spark,
        [("a", 1, "x"), ("a", None, "y"), (None, None, "z")],
        "name string, size bigint, found string",
    )
    joined_df = join_lookups(df, Lookup(lookup_df, ["name", "size"]), spread_by=["id"])
    assert collect_sorted_rows(joined_df) == [
        (i, *keys[i % 4], ["x", "y", "z", None][i % 4]) for i in range(80)
    ]


@pytest.mark.parametrize("codes_collide", [False, True])
def test_complete_lookup_matches_join_keys_exactly(
    spark, no_broadcast, monkeypatch, codes_collide
):
    if codes_collide:
        monkeypatch.setattr(lookup, "_code", lambda on: xxhash64(on[0]))
    keys = list(itertools.product([None, "", "a", "aa"], repeat=2))
    df = create_small_dataframe(
        spark, [(i, *keys[i % 16]) for i in range(48)], "id int, x string, y string"
    )
    lookup_df = df.where("id < 16").withColumnRenamed("id", "found")
    joined_df = join_lookups(
        df, Lookup(lookup_df, ["x", "y"], complete=True), spread_by=["id"]
    )
    assert collect_sorted_rows(joined_df) == [
        (i, *keys[i % 16], i % 16) for i in range(48)
    ]


def test_output_columns_follow_lookup_order(spark):
    large_lookup = Lookup(spark.range(5000).selectExpr("id", "id + 1 AS next"), ["id"])
    small_lookup = Lookup(spark.range(2).selectExpr("id", "id - 1 AS previous"), ["id"])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        joined_df = join_lookups(
            spark.range(3), large_lookup, small_lookup, spread_by=["id"]
        )
    assert collect_sorted_rows(joined_df) == [(0, 1, -1), (1, 2, 0), (2, 3, None)]


def test_skewed_join_key_is_distributed_across_partitions(
    spark, no_broadcast, many_partitions
):
    df = spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS value")
    with setting(spark, "spark.sql.shuffle.partitions", "32"):
        joined_df = join_lookups(df, Lookup(lookup_df, ["key"]), spread_by=["id"])
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows if row.value == row.key + 1) == list(
        range(30_000)
    )
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 8


def test_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(5000)
    lookup_df = spark.range(5000).withColumn("value", lit(1))
    assert "Broadcast" in get_query_plan(
        join_lookups(df, Lookup(lookup_df, ["id"]), spread_by=["id"])
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert "Broadcast" not in get_query_plan(
            join_lookups(df, Lookup(lookup_df, ["id"]), spread_by=["id"])
        )


def test_does_not_broadcast_table_with_large_uncompressed_size(spark):
    df = spark.range(20_000, numPartitions=1)
    lookup_df = materialize(df.withColumn("text", repeat(lit("x"), 10_000)))
    assert fits_broadcast(lookup_df)
    assert "Broadcast" not in get_query_plan(
        join_lookups(df, Lookup(lookup_df, ["id"]), spread_by=["id"])
    )


def test_connected_components_handles_long_chains_and_hubs(spark, join_strategy):
    chain_edges = [(n, n + 1) for n in range(200)]
    hub_edges = [(n, 1000) for n in range(1001, 1200)]
    edges_df = create_small_dataframe(
        spark,
        [*chain_edges, *hub_edges, (-1, -2), (-2, -1), (5000, 5000)],
        "a bigint, b bigint",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        [-2, -1],
        list(range(201)),
        list(range(1000, 1200)),
    ]
