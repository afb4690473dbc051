from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from pulsemart.llm.mixing import mix_sources, plan_mix
from pulsemart.runtime.frames import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


def create_docs_with_sources(spark, rows):
    rows = [
        (i, source, None if size is None else "w " * size) for i, source, size in rows
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def collect_targets_by_source(plan_df):
    return dict(plan_df.select("source", "target").distinct().collect())


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 1000, "a": 10, "é": 150, "｡": 340, "😀": None, None: 100}
    docs_df = create_docs_with_sources(
        spark, [(i, *item) for i, item in enumerate(sizes.items())]
    )
    expected = {"Z": 410, "a": 30, "é": 450, "｡": 410, "😀": 0, None: 300}
    assert collect_targets_by_source(plan_mix(docs_df, (1, 2, 3))) == pytest.approx(
        expected
    )


def test_each_source_is_within_one_document_of_its_target(spark, join_strategy):
    rng = random.Random(0)
    rows = [
        (i, rng.choice("aaaabcdef"), rng.choice([0, 5, 5, 40, 300]))
        for i in range(3000)
    ]
    docs_df = create_docs_with_sources(spark, [*rows, (-1, "g", 200_000)])
    plan_df = plan_mix(docs_df, (1, 2, 3))
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        sizes = [row.size for row in source_rows]
        rate = target / sum(sizes)
        assert source_rows[0].source_size == sum(sizes)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(sizes)
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 1
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert rate <= 3
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(docs_df.repartition(5), (1, 2, 3))
    )


def test_max_copies_caps_targets_with_named_weights(spark):
    docs_df = create_docs_with_sources(
        spark, [(1, "a", 10), (2, None, 10), (3, "c", 60)]
    )
    plan_df = plan_mix(docs_df, {"a": 1, None: 5}, max_copies=2)
    assert collect_sorted_rows(plan_df.select("doc_id", "target", "copies")) == [
        (1, 20, 2),
        (2, 20, 2),
        (3, 0, 0),
    ]


def test_upsampling_replicates_full_rows(spark):
    rows = [(i, "a", 10) for i in range(9)] + [(9, "b", 10)] * 2 + [(None, "b", 10)]
    docs_df = create_docs_with_sources(spark, rows)
    mixed_df = mix_sources(docs_df, (1, 2, 3))
    row_counts = Counter(collect_sorted_rows(mixed_df))
    assert mixed_df.columns == docs_df.columns
    assert set(row_counts) <= set(collect_sorted_rows(docs_df))
    assert sorted((row[1], n) for row, n in row_counts.items()) == [("a", 1)] * 7 + [
        ("b", 3)
    ]


@pytest.mark.parametrize(
    "settings", [([],), ({"a": -1},), ([1, math.nan],), ([1], math.nan), ([1], 1.0, -1)]
)
def test_rejects_invalid_mix_settings(spark, settings):
    with pytest.raises(ValueError, match="needs weights"):
        plan_mix(create_docs_with_sources(spark, [(1, "a", 10)]), *settings)
