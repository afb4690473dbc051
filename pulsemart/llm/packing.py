"""Pack tokenized documents into sequences of bounded length, splitting only oversized documents.

Pieces are hash-partitioned into shards of bounded size. Each shard is packed by an island-model
genetic algorithm, with one Spark group per island. Between epochs, a shuffle migrates each island's
best packing to the next island in the ring. The search uses only lengths; tokens are shuffled once,
when the sequence assignments are joined back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pulsemart.llm.arrays import to_binary_array, enumerate_rows
from pulsemart.llm.corpus import select_id_and_text
from pulsemart.llm.genetic_packing import Island
from pulsemart.llm.tokenizing import shared_encoder
from pulsemart.llm.workers import Columns, map_groups, map_slices
from pulsemart.operators.numbering import exclusive_running_sum
from pulsemart.runtime.scratch import materialize, release

_POPULATION_DDL = (
    "shard long, island int, lengths array<int>, packing array<int>, n_bins int"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. The cost per piece is independent of corpus size.

    Attributes:
        shard_pieces: target number of pieces per shard. Each shard leaves a partly filled sequence.
        islands: number of populations per shard.
        population: number of packings kept per island.
        epochs: number of evolution rounds, with a migration between consecutive rounds.
        generations: number of children generated per island in each epoch.
        seed: random seed that makes reruns and task retries deterministic.
    """

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of up to ``capacity`` ids.

    A null or empty text yields one piece containing only the end id. Rows are not deduplicated, so
    a document repeated by mixing is packed once per copy. A null ``doc_id`` is passed through.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = shared_encoder(tokenizer_bytes).encode(batch["text"], end_id)
        rows, piece = enumerate_rows(-(-np.diff(bounds) // capacity))
        offsets = np.append(bounds[rows] + piece * capacity, len(ids))
        doc_ids = batch["doc_id"].take(rows)
        return (
            doc_ids,
            piece,
            piece * capacity,
            np.diff(offsets),
            to_binary_array(ids, offsets),
        )

    ddl = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_id_and_text(docs), tokenize_batch, ddl)


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, filling each sequence contiguously from 0.

    Existing columns with those names are replaced, and all others are preserved. Duplicate rows are
    packed separately. Empty input returns no rows.

    Args:
        pieces: rows with a ``length`` from 1 to ``capacity``. Any other length fails the job.
        capacity: maximum total length of a sequence.
        evolution: genetic algorithm settings.
    """
    length = when(
        col("length").between(1, capacity), col("length").cast("int")
    ).otherwise(raise_error(f"Every piece needs a length from 1 to {capacity}."))
    keyed_pieces = pieces.select(monotonically_increasing_id(), length, struct("*"))
    keyed_pieces = materialize(keyed_pieces.toDF("key", "length", "row"), "pieces")

    n_shards = max(1, round(keyed_pieces.count() / evolution.shard_pieces))
    items = sort_array(collect_list(struct("length", "key"))).alias("items")
    shards = keyed_pieces.groupBy(pmod(xxhash64("key"), n_shards).alias("shard")).agg(
        items
    )
    shards = materialize(shards, "shards")

    assignments = (
        shards.join(
            _find_best_packings(shards, capacity, evolution).hint("merge"), "shard"
        )
        .select("shard", inline(arrays_zip("items", "packing")))
        .select(
            "items.*",
            (col("packing").cast("long") * n_shards + col("shard")).alias("bin"),
        )
    )
    bin_window = Window.partitionBy("bin").orderBy("key")
    assignments = assignments.select(
        "key", "bin", exclusive_running_sum("length", bin_window).alias("before")
    )
    input_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return keyed_pieces.join(assignments.hint("merge"), "key").select(
        *(col("row")[name].alias(name) for name in input_cols),
        col("bin").alias("sequence_id"),
        col("before").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the ``packing`` with the fewest bins across all islands of each ``shard``.

    The population is materialized after each epoch, so losing an executor costs at most one epoch.
    """
    population = shards.select(
        "shard",
        explode(lit(list(range(evolution.islands)))).alias("island"),
        col("items.length").alias("lengths"),
    )
    for epoch in range(evolution.epochs):
        evolve = partial(
            _evolve_island, capacity=capacity, evolution=evolution, epoch=epoch
        )
        evolved = map_groups(population, ["shard", "island"], evolve, _POPULATION_DDL)
        previous_population = population
        population = materialize(evolved, "population")
        if epoch:
            release(previous_population)
    best_packing = F.min(struct("n_bins", "packing"))["packing"]
    return population.groupBy("shard").agg(best_packing.alias("packing"))


def _evolve_island(
    group: pa.Table, capacity: int, evolution: EvolutionConfig, epoch: int
) -> Columns:
    """Run one epoch and emit the survivors, plus a copy of the best keyed to the next island."""
    shard = group["shard"][0].as_py()
    island_id = group["island"][0].as_py()
    lengths = group["lengths"][0].values.to_numpy()
    rng = np.random.default_rng([evolution.seed, shard, island_id, epoch])
    island = Island(lengths, capacity, rng)
    if epoch == 0:
        population = island.founders(evolution.population)
    else:
        population = sorted(
            (row.values.to_numpy() for row in group["packing"]), key=bytes
        )

    survivors = island.evolve(population, evolution.population, evolution.generations)
    if island.is_optimal(survivors[0]):
        survivors = survivors[:1]
    packings = [packing.astype(np.int32) for packing in (*survivors, survivors[0])]
    island_ids = [island_id] * len(survivors) + [(island_id + 1) % evolution.islands]
    n_bins = [int(packing.max()) + 1 for packing in packings]
    return (
        [shard] * len(island_ids),
        island_ids,
        [lengths] * len(island_ids),
        packings,
        n_bins,
    )
