"""Bin packing of document pieces to minimize the number of training sequences.

Pieces are hash-partitioned into cells of a few thousand, at a cost of less than one sequence per
cell. Each cell is optimized by an island-model genetic algorithm (:mod:`bin_evolution`), with one
Spark group per island. After each epoch, a shuffle migrates each island's best packing to the next
island in its ring.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm import corpus
from reeltally.llm.bin_evolution import Island
from reeltally.llm.corpus import Columns, materialize_and_clean_shuffle
from reeltally.session import get_shuffle_partitions

_ISLAND_SCHEMA = (
    "cell bigint, island int, migrant boolean, lengths array<int>, packings array<array<int>>,"
    " bins int"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    cell_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 25
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. All rows are packed, including duplicates, and existing output columns
    are overwritten. The result is deterministic for the given pieces and seed, and no cell is
    packed worse than with best-fit decreasing.
    """
    pieces = materialize_and_clean_shuffle(pieces.drop("sequence_id", "offset"))
    has_valid_length = F.col("length").between(1, capacity)
    num_pieces, num_valid = pieces.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if num_valid < num_pieces:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    num_cells = max(1, math.ceil(num_pieces / evolution.cell_pieces))
    cell_id = F.pmod(F.xxhash64("doc_id", "piece"), num_cells).alias("cell")
    partitioned = pieces.select(cell_id, F.struct("*").alias("row"))

    length_window = Window.partitionBy("cell").orderBy(
        F.desc("row.length"), "row.doc_id", "row.piece"
    )
    ranked = partitioned.withColumn("rank", F.row_number().over(length_window) - 1)
    assigned = ranked.join(
        _find_best_packings(partitioned, num_cells, capacity, evolution),
        ["cell", "rank"],
    )
    cumulative_length = F.sum("row.length").over(
        Window.partitionBy("cell", "bin").orderBy("rank")
    )
    return assigned.withColumn("filled", cumulative_length).select(
        "row.*",
        (F.col("bin").cast("bigint") * num_cells + F.col("cell")).alias("sequence_id"),
        (F.col("filled") - F.col("row.length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _find_best_packings(
    pieces: DataFrame, num_cells: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return each piece's ``bin`` in the best packing, keyed by ``cell`` and length ``rank``."""
    lengths = F.sort_array(F.collect_list(F.col("row.length").cast("int")), asc=False)
    islands = pieces.groupBy("cell").agg(lengths.alias("lengths"))
    islands = islands.selectExpr(
        "*",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "false AS migrant",
        "CAST(array() AS array<array<int>>) AS packings",
    )
    # The data is small but CPU-intensive, so Spark would otherwise coalesce it into a single task.
    num_partitions = min(
        num_cells * evolution.islands, get_shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(evolution.epochs):
        islands = corpus.map_groups(
            islands.repartition(num_partitions, "cell", "island"),
            ["cell", "island"],
            partial(_run_epoch, capacity=capacity, evolution=evolution, epoch=epoch),
            _ISLAND_SCHEMA,
        )
    best_packing = F.min_by(F.col("packings")[0], F.struct("bins", "island")).alias(
        "packing"
    )
    best_by_cell = materialize_and_clean_shuffle(
        islands.filter("migrant").groupBy("cell").agg(best_packing)
    )
    return best_by_cell.select("cell", F.posexplode("packing").alias("rank", "bin"))


def _run_epoch(
    group: pa.RecordBatch, capacity: int, evolution: EvolutionConfig, epoch: int
) -> Columns:
    """Evolve an island and its incoming migrant; return the survivors and the outgoing migrant."""
    group = group.sort_by("migrant")
    cell_id = group["cell"][0].as_py()
    island_id = group["island"][0].as_py()
    lengths = group["lengths"][0].values.to_numpy().astype(np.int64)
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, cell_id, island_id, epoch]),
    )
    initial_population = list(
        group["packings"].flatten().flatten().to_numpy().reshape(-1, len(lengths))
    )
    population = island.evolve(
        initial_population or island.founders(evolution.population), evolution.children
    )
    survivors = [
        packing.astype(np.int32) for packing in population[: evolution.population]
    ]
    return {
        "cell": [cell_id, cell_id],
        "island": [island_id, (island_id + 1) % evolution.islands],
        "migrant": [False, True],
        "lengths": [lengths.astype(np.int32), None],
        "packings": [survivors, survivors[:1]],
        "bins": [island.cost(survivors[0])[0]] * 2,
    }
