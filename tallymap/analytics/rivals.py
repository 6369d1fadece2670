"""Find council candidates with similar vote distributions across polling places.

A self-join on the place key would emit every candidate pair at every place. Cosine similarity is
computed as a matrix product instead: each task takes a block of candidates, streams the places where
they have votes, and emits only each candidate's closest rivals.

Municipalities with far more rows than candidate pairs also have their places hash-partitioned into
tiles, whose partial sums Spark aggregates. A tile reads several rows for every pair it could emit, so
intermediate row counts never grow faster than the input.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import COUNCIL, is_candidate, round_half_even, vote_sum
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import filter_known_places, filter_lines_with_votes
from tallymap.operators.ranking import top_n_per_group
from tallymap.schemas import CANDIDATE_KEY, PLACE_KEY
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import stage_table

TILE_CELLS = 4_000_000

_ROWS_PER_PAIR = 4
_TIE_DECIMALS = 9
_PAIRS = "cd_municipio string, index bigint, rival_index bigint, shared_places bigint, similarity double"


def find_closest_rivals(
    lines: DataFrame, rivals: int = 5, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Return each candidate's nearest neighbours by cosine similarity of votes per place.

    Rivals must share at least one place. ``tile_cells`` limits the matrix size per task.
    """
    council_lines = filter_known_places(
        filter_lines_with_votes(lines, COUNCIL).where(is_candidate())
    )
    votes = stage_table(
        council_lines.groupBy(*CANDIDATE_KEY, "place_key").agg(
            vote_sum().alias("votes")
        ),
        "council-votes",
    )
    candidates = stage_table(_index_candidates(votes, tile_cells), "council-candidates")
    pairs = (
        _partial_cosines(votes, candidates, rivals, tile_cells)
        .groupBy("cd_municipio", "index", "rival_index")
        .agg(
            F.sum("shared_places").alias("shared_places"),
            F.sum("similarity").alias("similarity"),
        )
    )
    similarity_order = [
        round_half_even(F.col("similarity"), _TIE_DECIMALS).desc(),
        "rival_index",
    ]
    candidate_ids = candidates.select(*CANDIDATE_KEY, "index")
    return (
        top_n_per_group(pairs, ["cd_municipio", "index"], similarity_order, rivals)
        .join(candidate_ids, ["cd_municipio", "index"])
        .join(
            candidate_ids.toDF("cd_municipio", "rival", "rival_index"),
            ["cd_municipio", "rival_index"],
        )
        .select(*CANDIDATE_KEY, "position", "rival", "shared_places", "similarity")
    )


def _index_candidates(votes: DataFrame, tile_cells: int) -> DataFrame:
    """Compute each candidate's L2 ``norm`` and zero-based ``index`` in ID order.

    ``ballot`` and ``tiles`` hold the municipality's candidate count and tile count.
    """
    municipality_window = Window.partitionBy("cd_municipio")
    num_candidates = F.count("*").over(municipality_window)
    rows_per_tile = F.greatest(
        F.lit(tile_cells), _ROWS_PER_PAIR * num_candidates * num_candidates
    )
    return (
        votes.groupBy(*CANDIDATE_KEY)
        .agg(
            F.sqrt(F.sum(F.pow("votes", 2))).alias("norm"), F.count("*").alias("places")
        )
        .select(
            *CANDIDATE_KEY,
            "norm",
            (F.row_number().over(municipality_window.orderBy("sq_candidato")) - 1)
            .cast("bigint")
            .alias("index"),
            num_candidates.alias("ballot"),
            F.greatest(
                F.floor(F.sum("places").over(municipality_window) / rows_per_tile),
                F.lit(1),
            ).alias("tiles"),
        )
    )


def _partial_cosines(
    votes: DataFrame, candidates: DataFrame, rivals: int, tile_cells: int
) -> DataFrame:
    block_size = F.greatest(F.floor(tile_cells / F.col("ballot")), F.lit(1))
    block_ids = F.array_distinct(
        F.transform("entries", lambda entry: F.floor(entry["index"] / block_size))
    )
    entry = F.struct("index", (F.col("votes") / F.col("norm")).alias("weight"))
    partition_keys = ["cd_municipio", "ballot", "tiles", "block", "tile"]

    def score_block(
        key: tuple[pa.Scalar, ...], places: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_candidates, num_tiles, block_id = (part.as_py() for part in key[1:4])
        chunk_size = max(tile_cells // num_candidates, 1)
        block_indices = np.arange(
            block_id * chunk_size, min((block_id + 1) * chunk_size, num_candidates)
        )
        cosine, overlap = _compute_similarity_matrices(
            places, block_indices, num_candidates, chunk_size
        )
        if num_tiles == 1:
            scores = np.where(overlap > 0, cosine.round(_TIE_DECIMALS), -1)
            np.put_along_axis(
                overlap,
                np.argsort(-scores, axis=1, kind="stable")[:, rivals:],
                0,
                axis=1,
            )
        rows, cols = overlap.nonzero()
        pairs = {
            "index": block_indices[rows],
            "rival_index": cols,
            "shared_places": overlap[rows, cols].astype("int64"),
        }
        yield pa.record_batch(
            {
                "cd_municipio": pa.repeat(key[0], len(rows)),
                **pairs,
                "similarity": cosine[rows, cols],
            }
        )

    return (
        join_by_key(votes, candidates, CANDIDATE_KEY)
        .groupBy(*PLACE_KEY, "ballot", "tiles")
        .agg(F.collect_list(entry).alias("entries"))
        .withColumns(
            {
                "block": F.explode(block_ids),
                "tile": F.pmod(F.xxhash64("place_key"), "tiles"),
            }
        )
        .select(*partition_keys, "entries")
        .repartition(shuffle_partitions(votes.sparkSession), *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(score_block, _PAIRS)
    )


def _compute_similarity_matrices(
    places: Iterator[pa.RecordBatch],
    block_indices: np.ndarray,
    num_candidates: int,
    chunk_size: int,
) -> np.ndarray:
    """Compute cosine similarities and shared-place counts between a block of candidates and all others.

    Places are processed ``chunk_size`` at a time.
    """
    cosine, overlap = matrices = np.zeros((2, len(block_indices), num_candidates))
    for chunk in (
        batch["entries"][start : start + chunk_size]
        for batch in places
        for start in range(0, len(batch), chunk_size)
    ):
        candidate_indices, column_indices = np.unique(
            chunk.flatten().field("index").to_numpy(), return_inverse=True
        )
        weights = np.zeros((len(chunk), len(candidate_indices)))
        weights[chunk.value_parent_indices(), column_indices] = chunk.flatten().field(
            "weight"
        )
        in_block = (candidate_indices >= block_indices[0]) & (
            candidate_indices <= block_indices[-1]
        )
        cells = np.ix_(
            candidate_indices[in_block] - block_indices[0], candidate_indices
        )
        cosine[cells] += weights[:, in_block].T @ weights
        overlap[cells] += np.sign(weights[:, in_block].T) @ np.sign(weights)
    overlap[block_indices - block_indices[0], block_indices] = 0
    return matrices
