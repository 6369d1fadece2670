"""Find the polling places in other municipalities with the most similar party mix to each place.

Uses approximate nearest neighbour search with a two-level inverted file (IVF) index. Randomly
sampled places serve as cell pivots, enough to keep the mean cell size at a few hundred places. A
subset of the pivots, the hubs, forms the top level. Each place finds its nearest cells through its
nearest hubs, is assigned to one cell, and is compared only with the members of the cells it probes.
The probe count is tuned on each run against the exact neighbours of a small sample.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.geo import hashed_uniform
from tallymap.models.party_mix import PartyMixes
from tallymap.operators.ranking import top_n_per_group
from tallymap.schemas import PLACE_KEY
from tallymap.session import shuffle_partitions
from tallymap.sources.tables import empty_table
from tallymap.storage.scratch import materialize

PLACES_PER_CELL = 256
PLACES_PER_SHARD = 20_000

# The pivots are broadcast, so cap the matrix size (pivot count times party count).
_MAX_PIVOT_VALUES = 16_000_000
_MIN_HUB_PROBES = 3
_RECALL_SAMPLE_SIZE = 400
_MAX_MATRIX_ELEMENTS = 2_000_000
_MATCH_SCHEMA = "id bigint, other_id bigint, cell int, similarity double"


class _IndexLevel(NamedTuple):
    """Pivot unit vectors and their owners: the municipality shared by all of a pivot's places, if any."""

    pivots: np.ndarray
    owners: np.ndarray

    def nearest(
        self, vectors: np.ndarray, municipalities: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of up to ``k`` nearest pivots per vector.

        Pivots owned by the query's municipality have the lowest priority.
        """
        codes, _ = pd.factorize(np.concatenate([self.owners, municipalities]))
        same_municipality = codes[len(self.owners) :, None] == codes[: len(self.owners)]
        similarity = np.where(same_municipality, -1.0, vectors @ self.pivots.T)
        top_indices = np.argpartition(-similarity, min(k, len(self.pivots)) - 1)[:, :k]
        return top_indices, np.take_along_axis(similarity, top_indices, axis=1)


class _Cells(NamedTuple):
    """Two-level index: the hubs, plus the ids and index level of each hub's cells."""

    hubs: _IndexLevel
    branches: list[tuple[np.ndarray, _IndexLevel]]

    @classmethod
    def of(
        cls, cell_ids: np.ndarray, pivots: np.ndarray, owners: np.ndarray
    ) -> "_Cells":
        hubs = pivots[: math.isqrt(len(pivots))]
        chunks = np.array_split(
            pivots, math.ceil(len(pivots) * len(hubs) / _MAX_MATRIX_ELEMENTS)
        )
        by_hub = (
            pd.Series(cell_ids)
            .groupby(np.concatenate([(x @ hubs.T).argmax(axis=1) for x in chunks]))
            .indices
        )
        hub_owners = [
            owners[cells[0]] if len(set(owners[cells])) == 1 else None
            for cells in by_hub.values()
        ]
        branches = [
            (cell_ids[cells], _IndexLevel(pivots[cells], owners[cells]))
            for cells in by_hub.values()
        ]
        return cls(
            _IndexLevel(hubs[list(by_hub)], np.array(hub_owners, object)), branches
        )

    @property
    def size(self) -> int:
        return sum(len(cell_ids) for cell_ids, _ in self.branches)

    def nearest(self, places: pd.DataFrame, k: int) -> np.ndarray:
        """Return the ids of ``k`` nearby cells per place, probing at least ``k`` hubs if available."""
        results = []
        for chunk in _parts(
            places, max(len(self.branches), k * max(k, _MIN_HUB_PROBES))
        ):
            vectors = _unit_vectors(chunk)
            municipalities = chunk["cd_municipio"].to_numpy()
            hubs, _ = self.hubs.nearest(
                vectors, municipalities, max(k, _MIN_HUB_PROBES)
            )
            candidates = np.zeros((*hubs.shape, k), np.int32)
            scores = np.full((*hubs.shape, k), -np.inf)
            for hub in np.unique(hubs):
                (rows, slots), (cell_ids, cells) = (
                    np.nonzero(hubs == hub),
                    self.branches[hub],
                )
                top, cosines = cells.nearest(vectors[rows], municipalities[rows], k)
                (
                    candidates[rows, slots, : top.shape[1]],
                    scores[rows, slots, : top.shape[1]],
                ) = (cell_ids[top], cosines)
            selected = np.argpartition(-scores.reshape(len(chunk), -1), k - 1)[:, :k]
            results.append(
                np.take_along_axis(candidates.reshape(len(chunk), -1), selected, axis=1)
            )
        return np.concatenate(results)


def find_similar_places(
    mixes: PartyMixes,
    k: int = 5,
    recall: float = 0.98,
    seed: int = 42,
    shard_places: int = PLACES_PER_SHARD,
) -> DataFrame:
    """Return each place's ``k`` nearest neighbours by cosine similarity, at roughly the given ``recall``."""
    places = materialize(
        mixes.places.select(
            F.monotonically_increasing_id().alias("id"), *PLACE_KEY, "mix"
        )
    )
    queries = places.drop("place_key")
    if count := places.count():
        pivot_count = min(
            max(math.isqrt(count), count // PLACES_PER_CELL),
            _MAX_PIVOT_VALUES // len(mixes.parties),
        )
        sample = _sample_places(places, count, pivot_count + _RECALL_SAMPLE_SIZE, seed)
        members, cells = _assign_to_cells(
            _prune_duplicate_mixes(places, k), _unit_vectors(sample[:pivot_count])
        )
        probe_count = _estimate_probe_count(
            sample[pivot_count:], members, cells, k, recall
        )
        candidates = _search(queries, members, cells, probe_count, k, shard_places)
    else:
        candidates = empty_table(places.sparkSession, _MATCH_SCHEMA)

    other_places = places.select("id", *PLACE_KEY).toDF(
        "other_id", "other_municipio", "other_place_key"
    )
    return (
        top_n_per_group(candidates, ["id"], [F.desc("similarity"), "other_id"], k)
        .join(places.select("id", *PLACE_KEY), "id")
        .join(other_places, "other_id")
        .select(
            *PLACE_KEY, "position", "other_municipio", "other_place_key", "similarity"
        )
    )


def _sample_places(
    places: DataFrame, total_count: int, size: int, seed: int
) -> pd.DataFrame:
    """Sample up to ``size`` places in random order. Filtering first stops each task from sending that many rows."""
    randomized = places.withColumn("lot", hashed_uniform(seed, "pivot", *PLACE_KEY))
    return (
        randomized.where(F.col("lot") < 2 * size / total_count)
        .orderBy("lot")
        .limit(size)
        .toArrow()
        .to_pandas()
    )


def _prune_duplicate_mixes(places: DataFrame, k: int) -> DataFrame:
    """Cap places with identical mixes, keeping enough to give any query ``k`` from other municipalities."""
    per_municipality = top_n_per_group(
        places, ["mix", "cd_municipio"], ["place_key"], k
    )
    return top_n_per_group(per_municipality, ["mix"], PLACE_KEY, 2 * k).select(
        "id", "cd_municipio", "mix"
    )


def _assign_to_cells(places: DataFrame, pivots: np.ndarray) -> tuple[DataFrame, _Cells]:
    initial_cells = _Cells.of(
        np.arange(len(pivots)), pivots, np.full(len(pivots), None)
    )
    members = _assign_probe_cells(places, initial_cells, 1)
    min_code = F.min("cd_municipio")
    max_code = F.max("cd_municipio")
    cell_owners = members.groupBy("cell").agg(
        F.when(min_code == max_code, min_code).alias("owner")
    )
    cell_owners = cell_owners.toArrow().sort_by("cell")
    cell_ids = cell_owners["cell"].to_numpy()
    return members, _Cells.of(
        cell_ids, pivots[cell_ids], cell_owners["owner"].to_numpy()
    )


def _assign_probe_cells(
    places: DataFrame, cells: _Cells, probe_count: int
) -> DataFrame:
    """Return one row per place and probed cell. Materializing before the explode stores each place once."""
    broadcast_cells = places.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(cells)
    )

    @F.pandas_udf("array<int>")
    def find_nearest_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        cells = cloudpickle.loads(broadcast_cells.value)
        return (pd.Series(list(cells.nearest(batch, probe_count))) for batch in batches)

    assigned = materialize(
        places.withColumn("cell", find_nearest_cells(F.struct("cd_municipio", "mix")))
    )
    return assigned.withColumn("cell", F.explode("cell"))


def _estimate_probe_count(
    sample: pd.DataFrame, members: DataFrame, cells: _Cells, k: int, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall``, using the sample's exact neighbours from one full scan.

    Each eligible cell contains a place from another municipality, so ``k`` cells always yield ``k`` matches.
    """
    probes = k
    if len(sample):
        exact = members.mapInPandas(
            lambda batches: (_find_top_matches(sample, batch, k) for batch in batches),
            _MATCH_SCHEMA,
        )
        exact = (
            top_n_per_group(exact, ["id"], [F.desc("similarity")], k)
            .toArrow()
            .to_pandas()
        )
        rows = pd.Index(sample["id"]).get_indexer(exact["id"])
        expected = exact[["cell"]].to_numpy()
        while probes < cells.size and (
            cells.nearest(sample, probes)[rows] == expected
        ).sum() < recall * len(exact):
            probes += math.ceil(probes / 5)
    return min(probes, cells.size)


def _search(
    queries: DataFrame,
    members: DataFrame,
    cells: _Cells,
    probe_count: int,
    k: int,
    shard_places: int,
) -> DataFrame:
    """Compare queries with the members of their probed cells, sharding large cells on both sides."""
    sides = {
        "seeker": materialize(_assign_probe_cells(queries, cells, probe_count)),
        "member": members,
    }
    shard_counts = (
        rows.groupBy("cell").agg(
            F.ceil(F.count("*") / shard_places).alias(f"{side}_shards")
        )
        for side, rows in sides.items()
    )
    # Safe to broadcast: with one row per cell, this is no larger than the pivots.
    shard_counts = F.broadcast(DataFrame.join(*shard_counts, "cell"))
    block_key = ["cell", "seeker_shard", "member_shard"]

    def assign_blocks(side: str, other_side: str) -> DataFrame:
        other_shards = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)
        )
        return (
            sides[side]
            .join(shard_counts, "cell")
            .select(
                *members.columns,
                F.pmod(F.xxhash64("id"), f"{side}_shards").alias(f"{side}_shard"),
                other_shards.alias(f"{other_side}_shard"),
                F.lit(side == "seeker").alias("seeks"),
            )
        )

    def match_block(rows: pd.DataFrame) -> pd.DataFrame:
        return _find_top_matches(rows[rows["seeks"]], rows[~rows["seeks"]], k)

    return (
        assign_blocks("seeker", "member")
        .unionByName(assign_blocks("member", "seeker"))
        .repartition(shuffle_partitions(queries.sparkSession), *block_key)
        .groupBy(*block_key)
        .applyInPandas(match_block, _MATCH_SCHEMA)
    )


def _find_top_matches(
    queries: pd.DataFrame, members: pd.DataFrame, k: int
) -> pd.DataFrame:
    member_vectors = _unit_vectors(members)
    match_count = min(k, len(members))
    codes, municipalities = pd.factorize(members["cd_municipio"])
    results = []
    for chunk in _parts(queries, len(members)):
        similarity = _unit_vectors(chunk) @ member_vectors.T
        similarity[
            municipalities.get_indexer(chunk["cd_municipio"])[:, None] == codes
        ] = -1
        rows = np.arange(len(chunk)).repeat(match_count)
        top_indices = np.argpartition(-similarity, match_count - 1)[
            :, :match_count
        ].ravel()
        in_other_municipality = similarity[rows, top_indices] >= 0
        rows = rows[in_other_municipality]
        top_indices = top_indices[in_other_municipality]
        pairs = {
            "id": chunk["id"].to_numpy()[rows],
            "other_id": members["id"].to_numpy()[top_indices],
            "cell": members["cell"].to_numpy()[top_indices],
            "similarity": similarity[rows, top_indices].clip(max=1),
        }
        results.append(pd.DataFrame(pairs))
    return pd.concat(results)


def _unit_vectors(places: pd.DataFrame) -> np.ndarray:
    mixes = np.stack(places["mix"].to_numpy())
    return mixes / np.linalg.norm(mixes, axis=1, keepdims=True)


def _parts(places: pd.DataFrame, vector_count: int) -> Iterator[pd.DataFrame]:
    """Split ``places`` into chunks to bound the size of their matrix product with ``vector_count`` vectors."""
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // vector_count)
    return (
        places[start : start + chunk_size]
        for start in range(0, len(places), chunk_size)
    )
