"""Near-duplicate embedding detection using an inverted file index with product quantization (IVF-PQ).

Identical vectors form one equivalence class. Each class is stored in the inverted list of its nearest centroid with the
PQ codes of its residual, and probes every list that could contain a neighbor. Unless the first half of the codes
already prunes all members of a list, distances to them are computed from lookup tables. A member is pruned only if that
distance minus its quantization error is still too large, so quantization causes no false negatives. The remaining
candidates are verified with exact cosine similarity.

Each group is partitioned into blocks of bounded size, and each block pair is searched in one task. A vector is thus
shuffled once per block, regardless of how many lists it probes. Tasks return link counts and a spanning forest rather
than all matching pairs, so a large cluster of near-duplicates inflates neither the task size nor the output row count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import quote
from lendmart.llm.arrays import from_list_array, offsets_to_segment_ids, run_offsets
from lendmart.llm.joins import with_component_ids
from lendmart.llm.quantizer import SUBSPACE_WIDTH, Quantizer
from lendmart.llm.tasks import compute_arrow_columns, scratch_space
from lendmart.operators.components import connected_components
from lendmart.operators.dedup import latest_per_key
from lendmart.operators.salting import look_up, with_group_totals
from lendmart.sources.workspace import Scratch, materialize

_SAMPLE_PER_LIST = 16
_VALUES_PER_SLICE = 2**16
_VALUES_PER_SAMPLE = 2**21
_VALUES_PER_BLOCK = 2**23
_BLOCK_PAIRS_PER_CORE = 2
# Allows for rounding error in float32 distances.
_DISTANCE_TOLERANCE = 0.005


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``dim``. Resizing never increases a distance."""
    values, offsets = from_list_array(vectors)
    values = values.to_numpy().astype(float)
    row_idx = offsets_to_segment_ids(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row_idx]
    col_idx = np.arange(len(values)) - offsets[row_idx]
    normalized = np.zeros((len(vectors), dim))
    normalized[row_idx[col_idx < dim], col_idx[col_idx < dim]] = values[col_idx < dim]
    return normalized


def _iter_slices(rows: np.ndarray | pa.Array, size: int) -> Iterator:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _normalize_to_float32(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return float32 unit vectors, computed in slices because intermediates take many times the output's memory."""
    normalized = np.empty((len(vectors), dim), dtype=np.float32)
    slice_size = math.ceil(_VALUES_PER_SLICE / max(dim, len(vectors[0])))
    for input_slice, output_slice in zip(
        _iter_slices(vectors, slice_size), _iter_slices(normalized, slice_size)
    ):
        output_slice[:] = _normalize_vectors(input_slice, dim)
    return normalized


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise float64 cosine similarities between two sets of vectors of the same dimension."""
    a, b = (
        side.flatten().to_numpy().astype(float).reshape(len(side), -1)
        for side in (left, right)
    )
    # Scaling by a power of two prevents overflow without losing precision.
    a, b = (
        np.ldexp(side, -np.frexp(np.abs(side).max(axis=1, keepdims=True))[1])
        for side in (a, b)
    )
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors in the same group whose cosine similarity is greater than or equal to ``threshold``.

    The index covers all vectors but is trained on at most ``sample_size`` distinct ones, or fewer if the sample would
    exceed 2**21 values. The number of inverted lists is about the square root of the vector count (capped at a full
    block) and is also limited by the sample size. By default each vector probes every list that could contain a
    neighbor, so no link is missed. A finite ``probe_deviations`` caps the probe radius at that multiple of
    ``link distance / sqrt(dimension)``. This lowers recall, especially for clusters that vary along few directions.
    Comparisons run in tiles of up to ``tile_size`` by ``tile_size`` vectors.

    Vectors are never linked if they are null, empty or all zero, contain a null or non-finite value, have a null group,
    or differ in dimension. Rows with a null id are dropped, and rows sharing an id are deduplicated to one, chosen by
    its values. Empty input gives empty output, and other columns are ignored. If ``group_column`` is None, all vectors
    form a single group.
    """

    threshold: float = 0.98
    sample_size: int = 32_768
    probe_deviations: float = math.inf
    tile_size: int = 1024
    id_column: str = "vec_id"
    vector_column: str = "embedding"
    group_column: str | None = "label"

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return each ``vec_id`` with its ``n_links``, ``component_id`` (smallest connected id) and ``kept`` flag."""
        with scratch_space(vectors.sparkSession) as scratch:
            df = scratch.materialize(self._described(vectors))
            aggregations = {"class_id": (F.min, "vec_id"), "copies": (F.sum, F.lit(1))}
            members = with_group_totals(
                df.drop("vector"), "digest", "vec_id", aggregations
            )
            members = scratch.materialize(members.drop("digest"))
            classes = members.filter("usable AND vec_id = class_id").select(
                "vec_id", "group", "length", "copies"
            )
            edges = scratch.materialize(
                self._search(classes, df.select("vec_id", "vector"))
            )
            components = connected_components(
                edges.filter("a != b").select("a", "b"), scratch
            )
            link_counts = edges.groupBy(F.col("a").alias("class_id")).agg(
                F.sum("n_links").alias("n_links")
            )
            labeled_df = with_component_ids(
                members.select("vec_id", "class_id", "copies"), components, "vec_id"
            )
            joined_df = look_up(
                scratch.materialize(labeled_df), link_counts, "class_id", "vec_id"
            )
            n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
            is_representative = F.expr("vec_id = component_id AS kept")
            return materialize(
                joined_df.select("vec_id", n_links, "component_id", is_representative)
            )

    @property
    def _radius(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def _described(self, vectors: DataFrame) -> DataFrame:
        """Add ``usable``, ``length`` and a ``digest`` shared by exact duplicates. Invalid vectors never share one."""
        group = F.col(quote(self.group_column)) if self.group_column else F.lit(0)
        df = vectors.select(
            F.col(quote(self.id_column)).cast("bigint"),
            quote(self.vector_column),
            group,
        )
        df = df.toDF("vec_id", "vector", "group").filter("vec_id IS NOT NULL")
        is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
        is_valid = (
            F.isnotnull("group")
            & is_finite
            & F.exists("vector", lambda value: value != 0)
        )
        df = latest_per_key(df, ["vec_id"], ["group", "vector"]).withColumn(
            "usable", is_valid.eqNullSafe(True)
        )
        id_if_invalid = F.when(~F.col("usable"), F.col("vec_id"))
        digest = F.array(
            *(
                F.xxhash64(F.lit(seed), "group", "vector", id_if_invalid)
                for seed in range(2)
            )
        )
        return df.withColumns({"length": F.size("vector"), "digest": digest})

    def _fit(self, classes: DataFrame, vectors: DataFrame) -> Quantizer:
        n_classes, median_length = classes.agg(F.count("*"), F.median("length")).first()
        if not n_classes:
            return Quantizer.fit(np.zeros((1, SUBSPACE_WIDTH), dtype=np.float32), 1)
        dim = SUBSPACE_WIDTH * math.ceil(median_length / SUBSPACE_WIDTH)
        sample_size = min(self.sample_size, math.ceil(_VALUES_PER_SAMPLE / dim))
        hashed_ids = classes.filter(F.col("length") <= dim).select(
            "vec_id", F.xxhash64("vec_id").alias("lot")
        )
        # Without the repartition, every task would send its local top-k rows to the driver.
        sample_ids = hashed_ids.orderBy("lot").limit(sample_size).repartition(2)
        sample = (
            vectors.join(F.broadcast(sample_ids), "vec_id")
            .toArrow()
            .sort_by("lot")["vector"]
            .combine_chunks()
        )
        block_size = min(n_classes, math.ceil(_VALUES_PER_BLOCK / dim))
        n_lists = min(math.isqrt(block_size), math.ceil(len(sample) / _SAMPLE_PER_LIST))
        return Quantizer.fit(_normalize_to_float32(sample, dim), n_lists)

    def _indexed(self, classes: DataFrame, quantizer: Broadcast) -> DataFrame:
        def encode(vectors: pa.Array) -> list:
            list_ids, codes, errors = quantizer.value.encode(
                _normalize_to_float32(vectors, quantizer.value.centres.shape[1])
            )
            return [list_ids, pa.array([code.tobytes() for code in codes]), errors]

        fields = {"home": "bigint", "codes": "binary", "error": "float"}
        return classes.withColumns(
            compute_arrow_columns(
                classes, F.col("vector"), encode, fields, _VALUES_PER_SLICE
            )
        )

    def _with_blocks(self, classes: DataFrame) -> DataFrame:
        """Add each vector's ``block`` and its group's number of ``blocks``, sized to fit a task and use all cores."""
        group_sizes = classes.groupBy("group", "length").count()
        n_pairs = group_sizes.agg(F.zeroifnull(F.sum(F.pow("count", 2) / 2))).first()[0]
        n_tasks = (
            _BLOCK_PAIRS_PER_CORE * classes.sparkSession.sparkContext.defaultParallelism
        )
        target_size = max(self.tile_size, math.sqrt(n_pairs / n_tasks))
        n_blocks = F.ceil(
            F.col("count")
            / F.least(
                F.lit(target_size), F.try_divide(F.lit(_VALUES_PER_BLOCK), "length")
            )
        )
        large_groups = group_sizes.select(
            "group", "length", n_blocks.alias("blocks")
        ).filter("blocks > 1")
        df = classes.join(
            F.broadcast(large_groups), ["group", "length"], "left"
        ).fillna({"blocks": 1})
        return df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))

    def _tiles(
        self,
        block_pair: pa.Table,
        quantizer: Quantizer,
        index_block: int,
        query_block: int,
    ) -> Iterator[tuple]:
        """Yield tiles of (queries from ``query_block``, members of one list in ``index_block``, adjacency matrix).

        When a block is compared with itself, only the vector that sorts first by list and id acts as the query, so each
        link is found once.
        """
        ids, blocks, list_ids, errors = (
            block_pair[name].to_numpy() for name in ("vec_id", "block", "home", "error")
        )
        order = np.lexsort((ids, list_ids, blocks))
        ranks = np.argsort(order)
        queries = order[blocks[order] == query_block]
        members = order[blocks[order] == index_block]
        if len(ids) < 2 or not len(queries) or not len(members):
            return
        vectors = block_pair["vector"].combine_chunks()
        dim = quantizer.centres.shape[1]
        codes = np.frombuffer(
            b"".join(block_pair["codes"].to_pylist()), np.uint8
        ).reshape(len(ids), -1)
        points = _normalize_to_float32(vectors, dim)
        max_distance = self._radius + _DISTANCE_TOLERANCE
        probe_radius = self._radius * min(1, self.probe_deviations / math.sqrt(dim))
        probes = (
            quantizer.probes(points[batch], list_ids[batch], probe_radius)
            for batch in _iter_slices(queries, self.tile_size)
        )
        probe_bitmap = np.vstack(
            [np.packbits(mask, axis=1, bitorder="little") for mask in probes]
        ).T.copy()
        for list_members in np.split(members, run_offsets(list_ids[members])[1:-1]):
            list_id = int(list_ids[list_members[0]])
            list_queries = queries[
                np.flatnonzero(probe_bitmap[list_id // 8] & (1 << list_id % 8))
            ]
            for member_idx in _iter_slices(list_members, self.tile_size):
                earlier_queries = list_queries[
                    ranks[list_queries] < ranks[member_idx[-1]]
                ]
                shortlist = quantizer.shortlist(
                    points,
                    earlier_queries,
                    member_idx,
                    list_id,
                    codes[member_idx],
                    max_distance,
                )
                for query_idx in _iter_slices(shortlist, self.tile_size):
                    lower_bounds = (
                        quantizer.distances(
                            points[query_idx], list_id, codes[member_idx]
                        )
                        - errors[member_idx]
                    )
                    is_candidate = (lower_bounds <= max_distance) & (
                        ranks[query_idx, None] < ranks[member_idx]
                    )
                    row_mask = is_candidate.any(axis=1)
                    col_mask = is_candidate.any(axis=0)
                    if row_mask.any():
                        is_match = (
                            _cosine_similarities(
                                vectors.take(query_idx[row_mask]),
                                vectors.take(member_idx[col_mask]),
                            )
                            >= self.threshold
                        )
                        yield query_idx[row_mask], member_idx[col_mask], is_candidate[
                            row_mask
                        ][:, col_mask] & is_match

    def _search(self, classes: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return a row per block pair and linked class ``a``, with root ``b`` and ``n_links`` including duplicates."""
        quantizer = classes.sparkSession.sparkContext.broadcast(
            self._fit(classes, vectors)
        )

        def search_block_pair(block_pair: pa.Table) -> pa.Table:
            ids = block_pair["vec_id"].to_numpy()
            class_sizes = block_pair["copies"].to_numpy()
            n_links = np.zeros(len(ids), dtype=np.int64)
            roots = np.arange(len(ids))
            index_block = block_pair["row"][0].as_py()
            query_block = block_pair["column"][0].as_py()
            for queries, members, is_link in self._tiles(
                block_pair, quantizer.value, index_block, query_block
            ):
                n_links[queries] += is_link @ class_sizes[members]
                n_links[members] += class_sizes[queries] @ is_link
                src, dst = np.nonzero(
                    is_link & (roots[queries, None] != roots[members])
                )
                if len(src):
                    roots = _find_component_roots(
                        roots[queries[src]], roots[members[dst]], len(ids)
                    )[roots]
            linked_idx = np.flatnonzero(n_links)
            return pa.table(
                {
                    "a": ids[linked_idx],
                    "b": ids[roots[linked_idx]],
                    "n_links": n_links[linked_idx],
                }
            )

        index = self._indexed(
            vectors.join(self._with_blocks(classes).hint("shuffle_hash"), "vec_id"),
            quantizer,
        )
        replicated = index.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        replicated = replicated.withColumns(
            {"row": F.greatest("block", "other"), "column": F.least("block", "other")}
        )
        block_pairs = replicated.drop("blocks", "other").groupBy(
            "group", "length", "row", "column"
        )
        return block_pairs.applyInArrow(
            search_block_pair, "a bigint, b bigint, n_links bigint"
        )
