"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each iteration assigns new
random priorities and merges every node into its best-priority neighbour. The graph shrinks by a constant factor per
iteration, so even a long chain takes a logarithmic number of iterations.

This implementation considers all nodes reachable within a partition of the edges, not just direct neighbours. Edges
are partitioned by both endpoints and nodes are relabelled with salted joins, so high-degree nodes do not cause skew.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.salting import look_up
from lendmart.sources.workspace import Scratch

EDGES_PER_TASK = 500_000


def _find_merge_targets(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each node in ``edges`` to its merge target, ``component``: a connected node of equal or better priority."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_roots(batches):
        if not (batches := list(batches)):
            return
        local_edges = pa.concat_batches(batches)
        endpoints = pa.concat_arrays(
            [local_edges["a"], local_edges["b"]]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priorities[codes] = np.concatenate(
            [local_edges["a_priority"], local_edges["b_priority"]]
        )
        priority_order = np.argsort(priorities)
        a, b = np.split(np.argsort(priority_order)[codes], 2)
        root = np.arange(len(priorities))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        root_codes = priority_order[root]
        yield pa.record_batch(
            [
                endpoints.dictionary.take(priority_order),
                endpoints.dictionary.take(root_codes),
                pa.array(priorities[root_codes]),
            ],
            names=["node", "best", "priority"],
        )

    node_type = edges.schema["a"].dataType.simpleString()
    partitioned_df = (
        edges.repartition(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    ranked_df = partitioned_df.withColumns(
        {
            f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    local_roots_df = ranked_df.mapInArrow(
        find_local_roots, f"node {node_type}, best {node_type}, priority bigint"
    )
    return local_roots_df.groupBy("node").agg(
        F.min_by("best", "priority").alias("component")
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    a_relabelled_df = scratch.materialize(
        look_up(edges, targets.toDF("a", "new_a"), "a", "b")
    )
    relabelled_df = look_up(
        a_relabelled_df, targets.toDF("b", "new_b"), "b", "a"
    ).filter("new_a != new_b")
    return relabelled_df.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``component`` of every ``node`` in ``edges``, identified by one of its member nodes.

    ``edges`` is undirected, with non-null columns ``a`` and ``b``. Every iteration and the result are materialized in
    the scratch directory, so losing an executor recomputes at most the current iteration.
    """
    merge_history = []
    for seed in count():
        stored_edges = scratch.store(edges)
        num_partitions = max(1, math.ceil(stored_edges.row_count / EDGES_PER_TASK))
        merge_history.append(
            scratch.materialize(
                _find_merge_targets(stored_edges.read(), num_partitions, seed)
            )
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(stored_edges.read(), merge_history[-1], scratch)

    components = merge_history.pop()
    for targets in reversed(merge_history):
        resolved_df = look_up(
            targets, components.toDF("component", "final"), "component", "node"
        )
        components = scratch.materialize(
            resolved_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return components
