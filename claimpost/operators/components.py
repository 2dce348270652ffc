"""Connected components by randomized contraction.

Each iteration merges every node into its neighbor with the lowest random priority. This shrinks
the graph by a constant fraction regardless of topology: long chains take a logarithmic number of
iterations, and a high-degree node needs only an aggregation. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020). Each iteration is materialized to the shared
folder, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpost.operators.joins import lookup_join
from claimpost.sources.workspace import materialize, materialize_and_count

# At or below this many edges (16 MB), finishing in one task is cheaper than further iterations.
MAX_LOCAL_EDGES = 1_000_000


def build_star_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each ``node`` to the minimum node with the same key, avoiding all-pairs edges."""
    node_ranges = df.groupBy(*keys).agg(
        F.min("node").alias("right"), F.max("node").alias("last")
    )
    centers = materialize(
        node_ranges.where(F.col("right") < F.col("last")).drop("last")
    )
    return lookup_join(df, centers, keys, "inner").select(
        F.col("node").alias("left"), "right"
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` linked to another node with the minimum node id in its ``component``.

    ``edges`` has the bigint columns ``left`` and ``right``.
    """
    edges, num_edges = materialize_and_count(_normalize_edges(edges))
    parent_mappings = []
    while num_edges > max_local_edges:
        parents = materialize(_choose_parents(edges, seed=len(parent_mappings)))
        parent_mappings.append(parents)
        edges, num_edges = materialize_and_count(
            _normalize_edges(_contract_edges(edges, parents))
        )

    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_nodes, "node long, component long"
    )
    labels = materialize(labels)
    if not parent_mappings:
        return labels
    for parents in reversed(parent_mappings):
        parent_labels = lookup_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"]
        )
        component = F.coalesce("component", "parent").alias("component")
        labels = materialize(parent_labels.select("node", component))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    final_labels = lookup_join(labels, min_nodes, ["component"]).select(
        "node", F.col("least").alias("component")
    )
    return materialize(final_labels)


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum node id connected to ``node_col``. Isolated nodes get their own id."""
    labels = connected_components(edges).toDF(node_col, output_col)
    return lookup_join(df, labels, [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def local_connected_components(edges: np.ndarray) -> np.ndarray:
    """Compute the connected components of ``edges`` in memory, within a single task.

    The input and output both have two rows. The output pairs each node with the minimum node in its
    component, so it is itself an edge list with the same components. Each root is linked to its
    smallest adjacent root and paths are compressed, until no edge connects two trees.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {side: F.xxhash64(side, F.lit(seed)) for side in ("left", "right")}
    preferred = F.when(priorities["left"] <= priorities["right"], F.col("left"))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        preferred.otherwise(F.col("right")).alias("parent"),
        F.least(*priorities.values()).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("parent", "priority").alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = lookup_join(
            edges, parents.withColumnRenamed("node", side), [side], "inner"
        )
        edges = edges.drop(side).withColumnRenamed("parent", side)
    return edges


def _label_remaining_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if chunks:
        labels = local_connected_components(np.concatenate(chunks, axis=1))
        yield pa.record_batch(list(labels), names=["node", "component"])
