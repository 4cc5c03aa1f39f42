"""Connected components for graphs that contain dense clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airwarden.llm.tasks import Columns, map_partitions
from airwarden.operators.components import link_to_lowest
from airwarden.sources.storage import snapshot


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return each node's root using pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along the edges `left[i]`-`right[i]`, labelling each by its lowest node."""
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        labels = find_roots(labels)
    return labels


def find_connected_components(
    edges: DataFrame, edges_per_partition: int = 500_000
) -> DataFrame:
    """Map every connected `node` to the `root` of its component. Roots have no row of their own.

    `edges` has the same two columns. Each bounded partition is first contracted to star graphs,
    which reduces dense clusters to one edge per member; Spark joins then connect the stars.
    """
    edges = snapshot(edges)
    partitioned = edges.repartition(edges.count() // edges_per_partition + 1)
    stars = map_partitions(partitioned, _contract_to_stars, "node bigint, root bigint")
    return link_to_lowest(snapshot(stars))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        ids, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = ids[merge_labels(np.arange(len(ids)), *indices.reshape(2, -1))]
        yield {"node": ids[roots < ids], "root": roots[roots < ids]}
