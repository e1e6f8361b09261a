"""Group near-duplicate links into connected components and keep one row per component."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.operators.components import connected_components
from tremorwatch.session import broadcast_if_small


def tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a single-block tile."""
    block = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high)


def local_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id reachable from each tile row over the edges ``left[i]``-``right[i]``.

    One edge from each row to that id gives the same connectivity as all of the tile's edges.
    """
    nodes, node_index = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    left, right = node_index[left], node_index[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return nodes[root[node_index]]


def with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id reachable from ``id``, and flag that id as ``kept``.

    Rows with a null id have a null component and are kept.
    """
    roots = connected_components(links).toDF("id", "root")
    return (
        df.join(broadcast_if_small(roots, roots.count()), "id", "left")
        .withColumns(
            {"component_id": F.coalesce("root", "id"), "kept": F.isnull("root")}
        )
        .drop("root")
    )
