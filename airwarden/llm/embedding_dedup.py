"""Exact near-duplicate clustering of embeddings by dual-tree traversal of a distributed cover tree.

Nearby vectors are partitioned into the same block, and a cover tree is built for each block. The
block roots are the leaves of upper levels of bounding balls, which are stored as DataFrames. Joins
expand node pairs level by level and prune them by covering radius. The remaining block pairs are
distributed to tasks in square tiles, where the traversal continues down to individual vectors.

Pruning depends on the data. Uniformly distributed high-dimensional vectors form no well-separated
balls, so the total work is quadratic, although each task stays bounded.
"""

import pickle
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from airwarden.llm.clusters import find_connected_components
from airwarden.llm.copies import with_component
from airwarden.llm.corpus import deduplicate_by_id
from airwarden.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    count_links,
    assign_centres,
    compute_level_radii,
    l2_normalize,
)
from airwarden.llm.tasks import Columns, map_batches, map_groups, create_small_dataframe
from airwarden.sources.storage import snapshot
from airwarden.sources.tables import empty_table

# A node above the block level has up to 2 ** _FAN_OUT_BITS children.
_FAN_OUT_BITS = 4

# Maximum blocks per tile side. Fewer are used if their trees would exceed the byte limit.
_TILE_BLOCKS = 8
_TILE_SIDE_BYTES = 16 * 2**20

_LINK_COUNT_SCHEMA = "vec_id bigint, n_links bigint, relative bigint"
_NODE_SCHEMA = (
    "node bigint, centre array<double>, radius double, size bigint, lowest bigint"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 4096,
    n_landmarks: int = 1024,
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each `vec_id`.

    Two vectors are linked if the double-precision cosine similarity of their `embedding`s is at
    least `threshold`. `component_id` is the smallest id in the connected component, and that vector
    is the one kept. Blocks hold about `block_rows` vectors and are formed around a sample of at
    most `n_landmarks`; neither setting affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Identical vectors are linked like any others.
    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    if not -1 < threshold <= 1:
        raise ValueError("the threshold must be over -1 and at most 1")
    columns = (col("vec_id").cast("bigint"), col("embedding").cast("array<double>"))
    vectors = deduplicate_by_id(embeddings.select(*columns), "vec_id")
    valid_vectors = vectors.filter(
        forall("embedding", lambda x: F.abs(x) < float("inf"))
        & exists("embedding", lambda x: x != 0)
    )
    link_counts = empty_table(embeddings.sparkSession, _LINK_COUNT_SCHEMA)
    for dim in valid_vectors.agg(collect_set(size("embedding"))).first()[0]:
        same_dim = valid_vectors.filter(size("embedding") == dim)
        trees = _build_trees(
            _assign_blocks(same_dim, threshold, block_rows, n_landmarks), threshold
        )
        link_counts = link_counts.union(_traverse(trees, threshold))
    link_counts = snapshot(
        link_counts.groupBy("vec_id", "relative").agg(F.sum("n_links").alias("n_links"))
    )

    edges = link_counts.filter(col("vec_id") != col("relative")).select(
        greatest("vec_id", "relative").alias("node"),
        least("vec_id", "relative").alias("root"),
    )
    all_counts = vectors.select("vec_id", lit(0).alias("n_links")).union(
        link_counts.drop("relative")
    )
    totals = all_counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    labelled = with_component(totals, "vec_id", find_connected_components(edges))
    return labelled.withColumn("kept", col("vec_id") == col("component_id"))


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each exactly by a power of two so squares stay finite."""
    vectors = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_blocks(
    vectors: DataFrame, threshold: float, block_rows: int, n_landmarks: int
) -> DataFrame:
    """Add a `node` column with each vector's block id.

    A cell groups the vectors that share a nearest landmark and are at a similar distance from it.
    Cells are ordered so that neighbouring landmarks are adjacent, then split into blocks. A large
    cell, such as a group of duplicates, is therefore spread over many blocks of its own.
    """
    radii = compute_level_radii(threshold)
    sample = vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(n_landmarks).toArrow()
    unit_vectors = l2_normalize(_to_scaled_matrix(sample["embedding"]))
    assignments = assign_centres(
        unit_vectors,
        [radius for radius in radii if radius >= cosine_to_distance(threshold)],
    )
    tree_order = np.lexsort(assignments[::-1])
    landmarks = unit_vectors[tree_order[assignments[-1, tree_order] == tree_order]]

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        cosines = l2_normalize(_to_scaled_matrix(batch["embedding"])).astype(
            "f4"
        ) @ landmarks.T.astype("f4")
        distance_bins = np.searchsorted(
            radii[::-1], cosine_to_distance(cosines.max(axis=1))
        )
        cells = cosines.argmax(axis=1) * (len(radii) + 1) + distance_bins
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "cell": cells,
        }

    schema = "vec_id bigint, embedding array<double>, cell int"
    with_cells = snapshot(map_batches(vectors, assign_cells, schema))
    cells, sizes = zip(*sorted(with_cells.groupBy("cell").count().collect()))
    cell_ranges = zip(cells, sizes, accumulate(sizes, initial=0))
    cell_ranges = create_small_dataframe(
        vectors.sparkSession, cell_ranges, "cell int, size bigint, first bigint"
    )
    position = col("first") + pmod(xxhash64("vec_id"), col("size"))
    return with_cells.join(broadcast(cell_ranges), "cell").select(
        "vec_id", "embedding", floor(position / block_rows).alias("node")
    )


def _build_trees(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return one row per block with its root's bounding ball, `ids` and serialised `tree`."""

    def build_tree(block: pa.Table) -> Columns:
        tree = CoverTree.build(
            block["vec_id"].to_numpy(), _to_scaled_matrix(block["embedding"]), threshold
        )
        root = tree.levels[0]
        return {
            "node": block["node"][:1],
            "centre": list(l2_normalize(tree.vectors[root.centres])),
            "radius": root.radii,
            "size": [len(block)],
            "lowest": [tree.ids.min()],
            "ids": [tree.ids],
            "tree": [pickle.dumps(tree)],
        }

    return snapshot(
        map_groups(
            blocks,
            "node",
            build_tree,
            f"{_NODE_SCHEMA}, ids array<bigint>, tree binary",
        )
    )


def _distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    """Build a bounding ball per group of siblings, centred on the one with the smallest radius."""
    parent = shiftright("node", _FAN_OUT_BITS)
    parent_centre = first("centre").over(
        Window.partitionBy(parent).orderBy("radius", "node")
    )
    return (
        nodes.withColumn("hub", parent_centre)
        .groupBy(parent.alias("node"))
        .agg(
            first("hub").alias("centre"),
            F.max(_distance("hub", "centre") + col("radius")).alias("radius"),
            F.sum("size").alias("size"),
            F.min("lowest").alias("lowest"),
        )
    )


def _traverse(trees: DataFrame, threshold: float) -> DataFrame:
    """Return partial `n_links` counts per vector, each with a `relative` in the same component."""
    max_distance = float(cosine_to_distance(threshold))
    levels = [snapshot(trees.drop("ids", "tree"))]
    max_node = levels[0].agg(F.max("node")).first()[0]
    while max_node := max_node >> _FAN_OUT_BITS:
        levels.append(snapshot(_build_parent_nodes(levels[-1])))

    pairs = create_small_dataframe(
        trees.sparkSession, [(0, 0)], "left bigint, right bigint"
    )
    level_counts = []
    distance = _distance("a.centre", "b.centre")
    radius_sum = col("a.radius") + col("b.radius")
    for height, nodes in reversed(list(enumerate(levels))):
        children = nodes.select(shiftright("node", _FAN_OUT_BITS), struct("*"))
        candidates = snapshot(
            pairs.join(children.toDF("left", "a"), "left")
            .join(children.toDF("right", "b"), "right")
            .filter(
                (col("a.node") <= col("b.node"))
                & (distance - radius_sum <= max_distance + DISTANCE_TOLERANCE)
            )
            .select(
                *(col(side).dropFields("centre").alias(side) for side in "ab"),
                (distance + radius_sum < max_distance - DISTANCE_TOLERANCE).alias(
                    "certain"
                ),
            )
        )
        level_counts.append(
            _count_fully_linked_blocks(candidates.filter("certain"), height)
        )
        pairs = (
            candidates.filter(~col("certain"))
            .select("a.node", "b.node")
            .toDF("left", "right")
        )

    # Every vector in a block gets an edge to one `relative`; only the lowest id gets edges to all.
    block_counts = reduce(DataFrame.union, level_counts)
    agg_exprs = F.sum("n_links").alias("n_links"), F.min("relative").alias("relative")
    members = (
        block_counts.groupBy("node")
        .agg(*agg_exprs)
        .join(trees.select("node", "ids"), "node")
    )
    block_edges = block_counts.join(levels[0], "node")
    return (
        _traverse_blocks(pairs, trees, threshold)
        .union(members.select(explode("ids"), "n_links", "relative"))
        .union(block_edges.select("lowest", lit(0), "relative"))
    )


def _count_fully_linked_blocks(linked_pairs: DataFrame, height: int) -> DataFrame:
    """Return the per-vector link count for each block under a fully linked node pair."""
    is_self_pair = col("a.node") == col("b.node")
    symmetric_pairs = linked_pairs.select("a", "b").union(
        linked_pairs.filter(~is_self_pair).select("b", "a")
    )
    first_block = shiftleft("a.node", height * _FAN_OUT_BITS)
    n_blocks = 2 ** (height * _FAN_OUT_BITS)
    return symmetric_pairs.select(
        explode(sequence(first_block, first_block + n_blocks - 1)).alias("node"),
        (col("b.size") - is_self_pair.cast("int")).alias("n_links"),
        col("b.lowest").alias("relative"),
    )


def _traverse_blocks(pairs: DataFrame, trees: DataFrame, threshold: float) -> DataFrame:
    """Traverse block pairs by tile, so each tree is shuffled once per tile instead of per pair."""

    def traverse_tile(tile: pa.Table) -> Columns:
        nodes = tile["node"].to_pylist()
        trees_by_node = {
            node: pickle.loads(tree.as_buffer())
            for node, tree in zip(nodes, tile["tree"])
        }
        link_counts = [
            count_links(trees_by_node[left], trees_by_node[right], threshold)
            for left, right_nodes in zip(nodes, tile["rights"].to_pylist())
            for right in right_nodes
        ]
        ids, n_links, connected_ids = map(np.concatenate, zip(*link_counts))
        has_links = n_links > 0
        return {
            "vec_id": ids[has_links],
            "n_links": n_links[has_links],
            "relative": connected_ids[has_links],
        }

    max_tree_bytes = trees.agg(F.max(octet_length("tree"))).first()[0]
    tile_size = min(max(_TILE_SIDE_BYTES // max_tree_bytes, 1), _TILE_BLOCKS)
    tile = array(*(floor(col(side) / tile_size) for side in ("left", "right"))).alias(
        "tile"
    )
    endpoints = pairs.select(
        tile, "right", posexplode(array("left", "right")).alias("end", "node")
    )
    right_nodes = collect_list(when(col("end") == 0, col("right"))).alias("rights")
    tile_nodes = endpoints.groupBy("tile", "node").agg(right_nodes)
    tile_trees = tile_nodes.join(
        trees.select("node", "tree").hint("shuffle_hash"), "node"
    )
    return map_groups(tile_trees, "tile", traverse_tile, _LINK_COUNT_SCHEMA)
