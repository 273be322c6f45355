"""Distributed training of deep trees, stored as a Parquet table with one file per tree.

Tree size grows with the training data. Large nodes are split level by level, using histograms
aggregated over all shards. The rows of the remaining nodes are then shuffled into buckets of bounded
size (the ``lane`` column), where their subtrees are built locally (Panda et al. 2009). The driver
sees only the large nodes and their children.

A scoring task holds one tree in memory at a time. Trees are read with PyArrow, so the shared folder
and any saved model must be on a file system that PyArrow supports.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from wellcast.models.bins import Bins, count_blocks
from wellcast.models.shards import FAN_IN, pack_arrays, to_lists, to_matrix, unpack
from wellcast.models.splits import OPEN, Nodes, Splitter
from wellcast.sources import files

# A task holds at most about twice this many binned feature values, usually of one byte each.
TASK_VALUES = 2**25

# Even small tables get up to this many buckets per tree, to keep all cores busy.
SPARE_LANES = 6

_WORTHWHILE_LANE_ROWS = 20_000
_MAX_TASK_ROWS = 500_000
_FULL_LANES_PER_TASK = 8

# Maximum number of nodes split per batch within a bucket, to bound histogram memory.
_NODES_AT_ONCE = 1024

# A boolean mask is faster than row indices while a node holds at least this fraction of a block.
_MASKED_SHARE = 1 / 32

_LEVEL = "tree bigint, nodes binary, counts binary"


def grow_trees(
    blocks_df: DataFrame,
    bins: Bins,
    splitters: Sequence[Splitter],
    n_rows: int,
    folder: str,
) -> list[list[float]]:
    """Train one tree per splitter, write them to a new folder and return per-tree statistics."""
    spark = blocks_df.sparkSession
    rows_per_task = _rows_per_task(bins)
    n_cores = spark.sparkContext.defaultParallelism
    n_buckets = min(
        max(math.ceil(n_cores / len(splitters)), SPARE_LANES // 2), SPARE_LANES
    )
    bucket_size = min(
        rows_per_task, max(math.ceil(n_rows / n_buckets), _WORTHWHILE_LANE_ROWS)
    )
    n_tasks = max(
        math.ceil(len(splitters) * n_rows / (rows_per_task * _FULL_LANES_PER_TASK)),
        n_cores,
    )
    top_trees = _split_large_nodes(
        blocks_df, count_blocks(n_rows), bins, splitters, bucket_size
    )
    subtrees_df = _grow_subtrees(
        blocks_df, bins, splitters, top_trees, bucket_size, n_tasks
    )
    trees_df = _assemble_trees(subtrees_df, splitters, top_trees, n_tasks)
    trees_df.write.partitionBy("tree").parquet(folder)
    stats_df = (
        spark.read.schema(trees_df.schema).parquet(folder).select("tree", "figures")
    )
    return [stats for _, stats in sorted(stats_df.collect())]


def copy_trees(
    spark: SparkSession, source: str, target: str, by: Sequence[str] = ()
) -> None:
    spark.read.parquet(source).write.partitionBy(*by, "tree").parquet(target)


def list_tree_files(spark: SparkSession, folder: str, n_trees: int) -> list[str]:
    """Return the fully qualified path of each tree's file, ordered by tree ID."""
    matches = [
        files.matches(spark, folder, f"tree={tree_id}/*.parquet")
        for tree_id in range(n_trees)
    ]
    if not all(matches):
        raise FileNotFoundError(f"Some trees of this model are no longer in {folder}.")
    return [files.qualify_path(spark, path) for (path,) in matches]


def score_binned_features(
    bins: Bins,
    numbers: Column,
    codes: Column,
    score: Callable[[np.ndarray], np.ndarray],
) -> Column:
    """Apply ``score`` to binned features, in chunks large enough to amortize reading the trees."""
    rows_per_task = _rows_per_task(bins)

    @arrow_udf("array<double>")
    def scores(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        binned = (
            bins.columns(*map(to_matrix, batch)) for batch in batches if len(batch[0])
        )
        for chunk in _coalesce_batches(binned, rows_per_task):
            ends = np.cumsum([batch.shape[1] for batch in chunk])
            yield from map(
                to_lists, np.split(score(bins.features(np.hstack(chunk))), ends[:-1])
            )

    return scores(numbers, codes)


def find_leaves(uri: str, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf totals of a stored tree and the leaf index of each row."""
    split_features, cuts, totals = _read_tree_arrays(uri)
    return totals, traverse_tree(split_features, cuts, features)


def read_tree(uri: str) -> Nodes:
    """Read all nodes of a stored tree, summing leaf totals to get those of the internal nodes."""
    split_features, cuts, leaf_totals = _read_tree_arrays(uri)
    is_internal, (node_ids, node_cuts) = split_features >= 0, np.zeros(
        (2, len(split_features)), np.int64
    )
    totals = np.zeros((len(split_features), leaf_totals.shape[1]), np.int64)
    node_ids[0], node_cuts[is_internal], totals[~is_internal] = 1, cuts, leaf_totals
    levels, start, end = [], 0, 1
    while len(parents := start + np.flatnonzero(is_internal[start:end])):
        start, end = end, end + 2 * len(parents)
        node_ids[start:end] = (2 * node_ids[parents, None] + [0, 1]).ravel()
        levels.append((parents, totals[start:end]))
    for parents, child_totals in reversed(levels):
        totals[parents] = child_totals[::2] + child_totals[1::2]
    return Nodes(node_ids, split_features, node_cuts, totals)


def traverse_tree(
    split_features: np.ndarray, cuts: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index, given every node's feature and the internal nodes' cuts."""
    n_rows = features.shape[1]
    is_internal = split_features >= 0
    # Internal nodes are numbered from 0 upwards, and leaves from -1 downwards.
    ranks = np.where(is_internal, is_internal.cumsum() - 1, -(~is_internal).cumsum())
    offsets = split_features[is_internal].astype(np.intp) * n_rows
    rows = np.arange(n_rows)
    current = np.full(n_rows, ranks[0])
    leaves = np.zeros(n_rows, np.intp)
    while len(rows):
        if (is_leaf := current < 0).any():
            leaves[rows[is_leaf]] = ~current[is_leaf]
            rows, current = rows[~is_leaf], current[~is_leaf]
        current = ranks[1:].take(
            2 * current
            + (features.take(offsets.take(current) + rows) > cuts.take(current))
        )
    return leaves


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Deserialize each ``block`` into arrays, starting with its keys, columns and labels."""
    return (unpack(block.as_py()) for batch in batches for block in batch["block"])


def _read_tree_arrays(uri: str) -> list[np.ndarray]:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        table = pq.ParquetFile(file).read(["nodes"], use_threads=False)
    return _decompress(table["nodes"][0].as_py())


def _rows_per_task(bins: Bins) -> int:
    return min(TASK_VALUES // len(bins.feature_widths), _MAX_TASK_ROWS)


def _split_large_nodes(
    blocks_df: DataFrame,
    n_blocks: int,
    bins: Bins,
    splitters: Sequence[Splitter],
    bucket_size: int,
) -> list[Nodes]:
    """Grow the top levels until every open node fits in a bucket. All trees share each pass."""

    def is_large(top_tree: Nodes) -> np.ndarray:
        return (top_tree.feature == OPEN) & (
            (splitters[0].sizes(top_tree) > bucket_size) | (top_tree.number == 1)
        )

    def select_histogram_nodes(top_tree: Nodes) -> np.ndarray:
        """Return the node to build a histogram for per large node: itself or its smaller sibling."""
        large_indices = np.flatnonzero(is_large(top_tree))
        if len(top_tree.number) == 1 or not splitters[0].subtracts:
            return large_indices
        return 1 + _smaller_siblings(
            splitters[0].sizes(top_tree)[1:], large_indices - 1
        )

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        active_tree_ids = [
            tree_id
            for tree_id, top_tree in enumerate(top_trees)
            if is_large(top_tree).any()
        ]
        for block in unpack_blocks(batches):
            _, columns, labels, *_ = block
            features, counts = bins.features(columns), []
            cells = splitters[0].cells(columns, features, labels)
            for tree_id in active_tree_ids:
                top_tree, splitter = top_trees[tree_id], splitters[tree_id]
                histogram_nodes = np.unique(select_histogram_nodes(top_tree))
                sample = _select_sampled_rows(
                    splitter,
                    block,
                    *_find_rows_in_nodes(top_tree, histogram_nodes, features),
                )
                candidates = splitter.candidates(top_tree.pick(histogram_nodes))
                counts.append(_compress([splitter.count(candidates, cells, *sample)]))
            yield pa.record_batch({"tree": active_tree_ids, "counts": counts})

    def split_level(partials: pa.Table) -> pa.Table:
        tree_id = partials["tree"][0].as_py()
        top_tree = top_trees[tree_id]
        splitter = splitters[tree_id]
        counts = sum(_decompress(packed.as_py())[0] for packed in partials["counts"])
        large_nodes = top_tree.pick(is_large(top_tree))
        other_nodes = top_tree.pick(~is_large(top_tree))
        if parent_histograms[tree_id]:
            (parent_ids, parent_counts), counted_ids = (
                _decompress(parent_histograms[tree_id]),
                top_tree.number[select_histogram_nodes(top_tree)],
            )
            counts = counts[np.unique_inverse(counted_ids)[1]]
            is_derived = counted_ids != large_nodes.number
            counts[is_derived] = (
                parent_counts[np.searchsorted(parent_ids, counted_ids[is_derived] // 2)]
                - counts[is_derived]
            )
        parts = [
            other_nodes,
            *splitter.split(large_nodes, splitter.candidates(large_nodes), counts),
        ]
        packed_nodes = _compress(Nodes.join(part for part in parts if len(part.number)))
        packed_counts = (
            _compress([large_nodes.number, counts]) if splitter.subtracts else b""
        )
        return pa.table(
            {"tree": [tree_id], "nodes": [packed_nodes], "counts": [packed_counts]}
        )

    root = Nodes(*map(np.array, ([1], [OPEN], [0], [[0]])))
    top_trees = [root] * len(splitters)
    parent_histograms = [b""] * len(splitters)
    n_tasks = min(
        len(top_trees), blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    while any(is_large(top_tree).any() for top_tree in top_trees):
        histograms_df = blocks_df.mapInArrow(
            build_partial_histograms, "tree bigint, counts binary"
        )
        if n_blocks * len(top_trees) <= FAN_IN:
            collected = pa.Table.from_pylist(
                [row.asDict() for row in histograms_df.collect()]
            )
            results = [
                split_level(collected.filter(pc.field("tree") == tree_id))
                for tree_id in collected["tree"].unique()
            ]
            level = [row.values() for row in pa.concat_tables(results).to_pylist()]
        else:
            by_tree = histograms_df.repartition(n_tasks, "tree").groupBy("tree")
            level = by_tree.applyInArrow(split_level, _LEVEL).collect()
        for tree_id, nodes, counts in level:
            top_trees[tree_id], parent_histograms[tree_id] = (
                Nodes(*_decompress(nodes)),
                counts,
            )
    return top_trees


def _grow_subtrees(
    blocks_df: DataFrame,
    bins: Bins,
    splitters: Sequence[Splitter],
    top_trees: Sequence[Nodes],
    bucket_size: int,
    n_tasks: int,
) -> DataFrame:
    """Grow the open nodes into subtrees, returning one (``tree``, ``nodes``) row per bucket."""

    def bucket_open_nodes(tree_id: int) -> list[np.ndarray]:
        open_indices = np.flatnonzero(top_trees[tree_id].feature == OPEN)
        bucket_ids = (
            splitters[tree_id].sizes(top_trees[tree_id])[open_indices].cumsum()
            // bucket_size
        )
        return np.split(open_indices, np.flatnonzero(np.diff(bucket_ids)) + 1)

    def assign_rows_to_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            _, columns, labels, *_ = block
            features = bins.features(columns)
            matrix = np.vstack([columns, labels])
            for tree_id, (top_tree, splitter) in enumerate(zip(top_trees, splitters)):
                if not len(open_indices := np.flatnonzero(top_tree.feature == OPEN)):
                    continue
                assignments = _find_rows_in_nodes(top_tree, open_indices, features)
                rows, node_indices, row_stats = _select_sampled_rows(
                    splitter, block, *assignments
                )
                sizes = np.diff(
                    np.searchsorted(node_indices, np.arange(len(open_indices) + 1))
                )
                records = []
                for bucket_id, bucket_nodes in enumerate(bucket_open_nodes(tree_id)):
                    node_sizes, sizes = np.split(sizes, [len(bucket_nodes)])
                    bucket_rows, rows = np.split(rows, [node_sizes.sum()])
                    if len(bucket_rows):
                        payload = _compress(
                            [
                                node_sizes,
                                matrix.take(bucket_rows, 1),
                                row_stats[bucket_rows],
                            ]
                        )
                        records.append(
                            {"tree": tree_id, "lane": bucket_id, "rows": payload}
                        )
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    def grow_bucket_subtrees(bucket: pa.Table) -> pa.Table:
        tree_id = bucket["tree"][0].as_py()
        nodes = top_trees[tree_id].pick(
            bucket_open_nodes(tree_id)[bucket["lane"][0].as_py()]
        )
        sizes, matrices, row_stats = zip(*map(_decompress, bucket["rows"].to_pylist()))
        node_indices = np.concatenate(
            [np.repeat(np.arange(len(node_sizes)), node_sizes) for node_sizes in sizes]
        )
        matrix = np.hstack(matrices)
        splitter = splitters[tree_id]
        features = bins.features(matrix[:-1])
        cells = splitter.cells(matrix[:-1], features, matrix[-1])
        subtrees = Nodes.join(
            _grow_levels(
                splitter, nodes, features, cells, node_indices, np.hstack(row_stats)
            )
        )
        return pa.table({"tree": [tree_id], "nodes": [_compress(subtrees)]})

    bucketed_df = blocks_df.mapInArrow(
        assign_rows_to_buckets, "tree bigint, lane bigint, rows binary"
    )
    offsets = np.cumsum(
        [0, *[len(bucket_open_nodes(tree_id)) for tree_id in range(len(top_trees))]]
    ).tolist()
    global_bucket_id = (lit(offsets)[col("tree")] + col("lane")).cast("int")
    by_bucket = (
        bucketed_df.withColumn("number", global_bucket_id)
        .repartitionById(n_tasks, "number")
        .groupBy("number")
    )
    return by_bucket.applyInArrow(grow_bucket_subtrees, "tree bigint, nodes binary")


def _assemble_trees(
    subtrees_df: DataFrame,
    splitters: Sequence[Splitter],
    top_trees: Sequence[Nodes],
    n_tasks: int,
) -> DataFrame:
    def merge_tree_parts(parts: pa.Table) -> pa.Table:
        splitter = splitters[parts["tree"][0].as_py()]
        tree, stats = splitter.complete(
            Nodes.join(map(_decompress, parts["nodes"].to_pylist()))
        )
        is_internal = tree.feature >= 0
        nodes = _compress(
            map(
                _downcast_integers,
                [tree.feature, tree.cut[is_internal], tree.totals[~is_internal]],
            )
        )
        return pa.table(
            {"tree": parts["tree"][:1], "nodes": [nodes], "figures": [stats]}
        )

    resolved_nodes = [
        _compress(top_tree.pick(top_tree.feature != OPEN)) for top_tree in top_trees
    ]
    table = pa.table({"tree": np.arange(len(top_trees)), "nodes": resolved_nodes})
    parts_df = subtrees_df.unionByName(subtrees_df.sparkSession.createDataFrame(table))
    by_tree = parts_df.repartition(min(n_tasks, len(top_trees)), "tree").groupBy("tree")
    return by_tree.applyInArrow(
        merge_tree_parts, "tree bigint, nodes binary, figures array<double>"
    )


def _find_rows_in_nodes(
    top_tree: Nodes, wanted: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in the ``wanted`` nodes, grouped by node, and their indices into ``wanted``."""
    parents = np.flatnonzero(top_tree.feature >= 0).tolist()
    rows_by_node = dict.fromkeys(wanted.tolist())
    path_nodes, left_child = set(rows_by_node), {}
    for rank, parent in reversed(list(enumerate(parents))):
        if 2 * rank + 1 in path_nodes or 2 * rank + 2 in path_nodes:
            path_nodes.add(parent)
            left_child[parent] = 2 * rank + 1
    stack = [(0, np.ones(features.shape[1], bool))]
    while stack:
        node, selection = stack.pop()
        is_mask = selection.dtype == bool
        if is_mask and (
            node in rows_by_node
            or np.count_nonzero(selection) < _MASKED_SHARE * len(selection)
        ):
            selection = np.flatnonzero(selection)
            is_mask = False
        if node in rows_by_node:
            rows_by_node[node] = selection
            continue
        values = features[top_tree.feature[node]]
        left_mask = (values if is_mask else values.take(selection)) <= int(
            top_tree.cut[node]
        )
        for child, side_mask in enumerate([left_mask, ~left_mask], left_child[node]):
            if child in path_nodes:
                stack.append(
                    (
                        child,
                        (
                            selection & side_mask
                            if is_mask
                            else selection.compress(side_mask)
                        ),
                    )
                )
    return np.concatenate(list(rows_by_node.values())), _sizes_to_node_indices(
        list(map(len, rows_by_node.values()))
    )


def _select_sampled_rows(
    splitter: Splitter,
    block: Sequence[np.ndarray],
    rows: np.ndarray,
    node_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sampled ``rows``, their node indices, and a weight or gradient per block row."""
    sampled, values = splitter.draw(block, rows)
    row_stats = np.zeros(len(block[0]), values.dtype)
    row_stats[rows] = values
    return rows.take(sampled), node_indices.take(sampled), row_stats


def _grow_levels(
    splitter: Splitter,
    nodes: Nodes,
    features: np.ndarray,
    cells: np.ndarray,
    node_indices: np.ndarray,
    row_stats: np.ndarray,
) -> Iterator[Nodes]:
    """Split open nodes until only leaves remain. All of their rows must be in memory."""
    sizes = np.bincount(node_indices, minlength=len(nodes.number))
    stack = list(
        _iter_node_batches(nodes, np.argsort(node_indices, kind="stable"), sizes, None)
    )
    while stack:
        nodes, rows, sizes, counts = stack.pop()
        candidates = splitter.candidates(nodes)
        if counts is None:
            counts = splitter.count(
                candidates, cells, rows, _sizes_to_node_indices(sizes), row_stats
            )
        resolved_nodes, children = splitter.split(nodes, candidates, counts)
        is_open = children.feature == OPEN
        yield from (resolved_nodes, children.pick(~is_open))
        if not is_open.any():
            continue

        parents = np.flatnonzero(resolved_nodes.feature >= 0)
        values = features.take(
            (resolved_nodes.feature.clip(0) * features.shape[1]).repeat(sizes) + rows
        )
        right_mask = values > resolved_nodes.cut.astype(values.dtype).repeat(sizes)
        partition_rows = partial(
            _partition_rows_by_child, rows, sizes, right_mask, parents
        )
        open_children, rows, sizes = partition_rows(np.flatnonzero(is_open))
        child_counts = None
        if splitter.subtracts:
            smaller = _smaller_siblings(splitter.sizes(children), open_children)
            histogram_nodes, smaller_rows, smaller_sizes = partition_rows(
                np.unique(smaller)
            )
            candidates = splitter.candidates(children.pick(histogram_nodes))
            order = histogram_nodes.argsort()
            child_counts = splitter.count(
                candidates,
                cells,
                smaller_rows,
                _sizes_to_node_indices(smaller_sizes),
                row_stats,
            )
            child_counts = child_counts[order[np.unique_inverse(smaller)[1]]]
            is_derived = smaller != open_children
            child_counts[is_derived] = (
                counts[parents[open_children[is_derived] // 2]]
                - child_counts[is_derived]
            )
        stack += _iter_node_batches(
            children.pick(open_children), rows, sizes, child_counts
        )


def _partition_rows_by_child(
    rows: np.ndarray,
    sizes: np.ndarray,
    right: np.ndarray,
    parents: np.ndarray,
    wanted: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the ``wanted`` children (left ones first), their rows grouped by child, and row counts.

    ``parents[n]`` has children 2n and 2n + 1. ``wanted`` must be sorted in ascending order.
    """
    bounds = np.cumulative_sum(sizes, include_initial=True)
    partitions = []
    for side, side_mask in enumerate([~right, right]):
        children = wanted[wanted % 2 == side]
        parent_mask = np.zeros(len(sizes), bool)
        parent_mask[parents[children // 2]] = True
        selected = np.flatnonzero(side_mask & parent_mask.repeat(sizes))
        partitions.append(
            (
                children,
                rows.take(selected),
                np.diff(np.searchsorted(selected, bounds))[parent_mask],
            )
        )
    return tuple(map(np.concatenate, zip(*partitions)))


def _smaller_siblings(sizes: np.ndarray, children: np.ndarray) -> np.ndarray:
    """Return the node with fewer rows in each child's pair (2n, 2n + 1), or the left one on ties."""
    left_children = children - children % 2
    return left_children + (sizes[left_children + 1] < sizes[left_children])


def _iter_node_batches(
    nodes: Nodes, rows: np.ndarray, sizes: np.ndarray, counts: np.ndarray | None
) -> Iterator[tuple[Nodes, np.ndarray, np.ndarray, np.ndarray | None]]:
    for start in range(0, len(sizes), _NODES_AT_ONCE):
        batch = slice(start, start + _NODES_AT_ONCE)
        batch_rows, rows = np.split(rows, [sizes[batch].sum()])
        yield nodes.pick(batch), batch_rows, sizes[batch], (
            None if counts is None else counts[batch]
        )


def _sizes_to_node_indices(sizes: Sequence[int]) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _coalesce_batches(
    batches: Iterable[np.ndarray], n_rows: int
) -> Iterator[list[np.ndarray]]:
    """Group binned batches into chunks of at least ``n_rows`` rows. The last may be smaller."""
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch)
        size += batch.shape[1]
        if size >= n_rows:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))


def _compress(arrays: Iterable[np.ndarray]) -> bytes:
    packed = pack_arrays(arrays)
    return len(packed).to_bytes(8) + pa.compress(packed, "zstd", asbytes=True)


def _decompress(packed: bytes) -> list[np.ndarray]:
    return unpack(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True)
    )
