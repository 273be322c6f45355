"""Exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros et al. (2012).

1. Shingles are sorted by ascending frequency. Two similar sets must share a *prefix* token.
2. Sets of equal size that differ only in globally unique shingles are collapsed into one *member*.
   Members with the same prefix and size form a *group*.
3. Groups, not documents, are joined on prefix tokens. A token's *leader* is the lowest group that
   contains it, and a group's members are shuffled once to each of its few leaders.
4. Per leader, group pairs are filtered by size and position, then expanded to members and verified.
   A leader's members are split into *tiles* (pairs of bounded blocks) to distribute the work.
5. A tile emits one row per member, never pairs. The classes are the connected components.

A member's cost is linear in its row count. Counting links between different members requires
comparing all that share a prefix token, which is quadratic in the number of members per leader.
Computing only the components is much cheaper. A leader's blocks are first compared along a tree,
which connects near-duplicates in linear time. Then only the members outside the leader's largest
component are compared with all others.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wellcast.llm.arrays import mix, lengths_to_offsets, ranges
from wellcast.llm.components import connected_components
from wellcast.llm.rarest_first import build_ordered_sets, prefix_length
from wellcast.llm.storage import Materializer, materialize_scratch, workspace
from wellcast.operators.skew import join_broadcast_or_salted, join_group_aggregates

# Approximate maximum number of tokens per block. Each tile compares two blocks.
_BLOCK_TOKENS = 2**18


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = 2**23,
    block_members: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those with a shingle Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Shingles are compared by 57-bit hash. Returns one
    row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and, if ``count_links`` is set, ``n_links`` (its direct neighbour count).

    Null, empty and blank texts have no shingles and no links. Repeated rows are duplicates of each
    other. A row with a null id is linked normally but never supplies the component id. Empty input
    returns no rows. ``chunk_bytes`` and ``block_members`` bound per-task memory beyond one full
    text, and do not affect the result.
    """
    limit = Fraction(threshold).limit_denominator(10**6)
    if not 0 < limit <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word at least."
        )

    with workspace(docs.sparkSession, "jaccard-join") as materialize:
        shingle_sets = materialize(
            build_ordered_sets(docs, shingle_words, limit, chunk_bytes)
        )
        members = materialize(_build_candidate_members(shingle_sets, limit))
        assignments = materialize(
            _assign_groups_to_leaders(members, limit, block_members)
        )
        if count_links:
            links = materialize(_links(_build_tiles(members, assignments), limit))
            roots = connected_components(links.select("node", "root"), materialize)
            classes = _with_link_counts(
                _assign_components(members, roots, limit), links
            )
        else:
            roots = _compute_component_roots(
                members, assignments, limit, block_members, materialize
            )
            classes = _assign_components(members, roots, limit)
        result = _join_components(shingle_sets, materialize(classes.drop("node")))
        return materialize_scratch(
            result if count_links else result.drop("n_links"), "jaccard-classes"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the lowest ``doc_id`` in each component.

    Texts without words are singleton components and are retained. If several rows share a
    component's id (including null), one row is retained per distinct text.
    """
    is_representative = bool_or(col("doc_id").eqNullSafe(col("component_id")))
    id_stats = (
        jaccard_classes(docs, shingle_words, threshold, count_links=False)
        .groupBy("doc_id")
        .agg(is_representative.alias("leads"), count("*").alias("n_rows"))
    )
    duplicate_ids = materialize_scratch(
        id_stats.filter("NOT leads OR n_rows > 1"), "near-copies"
    )
    packed = docs.select("doc_id", struct("*").alias("row"))
    result = join_broadcast_or_salted(
        packed, duplicate_ids, ["doc_id"], "left_anti"
    ).select("row")
    if not (repeated_ids := duplicate_ids.filter("leads")).isEmpty():
        repeated_rows = join_broadcast_or_salted(
            packed, repeated_ids, ["doc_id"], "left_semi"
        )
        deduplicated = repeated_rows.groupBy("doc_id", sha2("row.text", 256)).agg(
            first("row").alias("row")
        )
        result = result.union(deduplicated.select("row"))
    return result.select("row.*")


def _build_candidate_members(shingle_sets: DataFrame, limit: Fraction) -> DataFrame:
    """Collapse sets that may have a match into members, each with a ``node`` id and ``group``."""
    max_unmatched = expr(
        f"size * {limit.denominator - limit.numerator} DIV {limit.denominator}"
    )
    n_unique = col("size") - F.size("tokens")
    return (
        shingle_sets.filter(F.size("tokens") > 0)
        .groupBy("digest", "size")
        .agg(
            first("tokens").alias("tokens"),
            count("*").alias("n_copies"),
            F.min("doc_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
        .withColumn(
            "prefix", F.slice("tokens", 1, (max_unmatched + 1 - n_unique).cast("int"))
        )
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _assign_groups_to_leaders(
    members: DataFrame, limit: Fraction, block_members: int
) -> DataFrame:
    """Return (``group``, ``leader``) pairs with their tokens (``led``) and ``load`` in blocks."""
    postings = (
        members.groupBy("group", "size", "prefix")
        .agg(
            count("*").alias("n_members"),
            F.sum(_member_load(block_members)).alias("load"),
            F.max(F.size("tokens")).cast("long").alias("n_shared"),
        )
        .select("*", posexplode("prefix").alias("place", "token"))
    )
    # A pair's first common token must fall within the shorter index prefix of the smaller set.
    in_index_prefix = _meets_threshold(
        col("n_shared") - col("place"), 2 * col("size"), limit
    )
    matched = join_group_aggregates(
        postings.select(
            "token", "group", "n_members", "load", in_index_prefix.alias("early")
        ),
        "token",
        {
            "leader": F.min("group"),
            "useful": bool_or("early") & (F.sum("n_members") > 1),
        },
        spread_by="group",
        having=col("useful"),
    )
    return matched.groupBy("group", "leader").agg(
        collect_list("token").alias("led"), F.max("load").alias("load")
    )


def _member_load(block_members: int) -> Column:
    """Return the fraction of a block's capacity that a member uses."""
    load = greatest(F.size("tokens") / _BLOCK_TOKENS, lit(1 / block_members))
    # Decimal sums are order-independent, so a retried task computes the same block count.
    return least(load, lit(1)).cast("decimal(18, 9)")


def _with_block_counts(assignments: DataFrame) -> DataFrame:
    """Add ``n_blocks``, the number of blocks needed to hold each leader's members."""
    n_blocks = ceil(F.sum("load")).cast("int")
    return join_group_aggregates(
        assignments, "leader", {"n_blocks": n_blocks}, spread_by="group"
    )


def _all_blocks(block: Column, n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks - 1)


def _parent_and_children(block: Column, n_blocks: Column) -> Column:
    """Return a block's neighbours in a binary tree whose root, block 0, is its own parent."""
    neighbours = array_distinct(array(shiftright(block, 1), 2 * block, 2 * block + 1))
    return F.filter(neighbours, lambda neighbour: neighbour < n_blocks)


def _build_tiles(
    members: DataFrame,
    assignments: DataFrame,
    get_paired_blocks: Callable[[Column, Column], Column] = _all_blocks,
) -> GroupedData:
    """Hash-partition each leader's members into blocks and pair them via ``get_paired_blocks``."""
    n_blocks = col("n_blocks")
    block = pmod(F.hash("node"), n_blocks)
    return _group_by_tile(
        members.join(_with_block_counts(assignments), "group"),
        block,
        get_paired_blocks(block, n_blocks),
    )


def _build_unresolved_tiles(
    members: DataFrame,
    assignments: DataFrame,
    roots: DataFrame,
    block_members: int,
    materialize: Materializer,
) -> GroupedData | None:
    """Build tiles for each multi-block leader, skipping pairs within its largest component."""
    members_with_roots = _with_roots(members, roots)
    multi_block_assignments = (
        _with_block_counts(assignments).filter("n_blocks > 1").select("group", "leader")
    )
    unresolved_leaders = materialize(
        members_with_roots.select(
            "group", "root", _member_load(block_members).alias("load")
        )
        .join(multi_block_assignments, "group")
        .groupBy("leader", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            F.max(struct("load", "root"))["root"].alias("largest"),
            ceil(F.max("load")).cast("int").alias("n_inner"),
            ceil(F.sum("load") - F.max("load")).cast("int").alias("n_outer"),
        )
        .filter("n_outer > 0")
    )
    if unresolved_leaders.isEmpty():
        return None
    # The largest component's blocks are numbered last and paired only with blocks outside it.
    is_inner = col("root") == col("largest")
    n_outer = col("n_outer")
    inner_block = n_outer + pmod(F.hash("node"), "n_inner")
    block = when(is_inner, inner_block).otherwise(pmod(F.hash("node"), n_outer))
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + col("n_inner"))
    assigned_members = members_with_roots.join(
        join_broadcast_or_salted(assignments, unresolved_leaders, ["leader"], "inner"),
        "group",
    )
    return _group_by_tile(assigned_members, block, _all_blocks(block, n_paired_blocks))


def _group_by_tile(
    assigned_members: DataFrame, block: Column, paired_blocks: Column
) -> GroupedData:
    return (
        assigned_members.withColumn("block", block)
        .withColumn("other", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "leader",
            "low",
            "high",
            "block",
            "node",
            "size",
            "n_copies",
            "tokens",
            "led",
        )
        .groupBy("leader", "low", "high")
    )


def _links(tiles: GroupedData, limit: Fraction) -> DataFrame:
    schema = "node long, root long, n_links long"
    return tiles.applyInArrow(lambda tile: _verify_candidate_pairs(tile, limit), schema)


def _compute_component_roots(
    members: DataFrame,
    assignments: DataFrame,
    limit: Fraction,
    block_members: int,
    materialize: Materializer,
) -> DataFrame:
    """Compute connected components, skipping only pairs already known to be connected."""
    links = _links(_build_tiles(members, assignments, _parent_and_children), limit)
    roots = connected_components(links.select("node", "root"), materialize)
    if (
        tiles := _build_unresolved_tiles(
            members, assignments, roots, block_members, materialize
        )
    ) is None:
        return roots
    return connected_components(
        roots.union(_links(tiles, limit).select("node", "root")), materialize
    )


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _assign_components(
    members: DataFrame, roots: DataFrame, limit: Fraction
) -> DataFrame:
    """Return ``component_id`` and within-member ``n_links`` for each member with any link."""
    is_self_match = _meets_threshold(
        F.size("tokens").cast("long"), 2 * col("size"), limit
    )
    n_links = when(is_self_match, col("n_copies") - 1).otherwise(0).alias("n_links")
    members_with_roots = _with_roots(
        members.select("node", "digest", "first_id", n_links), roots
    )
    aggregates = {"component_id": F.min("first_id"), "n_members": count("*")}
    return (
        join_group_aggregates(
            members_with_roots, "root", aggregates, spread_by="digest"
        )
        .filter("n_members > 1 OR n_links > 0")
        .select("node", "digest", "component_id", "n_links")
    )


def _with_link_counts(classes: DataFrame, links: DataFrame) -> DataFrame:
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_outside"))
    n_links = col("n_links") + zeroifnull("n_outside")
    return (
        classes.join(degrees, "node", "left")
        .withColumn("n_links", n_links)
        .drop("n_outside")
    )


def _join_components(shingle_sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach each row's component. Rows that cannot have a match bypass the join."""
    rows = shingle_sets.drop("tokens")
    is_member = col("digest").isNotNull()
    joined = join_broadcast_or_salted(
        rows.filter(is_member), classes, ["digest"], "left"
    )
    return joined.unionByName(rows.filter(~is_member), allowMissingColumns=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _meets_threshold(overlap, size_sum, limit: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts arrays or columns."""
    return overlap * (limit.numerator + limit.denominator) >= size_sum * limit.numerator


def _verify_candidate_pairs(tile: pa.Table, limit: Fraction) -> pa.Table:
    """Return the link count and lowest reachable node for each linked member in the tile."""
    tile = tile.sort_by("node")
    node, size, n_copies, block = (
        tile[name].to_numpy() for name in ("node", "size", "n_copies", "block")
    )
    token_lists = tile["tokens"].combine_chunks()
    tokens = token_lists.flatten().to_numpy()
    n_shared = token_lists.value_lengths().to_numpy().astype(np.int64)
    leader_tokens = tile["led"].combine_chunks().flatten().to_numpy()

    pair_mask = np.triu(_candidates(tokens, n_shared, size, leader_tokens, limit), 1)
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= block[:, None] != block
    left, right = np.nonzero(pair_mask)
    is_match = _meets_threshold(
        _count_overlaps(tokens, n_shared, left, right), size[left] + size[right], limit
    )
    left, right = (
        np.r_[left[is_match], right[is_match]],
        np.r_[right[is_match], left[is_match]],
    )

    root = np.arange(len(node))
    while (root[left] != root[right]).any():
        np.minimum.at(root, left, root[right])
        root = root[root]
    n_links = np.bincount(left, n_copies[right], len(node)).astype(np.int64)
    return pa.table({"node": node, "root": node[root], "n_links": n_links}).filter(
        n_links > 0
    )


def _candidates(
    tokens: np.ndarray,
    n_shared: np.ndarray,
    size: np.ndarray,
    leader_tokens: np.ndarray,
    limit: Fraction,
) -> np.ndarray:
    """Return a mask of the member pairs to verify in this tile, computed once per group pair.

    A pair may share several leaders. Only the leader of its first common token verifies it.
    """
    starts = lengths_to_offsets(n_shared)[:-1]
    n_prefix = prefix_length(size, limit) - (size - n_shared)
    group_ids: dict[tuple, int] = {}
    prefixes = [
        (s, tokens[a : a + n].tobytes()) for s, a, n in zip(size, starts, n_prefix)
    ]
    group = np.array(
        [group_ids.setdefault(prefix, len(group_ids)) for prefix in prefixes]
    )
    _, first_member, n_members = np.unique(group, return_index=True, return_counts=True)

    positions = ranges(starts[first_member], n_prefix[first_member])
    order = np.argsort(tokens[positions], kind="stable")
    positions = positions[order]
    postings = np.repeat(np.arange(len(first_member)), n_prefix[first_member])[order]
    remaining = (starts + n_shared)[first_member][postings] - positions
    sizes = size[first_member][postings]
    posting_offsets = np.flatnonzero(np.diff(tokens[positions], prepend=-1, append=-1))

    # Deduplicate posting lists: a token with the same groups as an earlier one adds no new pairs.
    posting_hashes = np.add.reduceat(
        mix(postings.astype(np.uint64) + 1), posting_offsets[:-1]
    )
    distinct_lists = np.sort(np.unique(posting_hashes, return_index=True)[1])
    distinct_lists = distinct_lists[
        np.add.reduceat(n_members[postings], posting_offsets[:-1])[distinct_lists] > 1
    ]

    seen, is_candidate = np.zeros((2, len(first_member), len(first_member)), bool)
    leader_token_set = set(leader_tokens.tolist())
    for start, stop in zip(
        posting_offsets[distinct_lists], posting_offsets[distinct_lists + 1]
    ):
        pairs = np.ix_(postings[start:stop], postings[start:stop])
        if tokens[positions[start]] in leader_token_set:
            max_overlap = np.minimum.outer(remaining[start:stop], remaining[start:stop])
            size_sum = np.add.outer(sizes[start:stop], sizes[start:stop])
            is_candidate[pairs] |= ~seen[pairs] & _meets_threshold(
                max_overlap, size_sum, limit
            )
        seen[pairs] = True
    return is_candidate[np.ix_(group, group)]


def _count_overlaps(
    tokens: np.ndarray, n_shared: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each (``left``, ``right``) pair of members."""
    overlaps = np.zeros(len(left), np.int64)
    if len(left):
        vocabulary, token_indices = np.unique(tokens, return_inverse=True)
        bitsets = np.zeros((len(n_shared), len(vocabulary) // 64 + 1), np.uint64)
        word_indices = (
            np.repeat(np.arange(len(n_shared)), n_shared) * bitsets.shape[1]
            + token_indices // 64
        )
        np.add.at(
            bitsets.ravel(),
            word_indices,
            np.uint64(1) << (token_indices % 64).astype(np.uint64),
        )
        batch_size = 2**17 // bitsets.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlaps[batch] = np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1)
    return overlaps
