import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wellcast.llm import jaccard_join, rarest_first
from wellcast.llm.components import connected_components
from wellcast.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from wellcast.llm.rarest_first import build_ordered_sets
from wellcast.llm.storage import workspace
from wellcast.operators import skew


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_jaccard_join(texts, width, threshold):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = list(map(extract_shingles, texts))
    min_similarity = Fraction(str(threshold))
    edges = [
        (i, j)
        for i, a in enumerate(shingle_sets)
        for j, b in enumerate(shingle_sets[:i])
        if a and Fraction(len(a & b), len(a | b)) >= min_similarity
    ]
    roots = find_component_roots(edges)
    endpoints = [node for edge in edges for node in edge]
    return [
        (i, len(shingles), roots.get(i, i), endpoints.count(i))
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts():
    """Generate near and exact duplicates, an edit chain, boilerplate and small-vocabulary texts."""
    cluster = [
        apply_random_edits(prose("crowd", 150), seed % 6, seed) for seed in range(120)
    ]
    edit_chain = [prose("chain", 200)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, seed))
    boilerplate = [
        f"{prose('frame', 90)} {prose(seed, seed % 12)}" for seed in range(50)
    ]
    rng = random.Random(1)
    small_vocab = [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    long_text = prose("long", 60_000)
    large_texts = [
        long_text,
        apply_random_edits(long_text, 200, 1),
        "q" * 300_000,
        "q" * 300_000,
        "q" * 299_999 + "r",
    ]
    texts = [
        *cluster,
        *edit_chain,
        *boilerplate,
        *small_vocab,
        *large_texts,
        *EDGE_CASE_TEXTS * 2,
        *[prose(0, 30)] * 20,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_members"), [(3, 0.9, 256), (5, 0.8, 16), (2, 0.5, 50)]
)
def test_classes_and_link_counts_match_brute_force(
    spark, width, threshold, block_members
):
    texts = make_near_duplicate_texts()
    docs = with_conflicting_columns(documents(spark, texts))
    result = jaccard_classes(docs, width, threshold, 2**17, block_members)
    assert_rows(result, brute_force_jaccard_join(texts, width, threshold))


@pytest.mark.parametrize(
    ("width", "threshold", "block_members"), [(3, 0.9, 8), (5, 0.8, 24)]
)
def test_classes_without_link_counts_match_brute_force(
    spark, width, threshold, block_members
):
    texts = make_near_duplicate_texts()
    result = jaccard_classes(
        documents(spark, texts), width, threshold, 2**20, block_members, False
    )
    assert_rows(
        result, [row[:3] for row in brute_force_jaccard_join(texts, width, threshold)]
    )


def test_join_work_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    def links_spy(tiles, threshold):
        tile_sizes.extend(row["count"] for row in tiles.count().collect())
        return original_links(tiles, threshold)

    tile_sizes = []
    original_links = jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    texts = [apply_random_edits(prose(0, 400), 2, seed) for seed in range(1500)]
    result = jaccard_classes(
        documents(spark, texts), block_members=20, count_links=False
    )
    assert_rows(result.select("component_id").distinct(), [(0,)])
    # Comparing all pairs of the 75 blocks would replicate each text 75 times per leader.
    assert sum(tile_sizes) < 12 * len(texts) and max(tile_sizes) <= 70


def test_texts_differing_only_in_unique_words_share_a_candidate_member(spark):
    def make_variants(prefix, n_shared, n_unique):
        shared = [f"{prefix}{n}" for n in range(n_shared)]
        return [
            " ".join(shared + [f"{prefix}{v}-{n}" for n in range(n_unique)])
            for v in range(30)
        ]

    # "a" variants match each other, "b" variants match nothing, and "c" variants match only the
    # text consisting of their shared words.
    texts = [
        *make_variants("a", 20, 1),
        *make_variants("b", 9, 2),
        *make_variants("c", 9, 2),
    ]
    texts.append(make_variants("c", 9, 0)[0])
    docs = documents(spark, texts)
    threshold = Fraction(4, 5)
    assert (
        jaccard_join._build_candidate_members(
            build_ordered_sets(docs, 1, threshold, 2**20), threshold
        ).count()
        == 4
    )
    assert_rows(jaccard_classes(docs, 1, 0.8), brute_force_jaccard_join(texts, 1, 0.8))


def test_relayed_and_direct_routing_give_same_shingle_order(spark, monkeypatch):
    def collect_ordered_sets():
        return (
            build_ordered_sets(docs, 3, Fraction(4, 5), 2**17)
            .orderBy("doc_id")
            .collect()
        )

    docs = documents(spark, make_near_duplicate_texts())
    direct_result = collect_ordered_sets()
    monkeypatch.setattr(rarest_first, "MAX_DIRECT_CHUNKS", 4)
    assert collect_ordered_sets() == direct_result


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    result = jaccard_classes(documents(spark, texts), shingle_words=1, threshold=0.9)
    assert_rows(result, [(0, 10, 0, 1), (1, 9, 0, 1), (2, 9, 2, 0), (3, 8, 3, 0)])


def test_large_cluster_is_deduplicated_and_split_into_bounded_tiles(spark):
    texts = [apply_random_edits(prose(0, 300), 1, seed) for seed in range(200)] + [
        prose(0, 300)
    ] * 500
    threshold = Fraction(9, 10)
    with workspace(spark, "crowd") as materialize:
        shingle_sets = build_ordered_sets(documents(spark, texts), 3, threshold, 2**20)
        members = materialize(
            jaccard_join._build_candidate_members(shingle_sets, threshold)
        )
        assignments = materialize(
            jaccard_join._assign_groups_to_leaders(members, threshold, block_members=20)
        )
        tile_sizes = [
            row["count"]
            for row in jaccard_join._build_tiles(members, assignments).count().collect()
        ]
        assert members.count() <= 201
    assert len(tile_sizes) >= 45 and max(tile_sizes) <= 70


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_row_per_class(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    text, other_text = prose(0, 200), prose(1, 200)
    expected = [
        (3, text),
        (7, other_text),
        (8, None),
        (9, None),
        (10, ""),
        (None, prose(2, 50)),
    ]
    rows = [
        *expected,
        (5, apply_random_edits(text, 1, 0)),
        (4, text),
        (7, other_text),
        (None, prose(2, 50)),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(100), 100)
    star_edges = [(500, leaf) for leaf in range(400, 600)]
    random_edges = [
        (rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(60)
    ]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, *random_edges]
    edges_df = spark.createDataFrame(
        [*edges, (None, 5), (None, None)], "a long, b long"
    )
    with workspace(spark, "components") as materialize:
        expected = [
            (node, root)
            for node, root in find_component_roots(edges).items()
            if node != root
        ]
        assert_rows(connected_components(edges_df, materialize), expected)
