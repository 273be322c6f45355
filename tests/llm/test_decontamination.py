import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_final_plan
from wellcast.llm import decontamination
from wellcast.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_ITEMS = [prose(f"item {n}", 15 + 12 * n) for n in range(12)]


def build_benchmark_index(items):
    benchmark = pa.table({"item_id": range(len(items)), "text": items})
    return BenchmarkIndex(benchmark, 0.8, 5, decontamination.HAMMING_RADIUS)


def best_similarity(text, item):
    def extract_shingles(passage):
        words = re.findall(r"[^\W_]+", passage.casefold())
        return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]

    def to_weighted_bag(shingles):
        return Counter(
            {s: n * len("".join(s).encode()) for s, n in Counter(shingles).items()}
        )

    text_shingles, item_shingles = extract_shingles(text), extract_shingles(item)
    if set(text_shingles).isdisjoint(item_shingles):
        return 0
    windows = [
        to_weighted_bag(text_shingles[i : i + len(item_shingles)])
        for i in range(max(len(text_shingles) - len(item_shingles), 0) + 1)
    ]
    item_shingles = to_weighted_bag(item_shingles)
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


def make_contaminated_texts():
    leaks = [
        apply_random_edits(BENCHMARK_ITEMS[seed % 12], seed % 5, seed)
        for seed in range(240)
    ]
    return [
        f"{prose(n, n % 30)} {leak} {prose(-n, n % 7)}" for n, leak in enumerate(leaks)
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 15, 20])
def test_hamming_index_returns_exactly_the_entries_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(2**64, size=400, dtype=np.uint64)
    groups = np.arange(400) % 3
    bit_flips = np.array([rng.permutation(64) < n % 25 for n in range(400)])
    queries = entries ^ np.packbits(bit_flips).view(np.uint64)
    within_radius = (np.bitwise_count(queries[:, None] ^ entries) <= radius) & (
        groups[:, None] == groups
    )
    assert HammingIndex(entries, groups, radius).near(queries, groups) == list(
        zip(*within_radius.nonzero())
    )


def test_search_has_exact_similarities_and_full_recall():
    texts = make_contaminated_texts()
    n_found = 0
    n_expected = 0
    for text, matches in zip(
        texts, build_benchmark_index(BENCHMARK_ITEMS).search(pa.array(texts))
    ):
        expected = {
            n: s
            for n, item in enumerate(BENCHMARK_ITEMS)
            if (s := best_similarity(text, item)) >= 0.8
        }
        for item_id, similarity, start, end in matches:
            window = " ".join(text.split()[start:end])
            assert (
                0.8
                <= similarity
                == best_similarity(window, BENCHMARK_ITEMS[item_id])
                <= expected[item_id]
            )
        if 1 in expected.values():
            assert matches[0][1] == 1
        else:
            n_found = n_found + len(matches)
            n_expected = n_expected + len(expected)
    assert n_expected > 50 and n_found == n_expected


def test_window_pruning_does_not_change_results():
    texts = pa.array(make_contaminated_texts()[:60])
    index = build_benchmark_index(BENCHMARK_ITEMS)
    matches_with_pruning = index.search(texts)
    index._present[:] = 255
    assert index.search(texts) == matches_with_pruning


@pytest.mark.parametrize("index_bytes", [2**23, 4000])
def test_handles_edge_cases_with_single_or_multiple_indexes(spark, index_bytes):
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (20, None),
        (21, "?"),
        (22, "two words"),
    ]
    benchmark = spark.createDataFrame(
        [*items, (None, BENCHMARK_ITEMS[3])], "item_id long, text string"
    )
    item_ids_by_text = {
        f"“{BENCHMARK_ITEMS[0].upper().replace(' ', ',\n')}”": [0],
        f"{prose(0, 200_000)} {BENCHMARK_ITEMS[2]}": [2],
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[5]} " * 300: [1, 5],
        BENCHMARK_ITEMS[3]: [None, 3],
        "Two  WORDS": [22],
        "two words": [22],
    }
    texts = [
        *EDGE_CASE_TEXTS,
        *item_ids_by_text,
        *item_ids_by_text,
        "two words among some more",
        BENCHMARK_ITEMS[9][:200],
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    matches_df = find_contamination(docs, benchmark, index_bytes=index_bytes)
    expected = [
        (doc_id, item_ids_by_text.get(text, [])) for doc_id, text in enumerate(texts)
    ]
    assert_rows(matches_df.select("doc_id", "matches.item_id"), expected)

    clean_df = drop_contaminated(docs, benchmark, index_bytes=index_bytes)
    assert_rows(
        clean_df, [row for row in docs.collect() if row.text not in item_ids_by_text]
    )
    assert (
        "Exchange" not in get_final_plan(clean_df)
        and get_final_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_ties_resolve_to_earliest_window():
    text = f"before {BENCHMARK_ITEMS[0]} between {BENCHMARK_ITEMS[0]}"
    assert build_benchmark_index(BENCHMARK_ITEMS).search(pa.array([text])) == [
        [(0, 1.0, 1, 16)]
    ]


def test_empty_benchmark_drops_no_rows(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark
    ).count() == len(EDGE_CASE_TEXTS)
