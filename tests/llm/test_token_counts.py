import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_rows
from wellcast.llm import token_counts
from wellcast.llm.tokenizing import SharedTokenizer, vocabulary_path

RANKS, PIPELINE = map(vocabulary_path, ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])


def reference_allocation(tokens, sections, rule):
    counts = [0.0] * len(sections)
    crossing = [0] * len(sections)
    outside = 0
    for start, end in tokens:
        overlaps = [max(min(end, high) - max(start, low), 0) for low, high in sections]
        matched = [index for index, overlap in enumerate(overlaps) if overlap]
        outside += not matched
        for index in matched:
            crossing[index] += overlaps[index] < end - start
            counts[index] += {
                "first": index == matched[0],
                "majority": index == overlaps.index(max(overlaps)),
                "proportional": overlaps[index] / sum(overlaps),
            }[rule]
    return counts, crossing, outside


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_interval_join_matches_brute_force_allocation(rule):
    rng = random.Random(0)
    for _ in range(300):
        bounds = sorted(rng.sample(range(40), rng.randint(0, 12)))
        tokens = [
            (max(a - (rng.random() < 0.2), 0), b) for a, b in zip(bounds, bounds[1:])
        ]
        bounds = sorted(rng.choices(range(40), k=rng.randint(0, 14)))
        sections = [span for span in zip(bounds, bounds[1:]) if rng.random() < 0.8]
        arrays = [
            np.array(spans, np.int64).reshape(-1, 2).T for spans in (tokens, sections)
        ]
        counts, crossing, outside = token_counts.allocate_tokens(
            *arrays[0], *arrays[1], rule
        )
        expected = reference_allocation(tokens, sections, rule)
        assert (pytest.approx(counts.tolist()), crossing.tolist(), outside) == expected


def test_tiktoken_spans_match_tokenizers_library_offsets(spark):
    reference = Tokenizer.from_file(PIPELINE)
    tokenizer = SharedTokenizer(spark, RANKS)
    reference.encode_special_tokens, reference.post_processor = True, None
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        prose(0, 500, "east"),
        " " * 1_100_000 + "end",
    ]:
        assert list(zip(*tokenizer.spans(text))) == reference.encode(text).offsets


@pytest.mark.parametrize("vocabulary", [RANKS, PIPELINE])
def test_sections_cover_text_and_sum_to_document_token_count(spark, vocabulary):
    long_text = "\n".join(prose(seed, 50) for seed in range(2000))
    texts = [*EDGE_CASE_TEXTS[:-1] * 2, "\n\nfirst\n\n\nsecond \n", long_text]
    docs_df = with_conflicting_columns(documents(spark, texts))
    reference = Tokenizer.from_file(PIPELINE)
    totals_df = (
        token_counts.count_by_sections(docs_df, vocabulary)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("n_tokens"), zeroifnull(F.sum(col("end") - col("start"))))
    )
    sizes = [(len(reference.encode(text or "")), len(text or "")) for text in texts]
    assert_rows(
        totals_df, [(i, n, float(n), length) for i, (n, length) in enumerate(sizes)]
    )


@pytest.mark.parametrize(
    ("rule", "shares"),
    [("first", [1.0, 0.0]), ("majority", [0.0, 1.0]), ("proportional", [0.4, 0.6])],
)
def test_token_spanning_two_fields_follows_allocation_rule(spark, rule, shares):
    schema = "doc_id long, start string, text string, `end` string"
    docs_df = spark.createDataFrame([(None, "he", None, "llo")], schema)
    counts_df = token_counts.count_by_fields(
        docs_df, ["start", "text", "end"], RANKS, "", rule
    )
    expected = [("start", shares[0], 1), ("text", 0.0, 0), ("end", shares[1], 1)]
    assert_rows(counts_df.select("name", "n_tokens", "n_crossing"), expected)


def test_handles_invalid_spans_and_uncovered_tokens(spark):
    spans = [
        ("late", 13, 99),
        ("early", -5, 3),
        ("inner", 1, 2),
        ("open", 2, None),
        None,
    ]
    rows = [(1, "one two three four", spans), (2, "no spans", None)]
    schema = "doc_id long, text string, spans array<struct<name: string, start: int, end: int>>"
    counts_df = token_counts.count_by_spans(
        spark.createDataFrame(rows, schema), col("spans"), RANKS
    )
    expected = [
        (1, "early", 0, 3, 1.0),
        (1, "inner", 3, 3, 0.0),
        (1, "late", 13, 18, 1.0),
    ]
    expected += [(1, None, None, None, 2.0), (2, None, None, None, 2.0)]
    assert_rows(
        counts_df.select("doc_id", "name", "start", "end", "n_tokens"), expected
    )
