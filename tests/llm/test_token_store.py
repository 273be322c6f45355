import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wellcast.llm import token_store
from wellcast.llm.grammar import compress
from wellcast.llm.token_files import ShardReader, serialize_shard
from wellcast.llm.token_store import TokenStore
from wellcast.llm.tokenizing import SharedTokenizer, vocabulary_path

WORD_VOCABULARY_PATH = vocabulary_path("word_bpe_49k.json")

SEQUENCES = {
    "one id": [5],
    "one run": [7] * 10_001,
    "alternating": [1, 2] * 5000,
    "few ids": np.random.default_rng(0).integers(3, size=50_000),
    "no repeats": np.arange(3000),
    "wide ids": np.tile(np.random.default_rng(1).permutation(100_000), 5),
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_shard_decodes_arbitrary_ranges_exactly(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    shard = ShardReader(
        pa.BufferReader(serialize_shard(pa.array([9]), np.array([len(ids)]), ids))
    )
    ranges = np.sort(np.random.default_rng(2).integers(len(ids) + 1, size=(30, 2)))
    for start, stop in [(0, len(ids) + 5), (len(ids) - 1, len(ids)), *ranges]:
        assert np.array_equal(shard.tokens(start, stop), ids[start:stop])


def test_nested_grammar_rules_compress_repeated_sequences():
    passage = np.random.default_rng(0).integers(50_000, size=500, dtype=np.uint32)
    grammar, symbols = compress(np.tile(passage, 40))
    assert len(symbols) < 40 and len(grammar.rules) < 520
    assert grammar.lengths[symbols].sum() == 20_000


def test_more_frequent_overlapping_pair_is_replaced_first():
    ids = np.array(
        [[1, 2, 3, 100 + n, 2, 3, 200 + n] for n in range(10)], np.uint32
    ).ravel()
    grammar, _ = compress(ids)
    assert grammar.alphabet[grammar.rules[0]].tolist() == [2, 3]


def test_rejects_invalid_or_truncated_shard():
    content = serialize_shard(
        pa.array([1]), np.array([99]), np.arange(99, dtype=np.uint32)
    )
    with pytest.raises(ValueError, match="not a file"):
        ShardReader(pa.BufferReader(bytes(8) + content))
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(pa.BufferReader(content[:-1])).tokens(0, 99)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_per_text_encoding(spark, name):
    reference = Tokenizer.from_file(vocabulary_path(name))
    tokenizer = SharedTokenizer(spark, vocabulary_path(name))
    edge_cases = st.text(" \t\n\x0b\x1c\x85 ́'sSΣİa1.") | st.sampled_from(
        EDGE_CASE_TEXTS
    )

    @given(st.lists(st.text() | edge_cases, min_size=1))
    @settings(database=None, deadline=None, derandomize=True, max_examples=200)
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("sort", [True, False])
def test_documents_round_trip_in_order(spark, tmp_path, sort):
    rows = [(seed * 37 % 101 - 50, prose(seed, 10 * seed)) for seed in range(60)]
    rows += [*enumerate(EDGE_CASE_TEXTS, 100), (None, "no id"), *[(70, "twice")] * 2]
    rows += [(2**62, prose(0, 150_000))]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    store = TokenStore.write(
        docs_df,
        str(tmp_path / "ids"),
        WORD_VOCABULARY_PATH,
        2,
        sort,
        shard_bytes=10_000,
    )

    reference = Tokenizer.from_file(WORD_VOCABULARY_PATH)
    stream = []
    expected = []
    for doc_id, text in (
        sorted(rows, key=lambda r: (r[0] is not None, r[0])) if sort else rows
    ):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), np.array(ids, "<u4").tobytes()))
        stream += ids
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "ids" / "shards" / "unfinished.repair").write_bytes(b"REPAIR01")
    assert list(map(tuple, store.documents().orderBy("start").collect())) == expected
    assert store.manifest.count() > 10
    assert store.tokens(1234, 23_456).tolist() == stream[1234:23_456]


@pytest.mark.parametrize(("n_docs", "cell_bits"), [(0, 20), (40, 7), (40, 20)])
def test_tasks_decode_arbitrary_token_ranges(
    spark, tmp_path, monkeypatch, n_docs, cell_bits
):
    monkeypatch.setattr(token_store, "_CELL_BITS", cell_bits)
    texts = [prose(seed, 5 * seed) for seed in range(n_docs)]
    reference = Tokenizer.from_file(WORD_VOCABULARY_PATH)
    store = TokenStore.write(
        documents(spark, texts),
        f"{tmp_path}/ids",
        WORD_VOCABULARY_PATH,
        2,
        shard_bytes=2000,
    )
    stream = [
        n
        for text in texts
        for n in [*reference.encode(text, add_special_tokens=False).ids, 2]
    ]

    ranges = [(start, start + 512) for start in range(0, 20_000, 256)] + [
        (-9, 1),
        (0, 2**62),
    ]
    empty_ranges = [(None, 5), (5, None), (7, 7), (9, 3), (-5, 0), (len(stream), 2**40)]
    ranges_df = spark.createDataFrame(
        ranges * 2 + empty_ranges, "start long, stop long"
    )
    expected = [
        (a, b, np.array(stream[max(a, 0) : b], "<u4").tobytes()) for a, b in ranges
    ]
    assert_rows(
        store.stretches(with_conflicting_columns(ranges_df)),
        [row for row in expected if row[2]],
    )
