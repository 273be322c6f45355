import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import get_final_plan
from wellcast.llm import fingerprints as fp


def compare(spark, text_a, text_b, sketch_fn):
    pair_df = spark.createDataFrame([(text_a, text_b)], "a string, b string")
    sketches_df = pair_df.select(*[fp.sketch(col(name)).alias(name) for name in "ab"])
    return sketches_df.select(sketch_fn(col("a"), col("b"))).first()[0]


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS * 2, "ab c", "a bc", "la " * 50, prose(0, 100_000)]
    sketches_df = with_conflicting_columns(documents(spark, texts)).select(
        "text",
        fp.sketch(col("text"), scale=1),
        fp.sketch(col("text")),
        fp.deserialize_sketch(
            fp.serialize_sketch(
                fp.downsample_sketch(fp.sketch(col("text"), scale=2), fp.SCALE)
            )
        ),
    )
    hashes_by_text = {}
    for text, all_hashes, sketch, downsampled in sketches_df.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        assert len(all_hashes) == len(shingles)
        assert (
            sketch
            == downsampled
            == sorted(value for value in all_hashes if value < 2**60)
        )
        assert hashes_by_text.setdefault(text, all_hashes) == all_hashes
    assert hashes_by_text["Two  WORDS"] == hashes_by_text["two words"]
    assert hashes_by_text["ab c"] != hashes_by_text["a bc"]


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = prose(0, 400)
    long_text = f"{prose(1, 40_000)} {passage}"
    assert compare(spark, passage, long_text, fp.containment) == 1
    assert compare(spark, passage, long_text, fp.resemblance) < 0.02
    half_contained = f"{prose(1, 2000)} {prose(2, 2000)}"
    assert compare(spark, half_contained, long_text, fp.containment) == pytest.approx(
        0.5, abs=0.07
    )


def test_merged_sketches_equal_full_text_sketch(spark):
    words = prose(0, 2000).split()
    merged = compare(spark, " ".join(words[:1004]), " ".join(words[1000:]), fp.merge)
    assert merged == compare(spark, " ".join(words), None, fp.merge)


def test_empty_sketches(spark):
    assert compare(spark, None, "", fp.resemblance) == 1
    assert compare(spark, None, prose(0, 200), fp.resemblance) == 0
    assert compare(spark, "", prose(0, 200), fp.containment) is None


def test_fingerprints_distinguish_short_texts_and_downsample_to_sketch(spark):
    short_texts = [prose(seed, 3 + seed % 9) for seed in range(100)]
    text = col("text")
    fingerprints_df = documents(
        spark, [*short_texts, *EDGE_CASE_TEXTS, prose(0, 20_000)]
    ).select(
        text,
        fp.fingerprint(text).alias("fingerprint"),
        fp.downsample_sketch(fp.fingerprint(text), fp.SCALE).alias("coarsened"),
        fp.sketch(text).alias("kept"),
        fp.sketch(text, scale=1).alias("every"),
    )
    rows_by_text = {row.text: row for row in fingerprints_df.collect()}
    for row in rows_by_text.values():
        assert (
            row.fingerprint == (row.kept or row.every[:1]) and row.coarsened == row.kept
        )
    assert sum(not rows_by_text[text].kept for text in short_texts) > 50
    assert len({tuple(rows_by_text[text].fingerprint) for text in short_texts}) == len(
        short_texts
    )


def test_containment_in_corpus_runs_without_python_udfs(spark):
    corpus = documents(spark, [prose(0, 900), prose(1, 900), prose(1, 900), None])
    docs = documents(spark, [prose(0, 300), prose(2, 300), None])
    result = fp.containment_in_corpus(docs, corpus)
    assert {row.doc_id: row.containment for row in result.collect()} == {
        0: 1,
        1: 0,
        2: None,
    }
    assert not re.search("EvalPython|Arrow|Pandas", get_final_plan(result))
    empty_corpus_result = fp.containment_in_corpus(docs, corpus.limit(0))
    assert {row.containment for row in empty_corpus_result.collect()} == {0, None}
    assert fp.containment_in_corpus(docs.limit(0), corpus).isEmpty()
