import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows
from wellcast.llm import queries, queries_sql
from wellcast.llm.tokenizing import vocabulary_path
from wellcast.sources.tables import read_table

TOKEN_SUMMARY_SCHEMA = "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint"
EXPECTED_SCHEMAS = {
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.paragraph_tokens: "doc_id:bigint,section_no:int,start:bigint,end:bigint",
    queries.near_copy_classes: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.stored_tokens: TOKEN_SUMMARY_SCHEMA,
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean",
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    corpus_pipeline.run: TOKEN_SUMMARY_SCHEMA,
}


def compute_token_checksums(texts):
    """Return each text's token count and token id CRC32, using the training vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TRAINING_VOCABULARY))
    sequences = (
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    )
    return [(len(ids), zlib.crc32(np.array(ids, "<u4"))) for ids in sequences]


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_tables(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize("query", [queries.archived_pages, queries.near_copy_classes])
def test_queries_match_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
        expected = conn.sql(getattr(queries_sql, query.__name__.upper())).fetchall()
    assert_rows(query(spark, medium_dir), expected)


def test_quality_is_predicted_for_held_out_documents(spark, medium_dir, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    predictions = queries.quality_scores(spark, medium_dir).collect()
    held_out_ids = {row.doc_id for row in predictions if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in predictions if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    }
    is_correct = [
        labels[r.doc_id] == r.predicted
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.94

    flipped_labels = [
        (n, 1 - label if n in held_out_ids else label) for n, label in labels.items()
    ]
    text_only_docs = [
        (row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")
    ]
    folder = write_tables(tmp_path, documents=text_only_docs, labels=flipped_labels)
    assert_rows(queries.quality_scores(spark, folder), predictions)


def test_languages_are_predicted_for_held_out_documents(spark, medium_dir, tmp_path):
    docs = {row["doc_id"]: row for row in read_rows(medium_dir, "documents")}
    predictions = queries.languages(spark, medium_dir).collect()
    assert (
        np.mean(
            [docs[r.doc_id]["lang"] == r.lang_pred for r in predictions if r.held_out]
        )
        > 0.98
    )

    relabelled = [
        (
            doc_id,
            row["text"],
            "xx" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else row["lang"],
        )
        for doc_id, row in docs.items()
    ]
    assert_rows(
        queries.languages(spark, write_tables(tmp_path, documents=relabelled)),
        predictions,
    )


def test_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    items = [row["text"].casefold() for row in read_rows(medium_dir, "benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"].casefold() for item in items))
        for row in read_rows(medium_dir, "documents")
    ]
    flagged_df = queries.benchmark_leaks(spark, medium_dir)
    assert_rows(flagged_df.select("doc_id", "contaminated"), expected)


def test_stored_tokens_match_full_text_tokenization(spark, small_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )
    checksums = compute_token_checksums(text for _, text in docs)
    offsets = np.cumsum([0, *[n_tokens for n_tokens, _ in checksums]]).tolist()
    expected = [
        (doc[0], offset, *checksum)
        for doc, offset, checksum in zip(docs, offsets, checksums)
    ]
    assert_rows(queries.stored_tokens(spark, small_dir), expected)


def test_each_pipeline_stage_drops_only_expected_rows(spark, tmp_path):
    item = prose("item", 30)
    texts = {n: prose(n, 100 + n, ["north", "south"][n % 2]) for n in range(40)}
    clean_ids = set(texts)
    no_language = dict(enumerate([*EDGE_CASE_TEXTS[:3], "12 345 !?"], 100))
    duplicates = {
        200: texts[4],
        201: apply_random_edits(texts[6], 1, 0),
        202: texts[8].replace(" ", "\n"),
    }
    contaminated = {300: f"{prose(300, 5000)} {item}"}
    texts |= no_language | duplicates | contaminated
    rows = [
        (
            n,
            text,
            ["north", "south"][n % 2] if n < 30 else None,
            [None, "a", "b"][n % 3],
        )
        for n, text in texts.items()
    ]
    folder = write_tables(tmp_path, documents=[*rows, rows[0]], benchmark=[(1, item)])

    docs = with_conflicting_columns(read_table(spark, folder, "documents"))
    input_dtypes, stage_id_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert set(stage_id_counts[0]) == set(texts) - set(no_language)
    assert stage_id_counts[1] == Counter([*clean_ids, *contaminated])
    assert stage_id_counts[2] == Counter(clean_ids)
    assert set(stage_id_counts[3]) < clean_ids and max(stage_id_counts[3].values()) == 2
    checksums = dict(
        zip(clean_ids, compute_token_checksums(texts[n] for n in clean_ids))
    )
    assert_rows(
        docs.drop("start"), [(n, *checksums[n]) for n in stage_id_counts[3].elements()]
    )
