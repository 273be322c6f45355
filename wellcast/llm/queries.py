"""Predefined queries that run each operator on a full table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    row_number,
    sha1,
    size,
    zeroifnull,
)

from wellcast.llm.decontamination import find_contamination
from wellcast.llm.jaccard_join import jaccard_classes
from wellcast.llm.language import LanguageModel
from wellcast.llm.mixing import Mix
from wellcast.llm.quality import QualityModel
from wellcast.llm.sharding import shuffle_table, write_shards
from wellcast.llm.token_counts import count_by_sections
from wellcast.llm.token_store import TokenStore
from wellcast.llm.tokenizing import vocabulary_path
from wellcast.llm.warc import WebArchive, resolve_revisits
from wellcast.session import ensure_min_partitions, new_scratch_path
from wellcast.sources.tables import read_table, table_path

QUALITY_CUTOFF = 0.3
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(ensure_min_partitions(docs.select("doc_id", "text"))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back via the URL index, and return their record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, new_scratch_path(spark, "archive"))
    records = archive.read(archive.index.find_urls(pages)).withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved = resolve_revisits(records.drop("payload"), payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards balanced by row count and summarize each written row."""
    shuffled = shuffle_table(spark, table_path(data_dir, "documents"), N_SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(shuffled, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per paragraph, tokenizing each document as a whole."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return count_by_sections(docs, vocabulary_path(COUNTING_VOCABULARY)).drop("name")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_classes(docs, shingle_words=3, threshold=0.9)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids in ``doc_id`` order and summarize each stored document."""
    return write_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), sort=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a shuffled, sharded mix with the corpus's word count and return per-document usage."""
    docs = read_table(spark, data_dir, "documents")
    return Mix.plan(docs, cycling_weights(docs), n_shards=N_SHARDS).usage()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the match locations."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.similarity")).alias("similarity"),
        "matches",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources in code point order, nulls last."""
    source_rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def write_and_summarize_tokens(
    docs: DataFrame, sort: bool, folder: str | None = None
) -> DataFrame:
    """Write the training token ids (to a scratch path by default) and summarize each document."""
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")
    store = TokenStore.write(
        docs, folder, vocabulary_path(TRAINING_VOCABULARY), END_ID, sort
    )
    return store.documents().select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
