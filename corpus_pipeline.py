"""From raw documents to shuffled, compressed token ids for training a language model.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

``DATA_DIR`` contains the ``documents`` and ``benchmark`` tables. Each stage is materialized as
Parquet for the next, so no stage is recomputed and a lost executor only requires rerunning its tasks.

Every stage processes texts without truncation, returns empty output for empty input, and ignores
unrelated columns. All but the last stage preserve the input schema and row values.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellcast.llm.decontamination import drop_contaminated
from wellcast.llm.jaccard_join import drop_near_duplicates
from wellcast.llm.language import LanguageModel
from wellcast.llm.mixing import Mix
from wellcast.llm.queries import cycling_weights, write_and_summarize_tokens
from wellcast.llm.storage import materialize
from wellcast.session import build_session, ensure_min_partitions, new_scratch_path
from wellcast.sources.tables import read_table

# Three standard deviations of the cosine similarity between unrelated 2,048-dimensional profiles.
MIN_LANGUAGE_SCORE = 0.066


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the corpus's ``lang`` column.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from
    training but still classified, so if every ``lang`` is null, all rows are dropped. Duplicate
    rows are kept or dropped together.
    """
    docs = ensure_min_partitions(docs)
    return LanguageModel.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity of five-word shingles, keeping each cluster's first document.

    The threshold is 0.8, inclusive. Duplicate rows collapse to one, null ids sort last, and texts
    without words are never considered near-duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts or items never match. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, and shuffle the result.

    Null is treated as a separate source. Texts without words are excluded, and duplicate rows are
    sampled together.
    """
    return Mix.plan(docs, cycling_weights(docs)).documents(with_places=False)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write token ids in the mix's shuffled order and return a summary row for each copy written.

    A null or empty text yields only the EOS token. Duplicate rows and null ids are written as usual.
    """
    return write_and_summarize_tokens(docs, sort=False, folder=folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages and return the output of the last one.

    Stage outputs and the ``tokens`` store are written to a new ``folder``, which defaults to a
    shared scratch path.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    for name, stage in [
        *filters,
        (last_name, partial(last_stage, folder=f"{folder}/tokens")),
    ]:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, folder=arguments.out_dir)
