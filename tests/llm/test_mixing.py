import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows
from wellcast.llm.mixing import Mix
from wellcast.llm.quota_tree import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)

WEIGHTS = [
    ("big", 1.0),
    ("mid", 1.0),
    ("mid", 1.0),
    ("tiny", 5.0),
    (None, 1.0),
    ("unwanted", 0.0),
]
WEIGHTS += [("absent", 9.0), ("blank", 2.0), ("unweighted", None)]

ROWS = [
    *[(n, prose(n, 20 + n % 60), "big") for n in range(400)],
    *[(n, prose(n, 50), "mid") for n in range(400, 600)],
    *[(n, text, "tiny") for n, text in enumerate(EDGE_CASE_TEXTS, 600)],
    *[(n, prose(0, 40), None) for n in range(700, 730)],
    *[(800, "a repeated row", "mid")] * 2,
    (None, "no id", "mid"),
    (801, prose(1, 5000), "unwanted"),
    (802, None, "blank"),
    (803, "some words", "unweighted"),
]


def long(value):
    return lit(value).cast("long")


def plan(spark, docs, **kwargs):
    weights = spark.createDataFrame(WEIGHTS, "source string, weight double")
    return Mix.plan(docs, weights, n_shards=5, block_words=100, **kwargs)


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return with_conflicting_columns(df)


@pytest.fixture(scope="module")
def mix(spark, docs):
    return plan(spark, docs)


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    population = [3, 0, 4, 2]
    sample = multivariate_hypergeometric(
        lit(population).cast("array<long>"), long(4), col("id")
    )
    for counts, frequency in spark.range(20_000).groupBy(sample).count().collect():
        probability = math.prod(map(math.comb, population, counts)) / math.comb(9, 4)
        assert sum(counts) == 4 and frequency / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample = hypergeometric(long(20_000), long(10**10), long(5 * 10**9), col("id"))
    counts = [row[0] for row in spark.range(400).select(sample).collect()]
    assert np.mean(counts) == pytest.approx(10_000, abs=12)
    assert np.std(counts) == pytest.approx(70.7, rel=0.12)


@pytest.mark.parametrize("n_shards", [1, 7, 300])
def test_split_quotas_allocates_all_blocks_to_balanced_shards(spark, n_shards):
    quotas = [1000, 0, 3, 250]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_no int, n_blocks long"
    )
    blocks_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source_no, start, count in split_quotas(
        quotas_df, n_shards, seed=0
    ).collect():
        blocks_by_source[source_no] += range(start, start + count)
        shard_sizes[shard] += count
    assert [sorted(blocks_by_source[n]) for n in range(4)] == [
        list(range(quota)) for quota in quotas
    ]
    assert shard_sizes == Counter(block % n_shards for block in range(sum(quotas)))


def test_sampled_source_sizes_are_within_half_a_document_of_targets(mix):
    sizes, weights = defaultdict(list), Counter()
    for _, text, source in ROWS:
        sizes[source].append(len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
    for source, weight in WEIGHTS:
        weights[source] += weight or 0
    targets, budget, uncapped = {}, sum(map(sum, sizes.values())), set(sizes)
    while True:
        targets |= {
            s: budget * weights[s] / sum(weights[t] for t in uncapped) for s in uncapped
        }
        if not (capped := {s for s in uncapped if targets[s] > 3 * sum(sizes[s])}):
            break
        targets |= {s: 3 * sum(sizes[s]) for s in capped}
        budget, uncapped = budget - sum(targets[s] for s in capped), uncapped - capped

    usage = mix.usage().collect()
    assert len(usage) == len(ROWS)
    for source, doc_sizes in sizes.items():
        rows = [row for row in usage if row.source == source]
        assert sorted(row.size for row in rows) == sorted(doc_sizes)
        assert (rows[0].source_size, rows[0].target) == (
            sum(doc_sizes),
            pytest.approx(targets[source]),
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source]) <= max(doc_sizes) / 2
        )
        copy_counts = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_mixed_documents_match_plan_without_python_udfs(mix, docs):
    mixed_df = mix.documents().withColumn("partition", spark_partition_id())
    rows = mixed_df.collect()
    planned_counts = Counter()
    for row in mix.usage().collect():
        planned_counts.update((row.doc_id, shard) for shard in row.shards)
    assert Counter((row.doc_id, row.shard) for row in rows) == planned_counts
    assert {row[:3] for row in rows} <= set(ROWS)
    assert all(row.partition == row.shard for row in rows)
    assert np.mean([a.source != b.source for a, b in zip(rows, rows[1:])]) > 0.4
    assert not re.search("EvalPython|Arrow|Pandas", get_final_plan(mixed_df))
    assert mix.documents(with_places=False).dtypes == docs.dtypes


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, docs):
    assert collect_sorted_rows(
        plan(spark, docs.repartition(3)).placements
    ) == collect_sorted_rows(mix.placements)
    assert collect_sorted_rows(
        plan(spark, docs, seed=1).usage()
    ) != collect_sorted_rows(mix.usage())


def test_long_text_is_counted_and_sampled_without_truncation(spark):
    docs = spark.sql(
        "SELECT 1L AS doc_id, repeat('word ', 1000000) AS text, 'big' AS source"
    )
    assert [
        len(row.text) for row in plan(spark, docs, share=2).documents().collect()
    ] == [5e6] * 2


def test_usage_reports_shard_and_slot_of_each_copy(mix):
    shard_sizes, positions = Counter(), {}
    for row in mix.documents().collect():
        positions.setdefault(
            (row.doc_id, row.epoch), (row.doc_id, row.shard, shard_sizes[row.shard])
        )
        shard_sizes[row.shard] += 1
    usage = mix.usage().collect()
    reported = [
        (row.doc_id, *position)
        for row in usage
        for position in zip(row.shards, row.slots)
    ]
    assert set(reported) == set(positions.values())
    assert all(row.taken == row.size * len(row.slots) for row in usage)
