"""Dividing exact quotas among shards by a tree of multivariate hypergeometric draws, in SQL.

The root holds every source's quota of blocks. A node gives its first half of the shards their exact
share of all its blocks, drawn without replacement, and the rest to the other half. The leaves are
distributed just as if all blocks had been shuffled and cut into equal shards, yet no block has been
touched, and every node needs only its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wellcast.functions.values import let
from wellcast.session import materialize

# A node holds one number per source.
MAX_SOURCES = 10_000

# After this many levels the nodes are spread over the cluster, and the plan starts afresh.
_LEVELS_PER_JOB = 8


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Per ``shard`` and ``source_no``: the ``n_blocks`` that it takes, from ``first_block`` on.

    ``quotas`` has ``n_blocks`` for each ``source_no``, counted from 0 without gaps. The ranges of a
    source are disjoint and use up its quota. The shards' totals differ by one at most.
    """
    if n_shards < 1:
        raise ValueError(f"There must be one shard at least, not {n_shards}.")
    if quotas.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix takes {MAX_SOURCES} sources at most; combine the small ones."
        )
    counts = sort_array(collect_list(struct("source_no", "n_blocks")))["n_blocks"]
    nodes = quotas.agg(counts.cast("array<long>").alias("counts")).select(
        lit(0).alias("shard"),
        lit(n_shards).alias("n_shards"),
        "counts",
        array_repeat(_long_literal(0), size("counts")).alias("firsts"),
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_JOB == 0:
            nodes = materialize(nodes.repartition(2**_LEVELS_PER_JOB))
        nodes = _split_nodes(nodes, seed)
    return nodes.select(
        "shard", posexplode(arrays_zip("firsts", "counts")).alias("source_no", "taken")
    ).select(
        "shard",
        "source_no",
        col("taken.firsts").alias("first_block"),
        col("taken.counts").alias("n_blocks"),
    )


def multivariate_hypergeometric(urn: Column, n_drawn: Column, key: Column) -> Column:
    """How many of each colour are among ``n_drawn`` balls: colour by colour, given the earlier."""

    def state(drawn: Column, n_left: Column, n_wanted: Column) -> Column:
        return struct(
            drawn.alias("drawn"), n_left.alias("n_left"), n_wanted.alias("n_wanted")
        )

    def next_colour(so_far: Column, n_own: Column) -> Column:
        drawn = so_far["drawn"]
        n_others = so_far["n_left"] - n_own
        n_wanted = so_far["n_wanted"]
        count = hypergeometric(n_own, n_others, n_wanted, xxhash64(key, size(drawn)))
        return let(
            count, lambda n: state(array_append(drawn, n), n_others, n_wanted - n)
        )

    start = state(array().cast("array<long>"), _array_sum(urn), n_drawn)
    return aggregate(urn, start, next_colour)["drawn"]


def hypergeometric(
    n_good: Column, n_bad: Column, n_drawn: Column, key: Column
) -> Column:
    """How many good balls are among ``n_drawn``. The draw follows from ``key`` alone.

    It walks along the possible counts, updating the log-probability by its ratio, and keeps the
    count that is highest after adding Gumbel noise. That needs neither factorials nor a total.
    Counts too far from the mean to have a chance of 1e-21 by Hoeffding's bound are left out.
    """
    mean = n_good * zeroifnull(try_divide(n_drawn, n_good + n_bad))
    reach = 5 * sqrt(least(n_good, n_bad, n_drawn)) + 1
    lowest = greatest(_long_literal(0), n_drawn - n_bad, floor(mean - reach))
    highest = least(n_good, n_drawn, ceil(mean + reach))

    def state(log_chance: Column, best: Column) -> Column:
        return struct(log_chance.alias("log_chance"), best.alias("best"))

    def entry(score: Column, count: Column) -> Column:
        return struct(score.alias("score"), count.alias("count"))

    def visit(so_far: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / 2**52
        noisy = entry(so_far["log_chance"] - log(-log(uniform)), count)
        ratio = (
            (n_good - count)
            / (count + 1)
            * (n_drawn - count)
            / (n_bad - n_drawn + count + 1)
        )
        return state(so_far["log_chance"] + log(ratio), greatest(so_far["best"], noisy))

    start = state(lit(0.0), entry(lit(float("-inf")), lowest))
    return aggregate(sequence(lowest, highest), start, visit)["best"]["count"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """The children of every node. A leaf is its own only child."""
    shard, n_shards, counts, firsts = map(col, nodes.columns)
    half = shiftright(n_shards, 1)

    def draw(total: Column) -> Column:
        share = floor(total / n_shards) * half + least(total % n_shards, half)
        return multivariate_hypergeometric(
            counts, share, xxhash64(lit(seed), shard, n_shards)
        )

    def children(drawn: Column) -> Column:
        rest = zip_with(counts, drawn, lambda count, taken: count - taken)
        later = zip_with(firsts, drawn, lambda first, taken: first + taken)
        both = [
            (shard, half, drawn, firsts),
            (shard + half, n_shards - half, rest, later),
        ]
        named = [
            [part.alias(name) for part, name in zip(child, nodes.columns)]
            for child in both
        ]
        return F.filter(array(*map(struct, named)), lambda child: child["n_shards"] > 0)

    return nodes.select(inline_outer(let(let(_array_sum(counts), draw), children)))


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, _long_literal(0), lambda total, count: total + count)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
