"""Mix sources by target weight into shards that each approximate the overall distribution.

Each source's documents are put in a random order that repeats every epoch, and the resulting stream
is split into *blocks* of roughly equal word count. The source's target determines its block quota.
A hypergeometric tree divides the quotas among the shards. Each shard takes its own range of every
source's permuted blocks and shuffles its documents locally.

Uses only built-in SQL functions. Planning runs on narrow rows; text is shuffled only in
``documents``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from wellcast.llm.quota_tree import split_quotas
from wellcast.llm.storage import materialize_scratch
from wellcast.operators.ordering import add_running_sums
from wellcast.operators.skew import join_null_safe
from wellcast.session import shuffle_partitions

# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class Mix:
    """Sampling plan for a mix of ``docs``, with rows keyed by ``source`` and ``draw``.

    - ``sizes``: ``doc_id``, ``source``, ``draw`` and ``size`` per row.
    - ``sources``: ``source``, ``source_size``, ``target`` and ``n_blocks`` per source.
    - ``placements``: ``source``, ``draw``, ``epoch``, ``block`` and ``shard`` per sampled copy.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame
    n_shards: int
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        n_shards: int | None = None,
        block_words: int = 4096,
        seed: int = 0,
    ) -> Mix:
        """Plan a sample of ``share`` of all words, allocated by the ``weight`` of each ``source``.

        Each target is capped at ``max_epochs`` times the source's word count, and the excess is
        redistributed to the other sources by weight. Whole documents are sampled in sequence, so a
        source is within half a document of its target and its documents' sample counts differ by
        at most one.

        Null is treated as a regular source. Sources without a positive weight are excluded, and
        multiple weights for a source are summed. Words are split on ASCII whitespace. Null and
        empty texts are never sampled. Rows with the same id, source and text are sampled together.
        Empty input gives an empty mix. ``n_shards`` defaults to the number of shuffle partitions.
        """
        n_shards = n_shards or shuffle_partitions(docs.sparkSession)
        sizes = docs.select("doc_id", "source", _sampling_key(seed), _word_count())
        sizes = materialize_scratch(sizes, "mix-sizes")
        sources = _compute_source_targets(
            sizes, weights, share, max_epochs
        ).withColumns(
            {
                "source_no": row_number().over(Window.orderBy(asc_nulls_last("source")))
                - 1,
                "n_blocks": ceil(col("target") / block_words),
            }
        )
        sources = materialize_scratch(sources, "mix-sources")

        # split_quotas also validates the source count, which bounds the size of later broadcasts.
        quotas = split_quotas(sources, n_shards, seed).filter("n_blocks > 0")
        ranks = sequence("first_block", col("first_block") + col("n_blocks") - 1)
        shard_assignments = quotas.repartition(
            shuffle_partitions(docs.sparkSession)
        ).select("source_no", "shard", explode(ranks).alias("rank"))
        placements = (
            _assign_blocks(sizes, sources, max_epochs, block_words, seed)
            .join(shard_assignments, ["source_no", "rank"])
            .select("source", "draw", "epoch", "block", "shard")
        )
        return cls(
            docs, sizes, sources, materialize_scratch(placements, "mix"), n_shards, seed
        )

    def documents(self, with_places: bool = True) -> DataFrame:
        """Return the sampled documents, with one randomly ordered partition per shard.

        All input columns are preserved. ``with_places`` adds ``shard`` and ``epoch``.
        """
        packed = self.docs.select(
            "source", _sampling_key(self.seed), struct("*").alias("row")
        )
        # Duplicate texts have different ids and hence different draws, so the join key is not skewed.
        sampled = join_null_safe(packed, self.placements, ["source", "draw"], "inner")
        row = col("row")
        if with_places:
            row = row.withField("shard", col("shard")).withField("epoch", col("epoch"))
        return (
            sampled.repartitionById(self.n_shards, "shard")
            .sortWithinPartitions(xxhash64("draw", "source", "epoch"))
            .select(row.alias("row"))
            .select("row.*")
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source statistics and sampled word count (``taken``).

        Words are counted in the shuffled shards from :meth:`documents`. ``shards`` and ``slots``
        give each copy's zero-based shard and row position. Duplicate rows report their first slot.
        """
        # Each shard is one partition, and the id's lower 33 bits are the row index within it.
        slot = monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("slot")
        mixed = self.documents().select(
            "source", _sampling_key(self.seed), "epoch", "shard", slot, _word_count()
        )
        positions = sort_array(collect_list(struct("shard", "slot")))
        sample_stats = (
            materialize_scratch(mixed, "mix-contents")
            .groupBy("source", "draw", "epoch", "shard")
            .agg(F.min("slot").alias("slot"), F.max("size").alias("size"))
            .groupBy("source", "draw")
            .agg(F.sum("size").alias("taken"), positions.alias("places"))
        )
        doc_usage = join_null_safe(self.sizes, sample_stats, ["source", "draw"], "left")
        return join_null_safe(
            doc_usage, broadcast(self.sources), ["source"], "inner"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
            coalesce("places.shard", array()).alias("shards"),
            coalesce("places.slot", array()).alias("slots"),
        )


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _word_count() -> Column:
    n_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return zeroifnull(n_words).cast("long").alias("size")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, up to its epoch cap."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    cap = max_epochs * col("source_size")
    weight = col("weight").cast("double")

    # Sources reach their caps in this order. ``level`` is the words per unit of weight available
    # to the remaining sources if all preceding ones are capped.
    cap_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    capped_words = F.sum(cap).over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    global_window = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(global_window) - zeroifnull(capped_words)
    ) / remaining_weight
    target = least(cap, zeroifnull(weight * F.max("level").over(global_window)))
    return (
        join_null_safe(totals, weights, ["source"], "left")
        .withColumn("level", level)
        .select("source", "source_size", target.alias("target"))
    )


def _assign_blocks(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Assign each sampled copy the ``block`` containing its midpoint and that block's ``rank``."""
    key_sizes = (
        sizes.filter("size > 0")
        .groupBy("source", "draw")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_sizes = add_running_sums(
        key_sizes, ["source"], ["draw"], {"end": col("size")}
    )
    midpoint = col("epoch") * col("source_size") + col("end") - col("size") / 2
    offset = xxhash64(lit(seed), "source_no")
    rank = pmod(col("block").cast("decimal(18, 0)") * _PRIME + offset, col("n_blocks"))
    return (
        join_null_safe(cumulative_sizes, broadcast(sources), ["source"], "inner")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(midpoint < col("target"))
        .withColumn("block", floor(midpoint / block_words))
        .withColumn("rank", rank.cast("long"))
    )
