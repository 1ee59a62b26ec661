"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size blocks of words.

A source's k-th block (zero-based) has the quotient weight / (2k + 1). Blocks are allocated in
descending quotient order until the word budget is met, and consecutive allocations form the shards.
Every source thus gets an integer quota in every shard, and any prefix of the shards is itself a
proportional mix. Sampling happens after allocation: each source's documents are shuffled by seed
into a circular sequence, and its quotas take consecutive blocks from a seeded starting block.
No data is repeated until the whole source has been used once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.identity import ROW_KEY, row_key, replicate_rows
from wardlens.llm.words import word_count
from wardlens.operators.lookup import join_lookups
from wardlens.operators.ordering import number_rows, running_totals
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize, stage

CLAIMS_PER_ROW = 65_536

_CONTENT_COLUMNS = ("text", "source")


def _source_key() -> Column:
    """Build a non-null key that sorts sources by code point, nulls last."""
    return F.expr("coalesce(concat('+', source), '~') AS source_key")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words, staged so the text is read only once."""
    return stage(
        docs.select(
            row_key(_CONTENT_COLUMNS), "doc_id", "source", word_count().alias("size")
        ).distinct()
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    sources = materialize(sizes.select("source", _source_key()).distinct())
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("place") % len(weights)).cast("int")
    )
    return number_rows(sources, ["source_key"], "place", first=0).select(
        "source", weight.alias("weight")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, size_ratio: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return the per-source word targets and the total word budget, redistributing any shortfall by weight."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sizes.groupBy(_source_key(), "source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "supply": F.col("source_size") * max_epochs,
            }
        )
    )
    budget = float(size_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0))
    # Water-filling: sources are exhausted in order of supply / weight. Assuming all earlier sources are
    # exhausted gives a candidate level (words per unit weight) for each; the true level is the maximum.
    cumulative = running_totals(
        sources.filter("weight > 0").withColumn("lasts", F.expr("supply / weight")),
        by=[],
        order=["lasts", "source_key"],
        running={"supplied": "supply", "weighed": "weight"},
        overall={"all_weights": "weight"},
    )
    candidate_levels = (budget - F.expr("supplied - supply")) / F.expr(
        "greatest(all_weights - weighed, 0) + weight"
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    return (
        sources.withColumn(
            "target", F.least(F.col("supply").cast("double"), F.col("weight") * level)
        ),
        budget,
    )


def _allocate_block_quotas(
    targets: DataFrame, budget: float, block_size: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate blocks by descending quotient, breaking ties by source, and count them per shard and source."""
    candidate_blocks = (
        targets.filter("target > 0")
        .withColumn("last_block", F.expr(f"(supply - 1) DIV {block_size}"))
        .withColumn(
            "run", F.expr(f"explode(sequence(0L, last_block, {CLAIMS_PER_ROW}L))")
        )
        .repartition(shuffle_partitions(targets.sparkSession), "source_key", "run")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(run, least(run + {CLAIMS_PER_ROW - 1}, last_block)))"
            ),
        )
        .selectExpr(
            "source_key",
            "source",
            "block",
            "-weight / (2 * block + 1) AS minus_quotient",
            f"least({block_size}, supply - block * {block_size}) AS words",
        )
    )
    return (
        running_totals(
            candidate_blocks,
            [],
            ["minus_quotient", "source_key"],
            {"seat": "1", "filled": "words"},
        )
        .filter(F.expr("filled - words / 2") <= budget)
        .groupBy(
            F.expr(f"(seat - 1) DIV {blocks_per_shard} AS shard"),
            "source_key",
            "source",
        )
        .agg(F.min("block").alias("first_block"), F.count("*").alias("quota"))
    )


def _select_blocks(
    sizes: DataFrame, quotas: DataFrame, max_epochs: int, block_size: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into blocks across epochs and return the spans in allocated blocks."""
    keyed_docs = sizes.filter("size > 0").select(
        "*", _source_key(), F.xxhash64(F.lit(seed), ROW_KEY).alias("draw")
    )
    doc_offsets = running_totals(
        keyed_docs,
        ["source_key"],
        ["draw", "doc_id"],
        {"ring_end": "size"},
        {"ring_size": "size"},
    )
    first_block = F.pmod(
        F.xxhash64(F.lit(seed), "source_key"),
        F.expr(f"(ring_size - 1) DIV {block_size} + 1"),
    )
    # Repartition before exploding, since a few quota rows expand into every block in the mix.
    repartitioned = quotas.repartition(
        sizes.sparkSession.sparkContext.defaultParallelism, "shard", "source_key"
    )
    allocated_blocks = repartitioned.selectExpr(
        "shard",
        "source_key",
        "explode(sequence(first_block, first_block + quota - 1)) block",
    )
    return (
        doc_offsets.withColumn(
            "lap", F.explode(F.sequence(F.lit(0), F.lit(max_epochs)))
        )
        .withColumn(
            "origin",
            F.expr("ring_end - size + lap * ring_size") - first_block * block_size,
        )
        .selectExpr(
            "*",
            "greatest(origin, 0) AS low",
            f"least(origin + size, {max_epochs} * ring_size) AS high",
        )
        .filter("low < high")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(low DIV {block_size}, (high - 1) DIV {block_size}))"
            ),
        )
        .withColumn("low", F.expr(f"greatest(low, block * {block_size})"))
        .withColumn("high", F.expr(f"least(high, (block + 1) * {block_size})"))
        .selectExpr(
            "source_key",
            "block",
            "source",
            ROW_KEY,
            "low - origin AS first_word",
            "high - low AS n_words",
        )
        .join(allocated_blocks.hint("merge"), ["source_key", "block"])
        .select(
            "shard",
            "source",
            "block",
            f"{ROW_KEY}.doc_id",
            "first_word",
            "n_words",
            ROW_KEY,
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a training mix.

    ``targets`` has one row per source, and ``quotas`` holds the block count per shard and source.
    ``pieces`` lists the document spans in each block: ``n_words`` words from the zero-based offset ``first_word``.
    """

    sizes: DataFrame
    targets: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document with its source's ``source_size`` and ``target`` and its sampled word count (``taken``)."""
        sampled_words = self.pieces.groupBy(ROW_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        targets = self.targets.select("source_key", "source_size", "target")
        with_targets = join_lookups(
            self.sizes.select("*", _source_key()),
            {"source_key": targets},
            spread_by=ROW_KEY,
        )
        return (
            with_targets.join(sampled_words, ROW_KEY, "left")
            .fillna(0, "taken")
            .drop("source_key")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as whole rows of ``docs``, replicated according to the plan.

        Copy counts are rounded for the two partially sampled documents at each source's boundaries.
        """
        copy_counts = (
            self.per_document()
            .filter("taken > 0")
            .withColumn("copies", F.round(F.expr("taken / size")))
        )
        return replicate_rows(docs, copy_counts, _CONTENT_COLUMNS)


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_size: int = 256,
    blocks_per_shard: int = 65_536,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, sampling each word at most ``max_epochs`` times.

    ``sizes`` comes from ``compute_document_sizes``, and ``weights`` has ``source`` and ``weight`` columns.
    Neither the set of sources nor a source's documents are ever collected into a single task. Only
    a source's last available block can be shorter than ``block_size``.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts
    contribute nothing. Rows are deduplicated by id, source and text. Tied quotients go to the source
    that sorts first. Other columns are ignored, and empty input produces an empty mix.
    """
    if volume < 0 or min(max_epochs, block_size, blocks_per_shard) < 1:
        raise ValueError(
            "volume must not be negative, and epochs, block size and shard size must be at least 1."
        )
    targets, budget = _compute_source_targets(sizes, weights, volume, max_epochs)
    quotas = materialize(
        _allocate_block_quotas(targets, budget, block_size, blocks_per_shard)
    )
    return MixPlan(
        sizes,
        targets,
        quotas,
        _select_blocks(sizes, quotas, max_epochs, block_size, seed),
    )
