"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate and mix by source.

Each stage takes the full output of the previous stage, and all but the last preserve the input
columns. See each stage's underlying operator for how it handles null ids, texts and sources,
duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.jobs import SHARDS, held_out, build_production_mix
from wardlens.llm.sharding import balance_shards
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from wardlens.llm.toxicity import fit_toxicity
from wardlens.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    labels = LABELS.read(spark, sf_dir).filter(~held_out())
    return fit_toxicity(DOCUMENTS.read(spark, sf_dir), labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. All texts with no words form a single group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix. A document can appear twice with the same id. Texts with no words are dropped."""
    return build_production_mix(docs).documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to shards balanced by byte size, and return them with ``shard`` and ``slot`` columns."""
    return balance_shards(docs, SHARDS).read()


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_by_source),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *upstream_stages, (_, final_transform) = STAGES
    for _, transform in upstream_stages:
        docs = stage(transform(spark, docs, sf_dir))
    # The final stage writes its own files, so it needs no staging.
    return final_transform(spark, docs, sf_dir)
