"""Jobs that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.decontamination import contamination_report
from wardlens.llm.mixing import (
    MixPlan,
    assign_round_robin_weights,
    compute_document_sizes,
    mix_sources,
)
from wardlens.llm.quality import evaluate_quality
from wardlens.llm.sharding import balance_shards, row_size
from wardlens.llm.simhash import find_near_duplicate_groups
from wardlens.llm.substring_dedup import remove_repeated_passages
from wardlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.toxicity import THRESHOLD, fit_toxicity
from wardlens.llm.url_filter import ALLOW, BLOCK, glob_rule, apply_url_rules, site_rules
from wardlens.llm.words import utf8

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHARDS = 24
CONTEXT_TOKENS = 1024
SITE_RULES = site_rules(
    [
        (ALLOW, "com", "/"),
        (BLOCK, "example.com", "/en/"),
        (ALLOW, "www.example.com", "/en/"),
        (BLOCK, "net", "/es/"),
        (BLOCK, "net", "/fr/"),
    ]
)
# Fallback blocklists for URLs that match no site rule: gambling, adult, drug and ad spam hosts, then non-prose paths.
UNWANTED_HOSTS = (
    "*casino*",
    "*bets.*",
    "*porn*",
    "*adult-*",
    "*pills*",
    "*spam*",
    "ads-*",
    "*.ads-*",
    "ads.*",
)
UNWANTED_PATHS = ("**/wp-admin/**", "**/login", "**/cart", "**.exe", "**.zip")
GLOB_RULES = [
    glob_rule(BLOCK, glob)
    for glob in (
        *UNWANTED_HOSTS,
        *(f"{host}/**" for host in UNWANTED_HOSTS),
        *UNWANTED_PATHS,
    )
]


def held_out() -> Column:
    """Flag the third of the documents whose toxicity labels are held out from training for evaluation."""
    return F.expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")


def build_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    sizes = compute_document_sizes(docs)
    return mix_sources(
        sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the quality rules calibrated for its language."""
    evaluated = evaluate_quality(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *signal_columns,
        "base_failed",
        "kept",
        "failed_rules",
        "false_rejection_bound",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, from a model fit without the holdout labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    scored = fit_toxicity(docs, LABELS.read(spark, data_dir).filter(~held_out())).score(
        docs
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "passages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for the training mix, with its source's size and target."""
    doc_allocations = build_production_mix(
        DOCUMENTS.read(spark, data_dir)
    ).per_document()
    return doc_allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains at least half of a benchmark item, in any order."""
    return contamination_report(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size, then read back each one's shard and slot."""
    sharded = balance_shards(DOCUMENTS.read(spark, data_dir), SHARDS, output_dir).read()
    return sharded.select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the longest matching site ``rule``, else the first matching blocklist ``glob``."""
    evaluated = apply_url_rules(PAGES.read(spark, data_dir), [*SITE_RULES, *GLOB_RULES])
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    rule = F.when(is_site_rule, F.col("rule"))
    glob = F.when(~is_site_rule, F.col("rule"))
    return evaluated.select(
        "page_id", "host", "path", rule.alias("rule"), "verdict", glob.alias("glob")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), tokenizer_path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and the SHA-256 of its remaining text."""
    deduped = remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
