"""Test resilience to problems expected at scale: invalid UTF-8 and lost shuffle output."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA, create_df, sorted_rows, generate_text
from wardlens.llm.chat import (
    conversation_digests,
    format_conversations,
    decode_examples,
)
from wardlens.llm.decontamination import contamination_report
from wardlens.llm.jobs import build_production_mix
from wardlens.llm.quality import text_signals
from wardlens.llm.simhash import drop_near_duplicates, fingerprint
from wardlens.llm.substring_dedup import remove_repeated_passages
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.toxicity import fit_toxicity
from wardlens.session import run_concurrently

# Deliberately malformed: an invalid byte and a truncated multi-byte sequence.
INVALID_UTF8 = b"one \xff two three four five caf\xc3"
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


def create_single_document_df(spark, text_bytes):
    binary_df = create_df(
        spark, [(1, text_bytes, "en")], "doc_id long, text binary, lang string"
    )
    return binary_df.withColumn("text", F.col("text").cast("string"))


def toxicity(docs):
    return fit_toxicity(docs, docs.selectExpr("doc_id", "1 AS toxic")).score(docs)


def contamination(docs):
    return contamination_report(
        docs, docs.filter("doc_id = 1").selectExpr("doc_id AS item_id", "text")
    )


def token_counts(docs):
    return count_tokens(docs).select("n_tokens", "n_whole_tokens")


def chat_digests(docs):
    turns = docs.selectExpr(
        "doc_id % 7 AS conv_id", "doc_id AS turn", "'assistant' AS role", "text"
    )
    return conversation_digests(decode_examples(format_conversations(turns)))


def mixed(docs):
    return build_production_mix(docs).documents(docs)


@pytest.mark.parametrize(
    "operator", [toxicity, contamination, token_counts, chat_digests]
)
def test_character_level_operators_decode_invalid_utf8_as_replacement_characters(
    spark, operator
):
    invalid_result, repaired_result = run_concurrently(
        spark,
        lambda: operator(create_single_document_df(spark, INVALID_UTF8)).collect(),
        lambda: operator(
            create_single_document_df(spark, REPAIRED_TEXT.encode())
        ).collect(),
    )
    assert len(invalid_result) == 1 and invalid_result == repaired_result


def test_byte_level_operators_preserve_invalid_utf8(spark):
    docs = create_single_document_df(spark, INVALID_UTF8)
    assert text_signals(docs).first().n_words == 7
    assert (
        remove_repeated_passages(docs).select(F.col("text").cast("binary")).first().text
        == INVALID_UTF8
    )
    assert (
        docs.select(fingerprint()).first()
        != create_single_document_df(spark, REPAIRED_TEXT.encode())
        .select(fingerprint())
        .first()
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark):
    rows = [(i, generate_text(i % 40, 60), "en", f"source {i % 3}") for i in range(60)]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(5)
    operators = (
        drop_near_duplicates,
        contamination,
        mixed,
        remove_repeated_passages,
        chat_digests,
    )
    results = run_concurrently(
        spark, *(lambda operator=operator: operator(docs) for operator in operators)
    )

    def collect_all():
        return run_concurrently(
            spark,
            *(
                lambda result=result: sorted_rows(result.collect())
                for result in results
            ),
        )

    baseline = collect_all()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert all(baseline) and collect_all() == baseline
