"""End-to-end tests for the jobs and pipeline on sample, edge-case and empty tables."""

from collections import Counter
from functools import partial

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_matches_reference
from tests.llm.corpus import documents, create_df, make_edge_case_documents, split_words
from wardlens.llm import jobs, tables
from wardlens.llm.chat import (
    conversation_digests,
    format_conversations,
    decode_examples,
)
from wardlens.llm.vocabulary import read_tokenizer
from wardlens.session import run_concurrently
from wardlens.sources.scratch import stage


def chat_digests(spark, data_dir):
    return conversation_digests(
        decode_examples(
            format_conversations(tables.CONVERSATIONS.read(spark, data_dir))
        )
    )


JOBS = [
    jobs.quality_rules,
    jobs.toxicity_scores,
    jobs.source_mix,
    jobs.simhash_groups,
    jobs.benchmark_contamination,
    jobs.balanced_shards,
    jobs.url_verdicts,
    jobs.token_counts,
    jobs.substring_dedup,
    chat_digests,
    corpus_pipeline.run,
]


def run_all_jobs(spark, data_dir):
    def run_job(job):
        return stage(job(spark, data_dir))

    return dict(
        zip(JOBS, run_concurrently(spark, *(partial(run_job, job) for job in JOBS)))
    )


@pytest.fixture(scope="module")
def results(spark, sample_data):
    return run_all_jobs(spark, sample_data)


@pytest.fixture(scope="module")
def docs(sample_data):
    labels = pd.read_parquet(tables.LABELS.location(sample_data))
    return pd.read_parquet(tables.DOCUMENTS.location(sample_data)).merge(
        labels, how="left"
    )


@pytest.mark.parametrize(
    "job, statement, columns",
    [
        (jobs.quality_rules, "text_signals", 7),
        (jobs.source_mix, "source_targets", 4),
        (jobs.url_verdicts, "site_rule_matches", 4),
        (jobs.substring_dedup, "repeated_passages", 4),
        (chat_digests, "conversation_digests", 5),
    ],
)
def test_job_output_matches_reference_sql(
    results, sample_data, job, statement, columns
):
    assert_matches_reference(
        results[job].select(*results[job].columns[:columns]), statement, sample_data
    )


def test_quality_filter_keeps_most_good_and_drops_most_bad_documents(results, docs):
    keep_rates = (
        results[jobs.quality_rules]
        .toPandas()
        .merge(docs)
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.3


def test_toxicity_false_positive_rate_and_recall_on_holdout(results, docs):
    holdout_pdf = results[jobs.toxicity_scores].toPandas().merge(docs).query("held_out")
    positive_rates = holdout_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.7


def test_source_totals_are_within_tolerance_of_targets(results):
    source_totals = (
        results[jobs.source_mix]
        .toPandas()
        .groupby("source")
        .agg({"taken": "sum", "target": "first"})
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 256


def test_detects_all_verbatim_benchmark_items(results, docs, sample_data):
    items = pd.read_parquet(tables.BENCHMARK.location(sample_data)).text
    verbatim_ids = {
        row.doc_id
        for row in docs.itertuples()
        if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in results[jobs.benchmark_contamination].where("contaminated").collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )


def test_shard_sizes_are_balanced(results):
    sizes = results[jobs.balanced_shards].toPandas().groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() < 1.02 * sizes.min()


def test_token_counts_match_tokenizers_library(results, docs):
    expected = map(
        len,
        Tokenizer.from_str(read_tokenizer()).encode_batch(
            list(docs.text), add_special_tokens=False
        ),
    )
    assert dict(
        results[jobs.token_counts].select("doc_id", "n_tokens").collect()
    ) == dict(zip(docs.doc_id, expected))


def test_pipeline_output_reflects_every_stage(results):
    def collect_doc_ids(job, condition):
        return {row.doc_id for row in results[job].where(condition).collect()}

    output_df = results[corpus_pipeline.run]
    assert output_df.columns == [*tables.DOCUMENTS.columns, "shard", "slot"]
    id_counts = Counter(row.doc_id for row in output_df.select("doc_id").collect())
    assert set(id_counts.values()) == {1, 2}
    assert not id_counts.keys() & collect_doc_ids(jobs.toxicity_scores, "predicted = 1")
    assert not id_counts.keys() & collect_doc_ids(
        jobs.benchmark_contamination, "contaminated"
    )
    fingerprints = dict(
        results[jobs.simhash_groups].select("doc_id", "fingerprint").collect()
    )
    assert (
        len({fingerprints[doc_id] for doc_id in id_counts})
        == len(id_counts)
        > len(fingerprints) / 2
    )


def test_all_stages_handle_edge_case_rows(spark, sample_data):
    df = input_df = documents(spark, make_edge_case_documents())
    for _, transform in corpus_pipeline.STAGES[:-1]:
        df = stage(transform(spark, df, sample_data))
        assert df.columns == input_df.columns
    output_df = corpus_pipeline.STAGES[-1][1](spark, df, sample_data)
    assert {row[:4] for row in output_df.collect()} == {
        row for row in make_edge_case_documents() if split_words(row[1])
    }


def test_empty_input_returns_empty_output_with_same_schema(spark, results, tmp_path):
    for table in (
        tables.DOCUMENTS,
        tables.LABELS,
        tables.BENCHMARK,
        tables.PAGES,
        tables.CONVERSATIONS,
    ):
        create_df(spark, [], table.schema).write.parquet(table.location(tmp_path))
    for job, result_df in run_all_jobs(spark, str(tmp_path)).items():
        assert result_df.isEmpty() and result_df.dtypes == results[job].dtypes
