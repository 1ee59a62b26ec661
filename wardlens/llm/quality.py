"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

A third of the labelled texts is used to fit candidate rule cutoffs per stratum, ordered from lenient
to strict. The rest is the holdout set, which gives each candidate an exact binomial upper bound on the
combined false rejection rate of all rules. Candidates are tested in order until a bound exceeds the limit.
This fixed-sequence testing, with a Bonferroni correction across strata, makes the limit hold
in all strata simultaneously (Angelopoulos et al., "Learn then Test", 2021).
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.tasks import batch_column, rowwise_column
from wardlens.llm.words import Words, coverage_mask, utf8, window_hashes
from wardlens.operators.lookup import join_lookups
from wardlens.sources.scratch import materialize, stage

REPEAT_WINDOW = 5
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# The ASCII characters that each signal counts.
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
SIGNALS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *COUNTED_CHARACTERS,
)
# SQL expressions over the signals, each a ratio in [0, 1]. A rule rejects a text whose ratio exceeds its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "punctuation": "try_divide(n_punctuation, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}
CUTOFF_STEPS = 1000
# One penalty per candidate: the number of bad texts a cutoff must reject to offset one false rejection.
FALSE_REJECTION_PENALTIES = (4096, 1024, 256, 64, 16, 4)

_STRATUM_KEY = "stratum_key"
# Byte lookup table: row 0 flags non-whitespace UTF-8 start bytes, followed by one row per COUNTED_CHARACTERS entry.
_BYTE_CLASSES = np.array(
    [[byte >> 6 != 0b10 and not bytes([byte]).isspace() for byte in range(256)]]
    + [
        [chr(byte) in characters for byte in range(256)]
        for characters in COUNTED_CHARACTERS.values()
    ],
    np.int64,
)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    starts = np.flatnonzero(words.fits(REPEAT_WINDOW))
    ngram_keys = (
        window_hashes(words.hashes(), REPEAT_WINDOW)[starts] + words.owners[starts]
    )
    starts = starts[pd.Index(ngram_keys).duplicated(keep=False)]
    is_repeated = coverage_mask(len(words.owners), starts, starts + REPEAT_WINDOW)
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))


def _compute_batch_signals(texts: pa.Array) -> list[tuple[int, ...]]:
    def compute_signals(
        text: bytes, n_words: int, n_repeat_words: int
    ) -> tuple[int, ...]:
        lines = list(filter(bytes.strip, text.split(b"\n")))
        word_chars, *char_counts = (
            _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        ).tolist()
        return (
            n_words,
            word_chars,
            len(lines),
            len(lines) - len(set(lines)),
            n_repeat_words,
            *char_counts,
        )

    words = Words(raw_texts := texts.to_pylist())
    return list(
        map(
            compute_signals,
            raw_texts,
            words.counts.tolist(),
            _count_repeated_words(words).tolist(),
        )
    )


def text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, the SIGNALS counts and ``base_failed`` for each row."""
    counts = batch_column(
        _compute_batch_signals, ", ".join(f"{name} long" for name in SIGNALS), utf8()
    )
    return (
        docs.select(
            "doc_id",
            F.col(stratum).alias("stratum"),
            F.xxhash64("text").alias("text_hash"),
            counts.alias("n"),
        )
        .select("doc_id", "stratum", "text_hash", "n.*")
        .withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
    )


def binomial_upper_bound(events: int, trials: int, error_level: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= ``events``) equals ``error_level``."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom_coeffs = np.concatenate(
        [[0.0], np.log((trials - counts[:-1]) / counts[1:]).cumsum()]
    )
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > error_level else (low, rate)
    return high


def _to_cutoff_step(share: str) -> Column:
    """Round a ratio expression up to a step on the cutoff grid, mapping null to 0."""
    return F.expr(
        f"CAST(least(greatest(ceil(({share}) * {CUTOFF_STEPS}), 0), {CUTOFF_STEPS}) AS INT)"
    )


def _propose_cutoff_steps(bad: np.ndarray, good: np.ndarray) -> list[int]:
    """Return a rule's highest-gain cutoff for each penalty, given per-step histograms of bad and good texts."""
    steps = np.arange(CUTOFF_STEPS + 1)
    deviations = steps - np.average(steps, weights=good)
    tail_scale = 1 + math.sqrt(np.average(deviations**2, weights=good))
    # Unseen good texts can fall just beyond the observed range, so assume at least an exponential tail.
    false_rejections = np.maximum(
        good.sum() - good.cumsum(),
        good.sum() * np.exp(-deviations.clip(0) / tail_scale),
    )

    def select_best_step(gain: np.ndarray) -> int:
        near_optimal = np.flatnonzero(gain > gain.max() - 0.5)
        return (
            int(near_optimal[len(near_optimal) // 2])
            if gain.max() > 0.5
            else CUTOFF_STEPS
        )

    return [
        select_best_step(bad.sum() - bad.cumsum() - penalty * false_rejections)
        for penalty in FALSE_REJECTION_PENALTIES
    ]


def _build_cutoff_candidates(
    labelled: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Return each stratum's candidate cutoff ``steps`` for all rules. Only counts per rule and step are collected.

    Each stratum's good texts are compared with bad texts pooled across all strata, since low-quality
    text is similar everywhere and few strata have enough bad examples.
    """
    rule_steps = F.posexplode(F.array(*map(_to_cutoff_step, rules.values()))).alias(
        "rule", "step"
    )
    counts = materialize(
        labelled.select(_STRATUM_KEY, "good", rule_steps)
        .groupBy(_STRATUM_KEY, "good", "rule", "step")
        .count()
    )
    pooled_hist = np.zeros((2, len(rules), CUTOFF_STEPS + 1))
    for good, rule, step, count in (
        counts.groupBy("good", "rule", "step").sum("count").collect()
    ):
        pooled_hist[int(good), rule, step] = count

    def propose_cutoffs(stratum_counts: list[dict]) -> list[tuple[int, ...]]:
        stratum_hist = np.zeros_like(pooled_hist[1])
        for entry in stratum_counts:
            stratum_hist[entry["rule"], entry["step"]] = entry["count"]
        return list(
            zip(
                *map(
                    _propose_cutoff_steps,
                    pooled_hist[0],
                    stratum_hist * pooled_hist[1].sum() / stratum_hist.sum(),
                )
            )
        )

    by_stratum = (
        counts.where("good")
        .groupBy(_STRATUM_KEY)
        .agg(F.expr("collect_list(struct(rule, step, count)) AS own"))
    )
    return materialize(
        by_stratum.select(
            _STRATUM_KEY,
            rowwise_column(propose_cutoffs, "array<array<int>>", "own").alias("steps"),
        )
    )


def _failed_rules(rules: Mapping[str, str], steps: Column) -> Column:
    names = (
        F.when(_to_cutoff_step(ratio) > steps[i], name)
        for i, (name, ratio) in enumerate(rules.items())
    )
    return F.array_compact(F.array(*names))


def _with_stratum_key(signals: DataFrame) -> DataFrame:
    """Add a null-safe join key for the stratum."""
    return signals.withColumn(_STRATUM_KEY, F.to_json(F.struct("stratum")))


@dataclass(frozen=True)
class Cutoffs:
    """Quality rules and their calibrated cutoffs per stratum.

    ``certificates`` has one row per successfully calibrated ``stratum``: its ``steps`` (the rule cutoffs
    in thousandths) and the supporting holdout statistics ``n_good``, ``n_rejected`` and ``upper_bound``.
    """

    rules: Mapping[str, str]
    certificates: DataFrame

    def apply(self, signals: DataFrame) -> DataFrame:
        """Add ``failed_rules``, ``kept`` and ``false_rejection_bound`` (null for uncalibrated strata)."""
        stratum_cutoffs = self.certificates.selectExpr(
            _STRATUM_KEY, "steps", "upper_bound AS false_rejection_bound"
        )
        return (
            join_lookups(
                _with_stratum_key(signals),
                {_STRATUM_KEY: stratum_cutoffs},
                spread_by="doc_id",
            )
            .withColumn("failed_rules", _failed_rules(self.rules, F.col("steps")))
            .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
            .drop(_STRATUM_KEY, "steps")
        )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> Cutoffs:
    """Calibrate per-stratum cutoffs from all ``labels`` (``doc_id``, ``quality``: 1 for good).

    With probability ``1 - error_level``, the false rejection rate among good texts that pass the base
    rule is at most ``max_false_rejection`` in every stratum. Duplicate texts count once, since they
    are not independent samples. Null labels are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_level < 0.5):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and error_level between 0 and 0.5."
        )
    quality_labels = labels.where("quality IS NOT NULL").selectExpr(
        "doc_id", "CAST(quality AS INT) = 1 AS good"
    )
    base_passed = _with_stratum_key(signals.where("NOT base_failed"))
    labelled = materialize(
        base_passed.join(quality_labels, "doc_id").drop("doc_id").distinct()
    )
    is_train = F.pmod("text_hash", F.lit(3)) == 0
    candidates = _build_cutoff_candidates(labelled.where(is_train), rules)

    candidate_steps = (F.col("steps")[i] for i in range(len(FALSE_REJECTION_PENALTIES)))
    rejection_counts = F.array(
        *(
            F.count_if(F.size(_failed_rules(rules, steps)) > 0)
            for steps in candidate_steps
        )
    )
    compute_bound = partial(
        binomial_upper_bound, error_level=error_level / max(candidates.count(), 1)
    )
    certificates = (
        join_lookups(
            labelled.where(~is_train & F.col("good")),
            {_STRATUM_KEY: candidates},
            spread_by="text_hash",
        )
        .groupBy(_STRATUM_KEY, "stratum", "steps")
        .agg(F.count("*").alias("n_good"), rejection_counts.alias("rejected"))
        .select(
            _STRATUM_KEY,
            "stratum",
            "n_good",
            "rejected",
            F.posexplode("steps").alias("rung", "steps"),
        )
        .withColumn("n_rejected", F.get("rejected", "rung"))
        .withColumn(
            "upper_bound",
            rowwise_column(compute_bound, "double", "n_rejected", "n_good"),
        )
        .withColumn(
            "worst_so_far",
            F.max("upper_bound").over(Window.partitionBy(_STRATUM_KEY).orderBy("rung")),
        )
        .where(F.col("worst_so_far") <= max_false_rejection)
        .groupBy(_STRATUM_KEY, "stratum")
        .agg(
            F.max_by(
                F.struct("steps", "n_good", "n_rejected", "upper_bound"), "rung"
            ).alias("strictest")
        )
        .select(_STRATUM_KEY, "stratum", "strictest.*")
    )
    return Cutoffs(rules, materialize(certificates))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """Compute text signals once, calibrate the cutoffs and return each row's signals and pass/fail result.

    Rows are evaluated independently, so duplicate rows and null ids pass through. A null or empty text
    has no words and fails the base rule. A text exactly at a cutoff is kept. Null is treated as a regular
    stratum, and a stratum with too few labels to guarantee the limit falls back to the base rule alone.
    Other columns are ignored, and empty input produces empty output.
    """
    signals = stage(text_signals(docs, stratum))
    return (
        calibrate_cutoffs(signals, labels, max_false_rejection, error_level)
        .apply(signals)
        .drop("text_hash")
    )
