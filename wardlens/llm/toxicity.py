"""Toxic passage detection using maximal-scoring segments of token log-odds.

Tokens that are significantly more frequent in toxic documents are scored by their log-odds under a
Dirichlet prior; all other tokens get a small negative score. A single linear scan finds every maximal
segment (Ruzzo and Tompa, 1999). In a clean text of n tokens, about ``rate * n * exp(-decay * s)``
segments reach score s (Karlin and Altschul, 1990). This extreme-value distribution, fitted on clean
documents, gives each passage a length-adjusted p-value. The p-values are combined into the document score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.identity import unique_column_name
from wardlens.llm.tasks import batch_column, flat_map_rows
from wardlens.llm.words import HASH_BASE, Words, text_or_empty, utf8, window_hashes
from wardlens.sources.scratch import materialize, stage

THRESHOLD = 0.7
# Stems are approximated by a fixed-length byte prefix, which a token's inflections share.
STEM_BYTES = 4
# Minimum log-odds and likelihood-ratio (G-test) statistic for a term to be included in the lexicon.
MIN_LOG_ODDS, MIN_G_STATISTIC = 1.5, 12.0
SKETCH_SIZE, SKETCH_WINDOW = 4, 5

_PASSAGES_SCHEMA = (
    "n_tokens long, passages array<struct<start: int, stop: int, log_odds: double>>"
)


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal segment, in linear time.

    ``hits`` holds a (position, score) pair for each positive score, in ascending position order.
    Every other position scores ``background``.
    """
    # Each entry also stores the cumulative score before and after the segment, and the index of the
    # nearest earlier entry with a lower starting total.
    segments: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, 0
    for position, score in hits:
        first, start_total = position, (
            total + background * (position - prev_position - 1) if segments else 0.0
        )
        total = start_total + score
        prev_position = position
        lower_idx = len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx][2] >= start_total:
                lower_idx = segments[lower_idx][4]
            if lower_idx < 0 or segments[lower_idx][3] >= total:
                break
            merge_idx = lower_idx
            first, _, start_total, _, lower_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((first, position, start_total, total, lower_idx))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in segments
    ]


def _hash_terms(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token to two 53-bit term IDs: an even one for the full token and an odd one for its stem."""
    return tokens.hashes() >> 12 << 1, tokens.hashes(STEM_BYTES) >> 12 << 1 | 1


def _scan_passages(
    texts: pa.Array, log_odds: pd.Series, background: float
) -> list[tuple[int, list]]:
    tokens = Words.tokens(texts)
    word_idx, stem_idx = map(log_odds.index.get_indexer, _hash_terms(tokens))
    indices = np.where(word_idx >= 0, word_idx, stem_idx)
    scores = log_odds.to_numpy()
    continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.joined, np.uint8) >> 6 == 0b10
    )

    def to_char_offset(byte_offset: int) -> int:
        return int(byte_offset - continuation_offsets.searchsorted(byte_offset))

    results = [(count, []) for count in tokens.counts.tolist()]
    for text_idx, hits in tokens.by_text(np.flatnonzero(indices >= 0)):
        text_offset = to_char_offset(tokens.origins[text_idx])
        for first, last, score in find_maximal_segments(
            zip(hits.tolist(), scores[indices[hits]].tolist()), background
        ):
            start = to_char_offset(tokens.starts[first])
            stop = to_char_offset(tokens.stops[last])
            results[text_idx][1].append(
                (start - text_offset, stop - text_offset, score)
            )
    return results


@dataclass(frozen=True)
class Lexicon:
    """Per-term log-odds and a background score. Unlisted tokens fall back to their stem, then to the background."""

    log_odds: pd.Series
    background: float

    def score_of(self, token: str) -> float:
        """Return a single token's contribution to a passage score."""
        ((_, passages),) = _scan_passages(
            pa.array([token]), self.log_odds, self.background
        )
        return passages[0][2] if passages else self.background

    def scan(self, spark: SparkSession) -> Column:
        """Return a column with the token count and maximal segments of ``text``, with spans in code points."""
        lexicon_bc = spark.sparkContext.broadcast((self.log_odds, self.background))
        return batch_column(
            lambda texts: _scan_passages(texts, *lexicon_bc.value),
            _PASSAGES_SCHEMA,
            text_or_empty(),
        )


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value distribution of segment scores in clean text, with the significance level for passages."""

    rate: float
    decay: float
    significance: float

    @classmethod
    def fit(cls, clean_df: DataFrame, significance: float) -> NullDistribution:
        """Fit the exponential tail to the segments in ``scan``, adding one pseudo-segment in case there are none."""
        n_tokens, n_segments, total_excess = clean_df.selectExpr(
            "coalesce(sum(scan.n_tokens), 0) + 1",
            "coalesce(sum(size(scan.passages)), 0) + 1",
            f"coalesce(sum(aggregate(scan.passages, 0D, (sum, p) -> sum + p.log_odds - {MIN_LOG_ODDS})), 0) + 1",
        ).first()
        # The decay rate is 1 for true log-odds of independent tokens, and lower for bursty tokens.
        decay = min(1.0, n_segments / total_excess)
        return cls(
            n_segments / n_tokens * math.exp(decay * MIN_LOG_ODDS), decay, significance
        )

    def surprise(self, scan: Column, log_odds: Column) -> Column:
        """Return the negative log p-value of a segment score for a clean text of the same length."""
        log_expected = F.log(self.rate * scan["n_tokens"]) - self.decay * log_odds
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def significant(self, scan: Column) -> Column:
        """Return the statistically significant passages, each with an added ``surprise`` field."""
        scored = F.transform(
            scan["passages"],
            lambda p: p.withField("surprise", self.surprise(scan, p.log_odds)),
        )
        return F.filter(scored, lambda p: p.surprise >= -math.log(self.significance))

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the significant passages' total surprise, falling back to the top-scoring passage."""
        total_surprise = F.aggregate(
            self.significant(scan), F.lit(0.0), lambda acc, p: acc + p.surprise
        )
        return F.log1p(
            F.greatest(
                total_surprise,
                self.surprise(scan, F.array_max(scan["passages"]["log_odds"])),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and the logistic calibration that maps evidence to a probability."""

    lexicon: Lexicon
    law: NullDistribution
    intercept: float
    slope: float

    def _probability(self, scan: Column) -> Column:
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.law.evidence(scan)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` per row, without a shuffle.

        Null or empty text gets no passages and the minimum score. Each row is scored independently on
        its full text, so duplicate rows and null IDs pass through. Other columns are ignored.
        """
        scan = F.col("scan")
        return docs.select(
            "doc_id", self.lexicon.scan(docs.sparkSession).alias("scan")
        ).select(
            "doc_id",
            self._probability(scan).alias("score"),
            self.law.significant(scan).alias("passages"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        scan_col = unique_column_name(docs, "scan")
        # Wrapping the scan in explode keeps the optimizer from duplicating it in the filter.
        scanned_df = docs.withColumn(
            scan_col, F.explode(F.array(self.lexicon.scan(docs.sparkSession)))
        )
        return scanned_df.where(self._probability(F.col(scan_col)) < threshold).drop(
            scan_col
        )


def _compute_minhash_signatures(texts: pa.Array) -> list[list[int]]:
    """Compute a short MinHash signature per text. Near-duplicates almost always share at least one value."""
    words = Words(
        [
            text + b" ." * (SKETCH_WINDOW - len(text.split(None, SKETCH_WINDOW)))
            for text in texts.to_pylist()
        ]
    )
    hashes = words.hashes()
    starts = np.flatnonzero(words.fits(SKETCH_WINDOW))
    permutations = (
        window_hashes(hashes, SKETCH_WINDOW, HASH_BASE + 2 * i)[starts]
        for i in range(SKETCH_SIZE)
    )
    text_offsets = starts.searchsorted(words.bounds[:-1])
    return np.column_stack(
        [np.minimum.reduceat(permutation, text_offsets) for permutation in permutations]
    ).tolist()


def _prepare_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would make harmless rare words look toxic."""
    valid_labels = labels.where("toxic IS NOT NULL").selectExpr(
        "doc_id", "CAST(toxic AS INT) = 1 AS toxic"
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(2**63)
    # Pre-filter to about twice the sample size to keep the sort small.
    candidates = valid_labels.where(sample_key * valid_labels.count() < 2 * max_rows)
    sample = (
        candidates.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    texts = stage(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .withColumn(
            "sketch", batch_column(_compute_minhash_signatures, "array<long>", utf8())
        )
    )
    deduplicated_ids = (
        texts.select("doc_id", "toxic", F.posexplode("sketch"))
        .groupBy("toxic", "pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .where(F.col("count") >= SKETCH_SIZE)
    )
    return texts.join(
        F.broadcast(materialize(deduplicated_ids.select("doc_id"))), "doc_id"
    ).select("text", "toxic")


def _distinct_terms(texts: pa.Array, toxic: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms of each text, paired with that text's label."""
    tokens = Words.tokens(texts)
    pairs = pd.unique(
        np.concatenate(
            [terms * len(texts) + tokens.owners for terms in _hash_terms(tokens)]
        )
    )
    return pairs // len(texts), toxic.to_numpy(zero_copy_only=False)[pairs % len(texts)]


def _fit_lexicon(
    term_counts: DataFrame, totals: tuple[int, int], prior: float, max_terms: int
) -> Lexicon:
    """Fit term log-odds with ``prior`` pseudo-counts, split by class share so that no evidence gives log-odds 0."""
    total_toxic, total_clean = totals
    if not (total_toxic and total_clean):
        return Lexicon(pd.Series([], pd.Index([], "int64"), float), 0.0)
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic = F.col("in_toxic")
    clean = F.col("in_clean")
    log_odds = F.log((toxic / base_rate + prior) / (clean / (1 - base_rate) + prior))

    def deviance(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0,
            2 * count * F.log(F.try_divide(count, (toxic + clean) * expected_rate)),
        ).otherwise(0)

    top_terms = (
        term_counts.withColumns(
            {
                "log_odds": log_odds,
                "g": deviance(toxic, base_rate) + deviance(clean, 1 - base_rate),
            }
        )
        .where(f"log_odds >= {MIN_LOG_ODDS} AND g >= {MIN_G_STATISTIC}")
        .orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .toArrow()
        .to_pandas()
    )
    words = top_terms[top_terms.term % 2 == 0]
    background_toxic = 1 - words.in_toxic.sum() / (total_toxic + prior)
    background_clean = 1 - words.in_clean.sum() / (total_clean + prior)
    return Lexicon(
        top_terms.set_index("term").log_odds,
        min(0.0, math.log(background_toxic / background_clean)),
    )


def _fit_platt_scaling(
    evidence_counts: list[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit Platt scaling to (evidence, label, count) rows. Smoothed targets keep the fit finite on separable data."""
    evidence, toxic, count = np.array(evidence_counts, float).reshape(-1, 3).T
    n_toxic = count @ toxic
    n_clean = count @ (1 - toxic)
    target = np.where(toxic == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones_like(evidence), evidence])

    def loss(coefs: np.ndarray) -> float:
        return count @ (np.logaddexp(0, design @ coefs) - target * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(100):
        fitted = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T @ (
            design * (count * fitted * (1 - fitted))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (count * (target - fitted)))
        coefs = min(
            (coefs + step / 2**n_halvings for n_halvings in range(20)), key=loss
        )
    if coefs[1] < 0:
        return math.log((n_toxic + 1) / (n_clean + 1)), 0.0
    return float(coefs[0]), float(coefs[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 200_000,
    max_terms: int = 100_000,
    prior: float = 4.0,
    significance: float = 0.01,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic``: 1 or 0).

    At most ``max_training_rows`` labels are sampled by a hash of the ID, and the lexicon holds at
    most ``max_terms`` terms. These two limits bound all broadcast and collected data. Calibration
    uses leave-one-out counts, so training texts are scored as unseen texts would be.

    Null labels are ignored, and an ID with conflicting labels is treated as toxic. Unless both
    classes are present, every text gets the same score, which is 0.5 if there are no labels at all.
    """
    spark = docs.sparkSession
    texts = _prepare_training_texts(docs, labels, max_training_rows)
    term_counts = stage(
        flat_map_rows(texts, _distinct_terms, "term long, toxic boolean")
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
    )
    totals = tuple(
        term_counts.where("term % 2 = 0")
        .agg(F.sum("in_toxic"), F.sum("in_clean"))
        .first()
    )

    def scan_leave_one_out(toxic: bool, count_col: str) -> DataFrame:
        adjusted_counts = term_counts.where(F.col(count_col) > 0).withColumn(
            count_col, F.col(count_col) - 1
        )
        scan = _fit_lexicon(adjusted_counts, totals, prior, max_terms).scan(spark)
        return texts.where(F.col("toxic") == toxic).select("toxic", scan.alias("scan"))

    scanned_df = materialize(
        scan_leave_one_out(True, "in_toxic").union(
            scan_leave_one_out(False, "in_clean")
        )
    )
    null_dist = NullDistribution.fit(scanned_df.where("NOT toxic"), significance)
    evidence_df = scanned_df.select(
        F.round(null_dist.evidence(F.col("scan")), 2).alias("evidence"), "toxic"
    )
    platt_coefs = _fit_platt_scaling(
        sorted(evidence_df.groupBy("evidence", "toxic").count().collect())
    )
    return ToxicityModel(
        _fit_lexicon(term_counts, totals, prior, max_terms), null_dist, *platt_coefs
    )
