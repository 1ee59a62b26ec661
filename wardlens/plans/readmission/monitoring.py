"""Monitoring for the saved readmission model: calibration, fairness and feature drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import finite_or_null, percent
from wardlens.functions.clinical import age_group, assign_band
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.ordering import running_totals
from wardlens.operators.shaping import (
    explode_records,
    label_rows,
    record,
    with_global_aggregates,
)
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.plans.readmission.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    label_complete_admissions,
)
from wardlens.plans.readmission.labels import LABEL
from wardlens.plans.readmission.risk import (
    RISK_TIERS,
    distinct_requests,
    load_or_fit_risk_model,
)
from wardlens.sources.scratch import materialize

ALERT_PROBABILITY = 0.5
AUDITED_ATTRIBUTES = ("gender", "age_group", "insurance_provider")
# Lower bound on bucket fractions, which keeps the PSI logarithm finite for empty buckets.
MIN_BUCKET_FRACTION = 0.0001


def _score_admissions(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Return the label, ``probability`` and audited ``attributes`` per complete admission; empty without a model."""
    model = load_or_fit_risk_model(spark, data_dir, out_dir)
    labelled = label_complete_admissions(read_clean_admissions(spark, data_dir))
    encoded = model.codes.encode(
        labelled.withColumn("attributes", F.struct(*AUDITED_ATTRIBUTES)), "source_row"
    )
    scored = encoded.fillna(0, list(CATEGORICAL_FEATURES)).select(
        LABEL, "attributes", model.probability().alias("probability")
    )
    return scored.filter(F.lit(model.logistic is not None))


def calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed readmission rates per risk tier, including empty tiers; empty for empty input."""
    tier_stats = scored.groupBy(
        assign_band("probability", RISK_TIERS).alias("risk_tier")
    ).agg(
        F.count("*").alias("admissions"),
        F.sum(LABEL).alias("readmitted"),
        F.avg("probability").alias("predicted"),
    )
    tiers = label_rows(
        scored.sparkSession, list(RISK_TIERS), "risk_tier", "tier_order", first=1
    )
    all_tier_stats = tiers.join(F.broadcast(tier_stats), "risk_tier", "left").fillna(
        0, ["admissions", "readmitted"]
    )
    observed_rate = F.try_divide("readmitted", "admissions")
    return (
        with_global_aggregates(all_tier_stats, total=F.sum("admissions"))
        .filter("total > 0")
        .select(
            *tiers.columns,
            "admissions",
            "readmitted",
            percent(F.col("admissions"), F.col("total")).alias("pct_of_admissions"),
            F.col("predicted").alias("mean_probability"),
            observed_rate.alias("observed_rate"),
            (F.col("predicted") - observed_rate).alias("calibration_gap"),
        )
    )


def fairness(scored: DataFrame) -> DataFrame:
    """Compute confusion matrix metrics per attribute and category, with recall and FPR gaps to the overall rates."""
    predicted_positive = F.col("probability") > ALERT_PROBABILITY
    readmitted = F.col(LABEL) == 1
    groups = explode_records(
        record(attribute=name, category=F.col("attributes")[name])
        for name in AUDITED_ATTRIBUTES
    )
    counts = materialize(
        scored.select(groups, "probability", LABEL)
        .groupBy("attribute", "category")
        .agg(
            F.count("*").alias("admissions"),
            F.count_if(readmitted).alias("readmitted"),
            F.count_if(predicted_positive & readmitted).alias("tp"),
            F.count_if(predicted_positive & ~readmitted).alias("fp"),
            F.count_if(~predicted_positive & ~readmitted).alias("tn"),
            F.count_if(~predicted_positive & readmitted).alias("fn"),
        )
    )
    # Every row is counted once per attribute, so summing across attributes does not change the overall rates.
    overall_rates = counts.selectExpr(
        "try_divide(sum(tp), sum(tp + fn))", "try_divide(sum(fp), sum(fp + tn))"
    ).first()
    recall = F.expr("try_divide(tp, tp + fn)")
    false_positive_rate = F.expr("try_divide(fp, fp + tn)")
    return counts.withColumns(
        {
            "alert_rate": F.expr("(tp + fp) / admissions"),
            "precision": F.expr("try_divide(tp, tp + fp)"),
            "recall": recall,
            "false_positive_rate": false_positive_rate,
            "recall_gap": recall - F.lit(overall_rates[0]),
            "false_positive_gap": false_positive_rate - F.lit(overall_rates[1]),
        }
    )


def _unpivot_features(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, holding a categorical ``text`` or a finite ``number``."""
    categorical = (
        record(feature=name, text=F.col(name), number=F.lit(None).cast("double"))
        for name in CATEGORICAL_FEATURES
    )
    numeric = (
        record(
            feature=name,
            text=F.lit(None).cast("string"),
            number=finite_or_null(F.col(name)),
        )
        for name in NUMERIC_FEATURES
    )
    return df.select(*extra_cols, explode_records([*categorical, *numeric]))


def _deciles(value_counts: DataFrame) -> dict[str, list[float]]:
    """Compute exact deciles per numeric feature: the lowest values whose cumulative frequency reaches 10%, ..., 90%."""
    numeric_counts = value_counts.filter(all_not_null_sql("number"))
    cumulative = running_totals(
        numeric_counts, ["feature"], ["number"], {"up_to": "count"}, {"size": "count"}
    )
    candidates = cumulative.withColumn("tenth", F.expr("explode(sequence(1, 9))"))
    deciles = defaultdict(list)
    for row in candidates.filter(
        "10 * (up_to - count) < tenth * size AND tenth * size <= 10 * up_to"
    ).collect():
        deciles[row.feature].append(row.number)
    return deciles


def _bucket(deciles: Mapping[str, Sequence[float]]) -> Column:
    """Bucket categories by their text and numeric values by the count of deciles below them; null if missing."""
    numeric_buckets = (
        F.when(
            F.col("feature") == name,
            sum((F.col("number") > edge).cast("int") for edge in edges).cast("string"),
        )
        for name, edges in deciles.items()
    )
    return F.coalesce("text", *numeric_buckets).alias("bucket")


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (
        F.greatest(fraction, F.lit(MIN_BUCKET_FRACTION))
        for fraction in (actual, expected)
    )
    return (actual - expected) * F.log(actual / expected)


def feature_drift(training_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) for each month's requests against the training data.

    Missing values and unseen categories share one bucket.
    """
    value_counts = materialize(
        _unpivot_features(training_df).groupBy("feature", "text", "number").count()
    )
    training_size = (
        value_counts.filter(F.col("feature") == FEATURES[0])
        .agg(F.sum("count"))
        .first()[0]
        or 1
    )
    bucket = _bucket(_deciles(value_counts))
    baseline = value_counts.groupBy("feature", bucket).agg(
        (F.sum("count") / training_size).alias("trained")
    )
    psi_if_empty = F.sum(_psi_term(F.lit(0.0), F.col("trained")))
    baseline_totals = baseline.groupBy("feature").agg(
        F.count("*").alias("buckets"), psi_if_empty.alias("all_unasked")
    )

    month = F.expr(
        "format_string('%04d-%02d', year(requested_at), month(requested_at)) AS request_month"
    )
    request_values = _unpivot_features(
        requests.withColumn("age_group", age_group("age")), month
    )
    matched_bucket = F.when(
        F.col("feature").isin(*NUMERIC_FEATURES) | F.isnotnull("trained"),
        F.col("bucket"),
    )
    request_counts = materialize(
        request_values.groupBy("request_month", "feature", bucket)
        .count()
        .join(baseline, ["feature", "bucket"], "left")
        .groupBy("request_month", "feature", matched_bucket.alias("bucket"), "trained")
        .agg(F.sum("count").alias("count"))
    )
    monthly_totals = request_counts.groupBy("request_month", "feature").agg(
        F.sum("count").alias("requests")
    )
    # PSI of training buckets with no requests in a month: treat all as empty, then subtract those with requests.
    empty_bucket_psi = F.when(
        F.count("trained") < F.col("buckets"), F.col("all_unasked") - psi_if_empty
    ).otherwise(0.0)
    return (
        request_counts.join(
            monthly_totals.join(F.broadcast(baseline_totals), "feature"),
            ["request_month", "feature"],
        )
        .groupBy("request_month", "feature", "requests", "buckets", "all_unasked")
        .agg(
            F.expr("sum(IF(bucket IS NULL, count, 0)) AS unmatched_requests"),
            (
                F.sum(_psi_term(F.expr("count / requests"), F.col("trained")))
                + empty_bucket_psi
            ).alias("stability_index"),
        )
        .drop("buckets", "all_unasked")
    )


def readmission_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how much the saved model overestimates the observed readmission rate in each risk tier."""
    return calibration(_score_admissions(spark, data_dir, out_dir))


def readmission_fairness_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the saved model's recall and false positive rate across genders, age groups and insurers."""
    return fairness(_score_admissions(spark, data_dir, out_dir))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly per-feature drift between scoring requests and the training data."""
    training_df = read_clean_admissions(spark, data_dir).filter(
        all_not_null_sql(*FEATURES)
    )
    return feature_drift(training_df, distinct_requests(spark, data_dir))
