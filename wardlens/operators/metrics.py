"""Exact classification and regression metrics, computed for any number of models in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import ratio_or_zero
from wardlens.operators.ordering import running_totals
from wardlens.operators.shaping import (
    explode_records,
    record,
    summary_rows,
    with_global_aggregates,
)


def class_counts(label: str) -> list[Column]:
    """Return ``positives`` and ``negatives`` aggregates for a binary label, the input to the classification metrics."""
    return [
        F.expr(f"count_if(`{label}` = 1) AS positives"),
        F.expr(f"count_if(`{label}` = 0) AS negatives"),
    ]


def confusion_counts(predicted_positive: str) -> dict[str, Column]:
    """Return ``tp, fp, tn, fn`` aggregates over class counts, given the SQL condition for a positive prediction."""
    cells = {
        "tp": "positives, 0",
        "fp": "negatives, 0",
        "tn": "0, negatives",
        "fn": "0, positives",
    }
    return {
        name: F.expr(f"coalesce(sum(IF({predicted_positive}, {branches})), 0)")
        for name, branches in cells.items()
    }


def _precision_recall_f1(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(F.col(tp_col), F.expr(f"{tp_col} + {fp_col}")),
        "recall": ratio_or_zero(F.col(tp_col), F.expr(f"{tp_col} + {fn_col}")),
        "f1": ratio_or_zero(
            F.expr(f"2 * {tp_col}"), F.expr(f"2 * {tp_col} + {fp_col} + {fn_col}")
        ),
    }


def with_precision_recall_f1(confusion_df: DataFrame) -> DataFrame:
    """Add ``precision, recall, f1`` to rows of confusion counts; 0 where undefined."""
    return confusion_df.withColumns(_precision_recall_f1("tp", "fp", "fn"))


def threshold_sweep(counts_df: DataFrame, thresholds: Sequence[Decimal]) -> DataFrame:
    """Compute confusion counts and metrics for ``score >= threshold`` at each threshold, from class counts per score.

    ``is_best`` marks the highest F1, breaking ties by the lowest threshold. No row is marked if every F1 is 0.
    """
    threshold_records = (
        record(
            threshold=F.expr(f"CAST({threshold} AS decimal(3,2))"),
            **confusion_counts(f"score >= {threshold}"),
        )
        for threshold in thresholds
    )
    metrics_df = with_precision_recall_f1(summary_rows(counts_df, threshold_records))
    with_best_df = with_global_aggregates(
        metrics_df, best=F.expr("min_by(threshold, (-f1, threshold))")
    )
    return with_best_df.withColumn(
        "is_best", F.expr("threshold = best AND f1 > 0")
    ).drop("best")


def classification_report(
    counts_df: DataFrame, predicted_positive: str, class_names: tuple[str, str]
) -> DataFrame:
    """Return support, prediction counts and metrics for classes 0 and 1, then their macro and weighted averages."""
    confusion_df = counts_df.agg(
        *(
            cell.alias(name)
            for name, cell in confusion_counts(predicted_positive).items()
        )
    )
    neg_metrics = _precision_recall_f1("tn", "fn", "fp")
    pos_metrics = _precision_recall_f1("tp", "fp", "fn")
    negatives = F.expr("tn + fp")
    positives = F.expr("fn + tp")
    total = F.expr("tn + fp + fn + tp")
    macro_avg = {
        metric: (neg_metrics[metric] + pos_metrics[metric]) / 2
        for metric in pos_metrics
    }
    weighted_avg = {
        metric: ratio_or_zero(
            neg_metrics[metric] * negatives + pos_metrics[metric] * positives, total
        )
        for metric in pos_metrics
    }

    def build_row(
        name: str, pred_0: str, pred_1: str, metrics: dict[str, Column]
    ) -> Column:
        support = F.expr(f"{pred_0} + {pred_1}")
        return record(
            class_name=name,
            support=support,
            predicted_0=F.expr(pred_0),
            predicted_1=F.expr(pred_1),
            **metrics,
        )

    report_rows = [
        build_row(class_names[0], "tn", "fp", neg_metrics),
        build_row(class_names[1], "fn", "tp", pos_metrics),
        build_row("macro avg", "tn + fn", "fp + tp", macro_avg),
        build_row("weighted avg", "tn + fn", "fp + tp", weighted_avg),
    ]
    return confusion_df.select(
        explode_records(report_rows),
        ratio_or_zero(F.expr("tn + tp"), total).alias("accuracy"),
    )


def ranking_metrics(counts_df: DataFrame, by: str) -> DataFrame:
    """Compute ROC AUC and step-wise average precision per group, from class counts per distinct ``score``.

    Scores are not binned or interpolated, and ties get half credit, so the order of tied rows does not matter.
    Materialize ``counts_df`` if it is costly to recompute.
    """
    sortable_df = counts_df.withColumn("_lowness", -F.col("score"))
    cumulative_df = running_totals(
        sortable_df, [by], ["_lowness"], {"tp": "positives", "fp": "negatives"}
    )
    return cumulative_df.groupBy(by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.expr(
            "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
        F.expr(
            "try_divide(sum(positives * (tp / (tp + fp))), sum(positives)) AS average_precision"
        ),
    )


def regression_errors(
    actual: str, predicted: str, weighted: tuple[str, str] | None = None
) -> dict[str, Column]:
    """Return ``mae, rmse, r2`` aggregates. ``r2`` is null for a constant target.

    For pre-aggregated rows, ``weighted`` names the row count column and the overall mean of ``actual``.
    Values are centred on that mean to avoid losing precision when they are large.
    """
    weight, actual_mean = weighted or ("1", None)

    def mean_sql(term: str) -> str:
        return f"(sum({weight} * double({term})) / sum({weight}))"

    mse = mean_sql(f"pow({predicted} - {actual}, 2)")
    variance = (
        mean_sql(f"pow({actual} - {actual_mean}, 2)")
        if weighted
        else f"var_pop({actual})"
    )
    return {
        "mae": F.expr(mean_sql(f"abs({predicted} - {actual})")),
        "rmse": F.expr(f"sqrt({mse})"),
        "r2": F.expr(
            f"IF(min({actual}) < max({actual}), 1 - try_divide({mse}, {variance}), NULL)"
        ),
    }
