"""Feature importance rankings from prediction contributions, given as one SQL expression per feature."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sql_text import quoted


def _sort_by_magnitude(value_exprs: Mapping[str, str]) -> Column:
    """Build an array of ``feature, value`` structs, sorted by descending absolute value, then by feature name."""
    entries = (
        f"named_struct('smallness', -abs({expr}), 'feature', {quoted(feature)}, 'value', {expr})"
        for feature, expr in value_exprs.items()
    )
    return F.expr(f"sort_array(array({', '.join(entries)}))")


def top_contributions(
    df: DataFrame, key: str, contributions: Mapping[str, str], top_n: int
) -> DataFrame:
    """Return ``key, rank, feature, contribution`` for each row's ``top_n`` contributions, without a shuffle."""
    top_df = df.select(
        key, F.posexplode(F.slice(_sort_by_magnitude(contributions), 1, top_n))
    )
    return top_df.selectExpr(
        key, "pos + 1 AS rank", "col.feature", "col.value AS contribution"
    )


def mean_absolute_ranking(df: DataFrame, contributions: Mapping[str, str]) -> DataFrame:
    """Return ``feature, mean_abs_contribution, importance_rank``, omitting features with no contributions."""
    means = {
        feature: f"avg(abs({contribution}))"
        for feature, contribution in contributions.items()
    }
    ranked_df = df.agg(_sort_by_magnitude(means).alias("features")).select(
        F.posexplode("features")
    )
    return ranked_df.selectExpr(
        "col.feature",
        "col.value AS mean_abs_contribution",
        "pos + 1 AS importance_rank",
    ).dropna()
