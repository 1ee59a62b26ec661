"""Ordinal encoding of categorical features, with a stored mapping so that new data matches the training data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sql_text import map_literal
from wardlens.operators.lookup import join_lookups
from wardlens.operators.ordering import number_rows_by_group
from wardlens.operators.profiling import value_counts
from wardlens.sources.scratch import materialize


class CategoryCodes:
    """Ordinal encoder that maps each feature's categories to zero-based indices in code point order.

    Small mappings are inlined as map literals; larger ones are applied with a join.
    """

    MAX_INLINED = 500

    def __init__(self, features: Sequence[str], categories: DataFrame):
        """``categories`` has the columns ``feature, category, row_count`` and should be materialized."""
        self.features = features
        self.categories = categories.select("feature", "category", "row_count")

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> CategoryCodes:
        """Find the categories of all features in one pass."""
        return cls(
            features,
            materialize(
                value_counts(df, features).toDF("feature", "category", "row_count")
            ),
        )

    @cached_property
    def table(self) -> DataFrame:
        """The lookup table, with columns ``feature, category, code, row_count``."""
        numbered_df = number_rows_by_group(
            self.categories, ["feature"], ["category"], "position"
        )
        return numbered_df.selectExpr(
            "feature", "category", "CAST(position - 1 AS int) AS code", "row_count"
        )

    @cached_property
    def _inlined(self) -> dict[str, Column] | None:
        """A map literal lookup per feature, or None if there are more than ``MAX_INLINED`` categories in total."""
        category_rows = (
            self.categories.orderBy("category").limit(self.MAX_INLINED + 1).collect()
        )
        if len(category_rows) > self.MAX_INLINED:
            return None
        codes = {name: {} for name in self.features}
        for feature, category, _ in category_rows:
            codes[feature][category] = len(codes[feature])
        return {
            name: F.expr(
                f"CAST({map_literal(codes[name])} AS map<string, int>)[`{name}`]"
            )
            for name in codes
        }

    def encode(self, df: DataFrame, key: str) -> DataFrame:
        """Replace each category with its code; null and unseen values become null. ``key`` is a unique row key."""
        if self._inlined is not None:
            return df.withColumns(self._inlined)

        codes_df = materialize(self.table)
        lookups = {
            feature: codes_df.filter(F.col("feature") == feature)
            .select("category", "code")
            .toDF(feature, f"_{feature}")
            for feature in self.features
        }
        encoded_df = join_lookups(df, lookups, spread_by=key)
        return encoded_df.select(
            *(
                F.col(f"_{name}").alias(name) if name in lookups else name
                for name in df.columns
            )
        )
