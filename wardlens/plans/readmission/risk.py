"""Training, persistence, scoring and explanations for the readmission risk model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import finite_or_null
from wardlens.functions.clinical import age_group, assign_band
from wardlens.functions.sql_text import all_not_null_sql
from wardlens.operators.encoding import CategoryCodes
from wardlens.operators.importance import mean_absolute_ranking, top_contributions
from wardlens.operators.learners import LinearModel, Term, TrainingSet
from wardlens.operators.shaping import literal_rows
from wardlens.plans.ingest.admissions import read_clean_admissions
from wardlens.plans.readmission.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    encode_admissions,
)
from wardlens.plans.readmission.labels import LABEL
from wardlens.session import run_concurrently
from wardlens.sources import folders
from wardlens.sources.raw import SCORING_REQUESTS
from wardlens.sources.scratch import materialize, output_folder
from wardlens.sources.tables import Table, VersionedFolder

MODEL_FOLDER = "readmission_model"
MODEL_NAME = "Readmission Risk"

# Lower bound of the readmission probability for each risk tier.
RISK_TIERS = {"Low Risk": 0.0, "Medium Risk": 0.15, "High Risk": 0.30}

EXPLAINED_FEATURES = 8
EXPORTED_FEATURES = 10

_TERMS_SCHEMA = "term string, feature_order int, feature_mean double, feature_std double, coefficient double"
_CODES_SCHEMA = "feature string, category string, code int, row_count bigint"


@dataclass(frozen=True)
class RiskModel:
    """Category codes and logistic model for scoring. ``logistic`` is None if the training data lacked a class."""

    codes: CategoryCodes
    logistic: LinearModel | None

    def terms(self) -> DataFrame:
        """Return the intercept and features in model order, with their scaling parameters and coefficients."""
        rows = []
        if self.logistic:
            rows.append(
                {
                    "term": "intercept",
                    "feature_order": 0,
                    "coefficient": self.logistic.intercept,
                }
            )
            for order, term in enumerate(self.logistic.terms, 1):
                scaling = {"feature_mean": term.mean, "feature_std": term.std}
                rows.append(
                    {
                        "term": term.feature,
                        "feature_order": order,
                        **scaling,
                        "coefficient": term.coefficient,
                    }
                )
        return literal_rows(self.codes.categories.sparkSession, rows, _TERMS_SCHEMA)

    def save(self, out_dir: str) -> None:
        """Write terms and codes as two Parquet tables that atomically replace the previous model version."""
        spark = self.codes.categories.sparkSession
        with VersionedFolder(
            spark, folders.join(out_dir, MODEL_FOLDER)
        ).new() as version_dir:
            run_concurrently(
                spark,
                lambda: self.terms().write.parquet(folders.join(version_dir, "terms")),
                lambda: self.codes.table.write.parquet(
                    folders.join(version_dir, "codes")
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> RiskModel:
        """Load the latest model version from ``out_dir``."""
        terms_df, codes_df = _read_model_tables(spark, out_dir)
        rows = sorted(terms_df.collect(), key=lambda row: row.feature_order)
        terms = tuple(
            Term(row.term, row.feature_mean, row.feature_std, row.coefficient)
            for row in rows[1:]
        )
        return cls(
            CategoryCodes(CATEGORICAL_FEATURES, codes_df),
            LinearModel(rows[0].coefficient, terms) if rows else None,
        )

    def contributions(self) -> dict[str, str]:
        """Return SQL for each feature's contribution to an encoded row's log-odds; null without a fitted model."""
        if self.logistic is None:
            return dict.fromkeys(FEATURES, "double(NULL)")
        return {term.feature: term.contribution() for term in self.logistic.terms}

    def probability(self) -> Column:
        """Return the readmission probability for an encoded row; null without a fitted model."""
        return (
            self.logistic.probability() if self.logistic else F.lit(None).cast("double")
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Encode requests and add ``patient_age_group, unseen_categories, probability, risk_tier``.

        Categories are matched without normalization. Unseen categories are encoded as 0 and counted,
        so callers can identify unreliable scores. A missing numeric feature yields a null score.
        """
        with_age_group = requests.withColumns(
            {"age_group": age_group("age"), "patient_age_group": age_group("age")}
        )
        encoded = self.codes.encode(with_age_group, "request_id").withColumns(
            {
                "unseen_categories": F.expr(
                    " + ".join(
                        f"int({feature} IS NULL)" for feature in CATEGORICAL_FEATURES
                    )
                ),
                **{
                    feature: F.expr(f"coalesce({feature}, 0)")
                    for feature in CATEGORICAL_FEATURES
                },
                **{
                    feature: finite_or_null(F.col(feature))
                    for feature in NUMERIC_FEATURES
                },
            }
        )
        scored = encoded.withColumn("probability", self.probability())
        return scored.withColumn("risk_tier", assign_band("probability", RISK_TIERS))

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return the top feature contributions for each scored request; positive values increase the risk."""
        scored = self.score(requests).filter(all_not_null_sql("probability"))
        ranked = top_contributions(
            scored, "request_id", self.contributions(), EXPLAINED_FEATURES
        )
        return ranked.withColumnRenamed("rank", "driver_rank")


def _read_model_tables(
    spark: SparkSession, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the terms and codes tables of the latest model version in ``out_dir``."""
    version_dir = VersionedFolder(spark, folders.join(out_dir, MODEL_FOLDER)).latest()
    terms_df = spark.read.schema(_TERMS_SCHEMA).parquet(
        folders.join(version_dir, "terms")
    )
    return terms_df, spark.read.schema(_CODES_SCHEMA).parquet(
        folders.join(version_dir, "codes")
    )


def fit_risk_model(admissions: DataFrame) -> tuple[RiskModel, DataFrame]:
    """Fit the class-balanced logistic model on all complete clean admissions; return it with the encoded data."""
    encoded, codes = encode_admissions(admissions, "source_row")
    training_set = TrainingSet(encoded, FEATURES, LABEL, "source_row")
    return (
        RiskModel(
            codes,
            training_set.fit_logistic() if training_set.has_both_classes else None,
        ),
        encoded,
    )


def readmission_model_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the model, save it with its scaling, codes and feature order, and return the saved terms."""
    out_dir = output_folder(spark, out_dir)
    model, _ = fit_risk_model(read_clean_admissions(spark, data_dir))
    model.save(out_dir)
    return _read_model_tables(spark, out_dir)[0]


def load_or_fit_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> RiskModel:
    """Load the model from ``out_dir``, fitting and saving one first if none exists."""
    out_dir = output_folder(spark, out_dir)
    if not any(VersionedFolder(spark, folders.join(out_dir, MODEL_FOLDER)).finished()):
        readmission_model_export(spark, data_dir, out_dir)
    return RiskModel.load(spark, out_dir)


def readmission_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute log-odds contribution over the training data and save the top ten."""
    model, encoded = fit_risk_model(read_clean_admissions(spark, data_dir))
    ranking = materialize(
        mean_absolute_ranking(encoded, model.contributions()).withColumn(
            "model", F.lit(MODEL_NAME)
        )
    )
    top_features = ranking.filter(F.col("importance_rank") <= EXPORTED_FEATURES)
    Table(spark, out_dir, "readmission_importance").replace(top_features)
    return ranking


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate scoring requests. Redelivered requests are exact duplicates."""
    return SCORING_REQUESTS.read(spark, data_dir).distinct()


def readmission_risk_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request with the saved model, returning its readmission probability and risk tier."""
    scored = load_or_fit_risk_model(spark, data_dir, out_dir).score(
        distinct_requests(spark, data_dir)
    )
    return scored.selectExpr(
        "request_id",
        "patient_age_group AS age_group",
        "unseen_categories",
        "probability",
        "risk_tier",
    )


def readmission_score_explanations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain each risk score with its top eight feature contributions relative to the average patient."""
    return load_or_fit_risk_model(spark, data_dir, out_dir).explain(
        distinct_requests(spark, data_dir)
    )
