"""Predict payment failure probability with logistic regression trained on historical payments.

All features are categorical or binned, so the training data is aggregated to one weighted row per
combination before fitting and the optimiser never rescans the payments. Each level is target-encoded as its
smoothed log-odds of failure. The regression therefore has one coefficient per feature, and the encodings
stay in a DataFrame regardless of cardinality.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import FAILED, PROCESSED, has_status
from payloom.functions.columns import case_by_key
from payloom.functions.money import ratio
from payloom.functions.times import days_between, time_literal
from payloom.models.staging import StagedTables
from payloom.operators.joins import join_on, lookup
from payloom.operators.ordered import running_total
from payloom.session import run_concurrently
from payloom.sources.scratch import materialize
from payloom.sources.tables import small_table
from payloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2026, 1, 1)

EFFECTS_TABLE = "failure_risk/effects"
BASELINE_TABLE = "failure_risk/baseline"
SCORES_TABLE = "failure_risk/scores"
QUALITY_TABLE = "failure_risk/quality"

FEATURES = ("currency", "time_of_day", "weekend", "tenure", "amount", "team", "active")

# Features other than currency are selected only if their chi-square z-score exceeds this threshold.
_SIGNIFICANCE_THRESHOLD = 4

# Pseudo-count used to smooth each level's failure rate towards the overall rate.
_PRIOR_PAYMENTS = 4.0

# Ridge penalty, expressed as the prior precision of each coefficient. More training data weakens its effect.
_PRIOR_PRECISION = 4.0

_INTERCEPT = "intercept"
_TRAINING_SCHEMA = "inputs array<double>, failed boolean, weight bigint"


@dataclass(frozen=True)
class FailureModel:
    """Payment failure model with a log-odds `effect` per `feature` and `level`, and a currency baseline."""

    effects: DataFrame
    baseline: DataFrame

    @classmethod
    def train(cls, payments: DataFrame) -> "FailureModel":
        """Fit the model to the output of `get_labelled_payments`."""
        cells = materialize(
            payments.groupBy(*FEATURES, "failed").agg(F.count("*").alias("weight"))
        )
        baseline = cells.groupBy("currency").agg(
            F.sum("weight").alias("tries"),
            F.sum(F.col("weight") * F.col("failed").cast("int")).alias("failures"),
        )
        return cls(
            _fit_effects(
                cells,
                sorted({"currency", *_select_significant_features(cells, baseline)}),
            ),
            baseline,
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "FailureModel":
        return cls(warehouse.read(EFFECTS_TABLE), warehouse.read(BASELINE_TABLE))

    def save(self, warehouse: Warehouse) -> None:
        warehouse.replace(EFFECTS_TABLE, self.effects)
        warehouse.replace(BASELINE_TABLE, self.baseline)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add `failure_probability` and `baseline_probability` to the output of `with_features`.

        Levels not seen during training have zero effect.
        """
        max_effects = dict(
            self.effects.groupBy("feature").agg(F.max("effect")).collect()
        )
        intercept = max_effects.pop(_INTERCEPT)
        features = sorted(max_effects)
        log_odds = sum(
            (F.col(f"{feature}_effect") for feature in features), F.lit(intercept)
        )
        currency_rates = self.baseline.select(
            "currency", ratio("failures", "tries").alias("rate")
        )
        overall_rate = self.baseline.select(
            ratio(F.sum("failures"), F.sum("tries"))
        ).scalar()
        with_effects = _with_effects(payments, self.effects, features)
        return lookup(
            with_effects, currency_rates, ["currency"], keyed_like=payments
        ).select(
            *payments.columns,
            (1 / (1 + F.exp(-log_odds))).alias("failure_probability"),
            F.coalesce("rate", overall_rate, F.lit(0.5)).alias("baseline_probability"),
        )


def _with_effects(
    df: DataFrame, effects: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `<feature>_effect` for each feature, defaulting to 0 for unmatched levels."""
    joined = df
    for feature in features:
        levels = (
            effects.filter(F.col("feature") == feature)
            .drop("feature")
            .toDF(feature, f"{feature}_effect")
        )
        joined = lookup(joined, levels, [feature], null_safe=True, keyed_like=df)
    return (
        joined.fillna(0.0, [f"{feature}_effect" for feature in features])
        if features
        else df
    )


def _fit_effects(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit the intercept and the log-odds effect of each feature level.

    Adds one pseudo-observation per class, so training data without failures does not yield probability 0.
    """
    spark = cells.sparkSession
    schema = "feature string, level string, effect double"
    attempts = F.sum("weight")
    failures = F.sum(F.col("weight") * F.col("failed").cast("int"))
    payment_count, overall_rate = cells.agg(
        attempts, (failures + 1) / (attempts + 2)
    ).first()
    if not payment_count:
        return small_table(spark, [(_INTERCEPT, None, 0.0)], schema)
    rate = (failures + _PRIOR_PAYMENTS * overall_rate) / (attempts + _PRIOR_PAYMENTS)
    log_odds = materialize(
        cells.unpivot(["failed", "weight"], list(features), "feature", "level")
        .groupBy("feature", "level")
        .agg(
            (
                F.log(rate / (1 - rate)) - math.log(overall_rate / (1 - overall_rate))
            ).alias("effect")
        )
    )
    inputs = F.array(*(f"{feature}_effect" for feature in features)).alias("inputs")
    encoded = (
        _with_effects(cells, log_odds, features)
        .groupBy(inputs, "failed")
        .agg(attempts.alias("weight"))
    )
    pseudo_observations = small_table(
        spark,
        [([0.0] * len(features), failed, 1) for failed in (False, True)],
        _TRAINING_SCHEMA,
    )
    training_df = materialize(encoded.union(pseudo_observations)).withColumns(
        {"features": array_to_vector("inputs"), "label": F.col("failed").cast("double")}
    )
    penalty = _PRIOR_PRECISION / payment_count
    model = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False
    ).fit(training_df)
    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    effects = log_odds.withColumn(
        "effect", F.col("effect") * case_by_key("feature", coefficients)
    )
    return effects.union(
        small_table(spark, [(_INTERCEPT, None, model.intercept)], schema)
    )


def _select_significant_features(cells: DataFrame, baseline: DataFrame) -> list[str]:
    """Select features whose failure rates differ significantly from the per-currency baseline."""
    weight = F.col("weight")
    rate = F.col("rate")
    excess = F.col("excess")
    chi_square = F.sum(excess * excess / F.col("variance"))
    num_levels = F.count("*")
    significant = (
        join_on(cells, baseline, ["currency"], null_safe=True)
        .withColumn("rate", ratio("failures", "tries"))
        .unpivot(["failed", "weight", "rate"], list(FEATURES), "feature", "level")
        .groupBy("feature", "level")
        .agg(
            F.sum(weight * (F.col("failed").cast("int") - rate)).alias("excess"),
            F.sum(weight * rate * (1 - rate)).alias("variance"),
        )
        .filter("variance >= 5")
        .groupBy("feature")
        .agg(((chi_square - num_levels) / F.sqrt(2 * num_levels)).alias("surprise"))
        .filter(F.col("surprise") > _SIGNIFICANCE_THRESHOLD)
    )
    return sorted(row.feature for row in significant.collect())


def with_features(transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Add model features to staged transactions. No feature uses the status, avoiding target leakage."""
    employee_attrs = employees.groupBy("employee_id").agg(
        F.min("hire_date").alias("hire_date"),
        F.max("department").alias("department"),
        F.max("is_active").alias("is_active"),
    )
    features = {
        "currency": F.col("currency_code"),
        "time_of_day": F.floor(F.hour("processed_at") / 2),
        "weekend": F.weekday(F.to_date("processed_at")) >= 5,
        "tenure": F.width_bucket(
            days_between("hire_date", "processed_at"), F.lit(0), F.lit(90), 2
        ),
        "amount": F.width_bucket(F.log2("gross_pay_usd"), F.lit(9), F.lit(15), 6),
        "team": F.col("department"),
        "active": F.col("is_active"),
    }
    return lookup(transactions, employee_attrs, ["employee_id"]).select(
        *transactions.columns,
        *(features[name].cast("string").alias(name) for name in FEATURES),
    )


def get_labelled_payments(transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Return processed or failed payments that have a timestamp, with features and a `failed` label."""
    completed = transactions.filter(
        has_status(PROCESSED, FAILED) & F.isnotnull("processed_at")
    )
    return with_features(completed, employees).withColumn("failed", has_status(FAILED))


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the model and the baseline; null unless both classes are present."""
    failures = F.col("failures")
    successes = F.col("successes")
    counts_by_score = (
        scored.withColumnsRenamed(
            {"failure_probability": "model", "baseline_probability": "baseline"}
        )
        .unpivot("failed", ["model", "baseline"], "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed")).alias("successes"),
        )
    )
    concordant_pairs = F.sum(failures * (F.col("running") - successes / 2))
    total_pairs = F.sum(failures).cast("double") * F.sum(successes)
    return (
        running_total(
            counts_by_score,
            ["scorer"],
            "score",
            F.floor(F.col("score") * 1000),
            "successes",
        )
        .groupBy("scorer")
        .agg(
            F.sum(failures + successes).alias("payments"),
            F.sum(failures).alias("failed_payments"),
            ratio(concordant_pairs, total_pairs).alias("area_under_roc"),
        )
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on payments before the cutoff, score the rest, and save the model, scores and metrics."""
    staged = StagedTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    payments = get_labelled_payments(staged.transactions, staged.employees)
    is_before_cutoff = F.col("processed_at") < time_literal(cutoff)
    model = FailureModel.train(payments.filter(is_before_cutoff))
    scored = model.score(payments.filter(~is_before_cutoff)).select(
        "transaction_id",
        "processed_at",
        "failed",
        "failure_probability",
        "baseline_probability",
    )
    save_scores = partial(warehouse.replace, SCORES_TABLE, scored)
    saved_scores, _ = run_concurrently(
        spark, save_scores, partial(model.save, warehouse)
    )
    for row in warehouse.replace(
        QUALITY_TABLE, compute_roc_auc(saved_scores)
    ).collect():
        log.info(
            "Area under the ROC curve of the %s: %s", row.scorer, row.area_under_roc
        )
    return saved_scores.drop("baseline_probability")
