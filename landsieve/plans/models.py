"""Logistic regression models that score alerts using geometry, image metadata and seasonality features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from landsieve.config import Rules
from landsieve.functions import regions, shapes
from landsieve.functions.attributes import alert_date, is_clearing, season
from landsieve.functions.columns import fields
from landsieve.plans.accuracy import measure_against_season_mask
from landsieve.runtime import materialize, repartition_small_scan, run_concurrently

# Null feature values are filled with 0.
NUMERIC_FEATURES = {
    "log_area": "ln(area_m2 / 4e4)",
    "log_area_squared": "pow(ln(area_m2 / 4e4), 2)",
    "log_vertices": "ln(least(n_vertices, 64) / 12)",
    "has_several_polygons": "n_polygons > 1",
    "has_holes": "n_rings > n_polygons",
    "is_empty": "area_m2 = 0",
    "is_protected": "uc IS NOT NULL",
    "year_sine": "sin(2 * pi() * dayofyear(date(data_img)) / 365.25)",
    "year_cosine": "cos(2 * pi() * dayofyear(date(data_img)) / 365.25)",
}
CATEGORICAL_FEATURES = ("satellite", "sensor")
# Number of hash buckets for categorical values. Feature hashing keeps the model size independent of the data.
N_HASHED_FEATURES = 2**14
REGULARIZATION = 0.01
# The optimizer sums floats in task completion order; rounding keeps that nondeterminism out of the scores.
SCORE_DIGITS = 5


def impute_class(alerts: DataFrame, rules: Rules, train_before: date) -> DataFrame:
    """Train a clearing classifier on labelled alerts dated before ``train_before``, and score all other alerts."""
    is_training = isnotnull("class_name") & (alert_date() < train_before).eqNullSafe(
        True
    )
    examples = _extract_features(
        alerts,
        CATEGORICAL_FEATURES,
        is_clearing(rules).alias("label"),
        is_training.alias("is_training"),
    )
    return _fit_and_score(examples).toDF("object_id", "is_clearing", "p_clearing")


def forecast_confirmation(
    alerts: DataFrame, mask_features: DataFrame, rules: Rules
) -> DataFrame:
    """Train a classifier on which alerts the year's mask confirmed, and score the next season's alerts."""
    seasons = [rules.year, rules.year + 1]
    outcomes, alert_features = run_concurrently(
        alerts.sparkSession,
        lambda: measure_against_season_mask(alerts, mask_features, rules, seasons),
        lambda: _extract_features(
            alerts.filter(season().isin(seasons)), [*CATEGORICAL_FEATURES, "class_name"]
        ),
    )
    labels = outcomes.selectExpr(
        "object_id", "confirmed AS label", f"season = {rules.year} AS is_training"
    )
    examples = materialize(alert_features.join(labels, "object_id"))
    return _fit_and_score(examples).toDF("object_id", "confirmed", "p_confirmed")


def _extract_features(
    alerts: DataFrame, categorical_columns: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Return each alert's ID, ``NUMERIC_FEATURES``, categorical values as ``tags``, and any extra columns."""
    geometry_column = "ogr_geometry"
    measured = repartition_small_scan(alerts).select(
        "*",
        fields(regions.measure(geometry_column)),
        shapes.polygon_count(geometry_column).alias("n_polygons"),
        shapes.ring_count(geometry_column).alias("n_rings"),
        shapes.vertex_count(geometry_column).alias("n_vertices"),
    )
    numeric_columns = (
        F.expr(f"coalesce(double({expr}), 0) AS {name}")
        for name, expr in NUMERIC_FEATURES.items()
    )
    tags = ", ".join(
        f"concat_ws('=', '{name}', {name})" for name in categorical_columns
    )
    return materialize(
        measured.select(
            "object_id",
            *numeric_columns,
            F.expr(f"array({tags}) AS tags"),
            *extra_columns,
        )
    )


def _fit_and_score(examples: DataFrame) -> DataFrame:
    """Fit on rows flagged ``is_training``, and return the ID, label and predicted probability of the other rows."""
    hashed = HashingTF(
        inputCol="tags", outputCol="categories", numFeatures=N_HASHED_FEATURES
    ).transform(examples)
    assembled = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "categories"], outputCol="features"
    ).transform(hashed)
    training_df = assembled.filter("is_training")
    scoring_df = assembled.filter("NOT is_training")
    if training_df.isEmpty():
        return scoring_df.selectExpr("object_id", "label", "0.5D")
    estimator = LogisticRegression(regParam=REGULARIZATION, maxIter=20, tol=1e-4)
    predictions = estimator.fit(
        training_df.selectExpr("features", "double(label) AS label")
    ).transform(scoring_df)
    return predictions.select(
        "object_id", "label", F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    )
