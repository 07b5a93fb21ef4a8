"""Tests for model performance on held-out data and for data leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from landsieve.config import Rules
from landsieve.plans import models
from landsieve.queries.alerts import TRAIN_BEFORE
from landsieve.sources.inputs import read


@pytest.fixture(scope="module")
def folder(data_folder):
    return f"{data_folder}/sf0.1"


def area_under_curve(predictions: list) -> float:
    pos_scores, neg_scores = (
        np.sort([score for _, label, score in predictions if label is value])
        for value in (True, False)
    )
    return np.mean(
        [
            np.searchsorted(neg_scores, pos_scores, side=side)
            for side in ("left", "right")
        ]
    ) / len(neg_scores)


def scores_by_id(predictions: list) -> dict:
    return {object_id: score for object_id, _, score in predictions}


def test_class_imputation(spark, folder):
    alerts_df = read(spark, folder, "alerts")
    predictions = models.impute_class(alerts_df, Rules(), TRAIN_BEFORE).collect()
    assert area_under_curve(predictions) > 0.8
    relabelled_df = alerts_df.withColumn(
        "class_name", expr(f"if(data_img < '{TRAIN_BEFORE}', class_name, 'MINERACAO')")
    )
    assert scores_by_id(
        models.impute_class(relabelled_df, Rules(), TRAIN_BEFORE).collect()
    ) == scores_by_id(predictions)


def test_confirmation_forecast(spark, folder):
    alerts_df = read(spark, folder, "alerts")
    features_df = read(spark, folder, "mask_features")
    predictions = models.forecast_confirmation(
        alerts_df, features_df, Rules()
    ).collect()
    assert area_under_curve(predictions) > 0.63
    past_features_df = features_df.filter("endswith(class_name, '2024') IS NOT TRUE")
    assert scores_by_id(
        models.forecast_confirmation(alerts_df, past_features_df, Rules()).collect()
    ) == scores_by_id(predictions)


def test_high_cardinality_feature_gets_a_weight_per_category(spark, folder):
    alerts_df = read(spark, folder, "alerts").withColumns(
        {
            "satellite": expr("string(pmod(hash(object_id), 400))"),
            "class_name": expr(
                "if(pmod(hash(object_id), 400) < 200, 'MINERACAO', 'other')"
            ),
        }
    )
    assert (
        area_under_curve(
            models.impute_class(alerts_df, Rules(), TRAIN_BEFORE).collect()
        )
        > 0.99
    )


def test_single_class_training_data(spark, odd_folder):
    alerts_df = read(spark, odd_folder, "alerts").withColumn(
        "class_name", lit("MINERACAO")
    )
    assert set(
        scores_by_id(
            models.impute_class(alerts_df, Rules(), TRAIN_BEFORE).collect()
        ).values()
    ) == {1.0}
