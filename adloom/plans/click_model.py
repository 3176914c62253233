"""Click probability prediction for impressions."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import all_not_null, aliased_columns
from adloom.functions.text import IS_CLICK, extract_host
from adloom.functions.time import seconds_between, time_literal
from adloom.operators.ordered import (
    RunningTotal,
    with_running_totals,
    time_and_id_slices,
)
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.skew import HotKeys, find_temporal_hot_keys
from adloom.operators.touches import last_touches
from adloom.session import cached, materialize
from adloom.sources.tables import read_events, read_impressions, read_table
from adloom.storage.warehouse import Warehouse, open_warehouse
from adloom.tables import USER_PROFILES

TRAINING_END = datetime(2025, 3, 22)

# All features are categorical. Counts and durations are binned on a log scale.
_FEATURES = {
    "creative": "ad_creative_id",
    "host": extract_host(),
    "hour": "hour(impression_timestamp)",
    "device": "profile.device_type",
    "country": "profile.country_code",
    "age": "profile.age_band",
    "exposure": "least(floor(log2(1 + zeroifnull(n_earlier))), 9)",
    "pause": f"floor(ln(1 + {seconds_between('last_shown', 'impression_timestamp')}))",
}
_HASH_BUCKETS = 1 << 16
# Standard deviation of the zero-mean Gaussian prior on the coefficients (L2 regularization).
_PRIOR_SPREAD = 0.35
_MAX_ITERATIONS = 20
_MIN_PROBABILITY = 1e-6


def click_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a click prediction model and score impressions at or after `training_end`.

    An impression counts as clicked if it is the last touch of a click. Training uses only
    impressions and clicks before `training_end`. The model is saved to the warehouse; if one
    already exists for this cutoff, it is reused without retraining.

    Returns each scored impression's `click_probability`, plus `was_clicked` for evaluation.
    """
    impressions = read_impressions(spark, data_dir)
    profiles = read_table(spark, data_dir, USER_PROFILES)
    clicks = (
        read_events(spark, data_dir)
        .where(IS_CLICK)
        .selectExpr("user_id", "event_timestamp")
    )
    hot_keys = find_temporal_hot_keys(
        "user_id",
        impression_timestamp=impressions,
        event_timestamp=clicks,
        updated_at=profiles,
    )
    clicked_impressions = (
        last_touches(clicks, impressions, hot=hot_keys)
        .groupBy("impression_id")
        .agg(*aliased_columns(clicked_at="min(event_timestamp)"))
    )
    features = build_impression_features(impressions, profiles, hot_keys)
    examples = materialize(
        features.join(clicked_impressions, "impression_id", "left"), "click-examples"
    )

    cutoff = time_literal(training_end)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    model = load_model(warehouse, training_end)
    if model is None:
        training_examples = examples.where(f"impression_timestamp < {cutoff}")
        model = train(
            with_columns(training_examples, label=f"if(clicked_at < {cutoff}, 1D, 0D)")
        )
        _save_model(warehouse, training_end, model)
    return score(model, examples.where(f"impression_timestamp >= {cutoff}")).selectExpr(
        "impression_id", "clicked_at IS NOT NULL AS was_clicked", "click_probability"
    )


def build_impression_features(
    shown: DataFrame, profiles: DataFrame, hot: HotKeys
) -> DataFrame:
    """Build features for each impression from its own columns and the user's prior history."""
    timeline = union_by_name(
        [
            profiles.selectExpr(
                "user_id",
                "updated_at AS impression_timestamp",
                "struct(updated_at, country_code, device_type, age_band) AS profile",
            ).distinct(),
            shown.where(all_not_null("user_id", "impression_timestamp")),
        ]
    )
    impression_time = "if(profile IS NULL, impression_timestamp, NULL)"
    history_aggregations = {
        "profile": RunningTotal("max", "profile", exclusive=True),
        "n_earlier": RunningTotal("sum", "if(profile IS NULL, 1, 0)", exclusive=True),
        "last_shown": RunningTotal("max", impression_time, exclusive=True),
    }
    sort_key = "struct(impression_timestamp, impression_id)"
    slices = time_and_id_slices("impression_timestamp", "impression_id", hot)
    with_history = with_running_totals(
        timeline, ["user_id"], sort_key, history_aggregations, slices
    )
    return with_history.where("impression_id IS NOT NULL").select(
        "impression_id", "impression_timestamp", *aliased_columns(**_FEATURES)
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `label` from hashed impression features."""
    # Add one featureless example per class so the fit is defined even when there are no clicks.
    dummy_examples = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        categoricalCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    hashed = hasher.transform(union_by_name([examples, dummy_examples])).select(
        "label", "features"
    )
    with cached(hashed):
        regression = LogisticRegression(
            regParam=1 / (_PRIOR_SPREAD**2 * hashed.count()),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return PipelineModel([hasher, regression.fit(hashed)])


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted `click_probability` to a DataFrame of impression features."""
    predictions = model.transform(features).withColumn(
        "chances", vector_to_array("probability")
    )
    clipped_probability = (
        f"least(greatest(chances[1], {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
    )
    return predictions.selectExpr(
        *features.columns, f"{clipped_probability} AS click_probability"
    )


def load_model(
    warehouse: Warehouse, training_end: datetime = TRAINING_END
) -> PipelineModel | None:
    """Load the model trained up to `training_end`, or return None if it doesn't exist."""
    path = _model_path(warehouse, training_end)
    return PipelineModel.load(path) if warehouse.files.exists(path) else None


def _save_model(
    warehouse: Warehouse, training_end: datetime, model: PipelineModel
) -> None:
    path = _model_path(warehouse, training_end)
    temp_path = f"{path}-{uuid.uuid4().hex}"
    model.save(temp_path)
    warehouse.files.rename(temp_path, path)


def _model_path(warehouse: Warehouse, training_end: datetime) -> str:
    return f"{warehouse.root}/_models/clicks-{training_end:%Y%m%dT%H%M%S}"
