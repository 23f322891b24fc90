"""Versioned forecaster registry: ``<models>/<version>`` stores the trees and their JSON metadata."""

from typing import Any

from pyspark.sql import SparkSession

from tillwise.models.per_series import PerSeriesForecaster
from tillwise.models.pooled import PooledForecaster
from tillwise.operators.features import FEATURE_NAMES
from tillwise.operators.forecasts import LEARNED_VERSION
from tillwise.sources import files

POOLED = "pooled"
PER_SERIES = "per_series"

LearnedForecaster = PooledForecaster | PerSeriesForecaster

_FORECASTER_CLASSES = {POOLED: PooledForecaster, PER_SERIES: PerSeriesForecaster}


def get_forecaster_class(kind: str) -> type[LearnedForecaster]:
    """Return the forecaster class for ``kind``."""
    if kind not in _FORECASTER_CLASSES:
        raise ValueError(
            f"Unknown kind of forecaster {kind!r}; choose from {', '.join(_FORECASTER_CLASSES)}"
        )
    return _FORECASTER_CLASSES[kind]


def save_version(
    spark: SparkSession,
    model: LearnedForecaster,
    models_path: str,
    version: str,
    **training_details: Any,
) -> dict[str, Any]:
    """Save a model and its training details, overwriting the version if it exists, and return its metadata."""
    path = f"{models_path}/{files.validate_path_segment(version)}"
    (kind,) = [
        name
        for name, model_class in _FORECASTER_CLASSES.items()
        if isinstance(model, model_class)
    ]
    metadata = {
        "model_version": version,
        "kind": kind,
        "features": FEATURE_NAMES,
        **training_details,
    }
    model.save(path)
    files.write_json_record(spark, f"{path}/model.json", metadata)
    return metadata


def load_version(
    spark: SparkSession, models_path: str, version: str
) -> LearnedForecaster:
    """Load a model version, resolving the forecaster class from its metadata."""
    kind = load_version_metadata(spark, models_path, version)["kind"]
    return get_forecaster_class(kind).load(spark, f"{models_path}/{version}")


def load_version_metadata(
    spark: SparkSession, models_path: str, version: str
) -> dict[str, Any]:
    """Load the metadata saved with a model version."""
    return files.read_json_record(
        spark, f"{models_path}/{files.validate_path_segment(version)}/model.json"
    )


def record_decision(
    spark: SparkSession, models_path: str, decision: dict[str, Any]
) -> None:
    """Publish a promotion decision under its ``number``. Its ``serving_version`` becomes the active version."""
    files.publish_json_record(
        spark, f"{models_path}/decisions/{decision['number']:08d}.json", decision
    )


def newest_decision(spark: SparkSession, models_path: str) -> dict[str, Any] | None:
    """Return the highest-numbered decision, or None if there are no decisions."""
    path = files.find_last_glob_match(spark, f"{models_path}/decisions/*.json")
    return files.read_json_record(spark, path) if path else None


def serving_version(spark: SparkSession, models_path: str | None) -> str:
    """Return the default version for jobs and views: the latest decision's, or else ``LEARNED_VERSION``."""
    decision = newest_decision(spark, models_path) if models_path else None
    return decision["serving_version"] if decision else LEARNED_VERSION
