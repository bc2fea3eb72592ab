"""Baselines, clustering and forecasts. Predictive models train on data before ``split`` and are tested on the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.models import (
    congestion_risk,
    hour_effects,
    road_profiles,
    speed_baseline,
    speed_imputation,
    zone_forecast,
)
from roadflow.session import new_workspace
from roadflow.sources.exports import read_export

_TRAIN_TEST_SPLIT = datetime(2024, 1, 15, tzinfo=UTC)


def clipped_speed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline speed per road that is robust to outliers from error codes and incidents."""
    return speed_baseline.clipped_speed_baseline(
        read_export(spark, data_dir, "sensor_readings")
    )


def time_adjusted_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's speed, controlling for hour effects."""
    return hour_effects.time_adjusted_road_speed(
        read_export(spark, data_dir, "sensor_readings")
    )


def road_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roads into four clusters by daily traffic profile."""
    readings = read_export(spark, data_dir, "sensor_readings")
    return road_profiles.cluster_roads(readings, new_workspace(spark, "profiles"))


def forecast_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive hour-ahead forecasts per zone and return their errors as a benchmark for models."""
    return zone_forecast.backtest_baselines(
        read_export(spark, data_dir, "sensor_readings")
    )


def forecast_zone_volume(
    spark: SparkSession, data_dir: str, *, split: datetime = _TRAIN_TEST_SPLIT
) -> DataFrame:
    """Forecast each zone's traffic volume one hour ahead and return predictions with actuals."""
    readings = read_export(spark, data_dir, "sensor_readings")
    return zone_forecast.backtest_forecaster(
        readings, split, new_workspace(spark, "zone-model")
    )


def predict_road_congestion(
    spark: SparkSession, data_dir: str, *, split: datetime = _TRAIN_TEST_SPLIT
) -> DataFrame:
    """Predict each road's next-hour congestion probability and return predictions with actuals."""
    readings = read_export(spark, data_dir, "sensor_readings")
    return congestion_risk.backtest_predictor(
        readings, split, new_workspace(spark, "road-model")
    )


def impute_missing_speed(
    spark: SparkSession, data_dir: str, *, split: datetime = _TRAIN_TEST_SPLIT
) -> DataFrame:
    """Impute missing speeds, and predict the observed speeds in the test period for evaluation."""
    readings = read_export(spark, data_dir, "sensor_readings")
    return speed_imputation.impute_missing_speed(
        readings, split, new_workspace(spark, "speed-model")
    )
