"""Streaming hour-ahead forecasts per zone, from a model that is retrained as traffic changes.

The job writes three directories under its path: ``levels/`` (hourly traffic volumes used for training), ``models/``
(one subdirectory per training run) and ``forecasts/``.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, floor, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.instants import EPOCH, HOUR, to_micros, shift_timestamp
from roadflow.models.zone_forecast import (
    ZoneForecaster,
    has_valid_zone_count,
    zone_levels,
)
from roadflow.operators.events import decode_timestamped_messages
from roadflow.schemas import Schema
from roadflow.session import cached, run_concurrently, union_by_name
from roadflow.sources import files
from roadflow.sources.loads import LoadId, append_load
from roadflow.streaming.runner import (
    EVERY_MINUTE,
    NO_OUT_OF_ORDER_DELAY,
    TriggerInterval,
    for_each_batch,
)
from roadflow.streaming.zone_windows import ALLOWED_LATENESS, aggregate_closed_windows

_HOURLY_VOLUME_SCHEMA: Schema = {
    "zone": "string",
    "hour_start": "timestamp",
    "level": "double",
}
_FORECAST_SCHEMA: Schema = {
    "zone": "string",
    "hour_start": "timestamp",
    "previous": "double",
    "predicted": "double",
    "trained_until": "timestamp",
}


def stream_forecast_refresh(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    archive: DataFrame,
    cut_over: datetime,
    retrain_every: timedelta = timedelta(days=1),
    half_life: timedelta = timedelta(weeks=2),
    disorder: timedelta = NO_OUT_OF_ORDER_DELAY,
) -> StreamingQuery:
    """Append a next-hour forecast whenever a zone's hourly window closes.

    The initial model is trained on all archived hours before ``cut_over``; the stream supplies the later ones. At
    fixed event-time boundaries, ``retrain_every`` apart, a new model is trained on the full history, with sample
    weights that decay by ``half_life``. Each forecast uses the model from the last boundary before its hour, so
    results don't depend on how messages were batched.
    """
    spark = messages.sparkSession
    volumes_path = f"{path}/levels"
    model_version = floor(
        (unix_micros("hour_start") - to_micros(cut_over - EPOCH))
        / to_micros(retrain_every)
    )

    def load_or_train_model(session: SparkSession, version: int) -> ZoneForecaster:
        training_cutoff = cut_over + version * retrain_every
        model_dir = _model_path(path, training_cutoff)
        if not ZoneForecaster.is_stored(session, model_dir):
            ZoneForecaster.train(
                files.read_table(session, volumes_path, _HOURLY_VOLUME_SCHEMA),
                training_cutoff,
                model_dir,
                half_life,
            )
        return ZoneForecaster.load(session, model_dir)

    def forecast_next_hour(closed_hours_df: DataFrame, version: int) -> DataFrame:
        model = load_or_train_model(closed_hours_df.sparkSession, version)
        next_hours_df = closed_hours_df.filter(model_version == version).select(
            "zone", shift_timestamp("hour_start", HOUR), "level"
        )
        forecasts_df = model.forecast(
            next_hours_df.toDF("zone", "hour_start", "previous")
        )
        return forecasts_df.withColumn("trained_until", lit(model.trained_until))

    def process_batch(closed_hours_df: DataFrame, load: LoadId) -> None:
        with cached(closed_hours_df):
            if not (
                versions := [
                    row[0]
                    for row in closed_hours_df.select(model_version)
                    .distinct()
                    .collect()
                ]
            ):
                return
            # Windows close for all zones at once, so this append completes the training data for these versions.
            append_load(closed_hours_df.hint("rebalance"), volumes_path, load)
            forecast_dfs = run_concurrently(
                closed_hours_df.sparkSession,
                (
                    partial(forecast_next_hour, closed_hours_df, version)
                    for version in versions
                ),
            )
            append_load(
                union_by_name(forecast_dfs).hint("rebalance"), f"{path}/forecasts", load
            )

    if not ZoneForecaster.is_stored(spark, _model_path(path, cut_over)):
        append_load(
            zone_levels(archive).filter(col("hour_start") <= cut_over - HOUR),
            volumes_path,
            "archive",
        )
        load_or_train_model(spark, 0)

    readings_df = decode_timestamped_messages(messages).filter(has_valid_zone_count())
    hourly_df = aggregate_closed_windows(
        readings_df,
        avg("vehicle_count").alias("level"),
        HOUR,
        ALLOWED_LATENESS,
        disorder,
    )
    live_volumes_df = hourly_df.withColumnRenamed("window_start", "hour_start").filter(
        col("hour_start") >= cut_over
    )
    return for_each_batch(
        live_volumes_df.select(*_HOURLY_VOLUME_SCHEMA),
        process_batch,
        checkpoint,
        interval,
    )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read all published forecasts, joined with the ``actual`` volume for hours that have closed."""
    actuals_df = files.read_table(
        spark, f"{path}/levels", _HOURLY_VOLUME_SCHEMA
    ).withColumnRenamed("level", "actual")
    return files.read_table(spark, f"{path}/forecasts", _FORECAST_SCHEMA).join(
        actuals_df, ["zone", "hour_start"], "left"
    )


def _model_path(path: str, trained_until: datetime) -> str:
    return f"{path}/models/{to_micros(trained_until - EPOCH)}"
