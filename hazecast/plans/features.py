"""Queries that derive the AQI and the model features from the observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.weather import (
    calendar_features,
    interaction_features,
    wind_features,
)
from hazecast.jobs.load import build_feature_table
from hazecast.operators.analytics import category_exposure
from hazecast.operators.aqi import (
    CONVERTED_COLUMNS,
    INDEX_COLUMNS,
    with_computed_aqi,
    with_concentrations,
    with_subindices,
    with_target,
)
from hazecast.operators.coverage import fallback_errors, target_sources
from hazecast.operators.dedup import normalize_nulls
from hazecast.operators.features import (
    AQI_WINDOWS,
    ATMOSPHERIC_WINDOWS,
    WINDOWED_WEATHER_COLUMNS,
    SUBINDEX_WINDOWS,
    WEATHER_WINDOWS,
    profile_feature_families,
    feature_table,
    pack_features,
)
from hazecast.operators.locations import with_calendar_zone
from hazecast.operators.series_sweep import WindowFeature
from hazecast.operators.windows import (
    Engine,
    unpivot_by_variable,
    fill_nulls,
    with_window_features,
)
from hazecast.runtime import create_scratch_dir
from hazecast.schema import (
    AQI_COLUMN,
    HOUR_KEY,
    POLLUTANT_COLUMNS,
    SUBINDEX_COLUMNS,
    VARIABLE_COLUMNS,
    WEATHER_COLUMNS,
)
from hazecast.sources.tables import read_hours, read_table

_DELIVERY_KEY = ("arrival_id", *HOUR_KEY)


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery's pollutant readings to the AQI scale's units: ug/m^3, ppb or ppm."""
    converted_df = with_concentrations(read_table(spark, data_dir, "observations"))
    return converted_df.select(*_DELIVERY_KEY, *CONVERTED_COLUMNS)


def pollutant_subindices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six pollutant AQI sub-indices for each delivery."""
    subindices_df = with_subindices(read_table(spark, data_dir, "observations"))
    return subindices_df.select(*_DELIVERY_KEY, *INDEX_COLUMNS)


def computed_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's AQI and dominant pollutant using only the raw readings."""
    aqi_df = with_computed_aqi(read_table(spark, data_dir, "observations"))
    return aqi_df.select(*_DELIVERY_KEY, "computed_aqi", "computed_dominant")


def aqi_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's dominant pollutant and supplied AQI, falling back to the computed AQI."""
    hourly_df = read_hours(
        spark, data_dir, (AQI_COLUMN, *POLLUTANT_COLUMNS, *SUBINDEX_COLUMNS)
    )
    return with_target(hourly_df).select(*HOUR_KEY, AQI_COLUMN, "dominant_pollutant")


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's hours with a supplied AQI, without one, and valid after fallback."""
    return target_sources(read_hours(spark, data_dir, (AQI_COLUMN, *POLLUTANT_COLUMNS)))


def fallback_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the computed fallback AQI against the supplied AQI, per location."""
    return fallback_errors(
        read_hours(spark, data_dir, (AQI_COLUMN, *POLLUTANT_COLUMNS))
    )


def category_rolling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour count, mean AQI and peak 24-row rolling mean per location and health category."""
    return category_exposure(
        with_target(read_hours(spark, data_dir, (AQI_COLUMN, *POLLUTANT_COLUMNS)))
    )


def wind_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's wind speed and its eastward and northward components."""
    return _compute_delivery_features(spark, data_dir, wind_features(VARIABLE_COLUMNS))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclically encode each delivery's hour, weekday, month and day of year, and flag weekends."""
    return _compute_delivery_features(
        spark, data_dir, calendar_features(F.col("datetime"))
    )


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven weather and aerosol interaction features for each delivery."""
    return _compute_delivery_features(
        spark, data_dir, interaction_features(VARIABLE_COLUMNS)
    )


def weather_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics and lags of the weather, with one row per hour and variable."""
    input_columns = [
        name
        for name in WEATHER_COLUMNS
        if name in WINDOWED_WEATHER_COLUMNS or name.startswith("wind")
    ]
    hourly_df = read_hours(spark, data_dir, input_columns).withColumns(
        wind_features(input_columns)
    )
    weather_df = hourly_df.select(*HOUR_KEY, *WINDOWED_WEATHER_COLUMNS)
    features_df = with_window_features(weather_df, WEATHER_WINDOWS, engine="sweep")
    return unpivot_by_variable(features_df, WEATHER_WINDOWS)


def atmospheric_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics and lags of aerosol, dust, UV and carbon dioxide."""
    return _compute_hourly_features(spark, data_dir, ATMOSPHERIC_WINDOWS, "sweep")


def subindex_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means of the six supplied sub-indices."""
    return _compute_hourly_features(spark, data_dir, SUBINDEX_WINDOWS, "sweep")


def aqi_autoregressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling statistics and trends of the supplied AQI."""
    return _compute_hourly_features(spark, data_dir, AQI_WINDOWS, "windows")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in all variables, then backfill any leading nulls."""
    return fill_nulls(read_hours(spark, data_dir, VARIABLE_COLUMNS), engine="sweep")


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat feature table, and return it with the model features in one array."""
    output_path = f"{create_scratch_dir(spark, 'features')}/table"
    return pack_features(
        build_feature_table(read_table(spark, data_dir, "observations"), output_path)
    )


def local_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table with calendar features in each location's ``calendar_zone``."""
    output_path = f"{create_scratch_dir(spark, 'features')}/table"
    deliveries_df, locations_df = (
        read_table(spark, data_dir, t) for t in ("observations", "locations")
    )
    features_df = build_feature_table(deliveries_df, output_path, local_to=locations_df)
    return with_calendar_zone(pack_features(features_df), locations_df)


def feature_family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that remain after filling, per location and feature family."""
    return profile_feature_families(feature_table(read_hours(spark, data_dir)))


def _compute_delivery_features(
    spark: SparkSession, data_dir: str, features: dict[str, Column]
) -> DataFrame:
    deliveries_df = read_table(spark, data_dir, "observations")
    return normalize_nulls(
        deliveries_df.withColumns(features).select(*_DELIVERY_KEY, *features)
    )


def _compute_hourly_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[WindowFeature],
    engine: Engine,
) -> DataFrame:
    source_columns = list(dict.fromkeys(feature.source for feature in features))
    hourly_df = read_hours(spark, data_dir, source_columns)
    return with_window_features(hourly_df, features, engine=engine).drop(
        *source_columns
    )
