"""Feature definitions and the derivation logic shared by backfill, ingestion and training."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hazecast.functions.weather import (
    CALENDAR_FEATURES,
    INTERACTIONS,
    WIND_FEATURES,
    calendar_features,
    interaction_features,
    wind_features,
)
from hazecast.operators.aqi import with_target
from hazecast.operators.locations import with_calendar_zone
from hazecast.operators.series_sweep import FillMode, PostSweepStep, sweep_series
from hazecast.operators.windows import build_window_features
from hazecast.schema import (
    AQI_COLUMN,
    ATMOSPHERIC_COLUMNS,
    COORDINATE_COLUMNS,
    HOUR_KEY,
    MEASURE_COLUMNS,
    OBSERVATION_SCHEMA,
    POLLUTANT_COLUMNS,
    SERIES_KEY,
    SUBINDEX_COLUMNS,
    double_columns_ddl,
)

# Weather columns that get rolling and lag features, followed by the window sizes for each group.
WINDOWED_WEATHER_COLUMNS = (
    "temperature_2m",
    "relative_humidity_2m",
    "surface_pressure",
    "wind_u",
    "wind_v",
    "cloud_cover",
    "dew_point_2m",
    "wind_gusts_10m",
    "shortwave_radiation",
    "vapour_pressure_deficit",
    "pressure_msl",
)
WEATHER_WINDOWS = build_window_features(
    WINDOWED_WEATHER_COLUMNS, rolling_mean=(6, 12, 24), rolling_std=(24,), lag=(12, 24)
)
ATMOSPHERIC_WINDOWS = build_window_features(
    ATMOSPHERIC_COLUMNS, rolling_mean=(6, 12, 24), rolling_std=(24,), lag=(12, 24)
)
SUBINDEX_WINDOWS = build_window_features(
    SUBINDEX_COLUMNS, lag=(6, 12, 24), rolling_mean=(12, 24)
)
AQI_WINDOWS = build_window_features(
    (AQI_COLUMN,),
    lag=(1, 3, 6, 12, 24),
    rolling_mean=(6, 12, 24),
    rolling_std=(6, 24),
    delta=(1, 6),
)
ALL_WINDOWS = (*WEATHER_WINDOWS, *ATMOSPHERIC_WINDOWS, *SUBINDEX_WINDOWS, *AQI_WINDOWS)

DERIVED_FEATURES = (
    *WIND_FEATURES,
    *CALENDAR_FEATURES,
    *INTERACTIONS,
    *(f.name for f in ALL_WINDOWS),
)
FEATURE_SCHEMA = f"{OBSERVATION_SCHEMA}, dominant_pollutant string, {double_columns_ddl(DERIVED_FEATURES)}"

# Numeric columns excluded from the model: coordinates, the target and the pollutant readings it is
# derived from. The strict profile also excludes readings that are redundant with other features.
NON_MODEL_COLUMNS = (*COORDINATE_COLUMNS, *POLLUTANT_COLUMNS, AQI_COLUMN)
REDUNDANT_COLUMNS = (
    "windspeed_10m",
    "winddirection_10m",
    "rain",
    "snowfall",
    "apparent_temperature",
)

MODEL_FEATURES = tuple(
    sorted({*MEASURE_COLUMNS, *DERIVED_FEATURES}.difference(NON_MODEL_COLUMNS))
)
PACKED_COLUMNS = (*HOUR_KEY, *NON_MODEL_COLUMNS, "dominant_pollutant")

# Order matters: a feature belongs to the first family with a pattern that is a substring of its name.
FAMILY_NAME_PATTERNS = {
    "interaction": ("interaction",),
    "sub_aqi": (
        "us_aqi_pm",
        "us_aqi_nitrogen",
        "us_aqi_ozone",
        "us_aqi_sulphur",
        "us_aqi_carbon_monoxide",
    ),
    "aqi_ar": ("us_aqi_",),
    "atmospheric": ("aerosol", "dust", "uv_index", "carbon_dioxide"),
    "weather": (
        "temperature",
        "humidity",
        "pressure",
        "wind",
        "cloud",
        "dew_point",
        "shortwave",
        "vapour",
        "precipitation",
    ),
    "time": (
        "hour_sin",
        "hour_cos",
        "day_of_week",
        "month_sin",
        "month_cos",
        "day_of_year",
        "is_weekend",
    ),
}


def derive_features(
    hours: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    fill: FillMode = "none",
    zone: Column | None = None,
    pack: Sequence[str] = (),
    keep: Column | None = None,
    then: PostSweepStep | None = None,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Set the AQI target and add every feature whose source columns are present.

    Window features are computed before ``fill`` is applied. Calendar features use the time zone
    ``zone``, which defaults to UTC. ``pack``, ``keep``, ``then`` and ``partition_keys`` are passed
    through to ``sweep_series``.
    """
    input_columns = hours.columns
    row_features = (
        wind_features(input_columns)
        | calendar_features(F.col("datetime"), zone)
        | interaction_features(input_columns)
    )
    source_columns = {*input_columns, *row_features, AQI_COLUMN}
    window_features = [
        feature for feature in ALL_WINDOWS if feature.source in source_columns
    ]
    require_features(
        pack, source_columns.union(feature.name for feature in window_features)
    )
    # Repartition first so that the derived columns are not shuffled.
    enriched_df = with_target(hours.repartition(*partition_keys or keys)).withColumns(
        row_features
    )
    return sweep_series(
        enriched_df, window_features, keys, fill, pack, keep, then, partition_keys
    )


def feature_table(
    hours: DataFrame,
    backward_fill: bool = True,
    pack: Sequence[str] = (),
    locations: DataFrame | None = None,
) -> DataFrame:
    """Derive all features over full series, fill gaps and drop rows whose AQI is still null.

    Calendar features use UTC, or each location's time zone if the ``locations`` table is given.
    """
    zone = None
    if locations is not None:
        hours = with_calendar_zone(hours, locations)
        zone = F.col("calendar_zone")
    features = derive_features(
        hours, fill="both" if backward_fill else "forward", zone=zone, pack=pack
    )
    return features.where(F.col(AQI_COLUMN).isNotNull()).drop("calendar_zone")


def feature_array(features: DataFrame, names: Sequence[str] = MODEL_FEATURES) -> Column:
    """Combine the named columns of a flat feature table into an array. Raise if any is missing."""
    require_features(names, features.columns)
    return F.expr(f"array({', '.join(f'`{name}`' for name in names)})").alias(
        "features"
    )


def pack_features(features: DataFrame, *leading_columns: str) -> DataFrame:
    """Pack a flat feature table's model features into one array column, sorted by feature name."""
    return features.select(*leading_columns, *PACKED_COLUMNS, feature_array(features))


def require_features(names: Sequence[str], available_columns: Collection[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is missing from ``available_columns``."""
    if missing := [name for name in names if name not in available_columns]:
        raise ValueError(f"The table lacks these features: {', '.join(missing)}")


def get_model_feature_names(
    features: DataFrame, profile: Literal["training", "strict"] = "training"
) -> list[str]:
    """Return the names of the numeric columns usable as model features, in schema order."""
    excluded = {
        "training": NON_MODEL_COLUMNS,
        "strict": NON_MODEL_COLUMNS + REDUNDANT_COLUMNS,
    }[profile]
    return [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def get_feature_family(name: str) -> str:
    """Return the first family that matches the feature name, or ``"other"`` if none does."""
    for family, patterns in FAMILY_NAME_PATTERNS.items():
        if any(pattern in name.lower() for pattern in patterns):
            return family
    return "other"


def profile_feature_families(features: DataFrame) -> DataFrame:
    """Count features, cells and null cells per location and family, using the strict profile."""
    names_by_family: dict[str, list[str]] = {}
    for name in get_model_feature_names(features, "strict"):
        names_by_family.setdefault(get_feature_family(name), []).append(name)
    profiles = [
        F.struct(
            F.lit(family).alias("family"),
            F.lit(len(names)).cast("bigint").alias("features"),
            (F.count("*") * len(names)).alias("cells"),
            F.expr(" + ".join(f"count(`{name}`)" for name in names)).alias(
                "known_cells"
            ),
        )
        for family, names in names_by_family.items()
    ]
    location_profiles = features.groupBy("location").agg(
        F.array(*profiles).alias("profiles")
    )
    return location_profiles.select("location", F.inline("profiles")).selectExpr(
        "location", "family", "features", "cells", "cells - known_cells AS null_cells"
    )
