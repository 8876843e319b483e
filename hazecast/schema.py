"""Column names and the schemas of the input tables."""

from collections.abc import Iterable

# Hourly variables, named as in the weather and air quality feeds.
WEATHER_COLUMNS = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "surface_pressure",
    "pressure_msl",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "windspeed_10m",
    "winddirection_10m",
    "wind_gusts_10m",
    "shortwave_radiation",
    "vapour_pressure_deficit",
)
POLLUTANT_COLUMNS = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
)
ATMOSPHERIC_COLUMNS = (
    "aerosol_optical_depth",
    "dust",
    "uv_index",
    "uv_index_clear_sky",
    "carbon_dioxide",
)
AQI_COLUMN = "us_aqi"
SUBINDEX_COLUMNS = (
    "us_aqi_pm2_5",
    "us_aqi_pm10",
    "us_aqi_nitrogen_dioxide",
    "us_aqi_ozone",
    "us_aqi_sulphur_dioxide",
    "us_aqi_carbon_monoxide",
)

AIR_QUALITY_COLUMNS = (
    *POLLUTANT_COLUMNS,
    *ATMOSPHERIC_COLUMNS,
    AQI_COLUMN,
    *SUBINDEX_COLUMNS,
)
VARIABLE_COLUMNS = (*WEATHER_COLUMNS, *AIR_QUALITY_COLUMNS)
COORDINATE_COLUMNS = ("latitude", "longitude")
MEASURE_COLUMNS = (*COORDINATE_COLUMNS, *VARIABLE_COLUMNS)

SERIES_KEY = ("location",)
HOUR_KEY = ("location", "datetime")


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL string with one double column per name."""
    return ", ".join(f"{name} double" for name in names)


OBSERVATION_SCHEMA = (
    f"location string, datetime timestamp, {double_columns_ddl(MEASURE_COLUMNS)}"
)
DELIVERY_SCHEMA = f"arrival_id bigint, arrived_at timestamp, {OBSERVATION_SCHEMA}"
LOCATION_SCHEMA = "location string, latitude double, longitude double, timezone string"
REQUEST_SCHEMA = (
    "request_id bigint, location string, requested_at timestamp, "
    "start_date date, end_date date, clear_first boolean"
)
PAYLOAD_SCHEMA = (
    "payload_id bigint, request_id bigint, location string, start_date date, end_date date, "
    "fetched_at timestamp, http_status int, body string"
)
POLL_SCHEMA = "poll_id bigint, location string, polled_at timestamp, weather_body string, air_body string"
DOCUMENT_SCHEMA = "doc_id string, location string, body string"
ISSUED_FORECAST_SCHEMA = "forecast_id bigint, location string, origin timestamp, horizon int, predicted_aqi double"
TRAINING_LOG_TYPE = (
    "struct<trained_at: timestamp, horizons: array<int>, "
    "metrics: struct<rmse: double, mae: double, r2: double, samples: bigint>, "
    "feature_count: int, train_size: bigint, test_size: bigint>"
)
MODEL_WRITE_SCHEMA = (
    "write_id bigint, band string, model_blob string, feature_cols array<string>, "
    f"training_log {TRAINING_LOG_TYPE}, created_at timestamp"
)

TABLE_SCHEMAS = {
    "observations": DELIVERY_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "backfill_requests": REQUEST_SCHEMA,
    "weather_payloads": PAYLOAD_SCHEMA,
    "air_payloads": PAYLOAD_SCHEMA,
    "hourly_polls": POLL_SCHEMA,
    "store_documents": DOCUMENT_SCHEMA,
    "issued_forecasts": ISSUED_FORECAST_SCHEMA,
    "model_writes": MODEL_WRITE_SCHEMA,
}
