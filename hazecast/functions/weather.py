"""Row-level features: wind components, cyclical calendar encodings and interaction terms."""

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.clock import utc_date, utc_hour, to_local_time

WIND_FEATURES = ("wind_speed", "wind_u", "wind_v")

# Period of each calendar cycle. Leap years are also treated as 365 days.
CYCLE_PERIODS = {"hour": 24, "day_of_week": 7, "month": 12, "day_of_year": 365}
CALENDAR_FEATURES = (
    *(f"{cycle}_{suffix}" for cycle in CYCLE_PERIODS for suffix in ("sin", "cos")),
    "is_weekend",
)

# Each interaction feature is the product of two readings divided by a constant.
INTERACTIONS = {
    "humidity_temp_interaction": ("relative_humidity_2m", "temperature_2m", 1),
    "temp_pressure_interaction": ("temperature_2m", "surface_pressure", 1000),
    "wind_humidity_interaction": ("windspeed_10m", "relative_humidity_2m", 1),
    "cloud_temp_interaction": ("cloud_cover", "temperature_2m", 1),
    "aerosol_humidity_interaction": (
        "aerosol_optical_depth",
        "relative_humidity_2m",
        1,
    ),
    "radiation_aerosol_interaction": (
        "shortwave_radiation",
        "aerosol_optical_depth",
        1,
    ),
    "vpd_temp_interaction": ("vapour_pressure_deficit", "temperature_2m", 1),
}


def wind_features(available_columns: Collection[str]) -> dict[str, Column]:
    """Return wind speed and its u (eastward) and v (northward) components, if the inputs exist.

    Wind direction is where the wind comes from, so a wind from the east has a negative u.
    """
    if (
        "windspeed_10m" not in available_columns
        or "winddirection_10m" not in available_columns
    ):
        return {}
    speed = F.col("windspeed_10m")
    bearing = F.radians("winddirection_10m")
    return dict(
        zip(WIND_FEATURES, (speed, -speed * F.sin(bearing), -speed * F.cos(bearing)))
    )


def calendar_features(ts: Column, timezone: Column | None = None) -> dict[str, Column]:
    """Return a sine/cosine encoding of each calendar cycle, plus a weekend flag.

    Cyclical encoding keeps the end of a cycle adjacent to its start. Calendar fields use
    ``timezone``, defaulting to UTC. Weeks start on Monday.
    """
    if timezone is None:
        day, hour = utc_date(ts), utc_hour(ts)
    else:
        local_ts = to_local_time(ts, timezone)
        day = local_ts.cast("date")
        hour = F.hour(local_ts)
    date_parts = {
        "hour": hour,
        "day_of_week": F.weekday(day),
        "month": F.month(day),
        "day_of_year": F.dayofyear(day),
    }
    features = {}
    for cycle, period in CYCLE_PERIODS.items():
        angle = date_parts[cycle] * math.tau / period
        features |= {f"{cycle}_sin": F.sin(angle), f"{cycle}_cos": F.cos(angle)}
    return features | {"is_weekend": (date_parts["day_of_week"] >= 5).cast("double")}


def interaction_features(available_columns: Collection[str]) -> dict[str, Column]:
    """Return the interaction features whose input columns are both available."""
    return {
        name: F.expr(f"{left} * {right} / {divisor}D")
        for name, (left, right, divisor) in INTERACTIONS.items()
        if left in available_columns and right in available_columns
    }
