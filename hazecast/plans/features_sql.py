"""DuckDB SQL for the queries in ``features``."""

from hazecast.functions.weather import CALENDAR_FEATURES
from hazecast.operators.aqi import INDEX_COLUMNS
from hazecast.operators.features import (
    AQI_WINDOWS,
    ATMOSPHERIC_WINDOWS,
    FAMILY_NAME_PATTERNS,
    MODEL_FEATURES,
    REDUNDANT_COLUMNS,
    WINDOWED_WEATHER_COLUMNS,
    SUBINDEX_WINDOWS,
)
from hazecast.plans.shared_sql import (
    CALENDAR_EXPRS,
    DELIVERIES_CTE,
    FEATURE_TABLE_CTE,
    HOURS_CTE,
    PACKED_FEATURE_EXPRS,
    INTERACTION_EXPRS,
    WIND_EXPRS,
    aqi_category_sql,
    expand_template,
    fill_gaps_sql,
    windows,
    with_computed_aqi_sql,
    with_target_sql,
)
from hazecast.schema import VARIABLE_COLUMNS

_SELECT_DELIVERIES = f"WITH {DELIVERIES_CTE} SELECT arrival_id, location, datetime"
_SELECT_HOURS = f"WITH {HOURS_CTE} SELECT location, datetime"

CONVERT_UNITS = f"""
{_SELECT_DELIVERIES},
       CASE WHEN pm2_5 >= 0 THEN pm2_5 END AS pm2_5_converted,
       CASE WHEN pm10 >= 0 THEN pm10 END AS pm10_converted,
       CASE WHEN ozone >= 0 THEN ozone / 2 END AS ozone_converted,
       CASE WHEN nitrogen_dioxide >= 0
            THEN nitrogen_dioxide / 1.88 END AS nitrogen_dioxide_converted,
       CASE WHEN sulphur_dioxide >= 0 THEN sulphur_dioxide / 2.62 END AS sulphur_dioxide_converted,
       CASE WHEN carbon_monoxide >= 0 THEN carbon_monoxide / 1145 END AS carbon_monoxide_converted
FROM deliveries"""

POLLUTANT_SUBINDICES = f"""
{_SELECT_DELIVERIES}, {", ".join(INDEX_COLUMNS)} FROM {with_computed_aqi_sql("deliveries")}"""

COMPUTED_AQI = f"""
{_SELECT_DELIVERIES}, computed_aqi, computed_dominant FROM {with_computed_aqi_sql("deliveries")}"""

AQI_TARGET = (
    f"{_SELECT_HOURS}, us_aqi, dominant_pollutant FROM {with_target_sql('hours')}"
)

TARGET_COVERAGE = f"""
WITH {HOURS_CTE}
SELECT location, count(*) AS hours, count(us_aqi) AS supplied_hours,
       count(*) - count(us_aqi) AS fallback_hours, count(target) AS valid_hours,
       avg(target) AS aqi_mean, min(target) AS aqi_min, max(target) AS aqi_max
FROM (SELECT *, coalesce(us_aqi, computed_aqi) AS target FROM {with_computed_aqi_sql("hours")})
GROUP BY location"""

FALLBACK_AGREEMENT = f"""
WITH {HOURS_CTE}
SELECT location, count(*) AS hours, avg(gap) AS bias, avg(abs(gap)) AS mae,
       max(abs(gap)) AS max_error
FROM (SELECT location, computed_aqi - us_aqi AS gap FROM {with_computed_aqi_sql("hours")})
WHERE gap IS NOT NULL GROUP BY location"""

CATEGORY_ROLLING_SUMMARY = f"""
WITH {HOURS_CTE}, rolled AS (
    SELECT location, us_aqi,
           avg(us_aqi) OVER (PARTITION BY location ORDER BY datetime ROWS 23 PRECEDING) AS daily
    FROM {with_target_sql("hours")})
SELECT location, {aqi_category_sql("us_aqi")} AS category, count(*) AS hours, avg(us_aqi) AS aqi_mean,
       max(daily) AS peak_rolling_mean_24h
FROM rolled WHERE us_aqi IS NOT NULL GROUP BY ALL"""

WIND_COMPONENTS = f"{_SELECT_DELIVERIES}, {WIND_EXPRS} FROM deliveries"

TIME_FEATURES = f"{_SELECT_DELIVERIES}, {CALENDAR_EXPRS} FROM deliveries"

INTERACTIONS = f"{_SELECT_DELIVERIES}, {INTERACTION_EXPRS} FROM deliveries"

WEATHER_DERIVATIVES = f"""
{_SELECT_HOURS}, variable,
       avg(reading) OVER (series ROWS 5 PRECEDING) AS rolling_mean_6h,
       avg(reading) OVER (series ROWS 11 PRECEDING) AS rolling_mean_12h,
       avg(reading) OVER (series ROWS 23 PRECEDING) AS rolling_mean_24h,
       stddev_samp(reading) OVER (series ROWS 23 PRECEDING) AS rolling_std_24h,
       lag(reading, 12) OVER series AS lag_12h, lag(reading, 24) OVER series AS lag_24h
FROM (SELECT location, datetime, unnest([{expand_template("'@'", WINDOWED_WEATHER_COLUMNS)}]) AS variable,
             unnest([{", ".join(WINDOWED_WEATHER_COLUMNS)}]) AS reading
      FROM (SELECT *, {WIND_EXPRS} FROM hours))
WINDOW series AS (PARTITION BY location, variable ORDER BY datetime)"""

ATMOSPHERIC_DERIVATIVES = f"{_SELECT_HOURS}, {windows(ATMOSPHERIC_WINDOWS)} FROM hours"

SUBINDEX_DERIVATIVES = f"{_SELECT_HOURS}, {windows(SUBINDEX_WINDOWS)} FROM hours"

AQI_AUTOREGRESSIVE = f"{_SELECT_HOURS}, {windows(AQI_WINDOWS)} FROM hours"

FILL_GAPS = f"{_SELECT_HOURS}, {', '.join(VARIABLE_COLUMNS)} FROM {fill_gaps_sql('hours', VARIABLE_COLUMNS)}"

FEATURE_TABLE_JOB = (
    f"WITH {FEATURE_TABLE_CTE} SELECT {PACKED_FEATURE_EXPRS} FROM feature_table"
)

LOCAL_CALENDAR_JOB = f"""
WITH {FEATURE_TABLE_CTE}, zones AS (
    SELECT location, name FROM locations JOIN pg_timezone_names() ON name = timezone),
clocked AS (
    SELECT * EXCLUDE ({", ".join(CALENDAR_FEATURES)}), coalesce(name, 'UTC') AS calendar_zone,
           timezone(calendar_zone, timezone('UTC', datetime)) AS clock
    FROM feature_table LEFT JOIN zones USING (location))
SELECT {PACKED_FEATURE_EXPRS}, calendar_zone
FROM (SELECT *, {CALENDAR_EXPRS.replace("datetime", "clock")} FROM clocked)"""

_STRICT_FEATURES = [name for name in MODEL_FEATURES if name not in REDUNDANT_COLUMNS]
_FEATURE_FAMILY_CASES = " ".join(
    f"WHEN regexp_matches(feature, '{'|'.join(patterns)}') THEN '{family}'"
    for family, patterns in FAMILY_NAME_PATTERNS.items()
)

FEATURE_FAMILY_PROFILE = f"""
WITH {FEATURE_TABLE_CTE}, per_feature AS (
    SELECT location, count(*) AS total, unnest([{expand_template("'@'", _STRICT_FEATURES)}]) AS feature,
           unnest([{expand_template("count(@)", _STRICT_FEATURES)}]) AS known
    FROM feature_table GROUP BY location)
SELECT location, CASE {_FEATURE_FAMILY_CASES} ELSE 'other' END AS family, count(*) AS features,
       CAST(sum(total) AS BIGINT) AS cells, CAST(sum(total - known) AS BIGINT) AS null_cells
FROM per_feature GROUP BY ALL"""
