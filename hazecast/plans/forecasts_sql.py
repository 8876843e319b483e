"""DuckDB SQL for the queries in ``forecasts``."""

from hazecast.plans.shared_sql import (
    METRIC_AGGREGATES,
    BAND_EXPR,
    HOURS_CTE,
    NOW,
    TRAINED_HORIZONS_SQL,
    expand_template,
    utc_sql,
)

_ISSUED_CTE = f"""issued AS (
    SELECT DISTINCT *, {utc_sql("origin")} + to_hours(horizon) AS datetime, {BAND_EXPR} AS band
    FROM issued_forecasts WHERE NOT isnan(predicted_aqi))"""

_LATEST_FORECAST_CTE = f"""{_ISSUED_CTE}, newest AS (
    SELECT * FROM issued i
    WHERE forecast_id = (SELECT max(forecast_id) FROM issued_forecasts
                         WHERE location = i.location))"""

_SCORED_CTE = f"""{HOURS_CTE}, {_ISSUED_CTE}, scored AS (
    SELECT issued.*, predicted_aqi AS prediction, us_aqi AS label
    FROM issued JOIN hours USING (location, datetime) WHERE us_aqi IS NOT NULL)"""

FORECAST_DETAIL = f"""
WITH {_LATEST_FORECAST_CTE}
SELECT location, horizon, forecast_id, datetime, predicted_aqi, band,
       CASE WHEN predicted_aqi <= 50 THEN 'Good' WHEN predicted_aqi <= 100 THEN 'Moderate'
            WHEN predicted_aqi <= 150 THEN 'Unhealthy for Sensitive'
            WHEN predicted_aqi <= 200 THEN 'Unhealthy'
            WHEN predicted_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category
FROM newest"""

FORECAST_MILESTONES = f"""
WITH {HOURS_CTE}, {_LATEST_FORECAST_CTE}, present AS (
    SELECT location, arg_max(us_aqi, datetime) AS current_aqi FROM hours
    WHERE us_aqi IS NOT NULL AND datetime >= {NOW} - INTERVAL 5 DAY GROUP BY location)
SELECT location, horizon, predicted_aqi, current_aqi,
       CASE WHEN current_aqi <> 0 THEN predicted_aqi - current_aqi END AS aqi_change
FROM newest JOIN present USING (location) WHERE horizon IN (1, 6, 12, 24, 48, 72)"""

FORECAST_BAND_SUMMARY = f"""
WITH {_ISSUED_CTE}
SELECT forecast_id, location, coalesce(issued.band, 'all') AS band, count(*) AS n,
       avg(predicted_aqi) AS aqi_mean, max(predicted_aqi) AS aqi_max, min(predicted_aqi) AS aqi_min
FROM issued GROUP BY forecast_id, location, ROLLUP (issued.band)"""

FORECAST_HISTOGRAM = f"""
WITH {_LATEST_FORECAST_CTE}, binned AS (
    SELECT location, band, predicted_aqi AS x, min(x) OVER whole AS lo, max(x) OVER whole AS hi,
           CAST(if(lo = hi, 1, least(floor(20 * (x - lo) / (hi - lo)) + 1, 20)) AS INT) AS bin
    FROM newest WINDOW whole AS (PARTITION BY location))
SELECT location, band, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_low,
       lo + bin * (hi - lo) / 20 AS bin_high, count(*) AS n
FROM binned GROUP BY ALL"""

BAND_METRICS = (
    f"WITH {_SCORED_CTE} SELECT band, {METRIC_AGGREGATES} FROM scored GROUP BY band"
)

HORIZON_METRICS = f"""
WITH {_SCORED_CTE}
SELECT horizon, {METRIC_AGGREGATES} FROM scored WHERE horizon BETWEEN 1 AND 72
GROUP BY horizon HAVING n >= 2"""

BAND_MEAN_METRICS = f"""
SELECT {BAND_EXPR} AS band, count(*) AS horizons, {expand_template("avg(@) AS mean_@", ("rmse", "mae", "r2"))}
FROM ({HORIZON_METRICS}) WHERE horizon IN ({TRAINED_HORIZONS_SQL}) GROUP BY band"""

_MODEL_FIELDS = ("model_blob", "feature_cols", "training_log", "created_at")

MODEL_PUBLISH = f"""
SELECT band, model_blob, feature_cols,
       CASE WHEN training_log IS NOT NULL THEN struct_pack(
           trained_at := {utc_sql("training_log.trained_at")},
           {expand_template("@ := training_log.@", ("horizons", "metrics", "feature_count"))},
           {expand_template("@ := training_log.@", ("train_size", "test_size"))}) END AS training_log,
       {utc_sql("created_at")} AS created_at
FROM (SELECT band, {expand_template("arg_max(@, write_id) FILTER (@ IS NOT NULL) AS @", _MODEL_FIELDS)}
      FROM model_writes WHERE band IS NOT NULL GROUP BY band)"""

MODEL_REPORT = f"""
SELECT band, first_horizon, last_horizon,
       {expand_template("training_log.metrics.@ AS @", ("rmse", "mae", "r2", "samples"))},
       {expand_template("training_log.@ AS @", ("feature_count", "train_size", "test_size", "trained_at"))}
FROM (VALUES ('short', 1, 8), ('medium', 9, 24), ('long', 25, 72))
     AS bands (band, first_horizon, last_horizon)
LEFT JOIN ({MODEL_PUBLISH}) USING (band)"""
