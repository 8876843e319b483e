"""DuckDB SQL for the queries in ``samples``."""

from hazecast.operators.features import MODEL_FEATURES
from hazecast.plans.shared_sql import (
    METRIC_AGGREGATES,
    BAND_EXPR,
    FEATURE_TABLE_CTE,
    HOURS_CTE,
    NOW,
    TRAINED_HORIZONS_SQL,
    expand_template,
)

_CONTEXT_NAMES = ("ar_now", "ar_lag_6", "ar_lag_12", "ar_mean_25", "ar_std_25")
_SAMPLE_INPUTS = ", ".join((*_CONTEXT_NAMES, "horizon_ratio"))
_FEATURE_NAME_LITERALS = expand_template("'@'", MODEL_FEATURES)

CONTEXT_COLUMNS = """us_aqi AS ar_now, coalesce(lag(us_aqi, 6) OVER series, us_aqi) AS ar_lag_6,
    coalesce(lag(us_aqi, 12) OVER series, us_aqi) AS ar_lag_12,
    avg(us_aqi) OVER (series ROWS 24 PRECEDING) AS ar_mean_25,
    stddev_pop(us_aqi) OVER (series ROWS 24 PRECEDING) AS ar_std_25"""

_SPLIT_COLUMNS = """row_number() OVER (PARTITION BY location ORDER BY datetime) - 1 AS position,
    if(position < 4 * count(*) OVER (PARTITION BY location) // 5, 'train', 'test') AS split"""

_SPLIT_CTE = (
    f"{FEATURE_TABLE_CTE}, parts AS (SELECT *, {_SPLIT_COLUMNS} FROM feature_table)"
)

_SCALER_AGGREGATES = """count(x) AS n, coalesce(median(x), 0) AS center,
    CASE WHEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) >= 1e-9
         THEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) ELSE 1 END AS scale"""

_SCALER_CTE = f"""{_SPLIT_CTE},
packed AS (
    SELECT location, datetime, split, us_aqi, [{", ".join(MODEL_FEATURES)}] AS raw FROM parts),
scaler AS (
    SELECT feature, {_SCALER_AGGREGATES}
    FROM (SELECT unnest([{_FEATURE_NAME_LITERALS}]) AS feature, unnest(raw) AS x FROM packed WHERE split = 'train'
          UNION ALL SELECT unnest([{_FEATURE_NAME_LITERALS}]), NULL)
    GROUP BY feature),
scaler_lists AS (
    SELECT list(center ORDER BY feature) AS centers, list(scale ORDER BY feature) AS scales
    FROM scaler)"""

_PREPARED_CTE = f"""{_SCALER_CTE}, prepared AS (
    SELECT location, datetime, split, us_aqi,
           [(z[1] - z[2]) / z[3] FOR z IN list_zip(raw, centers, scales)] AS features
    FROM packed, scaler_lists)"""


def _samples_cte(horizons_sql: str) -> str:
    return f"""numbered AS (
        SELECT location, datetime, split, us_aqi, row_number() OVER series - 1 AS t,
               {CONTEXT_COLUMNS}
        FROM parts WINDOW series AS (PARTITION BY location, split ORDER BY datetime)),
    samples AS (
        SELECT origin.*, {BAND_EXPR} AS band, horizon / 72 AS horizon_ratio, target.us_aqi AS label
        FROM (SELECT *, CAST(unnest({horizons_sql}) AS INT) AS horizon
              FROM numbered WHERE t >= 24) origin
        JOIN numbered target ON target.location = origin.location AND target.split = origin.split
                            AND target.t = origin.t + horizon)"""


TEMPORAL_SPLIT = f"""
WITH {HOURS_CTE} SELECT location, datetime, {_SPLIT_COLUMNS}, us_aqi FROM hours WHERE us_aqi IS NOT NULL"""

ORIGIN_CONTEXT = f"""
WITH {HOURS_CTE}
SELECT location, datetime, {CONTEXT_COLUMNS} FROM hours WHERE us_aqi IS NOT NULL
WINDOW series AS (PARTITION BY location ORDER BY datetime)"""

SCALER_STATS = f"WITH {_SCALER_CTE} SELECT * FROM scaler"

PREPARE_TRAINING = f"WITH {_PREPARED_CTE} SELECT * FROM prepared"

SUPERVISED_SAMPLES = f"""
WITH {_SPLIT_CTE}, {_samples_cte(f"[{TRAINED_HORIZONS_SQL}]")}
SELECT location, datetime, horizon, split, band, {_SAMPLE_INPUTS}, label FROM samples"""

BAND_SCALER_STATS = f"""
WITH {_PREPARED_CTE}, {_samples_cte(f"[{TRAINED_HORIZONS_SQL}]")}
SELECT band, feature, {_SCALER_AGGREGATES}
FROM (SELECT band, unnest([{_FEATURE_NAME_LITERALS}, {expand_template("'@'", _CONTEXT_NAMES)}, 'horizon_ratio']) AS feature,
             unnest(features || [{_SAMPLE_INPUTS}]) AS x
      FROM samples JOIN prepared USING (location, datetime, split) WHERE split = 'train')
GROUP BY band, feature"""

SCORING_INPUTS = f"""
WITH {_SCALER_CTE}, latest AS (
    SELECT location, datetime AS origin, raw, {CONTEXT_COLUMNS}
    FROM packed WHERE datetime >= {NOW} - INTERVAL 5 DAY
    WINDOW series AS (PARTITION BY location ORDER BY datetime)
    QUALIFY lead(datetime) OVER series IS NULL),
origins AS (
    SELECT *,
           [(coalesce(z[1], 0) - z[2]) / z[3] FOR z IN list_zip(raw, centers, scales)] AS features
    FROM latest, scaler_lists)
SELECT location, horizon, origin, {BAND_EXPR} AS band, {", ".join(_CONTEXT_NAMES)},
       horizon / 72 AS horizon_ratio, features
FROM (SELECT *, CAST(unnest(range(1, 73)) AS INT) AS horizon FROM origins)"""

PERSISTENCE_BACKTEST = f"""
WITH {_SPLIT_CTE}, {_samples_cte("range(1, 73)")}
SELECT horizon, band, {METRIC_AGGREGATES}
FROM (SELECT *, ar_now AS prediction FROM samples WHERE split = 'test')
GROUP BY horizon, band HAVING n >= 2"""

CARRIED_ORIGINS = f"""
WITH {FEATURE_TABLE_CTE}
SELECT location, datetime AS origin, {CONTEXT_COLUMNS}, [{", ".join(MODEL_FEATURES)}] AS features
FROM feature_table WHERE datetime >= {NOW} - INTERVAL 5 DAY
WINDOW series AS (PARTITION BY location ORDER BY datetime)
QUALIFY lead(datetime) OVER series IS NULL"""
