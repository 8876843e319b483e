"""DuckDB SQL for the model-independent columns of the queries in ``models``."""

from hazecast.plans.features_sql import FEATURE_TABLE_JOB
from hazecast.plans.samples_sql import CONTEXT_COLUMNS
from hazecast.plans.shared_sql import (
    BAND_EXPR,
    HOURS_CTE,
    NOW,
    TRAINED_HORIZONS_SQL,
    fill_gaps_sql,
    with_target_sql,
)
from hazecast.plans.store_sql import HOURLY_INGEST_JOB

_HORIZON_SUBQUERY = f"""(
    SELECT *, origin + to_hours(horizon) AS datetime, {BAND_EXPR} AS band
    FROM (SELECT *, CAST(unnest(range(1, 73)) AS INT) AS horizon FROM origins))"""

STORED_FORECAST_INPUTS = f"""
WITH kept AS MATERIALIZED (
    SELECT * FROM (({FEATURE_TABLE_JOB}) UNION ALL ({HOURLY_INGEST_JOB}))
    WHERE datetime >= {NOW} - INTERVAL 5 DAY),
contexts AS (
    SELECT location, {CONTEXT_COLUMNS} FROM kept WHERE us_aqi IS NOT NULL
    WINDOW series AS (PARTITION BY location ORDER BY datetime)
    QUALIFY lead(datetime) OVER series IS NULL),
origins AS (
    SELECT location, datetime AS origin, CAST(186 - list_count(features) AS INT) AS null_features
    FROM kept QUALIFY datetime = max(datetime) OVER (PARTITION BY location))
SELECT * FROM {_HORIZON_SUBQUERY} JOIN contexts USING (location)"""

# Replace location with a (run_at, name) struct so each run's data is partitioned separately.
WALK_FORWARD_INPUTS = f"""
WITH {HOURS_CTE},
seen AS (
    SELECT * REPLACE ({{'run_at': run_at, 'name': location}} AS location)
    FROM hours JOIN generate_series(
        TIMESTAMP '2024-03-28 12:30:00', TIMESTAMP '2024-03-29 12:30:00', INTERVAL 12 HOUR
    ) runs(run_at) ON arrived_at <= run_at),
targets AS MATERIALIZED (
    SELECT run_at, location, datetime, us_aqi FROM {fill_gaps_sql(with_target_sql("seen"), ["us_aqi"])}
    WHERE us_aqi IS NOT NULL),
sizes AS (
    SELECT run_at, {BAND_EXPR} AS band,
           CAST(sum(greatest(4 * n // 5 - 24 - horizon, 0)) AS BIGINT) AS samples
    FROM (SELECT run_at, count(*) AS n FROM targets GROUP BY run_at, location),
         unnest([{TRAINED_HORIZONS_SQL}]) trained(horizon)
    GROUP BY ALL),
origins AS (
    SELECT run_at, location.name AS location, max(datetime) AS origin,
           arg_max(us_aqi, datetime) AS ar_now
    FROM targets WHERE datetime >= run_at - INTERVAL 5 DAY GROUP BY ALL)
SELECT run_at, location, horizon, origin, datetime, band, samples, ar_now, us_aqi AS label
FROM {_HORIZON_SUBQUERY} JOIN sizes USING (run_at, band) LEFT JOIN hours USING (location, datetime)
WHERE samples > 0"""
