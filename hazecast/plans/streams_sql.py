"""DuckDB SQL for the final results of the queries in ``streams``."""

from hazecast.operators.features import AQI_WINDOWS
from hazecast.plans.analytics_sql import CURRENT_AQI
from hazecast.plans.archive_sql import PAIRED_HOURS
from hazecast.plans.shared_sql import (
    HOURS_CTE,
    PACKED_FEATURE_EXPRS,
    windows,
    with_features_sql,
)
from hazecast.plans.store_sql import NEW_POLLED_HOURS_CTE

STREAM_DEDUP = f"WITH {HOURS_CTE} SELECT * FROM hours"

STREAM_AQI_FEATURES = f"""
WITH {HOURS_CTE}, seen AS (
    SELECT arriving.arrival_id AS viewer, other.*
    FROM hours arriving JOIN hours other
      ON other.location = arriving.location AND other.arrival_id <= arriving.arrival_id
     AND other.datetime BETWEEN arriving.datetime - INTERVAL 48 HOUR AND arriving.datetime)
SELECT location, datetime, arrival_id, us_aqi, {windows(AQI_WINDOWS, "viewer")}
FROM seen QUALIFY arrival_id = viewer"""

STREAM_CURRENT_AQI = CURRENT_AQI

STREAM_FEED_JOIN = f"WITH {PAIRED_HOURS} SELECT * FROM paired"

STREAM_UNPAIRED_HOURS = f"""
WITH {PAIRED_HOURS}
SELECT location, datetime, min(feed) AS feed, min(payload_id) AS payload_id
FROM (SELECT location, datetime, 'weather' AS feed, payload_id FROM weather
      UNION ALL SELECT location, datetime, 'air', payload_id FROM air)
GROUP BY location, datetime HAVING count(DISTINCT feed) = 1"""

STREAM_LATE_ROWS = f"""
WITH {NEW_POLLED_HOURS_CTE}, delays AS (
    SELECT location, datetime, poll_id,
           CAST(floor(epoch(poll_hour - datetime) / 3600) AS BIGINT) AS delay_hours
    FROM (SELECT location, datetime FROM due EXCEPT SELECT location, datetime FROM hours)
    LEFT JOIN fresh USING (location, datetime))
SELECT location, datetime,
       CASE WHEN delay_hours = 0 THEN 'on_time' WHEN delay_hours > 0 THEN 'late'
            ELSE 'missed' END AS status,
       poll_id, delay_hours
FROM delays"""

STREAM_INGEST_JOB = f"""
WITH {NEW_POLLED_HOURS_CTE}, seen AS (
    SELECT polls.poll_id AS viewer, other.*
    FROM polls JOIN (SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM hours) other
    USING (location)
    WHERE other.poll_id = polls.poll_id
       OR (coalesce(other.poll_id < polls.poll_id, true)
           AND other.datetime >= polls.polled_at - INTERVAL 48 HOUR))
SELECT poll_id, {PACKED_FEATURE_EXPRS} FROM {with_features_sql("seen", "viewer")} WHERE poll_id = viewer"""
