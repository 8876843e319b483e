"""DuckDB SQL for the queries in ``store``."""

from hazecast.jobs.audit import AUDITED
from hazecast.plans.archive_sql import BACKFILL_JOB, RAW_EXPORT_JOB
from hazecast.plans.features_sql import FEATURE_TABLE_JOB
from hazecast.plans.shared_sql import (
    DELIVERIES_CTE,
    HOURS_CTE,
    NOW,
    PACKED_FEATURE_EXPRS,
    expand_template,
    fill_gaps_sql,
    parse_timestamp_sql,
    parse_json_object_sql,
    unpack_hours_sql,
    utc_sql,
    with_features_sql,
)
from hazecast.schema import (
    AIR_QUALITY_COLUMNS,
    MEASURE_COLUMNS,
    VARIABLE_COLUMNS,
    WEATHER_COLUMNS,
)

_DEDUP_BY_POSITION = (
    "QUALIFY row_number() OVER (PARTITION BY poll_id, datetime ORDER BY position) = 1"
)

POLLED_HOURS_CTE = f"""
polls AS (
    SELECT DISTINCT * REPLACE ({utc_sql("polled_at")} AS polled_at),
           date_trunc('hour', {utc_sql("polled_at")}) AS poll_hour
    FROM hourly_polls),
weather AS ({unpack_hours_sql("polls", "weather_body", "poll_id", WEATHER_COLUMNS)} {_DEDUP_BY_POSITION}),
air AS ({unpack_hours_sql("polls", "air_body", "poll_id", AIR_QUALITY_COLUMNS)} {_DEDUP_BY_POSITION}),
due AS (
    SELECT poll_id, datetime, location, polled_at, poll_hour,
           CASE WHEN datetime >= poll_hour - INTERVAL 2 HOUR THEN 1
                WHEN datetime >= poll_hour - INTERVAL 12 HOUR THEN 2 ELSE 3 END AS tier,
           {", ".join(VARIABLE_COLUMNS)}
    FROM weather JOIN air USING (poll_id, datetime) JOIN polls USING (poll_id)
    WHERE datetime <= poll_hour),
picked AS (
    SELECT * FROM due
    QUALIFY tier = min(tier) OVER (PARTITION BY poll_id)
        AND (tier < 3 OR row_number() OVER (PARTITION BY poll_id ORDER BY datetime DESC) <= 3))"""

NEW_POLLED_HOURS_CTE = f"""{HOURS_CTE}, {POLLED_HOURS_CTE}, fresh AS (
    SELECT picked.*, latitude, longitude
    FROM picked ANTI JOIN hours USING (location, datetime) LEFT JOIN locations USING (location)
    QUALIFY row_number() OVER (PARTITION BY location, datetime ORDER BY poll_id) = 1)"""

RECENT_HOURS = (
    f"WITH {POLLED_HOURS_CTE} SELECT * EXCLUDE (polled_at, poll_hour) FROM picked"
)

EXISTING_HOURS = f"""
WITH {NEW_POLLED_HOURS_CTE}
SELECT location, datetime, min(poll_id) AS poll_id
FROM picked SEMI JOIN hours USING (location, datetime) GROUP BY ALL"""

NEW_HOURS = f"WITH {NEW_POLLED_HOURS_CTE} SELECT location, datetime, poll_id FROM fresh"

INGEST_REPORT = f"""
WITH {NEW_POLLED_HOURS_CTE}, counted AS (
    SELECT poll_id, location,
           (SELECT count(*) FROM picked WHERE poll_id = p.poll_id) AS hours_checked,
           (SELECT count(*) FROM fresh WHERE poll_id = p.poll_id) AS inserted,
           (SELECT count(*) FROM hours WHERE location = p.location)
           + (SELECT count(*) FROM fresh WHERE location = p.location AND poll_id <= p.poll_id)
             AS store_total
    FROM polls p)
SELECT poll_id, location, hours_checked, hours_checked - inserted AS already_stored, inserted,
       store_total
FROM counted"""

HOURLY_INGEST_JOB = f"""
WITH {NEW_POLLED_HOURS_CTE}, seen AS (
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM hours h
    WHERE datetime >= (SELECT min(polled_at) FROM polls WHERE location = h.location)
                      - INTERVAL 48 HOUR)
SELECT {PACKED_FEATURE_EXPRS} FROM {with_features_sql("seen")} WHERE poll_id IS NOT NULL"""

LOCAL_TIME = f"""
WITH {DELIVERIES_CTE}, zoned AS (
    SELECT locations.*, name AS zone_name
    FROM locations LEFT JOIN pg_timezone_names() ON name = timezone)
SELECT arrival_id, location, datetime, zoned.latitude, zoned.longitude, timezone,
       timezone(zone_name, timezone('UTC', datetime)) AS local_datetime,
       date_trunc('hour', local_datetime) AS local_hour
FROM deliveries LEFT JOIN zoned USING (location)"""

STORE_INSERT_NEW = f"""
WITH {DELIVERIES_CTE}, counted AS (
    SELECT location, count(DISTINCT datetime) AS total,
           count(DISTINCT datetime) FILTER (arrived_at < TIMESTAMP '2024-03-31') AS stored_before,
           count(*) FILTER (arrived_at >= TIMESTAMP '2024-03-31') AS offered
    FROM deliveries GROUP BY location)
SELECT location, stored_before, total - stored_before AS inserted, offered - inserted AS skipped,
       total
FROM counted"""

_DOCUMENTS_CTE = f"""parsed AS (
    SELECT location, fields, {parse_timestamp_sql("stamp")} AS datetime
    FROM (SELECT location, {parse_json_object_sql("body")} AS fields, fields ->> 'datetime' AS stamp
          FROM store_documents))"""

STORE_SCAN = f"""
WITH {_DOCUMENTS_CTE}
SELECT location, datetime, {expand_template("TRY_CAST(fields ->> '@' AS DOUBLE) AS @", MEASURE_COLUMNS)}
FROM parsed WHERE datetime IS NOT NULL"""

DOCUMENT_IMPORT_JOB = f"""
WITH {HOURS_CTE}, {_DOCUMENTS_CTE}
SELECT location, count(*) AS documents,
       count(DISTINCT datetime) FILTER (arrival_id IS NULL) AS inserted,
       count(*) - inserted AS left_out
FROM parsed LEFT JOIN hours USING (location, datetime) GROUP BY location"""

STORE_INFO = f"""
WITH {_DOCUMENTS_CTE}
SELECT location, count(*) AS documents,
       len(list_distinct(flatten(list(json_keys(fields))))) AS field_count,
       min(datetime) AS oldest, max(datetime) AS newest
FROM parsed GROUP BY location"""

STORE_SCAN_RECENT = f"""
WITH {HOURS_CTE}
SELECT * EXCLUDE (arrival_id, arrived_at) FROM hours WHERE datetime >= {NOW} - INTERVAL 48 HOUR"""

STORE_FRESHNESS = f"""
WITH {HOURS_CTE}
SELECT location, count(*) AS hours, min(datetime) AS oldest, max(datetime) AS newest,
       newest >= {NOW} - INTERVAL 6 HOUR AS fresh
FROM hours GROUP BY location"""

MISSING_HOURS = f"""
WITH {HOURS_CTE}, neighbours AS (
    SELECT location, lag(datetime) OVER (PARTITION BY location ORDER BY datetime) AS last_before,
           datetime AS first_after
    FROM hours)
SELECT *, CAST(ceil(epoch(first_after - last_before) / 3600) AS BIGINT) - 1 AS missing
FROM neighbours WHERE first_after > last_before + INTERVAL 1 HOUR"""

_READING_COLUMNS = f"location, datetime, {', '.join(VARIABLE_COLUMNS)}"

FEATURE_AUDIT_JOB = f"""
WITH kept AS MATERIALIZED (
    SELECT source, location, datetime, [us_aqi] || features AS as_stored FROM (
        SELECT 1 AS turn, 'feature_table_job' AS source, * FROM ({FEATURE_TABLE_JOB})
        UNION ALL SELECT 2, 'backfill_job', * FROM ({BACKFILL_JOB})
        UNION ALL SELECT 3, 'hourly_ingest_job', * FROM ({HOURLY_INGEST_JOB}))
    QUALIFY turn = min(turn) OVER (PARTITION BY location, datetime)),
readings AS (
    (WITH {HOURS_CTE} SELECT 'feature_table_job' AS source, {_READING_COLUMNS} FROM hours)
    UNION ALL SELECT 'backfill_job', {_READING_COLUMNS} FROM ({RAW_EXPORT_JOB})
    UNION ALL (WITH {NEW_POLLED_HOURS_CTE} SELECT 'hourly_ingest_job', {_READING_COLUMNS} FROM fresh)),
taken AS (SELECT * FROM readings SEMI JOIN kept USING (source, location, datetime)),
cells AS (
    SELECT source, unnest([{expand_template("'@'", AUDITED)}]) AS feature,
           unnest(as_stored) AS old, unnest([{", ".join(AUDITED)}]) AS new
    FROM {fill_gaps_sql(with_features_sql("taken"), AUDITED)} JOIN kept USING (source, location, datetime))
SELECT source, feature, count(*) AS n,
       count(new) FILTER (old IS NULL) AS stored_missing,
       count(old) FILTER (new IS NULL) AS fresh_missing,
       count(*) FILTER (old != new AND abs(old - new) > 1e-5) AS differing,
       max(if(old = new, 0, abs(old - new))) AS max_difference
FROM cells GROUP BY source, feature"""
