"""DuckDB SQL for the queries in ``archive``."""

from hazecast.plans.shared_sql import (
    HOURS_CTE,
    PACKED_FEATURE_EXPRS,
    feature_table_sql,
    parse_json_object_sql,
    unpack_hours_sql,
    utc_sql,
)
from hazecast.schema import AIR_QUALITY_COLUMNS, VARIABLE_COLUMNS, WEATHER_COLUMNS


def _entries(table: str, variables: tuple[str, ...]) -> str:
    successful_payloads = f"(SELECT DISTINCT * FROM {table} WHERE http_status = 200)"
    return f"""SELECT payload_id, position, location, datetime, {", ".join(variables)}
        FROM ({unpack_hours_sql(successful_payloads, "body", "payload_id, location", variables)})"""


PARSE_WEATHER_PAYLOADS = _entries("weather_payloads", WEATHER_COLUMNS)

PARSE_AIR_PAYLOADS = _entries("air_payloads", AIR_QUALITY_COLUMNS)

_ENTRIES_CTE = f"weather AS ({PARSE_WEATHER_PAYLOADS}), air AS ({PARSE_AIR_PAYLOADS})"

_FETCHES_CTE = f"""{_ENTRIES_CTE}, fetches AS (
    SELECT 'weather' AS feed, *, payload_id IN (SELECT payload_id FROM weather) AS usable
    FROM weather_payloads
    UNION
    SELECT 'air', *, payload_id IN (SELECT payload_id FROM air) FROM air_payloads)"""

_IS_FIRST_ENTRY = "row_number() OVER (PARTITION BY location, datetime ORDER BY payload_id, position) = 1"

PAIRED_HOURS = f"""{_ENTRIES_CTE}, paired AS (
    SELECT location, datetime, w.payload_id AS weather_payload_id, a.payload_id AS air_payload_id,
           {", ".join(VARIABLE_COLUMNS)}
    FROM (SELECT * FROM weather QUALIFY {_IS_FIRST_ENTRY}) w
    JOIN (SELECT * FROM air QUALIFY {_IS_FIRST_ENTRY}) a USING (location, datetime))"""

_ARCHIVE_CTE = f"""{PAIRED_HOURS}, archive AS (
    SELECT location, datetime, latitude, longitude, {", ".join(VARIABLE_COLUMNS)}
    FROM paired LEFT JOIN locations USING (location))"""

_BATCH_CTE = f"{HOURS_CTE}, {_ARCHIVE_CTE}, batch AS {feature_table_sql('archive')}"

PAYLOAD_QUARANTINE = f"""
WITH {_FETCHES_CTE}
SELECT feed, payload_id, request_id, location,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
            WHEN {parse_json_object_sql("body")} IS NULL THEN 'bad_json' ELSE 'no_hours' END AS reason
FROM fetches WHERE NOT usable"""

FEED_COVERAGE = f"""
WITH {_ENTRIES_CTE}
SELECT location, count(*) FILTER (in_weather AND in_air) AS matched_hours,
       count(*) FILTER (in_air IS NULL) AS weather_only_hours,
       count(*) FILTER (in_weather IS NULL) AS air_only_hours
FROM (SELECT DISTINCT location, datetime, true AS in_weather FROM weather)
FULL JOIN (SELECT DISTINCT location, datetime, true AS in_air FROM air) USING (location, datetime)
GROUP BY location"""

BACKFILL_CHUNKS = f"""
WITH ranges AS (
    SELECT request_id, location, CAST({utc_sql("requested_at")} AS DATE) AS today,
           coalesce(start_date, CAST(today - INTERVAL 10 MONTH AS DATE)) AS first_day,
           coalesce(end_date, today - 1) AS final_day
    FROM backfill_requests)
SELECT request_id, chunk, location, first_day + 31 * chunk AS chunk_start,
       least(chunk_start + 30, final_day) AS chunk_end
FROM (SELECT *, CAST(unnest(range((final_day - first_day) // 31 + 1)) AS INT) AS chunk
      FROM ranges WHERE first_day <= final_day)"""

BACKFILL_MISSING_CHUNKS = f"""
WITH {_FETCHES_CTE},
wanted AS (SELECT *, unnest(['weather', 'air']) AS feed FROM ({BACKFILL_CHUNKS}))
SELECT w.request_id, chunk, w.feed, w.location, chunk_start, chunk_end,
       count(DISTINCT payload_id) AS attempts
FROM wanted w LEFT JOIN fetches f
  ON f.request_id = w.request_id AND f.feed = w.feed AND f.start_date = w.chunk_start
GROUP BY ALL HAVING bool_or(usable) IS NOT TRUE"""

RAW_EXPORT_JOB = f"WITH {_ARCHIVE_CTE} SELECT * FROM archive"

BACKFILL_JOB = f"""
WITH {_BATCH_CTE} SELECT {PACKED_FEATURE_EXPRS} FROM batch ANTI JOIN hours USING (location, datetime)"""

RELOAD_JOB = f"""
WITH {_BATCH_CTE},
cleared AS (
    SELECT location FROM backfill_requests WHERE clear_first INTERSECT SELECT location FROM batch),
kept AS (SELECT * FROM hours ANTI JOIN cleared USING (location)),
fates AS (
    SELECT location, us_aqi, 'kept' AS fate FROM kept
    UNION ALL
    SELECT location, NULL, 'removed' FROM hours SEMI JOIN cleared USING (location)
    UNION ALL
    SELECT location, us_aqi, 'inserted' FROM batch ANTI JOIN kept USING (location, datetime)
    UNION ALL
    SELECT location, NULL, 'skipped' FROM batch SEMI JOIN kept USING (location, datetime))
SELECT location, count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate IN ('kept', 'inserted')) AS total,
       min(us_aqi) AS aqi_min, max(us_aqi) AS aqi_max
FROM fates GROUP BY location"""
