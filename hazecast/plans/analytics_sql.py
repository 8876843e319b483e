"""DuckDB SQL for the queries in ``analytics``."""

from hazecast.functions.aqi import SUBINDEX_LABELS
from hazecast.operators.analytics import CORRELATED
from hazecast.operators.history import DISPLAY_POLLUTANTS, DISPLAY_WEATHER
from hazecast.plans.shared_sql import (
    HOURS_CTE,
    NOW,
    aqi_category_sql,
    expand_template,
    argmax_label_sql,
    with_target_sql,
)

_READING_COLUMNS = f"us_aqi, {', '.join(DISPLAY_POLLUTANTS)}"
_LATEST_FIRST_WINDOW = "OVER (PARTITION BY location ORDER BY datetime DESC)"

SUMMARY_STATS = f"""
WITH {HOURS_CTE}
SELECT location, count(us_aqi) AS n, avg(us_aqi) AS aqi_mean, median(us_aqi) AS aqi_median,
       max(us_aqi) AS aqi_max, min(us_aqi) AS aqi_min
FROM hours GROUP BY location"""

HOUR_OF_DAY_MEAN = f"""
WITH {HOURS_CTE}
SELECT location, CAST(hour(datetime) AS INT) AS hour_of_day, count(us_aqi) AS n,
       avg(us_aqi) AS aqi_mean
FROM hours GROUP BY ALL"""

WEEKDAY_HOUR_PIVOT = f"""
WITH {HOURS_CTE}
SELECT location, CAST(isodow(datetime) - 1 AS INT) AS day_index, dayname(datetime) AS day_name,
       {expand_template("avg(us_aqi) FILTER (hour(datetime) = @) AS h@", [f"{h:02}" for h in range(24)])}
FROM hours WHERE us_aqi IS NOT NULL GROUP BY ALL"""

CATEGORY_BREAKDOWN = f"""
WITH {HOURS_CTE}
SELECT location, {aqi_category_sql("us_aqi")} AS category, count(*) AS hours,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM hours WHERE us_aqi IS NOT NULL GROUP BY location, category"""

DOMINANT_COUNTS = f"""
WITH {HOURS_CTE}
SELECT location, {argmax_label_sql(SUBINDEX_LABELS)} AS pollutant, count(*) AS hours
FROM hours GROUP BY ALL"""

CORRELATION_MATRIX = f"""
WITH {HOURS_CTE}, cells AS (
    SELECT location, datetime, unnest([{expand_template("'@'", CORRELATED)}]) AS variable,
           unnest([{", ".join(CORRELATED)}]) AS reading
    FROM hours WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CORRELATED)})
SELECT location, a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
       CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
            THEN corr(a.reading, b.reading) END AS r
FROM cells a JOIN cells b USING (location, datetime) GROUP BY ALL HAVING n >= 11"""

AQI_HISTOGRAM = f"""
WITH {HOURS_CTE}, binned AS (
    SELECT location, min(us_aqi) OVER whole AS lo, max(us_aqi) OVER whole AS hi,
           CAST(if(lo = hi, 1, least(floor(40 * (us_aqi - lo) / (hi - lo)) + 1, 40)) AS INT) AS bin
    FROM hours WHERE isfinite(us_aqi) WINDOW whole AS (PARTITION BY location))
SELECT location, bin, lo + (bin - 1) * (hi - lo) / 40 AS bin_low,
       lo + bin * (hi - lo) / 40 AS bin_high, count(*) AS hours
FROM binned GROUP BY ALL"""

BOX_SUMMARY = f"""
WITH {HOURS_CTE}, finite AS (SELECT location, us_aqi FROM hours WHERE isfinite(us_aqi)),
boxes AS (
    SELECT location, count(*) AS n, quantile_cont(us_aqi, 0.25) AS q1, median(us_aqi) AS median,
           quantile_cont(us_aqi, 0.75) AS q3
    FROM finite GROUP BY location)
SELECT location, n, q1, median, q3, min(us_aqi) FILTER (inside) AS whisker_low,
       max(us_aqi) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, us_aqi BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM finite JOIN boxes USING (location))
GROUP BY ALL"""

DATE_RANGE_HISTORY = f"""
WITH {HOURS_CTE}
SELECT location, datetime, {_READING_COLUMNS}
FROM hours WHERE CAST(datetime AS DATE) BETWEEN DATE '2024-02-29' AND DATE '2024-03-31'"""

POLLUTANT_TRENDS = f"""
WITH {HOURS_CTE}
SELECT location, datetime, unnest(['pm2_5', 'pm10', 'ozone']) AS pollutant,
       unnest([pm2_5, pm10, ozone]) AS concentration
FROM hours"""

TEMPERATURE_AQI_PAIRS = f"""
WITH {HOURS_CTE}
SELECT location, datetime, temperature_2m, us_aqi
FROM hours WHERE temperature_2m IS NOT NULL AND us_aqi IS NOT NULL"""

LATEST_ROWS = f"""
WITH {HOURS_CTE}
SELECT location, datetime, CAST(row_number() {_LATEST_FIRST_WINDOW} AS INT) AS recency, {_READING_COLUMNS}
FROM hours QUALIFY recency <= 120"""

LATEST_SUBINDICES = f"""
WITH {HOURS_CTE}, parts AS (
    SELECT location, unnest([{expand_template("'@'", SUBINDEX_LABELS.values())}]) AS pollutant, datetime,
           unnest([{expand_template("coalesce(@, 0)", SUBINDEX_LABELS)}]) AS subindex
    FROM (SELECT * FROM hours QUALIFY row_number() {_LATEST_FIRST_WINDOW} = 1))
SELECT *, {aqi_category_sql("subindex")} AS category FROM parts"""

LATEST_WEATHER = f"""
WITH {HOURS_CTE}
SELECT location, datetime, {", ".join(DISPLAY_WEATHER)}
FROM hours QUALIFY row_number() {_LATEST_FIRST_WINDOW} = 1"""

CURRENT_AQI = f"""
WITH {HOURS_CTE}
SELECT location, datetime, us_aqi AS current_aqi, {aqi_category_sql("us_aqi")} AS category
FROM hours WHERE us_aqi IS NOT NULL QUALIFY row_number() {_LATEST_FIRST_WINDOW} = 1"""

AQI_CATEGORY = f"""
WITH {HOURS_CTE}
SELECT location, datetime, us_aqi,
       CASE WHEN us_aqi IS NOT NULL THEN {aqi_category_sql("greatest(ceil(us_aqi), 0)")} END AS category,
       1 + {" + ".join(f"CAST(us_aqi > {threshold} AS INT)" for threshold in (50, 100, 150, 200, 300))} AS level
FROM {with_target_sql("hours")}"""

DASHBOARD_JOB = f"""
WITH {HOURS_CTE}, shown AS (SELECT * FROM hours WHERE datetime >= {NOW} - INTERVAL 5 DAY)
SELECT location, known.us_aqi AS current_aqi, known.datetime AS aqi_datetime,
       {aqi_category_sql("known.us_aqi")} AS category, latest.datetime AS latest_datetime,
       {expand_template("latest.@", DISPLAY_WEATHER)}
FROM (SELECT * FROM shown WHERE us_aqi IS NOT NULL QUALIFY row_number() {_LATEST_FIRST_WINDOW} = 1) known
JOIN (SELECT * FROM shown QUALIFY row_number() {_LATEST_FIRST_WINDOW} = 1) latest USING (location)"""

HISTORY_REPORT_JOB = f"""
SELECT location, count(*) AS hours, count(us_aqi) AS n, avg(us_aqi) AS aqi_mean,
       median(us_aqi) AS aqi_median, max(us_aqi) AS aqi_max, min(us_aqi) AS aqi_min,
       [{expand_template("avg(us_aqi) FILTER (hour(datetime) = @)", range(24))}] AS hourly_means
FROM ({DATE_RANGE_HISTORY}) GROUP BY location"""
