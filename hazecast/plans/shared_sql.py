"""Shared fragments of the DuckDB reference SQL that the queries are tested against.

The SQL favours simplicity over scalability. Timestamps are naive UTC.
"""

from collections.abc import Iterable

from hazecast.functions.aqi import (
    INDEX_SEGMENTS,
    POLLUTANT_SCALES,
    SUBINDEX_LABELS,
    Pollutant,
)
from hazecast.operators.features import (
    ALL_WINDOWS,
    DERIVED_FEATURES,
    MODEL_FEATURES,
    PACKED_COLUMNS,
)
from hazecast.operators.series_sweep import WindowFeature
from hazecast.schema import MEASURE_COLUMNS

NOW = "TIMESTAMP '2024-04-01 19:00:00'"


def expand_template(template: str, names: Iterable[object]) -> str:
    """Substitute each name for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", str(name)) for name in names)


def utc_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def aqi_category_sql(aqi: str) -> str:
    return f"""CASE WHEN {aqi} BETWEEN 0 AND 50 THEN 'Good'
        WHEN {aqi} BETWEEN 51 AND 100 THEN 'Moderate'
        WHEN {aqi} BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive'
        WHEN {aqi} BETWEEN 151 AND 200 THEN 'Unhealthy'
        WHEN {aqi} BETWEEN 201 AND 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""


def argmax_label_sql(labels: dict[str, str]) -> str:
    cases = " ".join(f"WHEN {name} THEN '{label}'" for name, label in labels.items())
    return f"CASE greatest({', '.join(labels)}) {cases} ELSE 'N/A' END"


def parse_json_object_sql(text: str) -> str:
    return f"""CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}) = 'OBJECT' THEN CAST({text} AS JSON) END END"""


def parse_timestamp_sql(text: str, utc_offset_seconds: str = "0") -> str:
    return rf"""CASE WHEN regexp_full_match(
            {text}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)?')
        THEN try_strptime(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', ''),
                          ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])
            - to_seconds(CASE WHEN {text} LIKE '%Z' THEN 0
                WHEN length({text}) > 19 THEN CAST({text}[-6] || '60' AS INT)
                    * (CAST({text}[-5:-4] AS INT) * 60 + CAST({text}[-2:] AS INT))
                ELSE {utc_offset_seconds} END) END"""


def unpack_hours_sql(
    source: str, json_column: str, passthrough_columns: str, variables: Iterable[str]
) -> str:
    """Build a query that unnests ``json_column`` of ``source`` into hourly rows with valid timestamps."""
    unnest_exprs = expand_template(
        "unnest(TRY_CAST(answer -> '$.hourly.@' AS DOUBLE[])) AS @", variables
    )
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (stamp, shift), {parse_timestamp_sql("stamp", "shift")} AS datetime
            FROM (
                SELECT {passthrough_columns}, CAST(unnest(range(len(stamps))) AS INT) AS position,
                       unnest(stamps) AS stamp, {unnest_exprs},
                       coalesce(TRY_CAST(answer ->> 'utc_offset_seconds' AS INT), 0) AS shift
                FROM (
                    SELECT {passthrough_columns}, {parse_json_object_sql(json_column)} AS answer,
                           json_extract_string(answer, '$.hourly.time[*]') AS stamps
                    FROM {source})))
        WHERE datetime IS NOT NULL"""


def window_feature_sql(feature: WindowFeature, partition_by: str = "location") -> str:
    column, rows = feature.source, feature.rows
    window_spec = f"PARTITION BY {partition_by} ORDER BY datetime"
    return {
        "rolling_mean": f"avg({column}) OVER ({window_spec} ROWS {rows - 1} PRECEDING)",
        "rolling_std": f"stddev_samp({column}) OVER ({window_spec} ROWS {rows - 1} PRECEDING)",
        "lag": f"lag({column}, {rows}) OVER ({window_spec})",
        "delta": f"({column} - lag({column}, {rows}) OVER ({window_spec})) / {rows}",
    }[feature.kind]


def windows(features: Iterable[WindowFeature], partition_by: str = "location") -> str:
    return ", ".join(
        f"{window_feature_sql(feature, partition_by)} AS {feature.name}"
        for feature in features
    )


def _subindex_sql(pollutant: Pollutant) -> str:
    concentration = f"{pollutant.column} / {pollutant.divisor}e0"
    cases = " ".join(
        f"WHEN {concentration} BETWEEN {low}e0 AND {high}e0"
        f" THEN ({index_high} - {index_low}) / ({high}e0 - {low}e0) * ({concentration} - {low}e0) + {index_low}"
        for (low, high), (index_low, index_high) in zip(
            pollutant.segments, INDEX_SEGMENTS
        )
    )
    return f"CASE {cases} END AS {pollutant.column}_index"


def with_computed_aqi_sql(source: str) -> str:
    """Build a subquery that adds sub-indices, ``computed_aqi`` and ``computed_dominant`` to ``source``."""
    labels = {f"{scale.column}_index": scale.label for scale in POLLUTANT_SCALES}
    return f"""(
        SELECT *, floor(greatest({", ".join(labels)}) * 10 + 0.5) / 10 AS computed_aqi,
               {argmax_label_sql(labels)} AS computed_dominant
        FROM (SELECT *, {", ".join(map(_subindex_sql, POLLUTANT_SCALES))} FROM {source}))"""


def with_target_sql(source: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(us_aqi, computed_aqi) AS us_aqi),
               {argmax_label_sql(SUBINDEX_LABELS)} AS dominant_pollutant
        FROM {with_computed_aqi_sql(source)})"""


def with_features_sql(source: str, partition_by: str = "location") -> str:
    """Build a subquery that adds all features to ``source`` without filling nulls."""
    return f"""(
        SELECT *, {windows(ALL_WINDOWS, partition_by)}
        FROM (SELECT *, {WIND_EXPRS}, {CALENDAR_EXPRS}, {INTERACTION_EXPRS} FROM {with_target_sql(source)}))"""


def fill_gaps_sql(source: str, columns: Iterable[str]) -> str:
    fill_exprs = "last_value(@ IGNORE NULLS) OVER earlier, first_value(@ IGNORE NULLS) OVER later"
    return f"""(
        SELECT * REPLACE ({expand_template(f"coalesce({fill_exprs}) AS @", columns)}) FROM {source}
        WINDOW earlier AS (PARTITION BY location ORDER BY datetime ROWS UNBOUNDED PRECEDING),
               later AS (PARTITION BY location ORDER BY datetime
                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def feature_table_sql(source: str) -> str:
    filled_sql = fill_gaps_sql(
        with_features_sql(source), (*MEASURE_COLUMNS, *DERIVED_FEATURES)
    )
    return f"(SELECT * FROM {filled_sql} WHERE us_aqi IS NOT NULL)"


WIND_EXPRS = """windspeed_10m AS wind_speed,
    -windspeed_10m * sin(radians(winddirection_10m)) AS wind_u,
    -windspeed_10m * cos(radians(winddirection_10m)) AS wind_v"""

CALENDAR_EXPRS = f"""{expand_template("@(2 * pi() * hour(datetime) / 24) AS hour_@", ("sin", "cos"))},
    {expand_template("@(2 * pi() * (isodow(datetime) - 1) / 7) AS day_of_week_@", ("sin", "cos"))},
    {expand_template("@(2 * pi() * month(datetime) / 12) AS month_@", ("sin", "cos"))},
    {expand_template("@(2 * pi() * dayofyear(datetime) / 365) AS day_of_year_@", ("sin", "cos"))},
    CAST(isodow(datetime) >= 6 AS DOUBLE) AS is_weekend"""

INTERACTION_EXPRS = """relative_humidity_2m * temperature_2m AS humidity_temp_interaction,
    temperature_2m * surface_pressure / 1000 AS temp_pressure_interaction,
    windspeed_10m * relative_humidity_2m AS wind_humidity_interaction,
    cloud_cover * temperature_2m AS cloud_temp_interaction,
    aerosol_optical_depth * relative_humidity_2m AS aerosol_humidity_interaction,
    shortwave_radiation * aerosol_optical_depth AS radiation_aerosol_interaction,
    vapour_pressure_deficit * temperature_2m AS vpd_temp_interaction"""

PACKED_FEATURE_EXPRS = (
    f"{', '.join(PACKED_COLUMNS)}, [{', '.join(MODEL_FEATURES)}] AS features"
)

BAND_EXPR = "CASE WHEN horizon <= 8 THEN 'short' WHEN horizon <= 24 THEN 'medium' ELSE 'long' END"
TRAINED_HORIZONS_SQL = (
    "1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 15, 18, 21, 24, 25, 30, 36, 42, 48, 54, 60, 66, 72"
)

METRIC_AGGREGATES = """count(*) AS n, sqrt(avg(pow(prediction - label, 2))) AS rmse,
    avg(abs(prediction - label)) AS mae,
    CASE WHEN min(label) < max(label)
         THEN 1 - avg(pow(prediction - label, 2)) / var_pop(label) END AS r2"""

DELIVERIES_CTE = f"""deliveries AS (
    SELECT arrival_id, {utc_sql("arrived_at")} AS arrived_at, location, {utc_sql("datetime")} AS datetime,
           {expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", MEASURE_COLUMNS)}
    FROM observations)"""

HOURS_CTE = f"""{DELIVERIES_CTE}, hours AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY location, datetime ORDER BY arrival_id) = 1)"""

FEATURE_TABLE_CTE = f"{HOURS_CTE}, feature_table AS {feature_table_sql('hours')}"
