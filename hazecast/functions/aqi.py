"""US Air Quality Index (AQI) sub-index calculation and health categories."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_POLLUTANT = "N/A"


@dataclass(frozen=True)
class Pollutant:
    """A pollutant's AQI breakpoints. ``divisor`` converts µg/m³ to the unit of ``segments``."""

    column: str
    label: str
    divisor: float
    segments: tuple[tuple[float, float], ...]


# US EPA breakpoints. A pollutant's n-th concentration segment maps to the n-th index segment, with
# inclusive bounds. Particulates are in µg/m³, carbon monoxide in ppm, other gases in ppb.
# If computed sub-indices tie, the pollutant listed first is dominant.
INDEX_SEGMENTS = (
    (0, 50),
    (51, 100),
    (101, 150),
    (151, 200),
    (201, 300),
    (301, 400),
    (401, 500),
)
POLLUTANT_SCALES = (
    Pollutant(
        "pm2_5",
        "PM2.5",
        1,
        (
            (0, 12),
            (12.1, 35.4),
            (35.5, 55.4),
            (55.5, 150.4),
            (150.5, 250.4),
            (250.5, 350.4),
            (350.5, 500.4),
        ),
    ),
    Pollutant(
        "pm10",
        "PM10",
        1,
        (
            (0, 54),
            (55, 154),
            (155, 254),
            (255, 354),
            (355, 424),
            (425, 504),
            (505, 604),
        ),
    ),
    Pollutant("ozone", "O3", 2, ((0, 54), (55, 70), (71, 85), (86, 105), (106, 200))),
    Pollutant(
        "nitrogen_dioxide",
        "NO2",
        1.88,
        ((0, 53), (54, 100), (101, 360), (361, 649), (650, 1249)),
    ),
    Pollutant(
        "sulphur_dioxide",
        "SO2",
        2.62,
        ((0, 35), (36, 75), (76, 185), (186, 304), (305, 604)),
    ),
    Pollutant(
        "carbon_monoxide",
        "CO",
        1145,
        ((0, 4.4), (4.5, 9.4), (9.5, 12.4), (12.5, 15.4), (15.5, 30.4)),
    ),
)

# Maps the data provider's sub-index columns to pollutant labels. Ties go to the first listed.
SUBINDEX_LABELS = {
    "us_aqi_pm2_5": "PM2.5",
    "us_aqi_pm10": "PM10",
    "us_aqi_nitrogen_dioxide": "NO2",
    "us_aqi_ozone": "O3",
    "us_aqi_sulphur_dioxide": "SO2",
    "us_aqi_carbon_monoxide": "CO",
}

# Health categories from best to worst. The first five match the first five index segments.
CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)


def convert_concentration(pollutant: Pollutant) -> Column:
    """Convert the pollutant's reading to its breakpoint unit, or null if missing or negative."""
    reading_col = pollutant.column
    return F.expr(
        f"if(nanvl({reading_col}, NULL) >= 0, {reading_col} / {pollutant.divisor}D, NULL)"
    )


def subindex(
    pollutant: Pollutant, concentration_col: str, close_gaps: bool = False
) -> Column:
    """Compute the sub-index by linear interpolation of the unit-converted ``concentration_col``.

    A concentration between two segments or above the last one yields null. With ``close_gaps``,
    it yields the upper index bound of the preceding segment instead.
    """
    return F.expr(_build_interpolation_sql(pollutant, concentration_col, close_gaps))


def lazy_subindex(pollutant: Pollutant) -> Column:
    """Compute the sub-index from the raw reading, for wide tables where few rows need it.

    Wrapping the expression in a lambda excludes it from whole-stage code generation, where six
    sub-indices plus dozens of columns would make the generated method too large to compile.
    """
    concentration_array_sql = f"array({pollutant.column} / {pollutant.divisor}D)"
    return F.expr(
        f"transform({concentration_array_sql}, c -> {_build_interpolation_sql(pollutant, 'c', False)})[0]"
    )


def _build_interpolation_sql(
    pollutant: Pollutant, concentration_col: str, close_gaps: bool
) -> str:
    branches, gap_value = [], "NULL"
    for (low, high), (index_low, index_high) in zip(pollutant.segments, INDEX_SEGMENTS):
        slope = (index_high - index_low) / (high - low)
        branches += [
            f"WHEN {concentration_col} < {low}D THEN {gap_value}",
            f"WHEN {concentration_col} <= {high}D THEN {slope!r}D * ({concentration_col} - {low}D) + {index_low}D",
        ]
        gap_value = f"{index_high}D" if close_gaps else "NULL"
    return f"CASE {' '.join(branches)} WHEN {concentration_col} IS NOT NULL THEN {gap_value} END"


def dominant_pollutant(labels: Mapping[str, str]) -> Column:
    """Return the label of the largest column, or 'N/A' if all are null. Ties go to the first."""
    max_sql = f"greatest({', '.join(labels)}, NULL)"
    branches = " ".join(
        f"WHEN {column} THEN '{label}'" for column, label in labels.items()
    )
    return F.expr(f"CASE {max_sql} {branches} ELSE '{NO_POLLUTANT}' END")


def category_level(aqi: Column, close_gaps: bool = False) -> Column:
    """Return the health category level, from 1 ('Good') to 6 ('Hazardous'), or null for null.

    The published ranges have integer bounds, so any value outside them, even 50.5, is classified
    as 'Hazardous'. ``close_gaps`` checks only the upper bounds, which suits fractional forecasts.
    """
    level_expr = F.when(aqi.isNull(), None)
    for level, (low, high) in enumerate(INDEX_SEGMENTS[: len(CATEGORIES) - 1], start=1):
        level_expr = level_expr.when(
            aqi <= high if close_gaps else aqi.between(low, high), level
        )
    return level_expr.otherwise(len(CATEGORIES))


def category(aqi: Column, close_gaps: bool = False) -> Column:
    """Return the health category name for an AQI value. See ``category_level``."""
    return F.elt(category_level(aqi, close_gaps), *map(F.lit, CATEGORIES))
