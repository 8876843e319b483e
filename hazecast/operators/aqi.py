"""Derive the reported AQI, which is also the forecast target, from pollutant readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import (
    POLLUTANT_SCALES,
    SUBINDEX_LABELS,
    convert_concentration,
    dominant_pollutant,
    lazy_subindex,
    subindex,
)
from hazecast.functions.numbers import nan_to_null, round_to_tenth
from hazecast.schema import AQI_COLUMN

CONVERTED_COLUMNS = tuple(f"{scale.column}_converted" for scale in POLLUTANT_SCALES)
INDEX_COLUMNS = tuple(f"{scale.column}_index" for scale in POLLUTANT_SCALES)


def with_concentrations(readings: DataFrame) -> DataFrame:
    """Add ``<pollutant>_converted``: each reading in its AQI scale's unit, or null if missing."""
    input_columns = readings.columns
    return readings.withColumns(
        {
            name: (
                convert_concentration(scale)
                if scale.column in input_columns
                else F.lit(None).cast("double")
            )
            for name, scale in zip(CONVERTED_COLUMNS, POLLUTANT_SCALES)
        }
    )


def with_subindices(readings: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Add ``<pollutant>_index``: the unrounded AQI sub-index of each reading."""
    subindex_exprs = {
        name: subindex(scale, converted_column, close_gaps)
        for name, converted_column, scale in zip(
            INDEX_COLUMNS, CONVERTED_COLUMNS, POLLUTANT_SCALES
        )
    }
    # Replace nulls with an out-of-range sentinel to avoid a null check in every breakpoint segment.
    # With those checks, the generated method exceeds the JVM's size limit for JIT compilation.
    non_null_exprs = {
        name: F.expr(f"coalesce({name}, -1D)") for name in CONVERTED_COLUMNS
    }
    converted_df = with_concentrations(readings).withColumns(non_null_exprs)
    return converted_df.withColumns(subindex_exprs).drop(*CONVERTED_COLUMNS)


def with_computed_aqi(readings: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Add ``computed_aqi`` and ``computed_dominant``: the highest sub-index and its pollutant.

    The official AQI averages readings over up to 24 hours. This one uses a single hour, so it is
    only a fallback for when the provider reports no value.
    """
    labels = {name: scale.label for name, scale in zip(INDEX_COLUMNS, POLLUTANT_SCALES)}
    aqi_exprs = {
        "computed_aqi": round_to_tenth(F.greatest(*INDEX_COLUMNS)),
        "computed_dominant": dominant_pollutant(labels),
    }
    return (
        with_subindices(readings, close_gaps)
        .withColumns(aqi_exprs)
        .drop(*INDEX_COLUMNS)
    )


def with_target(hours: DataFrame) -> DataFrame:
    """Set ``us_aqi`` to the provider's AQI, or else the computed AQI, and add ``dominant_pollutant``.

    The dominant pollutant comes from the provider's sub-indices. The computed one is used only if
    the input lacks the provider's AQI column or all of its sub-index columns.
    """
    input_columns = hours.columns
    subindex_exprs = [
        lazy_subindex(scale)
        for scale in POLLUTANT_SCALES
        if scale.column in input_columns
    ]
    target = round_to_tenth(F.array_max(F.array(*subindex_exprs).cast("array<double>")))
    provider_labels = {
        name: label for name, label in SUBINDEX_LABELS.items() if name in input_columns
    }
    if AQI_COLUMN in input_columns:
        target = F.coalesce(nan_to_null(AQI_COLUMN), target)
        if provider_labels:
            return hours.withColumns(
                {
                    AQI_COLUMN: target,
                    "dominant_pollutant": dominant_pollutant(provider_labels),
                }
            )
    return (
        with_computed_aqi(hours)
        .withColumns(
            {AQI_COLUMN: target, "dominant_pollutant": F.col("computed_dominant")}
        )
        .drop("computed_aqi", "computed_dominant")
    )
