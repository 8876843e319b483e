"""Forecast horizons, grouped into three bands with one model per band."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_HORIZON = 72


@dataclass(frozen=True)
class HorizonBand:
    """A band whose model is fit on the ``trained`` horizons and serves every hour in their range."""

    name: str
    trained: tuple[int, ...]

    @property
    def served(self) -> range:
        return range(self.trained[0], self.trained[-1] + 1)


# Training horizons for each band's model, in hours ahead.
SHORT_BAND = HorizonBand("short", (1, 2, 3, 4, 5, 6, 7, 8))
MEDIUM_BAND = HorizonBand("medium", (9, 12, 15, 18, 21, 24))
LONG_BAND = HorizonBand("long", (25, 30, 36, 42, 48, 54, 60, 66, 72))

BANDS = (SHORT_BAND, MEDIUM_BAND, LONG_BAND)
TRAINED_HORIZONS = tuple(horizon for band in BANDS for horizon in band.trained)
ALL_HORIZONS = tuple(range(1, MAX_HORIZON + 1))


def band_for_horizon(horizon: Column) -> Column:
    """Return the name of the band that serves the horizon."""
    return (
        F.when(horizon <= SHORT_BAND.served[-1], SHORT_BAND.name)
        .when(horizon <= MEDIUM_BAND.served[-1], MEDIUM_BAND.name)
        .otherwise(LONG_BAND.name)
    )


def horizon_ratio(horizon: Column) -> Column:
    """Normalize the horizon by ``MAX_HORIZON`` for use as a model feature."""
    return horizon / MAX_HORIZON
