"""DataFrame transformations that turn a time series into explicit sample rows.

A *sample* is an *origin*, the hour that a forecast starts from, paired with a horizon. Its label
is the AQI that many rows later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.horizons import (
    MAX_HORIZON,
    TRAINED_HORIZONS,
    band_for_horizon,
    horizon_ratio,
)
from hazecast.operators.windows import (
    time_ordered_window,
    get_latest_rows,
    with_position,
)
from hazecast.schema import AQI_COLUMN, HOUR_KEY, SERIES_KEY

TRAIN_PERCENT = 80
WARM_UP_ROWS = 24
CONTEXT_ROWS = 25
CONTEXT_LAGS = (6, 12)
CONTEXT = ("ar_now", "ar_lag_6", "ar_lag_12", "ar_mean_25", "ar_std_25")


def with_split(hourly_df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``position`` and ``split``: a series' first 80% is 'train' and the rest is 'test'."""
    full_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_train = (F.col("position") + 1) * 100 <= F.count("*").over(
        full_window
    ) * TRAIN_PERCENT
    split = F.when(is_train, "train").otherwise("test")
    return with_position(hourly_df, keys).withColumn("split", split)


def with_context(hourly_df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add the five autoregressive context columns. The AQI must be non-null in every row.

    The columns are the current AQI, its 6- and 12-row lags (defaulting to the current value), and
    its rolling mean and population standard deviation over the last 25 rows.
    """
    aqi = F.col(AQI_COLUMN)
    series_window = time_ordered_window(keys)
    rolling_window = series_window.rowsBetween(1 - CONTEXT_ROWS, 0)
    context_exprs = (
        aqi,
        *(
            F.coalesce(F.lag(aqi, offset).over(series_window), aqi)
            for offset in CONTEXT_LAGS
        ),
        F.avg(aqi).over(rolling_window),
        F.stddev_pop(aqi).over(rolling_window),
    )
    return hourly_df.withColumns(dict(zip(CONTEXT, context_exprs)))


def with_labels(hourly_df: DataFrame) -> DataFrame:
    """Add each row's split, context and ``labels``: the AQI of up to 72 following rows.

    Context and labels are computed within each split to prevent leakage from test into training.
    The first 24 rows of a split are a warm-up period for the context and have no labels.
    """
    partition_keys = (*SERIES_KEY, "split")
    split_window = time_ordered_window(partition_keys)
    future_aqi = F.collect_list(AQI_COLUMN).over(
        split_window.rowsBetween(1, MAX_HORIZON)
    )
    labels = F.when(
        F.row_number().over(split_window) > WARM_UP_ROWS, future_aqi
    ).otherwise(F.array())
    return with_context(
        with_split(hourly_df).drop("position"), partition_keys
    ).withColumn("labels", labels)


def live_origins(
    df: DataFrame, passthrough_columns: Sequence[str] = ("features",)
) -> DataFrame:
    """Return each location's latest row as a forecast ``origin``, with ``passthrough_columns``.

    The context comes from the latest row with a non-null AQI; locations without one are dropped.
    ``df`` is scanned twice, once without the wide columns.
    """
    origin = F.struct(F.col("datetime").alias("origin"), *passthrough_columns)
    latest_df = df.groupBy(*SERIES_KEY).agg(
        F.max_by(origin, "datetime").alias("newest")
    )
    aqi_df = df.select(*HOUR_KEY, AQI_COLUMN).where(F.col(AQI_COLUMN).isNotNull())
    context_df = with_context(get_latest_rows(aqi_df, CONTEXT_ROWS)).where(
        "recency = 1"
    )
    return latest_df.join(context_df, list(SERIES_KEY)).select(
        *SERIES_KEY, "newest.*", *CONTEXT
    )


def with_horizons(origins_df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Explode to one row per origin and ``horizon``, adding ``band`` and ``horizon_ratio``."""
    exploded_df = origins_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, horizons))})) AS horizon"
    )
    horizon = F.col("horizon")
    return exploded_df.withColumns(
        {"band": band_for_horizon(horizon), "horizon_ratio": horizon_ratio(horizon)}
    )


def build_labelled_samples(
    origins_df: DataFrame, horizons: Sequence[int] = TRAINED_HORIZONS
) -> DataFrame:
    """Return one row per origin and horizon for which a ``label`` exists."""
    exploded_df = with_horizons(origins_df.where("size(labels) > 0"), horizons)
    labelled_df = exploded_df.where("horizon <= size(labels)")
    return labelled_df.withColumn("label", F.expr("get(labels, horizon - 1)")).drop(
        "labels"
    )
