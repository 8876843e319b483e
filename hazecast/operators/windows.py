"""Window operators over time series: rolling statistics, lags, null filling and row numbering.

All expect one row per series and ``datetime``, so the date range bounds each partition's size.

Features and fills have two engines that give the same result. ``"windows"`` uses Spark's window
functions, and suits one or two columns. ``"sweep"`` is several times faster on wide tables.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.operators.dedup import normalize_nulls
from hazecast.operators.series_sweep import WindowFeature, sweep_series
from hazecast.schema import HOUR_KEY, SERIES_KEY

Engine = Literal["windows", "sweep"]


def time_ordered_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending ``datetime``."""
    return Window.partitionBy(*keys).orderBy("datetime")


def build_window_features(
    sources: Sequence[str], **lengths_by_kind: Sequence[int]
) -> tuple[WindowFeature, ...]:
    """Build a feature for each source, kind and window length, e.g. ``lag=(1, 3), delta=(6,)``."""
    return tuple(
        WindowFeature(source, kind, length)
        for source in sources
        for kind, lengths in lengths_by_kind.items()
        for length in lengths
    )


def window_expression(feature: WindowFeature, window: WindowSpec) -> Column:
    """Return the Spark expression that computes ``feature`` over ``window``."""
    value = F.col(feature.source)
    if feature.kind == "lag":
        return F.lag(value, feature.rows).over(window)
    if feature.kind == "delta":
        result = (value - F.lag(value, feature.rows).over(window)) / feature.rows
    else:
        aggregate = F.avg if feature.kind == "rolling_mean" else F.stddev_samp
        result = aggregate(value).over(window.rowsBetween(1 - feature.rows, 0))
    return F.nanvl(result, F.lit(None))


def with_window_features(
    df: DataFrame,
    features: Sequence[WindowFeature],
    keys: Sequence[str] = SERIES_KEY,
    engine: Engine = "windows",
) -> DataFrame:
    """Add the ``features`` whose source column exists. Casts sources to double and NaN to null."""
    available_columns = df.columns
    features = [feature for feature in features if feature.source in available_columns]
    sources = {
        feature.source: F.col(feature.source).cast("double") for feature in features
    }
    df = normalize_nulls(df.withColumns(sources))
    if engine == "sweep":
        return sweep_series(df, features, keys)
    window = time_ordered_window(keys)
    return df.withColumns({f.name: window_expression(f, window) for f in features})


def unpivot_by_variable(df: DataFrame, features: Sequence[WindowFeature]) -> DataFrame:
    """Unpivot to one row per hour and ``variable``. All sources must have the same statistics."""
    fields: dict[str, list[str]] = {}
    for feature in features:
        fields.setdefault(feature.source, []).append(
            f"{feature.name} AS {feature.statistic}"
        )
    structs = [
        f"struct('{source}' AS variable, {', '.join(exprs)})"
        for source, exprs in fields.items()
    ]
    return df.selectExpr(*HOUR_KEY, f"inline(array({', '.join(structs)}))")


def fill_nulls(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    backward: bool = True,
    engine: Engine = "windows",
) -> DataFrame:
    """Forward-fill every double column within each series, with no limit on gap length.

    Leading nulls are backfilled with the first non-null value. That uses future data, so disable
    ``backward`` where leakage matters. NaN is treated as null.
    """
    df = normalize_nulls(df)
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    if engine == "sweep":
        return sweep_series(df, (), keys, fill="both" if backward else "forward")
    running_window = time_ordered_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    full_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def fill_column(name: str) -> Column:
        forward_filled = F.last(name, ignorenulls=True).over(running_window)
        first_value = F.first(name, ignorenulls=True).over(full_window)
        return F.coalesce(forward_filled, first_value) if backward else forward_filled

    return df.withColumns({name: fill_column(name) for name in double_cols})


def with_position(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``position``, the row's zero-based index within its series."""
    position = F.row_number().over(time_ordered_window(keys)).cast("bigint") - 1
    return df.withColumn("position", position)


def get_latest_rows(
    df: DataFrame, count: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest ``count`` rows of each series, ranked by ``recency`` (1 is the latest)."""
    latest_first_window = Window.partitionBy(*keys).orderBy(F.desc("datetime"))
    ranked_df = df.withColumn("recency", F.row_number().over(latest_first_window))
    return ranked_df.where(F.col("recency") <= count)
