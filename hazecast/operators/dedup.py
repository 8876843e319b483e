"""Deduplicate repeated and revised deliveries to one row per location and hour.

This step also removes data skew. One location may account for any share of the deliveries, but
they are partially aggregated within each input task and then shuffled by location *and* hour. That
leaves at most 8,784 rows per location per year, so downstream steps can partition by location.
Locations with few deliveries need no pre-aggregation and can be shuffled directly by location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.schema import HOUR_KEY, SERIES_KEY

# Above this many columns, sort aggregation of whole rows is faster than per-column hash
# aggregation. Both produce the same result.
_HASHED_COLUMNS = 16
# Maximum deliveries per location that are shuffled to a single task without pre-aggregation.
_CROWDED_ROWS = 100_000


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Infinite values are preserved."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each ``keys`` group, ordered by the ``order`` expressions."""
    value_columns_sql = ", ".join(
        f"`{name}`" for name in df.columns if name not in keys
    )
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    first_row = F.expr(f"min_by(struct({value_columns_sql}), {sort_key})").alias(
        "first"
    )
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def deduplicate_deliveries(
    deliveries: DataFrame, columns: Sequence[str], by_location: bool = False
) -> DataFrame:
    """Return ``columns`` from the earliest delivery per location and hour, with NaN as null.

    Later deliveries are ignored, even if they contain a value that the first one lacks.
    With ``by_location``, the result is partitioned by location, which saves a shuffle in downstream
    per-series operations. This triggers an eager count of the deliveries to detect skew.
    """
    if by_location:
        deliveries = _deduplicate_skewed_locations(deliveries, columns).repartition(
            *SERIES_KEY
        )
    if not columns:
        return deliveries.select(*HOUR_KEY).distinct()
    if len(columns) > _HASHED_COLUMNS:
        projected_df = deliveries.selectExpr(
            *dict.fromkeys([*HOUR_KEY, *columns, "arrival_id"])
        )
        deduped_df = get_first_rows(projected_df, HOUR_KEY, ["arrival_id"])
        return normalize_nulls(
            deduped_df if "arrival_id" in columns else deduped_df.drop("arrival_id")
        )
    # Rows that share an arrival_id are exact duplicates, so columns can be aggregated independently.
    agg_exprs = [
        F.expr(f"min_by({name}, arrival_id) AS {name}")
        for name in dict.fromkeys(columns)
    ]
    return normalize_nulls(deliveries.groupBy(*HOUR_KEY).agg(*agg_exprs))


def _deduplicate_skewed_locations(
    deliveries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate locations with too many deliveries for one task, and pass the rest through."""
    counts = deliveries.groupBy("location").count()
    skewed_locations = [
        row.location for row in counts.where(F.col("count") > _CROWDED_ROWS).collect()
    ]
    if not skewed_locations:
        return deliveries
    non_null_locations = [name for name in skewed_locations if name is not None]
    is_skewed = F.col("location").isNull() | F.col("location").isin(non_null_locations)
    deduped_df = deduplicate_deliveries(
        deliveries.where(is_skewed), [*columns, "arrival_id"]
    )
    return deduped_df.union(deliveries.where(~is_skewed).select(deduped_df.columns))


def get_latest_deliveries(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each location's latest ``deduplicate_deliveries`` row without shuffling every hour."""
    newest_first = ["-unix_micros(datetime)", "arrival_id"]
    projected_df = deliveries.select(*HOUR_KEY, *columns, "arrival_id")
    return normalize_nulls(get_first_rows(projected_df, SERIES_KEY, newest_first)).drop(
        "arrival_id"
    )
