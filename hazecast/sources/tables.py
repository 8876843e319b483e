"""Read the input tables, each a Parquet file or directory, with their declared schemas."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.dedup import deduplicate_deliveries
from hazecast.schema import MEASURE_COLUMNS, TABLE_SCHEMAS

# The tables that hold JSON text, which costs far more to parse than to scan.
_JSON_TABLES = ("weather_payloads", "air_payloads", "hourly_polls", "store_documents")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    A JSON table with fewer partitions than the cluster has cores is repartitioned to use them all.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if name in _JSON_TABLES and df.rdd.getNumPartitions() < num_cores:
        return df.repartition(num_cores)
    return df


def read_hours(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MEASURE_COLUMNS,
    by_location: bool = False,
) -> DataFrame:
    """Read the given observation measures, deduplicated to one row per location and hour."""
    return deduplicate_deliveries(
        read_table(spark, data_dir, "observations"), columns, by_location
    )


def split_by_id_range(df: DataFrame, id_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` consecutive ``id_col`` ranges of roughly equal size."""
    if num_splits == 1:
        return [df]
    quantiles = [i / num_splits for i in range(1, num_splits)]
    (bounds,) = df.agg(F.percentile_approx(id_col, quantiles, 100 * num_splits)).first()
    bounds, row_id = bounds or [0] * len(quantiles), F.col(id_col)
    inner_ranges = [(row_id > low) & (row_id <= high) for low, high in pairwise(bounds)]
    return [
        df.where(condition)
        for condition in (row_id <= bounds[0], *inner_ranges, row_id > bounds[-1])
    ]
