"""Global and per-group ranking without moving a whole table or large group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import temp_column_name, get_shuffle_partitions
from hazecast.runtime import materialize, create_small_df

_FAN_IN = 8


def with_global_rank(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` column ordered by ``order_by``.

    Each range partition is numbered independently and then offset, which collects one row per
    partition to the driver. ``df`` is scanned twice; later actions read the materialized copy.
    """
    partition_col, row_id_col, offset_col = map(
        temp_column_name, ("part", "serial", "shift")
    )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(id_cols), "ranks")
    partition_stats = sorted(
        numbered_df.groupBy(partition_col)
        .agg(F.min(row_id_col), F.count("*"))
        .collect()
    )
    first_ranks = accumulate((size for *_, size in partition_stats), initial=1)
    offsets = [
        {partition_col: row[0], offset_col: rank - row[1]}
        for row, rank in zip(partition_stats, first_ranks)
    ]
    offsets_df = create_small_df(
        df.sparkSession, offsets, f"{partition_col} int, {offset_col} long"
    )
    joined_df = numbered_df.join(F.broadcast(offsets_df), partition_col)
    return joined_df.withColumn("rank", F.col(row_id_col) + F.col(offset_col)).drop(
        partition_col, row_id_col, offset_col
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    ``order_by`` must define a total order. To avoid skew, each group is salted into at least as
    many buckets as there are shuffle partitions. Each later round merges the top rows of
    ``_FAN_IN`` buckets, so after the first round no bucket exceeds ``_FAN_IN * n`` rows.
    """
    row_hash = F.hash(*df.columns)
    bucket_counts = [1, _FAN_IN]
    while bucket_counts[-1] < get_shuffle_partitions(df.sparkSession):
        bucket_counts.append(bucket_counts[-1] * _FAN_IN)
    for num_buckets in reversed(bucket_counts):
        window = Window.partitionBy(
            group_col, F.pmod(row_hash, F.lit(num_buckets))
        ).orderBy(*order_by)
        df = df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= n
        )
    return df.withColumn("rank", F.col("rank").cast("long"))
