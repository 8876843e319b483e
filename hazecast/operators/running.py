"""Running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 22


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value_column: str,
    id_bits: int = 64,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_column`` within each group.

    ``order_column`` is an integer ID that is unique within its group. IDs that differ only in
    their low 22 bits form a block. Cumulative sums are computed within each block, then offset by
    a recursive cumulative sum of the block totals. This caps every window partition and join key
    at about four million narrow rows, regardless of group size or ID distribution.
    """
    if id_bits <= _BLOCK_BITS:
        window_spec = Window.partitionBy(*keys).orderBy(order_column)
        return df.withColumn("running_total", F.sum(value_column).over(window_spec))

    blocked_df = df.withColumn("block", F.shiftright(order_column, _BLOCK_BITS))
    block_totals_df = blocked_df.groupBy(*keys, F.col("block").alias("id")).agg(
        F.sum(value_column).alias("own")
    )
    offsets_df = with_running_total(
        block_totals_df, keys, "id", "own", id_bits - _BLOCK_BITS
    ).selectExpr(*keys, "id AS block", "running_total - own AS before")
    block_running_total = F.sum(value_column).over(
        Window.partitionBy(*keys, "block").orderBy(order_column)
    )
    return (
        blocked_df.join(offsets_df, [*keys, "block"])
        .withColumn("running_total", F.col("before") + block_running_total)
        .drop("block", "before")
    )
