"""Pack wide hourly rows into compressed columnar chunks to reduce shuffle size.

Doubles compress poorly in row format. A chunk ("parcel") stores a few weeks of one series in
columnar format, where values repeat, and takes less than half the space. Compression is lossless.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hazecast.functions.batches import (
    Batches,
    compress_arrays,
    decompress_arrays,
    find_series_starts,
)
from hazecast.functions.clock import MICROS_PER_DAY
from hazecast.functions.matrices import to_struct_array, to_matrix
from hazecast.runtime import register_pickle_by_value
from hazecast.schema import SERIES_KEY

register_pickle_by_value(__name__)

_PERIOD_MICROS = 28 * MICROS_PER_DAY
# Approximate number of rows to unpack at a time.
_UNPACK_BATCH_ROWS = 8000


def pack_series(
    hourly_df: DataFrame, value_columns: Sequence[str], keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Pack ``value_columns`` into one chunk per Arrow batch, series and ``period``.

    Each row holds the compressed ``values`` and ascending ``times``; ``datetime`` is the earliest.
    """
    num_columns = len(value_columns)
    group_keys = [*keys, "period"]

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            starts = find_series_starts(batch, group_keys)
            chunks = np.split(to_matrix(batch["numbers"], num_columns), starts[1:])
            values = pa.array([compress_arrays(chunk.T.copy()) for chunk in chunks])
            times = pa.ListArray.from_arrays(
                np.append(starts, len(batch)), batch["datetime"]
            )
            first_rows = batch.drop_columns("numbers").take(starts)
            yield first_rows.append_column("times", times).append_column(
                "values", values
            )

    period_col = F.expr(
        f"coalesce(unix_micros(timestamp(datetime)) div {_PERIOD_MICROS}, 0) AS period"
    )
    vector_col = F.expr(
        f"array({', '.join(f'double(`{name}`)' for name in value_columns)}) AS numbers"
    )
    sorted_df = hourly_df.select(
        *keys, "datetime", period_col, vector_col
    ).sortWithinPartitions(*keys, "datetime")
    times = ArrayType(sorted_df.schema["datetime"].dataType)
    schema = (
        StructType(sorted_df.schema.fields[:-1])
        .add("times", times)
        .add("values", "binary")
    )
    return sorted_df.mapInArrow(pack_batches, schema)


def group_by_period(
    packed_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Repartition by series and collect each period's chunks (``parcels``) and row count (``rows``)."""
    grouped = packed_df.repartition(*keys).groupBy(*keys, "period")
    return grouped.agg(
        F.min("datetime").alias("datetime"),
        F.sum(F.size("times")).alias("rows"),
        F.collect_list(F.struct("times", "values")).alias("parcels"),
    )


def unpack_periods(batches: Batches, counter_column: str) -> Batches:
    """Unpack ``group_by_period`` output into time-ordered rows with a ``numbers`` value vector.

    A period's other columns are repeated, except ``counter_column``, which increments per row.
    """
    for batch in batches:
        slice_ids = batch["rows"].to_numpy().cumsum() // _UNPACK_BATCH_ROWS
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        for periods in map(batch.slice, starts, lengths):
            period_indices = np.repeat(
                np.arange(len(periods)), periods["rows"].to_numpy()
            )
            times, values = periods["parcels"].flatten().flatten()
            timestamps = times.flatten()
            order = np.lexsort(
                [timestamps.to_numpy(zero_copy_only=False), period_indices]
            )
            matrix = np.hstack(list(map(decompress_arrays, values.to_pylist()))).take(
                order, axis=1
            )
            rows = periods.drop_columns("parcels").take(period_indices)
            row_offsets = np.arange(len(period_indices)) - period_indices.searchsorted(
                period_indices
            )
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns))
                | {
                    "datetime": timestamps.take(order),
                    counter_column: rows[counter_column].to_numpy() + row_offsets,
                }
                | {"numbers": to_struct_array(matrix)}
            )


def lookup_values(chunks: pa.RecordBatch, times: np.ndarray) -> np.ndarray:
    """Return one series' values as ``[column, time]``. ``times`` must be sorted and all in ``chunks``."""
    chunk_times = [entry.values.to_numpy() for entry in chunks["times"]]
    overlapping = [
        i
        for i, ts in enumerate(chunk_times)
        if ts[0] <= times[-1] and ts[-1] >= times[0]
    ]
    stored_times = np.concatenate([chunk_times[i] for i in overlapping])
    values = np.hstack(
        [decompress_arrays(chunks["values"][i].as_py()) for i in overlapping]
    )
    order = stored_times.argsort()
    return values.take(order[stored_times.searchsorted(times, sorter=order)], axis=1)
