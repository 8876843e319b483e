"""Stream-stream join of two hourly feeds, buffering unmatched records in Spark's state store.

State is keyed by location and week. A record's readings stay in state only until the other feed's
record arrives. After that only the timestamp is retained, to detect and ignore later revisions.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hazecast.functions.clock import MICROS_PER_DAY
from hazecast.runtime import register_pickle_by_value
from hazecast.schema import (
    AIR_QUALITY_COLUMNS,
    VARIABLE_COLUMNS,
    WEATHER_COLUMNS,
    double_columns_ddl,
)

register_pickle_by_value(__name__)

PAIR_COLUMNS = f"weather_payload_id bigint, air_payload_id bigint, {double_columns_ddl(VARIABLE_COLUMNS)}"

_MICROS_PER_WEEK = 7 * MICROS_PER_DAY
_FEEDS = {"weather": WEATHER_COLUMNS, "air": AIR_QUALITY_COLUMNS}
# Both feeds have the same number of variables, so their records share these columns.
_READING_COLUMNS = [f"reading_{i}" for i in range(len(WEATHER_COLUMNS))]
_STATE_SCHEMA = (
    "paired array<bigint>, time array<bigint>, feed array<string>, payload_id array<bigint>, "
    "readings array<double>"
)


def join_feed_streams(weather_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Inner-join the streams on location and hour, emitting each match once with no lateness limit.

    Duplicates within a feed resolve to the record from the earliest micro-batch. Within a
    micro-batch the lowest ``payload_id`` takes precedence, then the lowest ``position``.
    """
    records_df = _select_feed_records(weather_df, "weather").union(
        _select_feed_records(air_df, "air")
    )
    deduped_df = records_df.mapInArrow(_deduplicate_feed_records, records_df.schema)
    keyed_df = deduped_df.withColumn(
        "week", F.expr(f"time - pmod(time, {_MICROS_PER_WEEK})")
    )
    schema = f"location string, datetime bigint, {PAIR_COLUMNS}"
    joined_df = keyed_df.groupBy("location", "week").applyInPandasWithState(
        _join_with_state, schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return joined_df.withColumn("datetime", F.timestamp_micros("datetime"))


def get_unmatched_hours(state: DataFrame) -> DataFrame:
    """Return the hours received from only one ``feed``, given the join's state store rows."""
    flattened_df = state.select("key.location", "value.groupState.*")
    unmatched_df = flattened_df.select(
        "location", F.inline(F.arrays_zip("time", "feed", "payload_id"))
    )
    return unmatched_df.selectExpr(
        "location", "timestamp_micros(time) AS datetime", "feed", "payload_id"
    )


def _select_feed_records(df: DataFrame, feed: str) -> DataFrame:
    reading_exprs = (
        f"{name} AS {alias}"
        for name, alias in zip(_FEEDS[feed], _READING_COLUMNS, strict=True)
    )
    key = "location", "unix_micros(datetime) AS time", f"'{feed}' AS feed"
    return df.selectExpr(*key, "payload_id", "position", *reading_exprs)


def _deduplicate_feed_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle to limit skew from frequently fetched locations."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("payload_id", "ascending"), ("position", "ascending")]
        )
        indexed = pa.table(sorted_batch).append_column("row", [np.arange(len(batch))])
        grouped = indexed.group_by(["location", "time", "feed"], use_threads=False)
        yield sorted_batch.take(
            grouped.aggregate([("row", "min")])["row_min"].to_numpy()
        )


def _join_with_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    matched_times, times, feeds, payload_ids, readings = (
        state.get if state.exists else ([],) * 5
    )
    buffered_values = zip(
        payload_ids,
        np.reshape(readings, (-1, len(_READING_COLUMNS))).tolist(),
        strict=True,
    )
    buffered = dict(zip(zip(times, feeds), buffered_values, strict=True))
    records = _collect_new_records(batches, set(matched_times)) | buffered
    if len(records) == len(buffered):
        return

    new_matches = [
        time for time, feed in records if feed == "air" and (time, "weather") in records
    ]
    output = {"location": key[0], "datetime": new_matches}
    for feed, variables in _FEEDS.items() if new_matches else ():
        output[f"{feed}_payload_id"], values = zip(
            *(records.pop((time, feed)) for time in new_matches)
        )
        output |= dict(zip(variables, np.transpose(values)))
    state.update(
        (
            [*matched_times, *new_matches],
            [time for time, _ in records],
            [feed for _, feed in records],
            [payload_id for payload_id, _ in records.values()],
            [value for _, values in records.values() for value in values],
        )
    )
    if new_matches:
        yield pd.DataFrame(output)


def _collect_new_records(
    batches: Iterable[pd.DataFrame], matched_times: set[int]
) -> dict[tuple, tuple]:
    """Map each (time, feed) to its first record's payload ID and readings, skipping matched hours."""
    earliest = {}
    for batch in batches:
        metadata = (
            batch[name].tolist() for name in ("time", "feed", "payload_id", "position")
        )
        for time, feed, *sort_key, values in zip(
            *metadata, batch[_READING_COLUMNS].to_numpy().tolist()
        ):
            if time not in matched_times and (
                (time, feed) not in earliest or sort_key < earliest[time, feed][0]
            ):
                earliest[time, feed] = sort_key, values
    return {
        record_key: (payload_id, values)
        for record_key, ((payload_id, _), values) in earliest.items()
    }
